"""Approximate aggregates using bounded-size sketches that Spark builds per partition and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.levels import truncate_date

# 2^14 registers give a standard error of 0.8%, and exact counts up to several hundred.
HLL_PRECISION = 14

# The relative rank error of a size quantile is at most 1 / accuracy.
SIZE_QUANTILE_ACCURACY = 10_000

# A KLL sketch of this size has a rank error of about 0.04%.
LATENCY_SKETCH_SIZE = 8192

# The frequent-items sketch has a count error of at most 3.5 / 4096 of the rows (under 0.1%).
MAX_TRACKED_SYMBOLS = 3_000
HEAVY_HITTER_SHARE = 0.01


def build_daily_symbol_sketches(trades: DataFrame) -> DataFrame:
    """Return the trade count and a HyperLogLog `sketch` of the symbols per day and exchange."""
    # Hash first because the sketch ignores empty strings, which count as a symbol here.
    sketch = F.hll_sketch_agg(F.xxhash64("ticker"), HLL_PRECISION)
    return trades.groupBy("day", "exchange").agg(
        F.count("*").alias("trades"), sketch.alias("sketch")
    )


def estimate_active_tickers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbols per exchange by day, month and year by merging daily sketches."""
    periods = [
        F.struct(
            F.lit(unit).alias("level"), truncate_date(unit, F.col("day")).alias("ts")
        )
        for unit in ("day", "month", "year")
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("level", "ts", "exchange")
        .agg(
            F.sum("trades").alias("trades"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("tickers"),
        )
    )


def estimate_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 trade size per symbol and month."""
    percentiles = (50, 90, 99)
    size_quantiles = F.percentile_approx(
        "size", [percentile / 100 for percentile in percentiles], SIZE_QUANTILE_ACCURACY
    )
    return trades.groupBy("ticker", F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("trades"),
        *(
            size_quantiles[index].alias(f"size_p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_reporting_latency(trades: DataFrame) -> DataFrame:
    """Estimate trade reporting latency to the consolidated feed, per day and exchange."""
    latency = F.col("ts_ns") - F.col("ts_participant_ns")
    # percentile_approx uses doubles, which lose precision on latencies caused by large clock skew.
    sketch = F.kll_sketch_agg_bigint(latency, LATENCY_SKETCH_SIZE)
    return (
        trades.filter("ts_ns > 0 AND ts_participant_ns > 0")
        .groupBy("day", "exchange")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(latency < 0).alias("negative_trades"),
            F.max(latency).alias("max_ns"),
            F.kll_sketch_get_quantile_bigint(sketch, F.lit(0.5)).alias("p50_ns"),
            F.kll_sketch_get_quantile_bigint(sketch, F.lit(0.99)).alias("p99_ns"),
        )
    )


def find_heavy_hitter_tickers(trades: DataFrame) -> DataFrame:
    """Return every symbol with at least 1% of a month's trades, and none with less than 0.5%."""
    # Set midway between the two bounds so that sketch error cannot violate either guarantee.
    threshold = 0.75 * HEAVY_HITTER_SHARE
    top_tickers = F.expr(
        f"approx_top_k(ticker, {int(2 / HEAVY_HITTER_SHARE)}, {MAX_TRACKED_SYMBOLS}) AS leaders"
    )
    return (
        trades.groupBy(F.trunc("day", "month").alias("month"))
        .agg(F.count("*").alias("month_trades"), top_tickers)
        .select("month", "month_trades", F.inline("leaders").alias("ticker", "trades"))
        .filter(F.col("trades") >= F.col("month_trades") * threshold)
        .select("month", "ticker", "month_trades", "trades")
    )
