"""Data quality checks for trade feeds: missing, duplicate, corrected and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.feeds import OFFICIAL_CLOSE_CONDITION, TRADE_FEED, Conventions
from barwright.functions.arithmetic import relative_change
from barwright.functions.market_time import trading_session
from barwright.functions.trade_ids import parse_numeric_id, normalize_trade_id
from barwright.operators.bars import TRADE_ORDER
from barwright.operators.joins import apply_bloom_filter
from barwright.operators.slices import census, add_running_aggregates, spread
from barwright.operators.trades import (
    get_bar_exclusions,
    is_eligible,
    is_test_report,
    is_valid,
    fill_defaults,
)
from barwright.session import checkpoint_frame

NO_CONDITION = -1


def exclusion_report(reports: DataFrame, conventions: Conventions) -> DataFrame:
    """Count each file's rows by the first reason that excludes them from bars, or as eligible."""
    reasons = {
        "invalid": ~is_valid(conventions),
        "test": is_test_report(conventions),
        **get_bar_exclusions(conventions),
        "eligible": F.lit(True),
    }
    first_reason = F.coalesce(
        *(F.when(predicate, index) for index, predicate in enumerate(reasons.values()))
    )
    counts = [
        F.count_if(F.col("reason") == index).alias(f"{name}_rows")
        for index, name in enumerate(reasons)
    ]
    return (
        fill_defaults(reports)
        .select("file_name", first_reason.alias("reason"))
        .groupBy("file_name")
        .agg(F.count("*").alias("raw_rows"), *counts)
    )


def compute_condition_usage(trades: DataFrame, conventions: Conventions) -> DataFrame:
    """Count trades per month and sale condition, using -1 for trades with no condition."""
    combinations = trades.groupBy(
        F.trunc("day", "month").alias("month"), "conditions"
    ).agg(F.count("*").alias("trades"), F.sum("size").alias("volume"))
    codes = F.when(F.size("conditions") > 0, F.array_distinct("conditions")).otherwise(
        F.array(F.lit(NO_CONDITION).cast("smallint"))
    )
    # Also count every trade once under a null code to get the monthly total in the same pass.
    code = F.explode(F.array_append(codes, F.lit(None).cast("smallint"))).alias(
        "condition_code"
    )
    return (
        combinations.select("month", code, "trades", "volume")
        .groupBy("month", "condition_code")
        .agg(F.sum("trades").alias("trades"), F.sum("volume").alias("volume"))
        .withColumns(
            {
                "trade_share": F.col("trades")
                / F.max("trades").over(Window.partitionBy("month")),
                "excluded": F.col("condition_code").isin(
                    *conventions.excluded_conditions
                ),
            }
        )
        .filter("condition_code IS NOT NULL")
    )


def deduplicate_reports(reports: DataFrame, conventions: Conventions) -> DataFrame:
    """Return the distinct valid raw reports, each with its first file and number of `copies`.

    Most reports are unique, so map-side aggregation would needlessly sort whole input partitions.
    Only skewed input is first repartitioned evenly and partially aggregated.
    """
    # The timestamp goes first because it decides nearly every sort comparison on its own.
    key_columns = ["sip_timestamp", "sequence_number", "ticker"]
    count, is_skewed = census(reports, key_columns)
    partition_keys = [F.monotonically_increasing_id()] if is_skewed else key_columns
    return (
        spread(reports.filter(is_valid(conventions)), count, partition_keys)
        .groupBy(
            *key_columns,
            *(name for name in TRADE_FEED.columns if name not in key_columns),
        )
        .agg(F.min("file_name").alias("file_name"), F.count("*").alias("copies"))
        .select(*TRADE_FEED.columns, "file_name", "copies")
    )


def build_id_mapping(reports: DataFrame) -> DataFrame:
    """Map each raw trade ID to its stored numeric ID, to trace stored trades back to the venue."""
    raw_id = F.col("raw_id")
    return (
        reports.groupBy(F.coalesce("id", F.lit("")).alias("raw_id"))
        .agg(F.count("*").alias("reports"))
        .select(
            raw_id,
            normalize_trade_id(raw_id).cast("string").alias("id"),
            parse_numeric_id(raw_id).isNull().alias("hashed"),
            "reports",
        )
    )


def reconcile_trades(live_trades: DataFrame, file_trades: DataFrame) -> DataFrame:
    """Return mismatches between the live feed and the official files, on days that both cover.

    A trade is labeled 'live_only', 'file_only', or 'differs' if its sets of (price, size,
    correction) values do not match. A different number of duplicates alone is not a mismatch.
    """
    key_columns = ["ticker", "ts_ns", "seqnum", "day"]
    value_columns = ["price", "size", "correction"]

    def filter_to_shared_days(df: DataFrame, other: DataFrame) -> DataFrame:
        days = F.broadcast(other.select("day").distinct())
        return df.join(days, "day", "semi")

    def tag_source(df: DataFrame, is_live: bool) -> DataFrame:
        return df.select(*key_columns, *value_columns, F.lit(is_live).alias("live"))

    # The files hold far more history than the live feed, so filter them to its days first. The
    # checkpoint avoids a second scan of the files to find the days they cover.
    comparison = checkpoint_frame(
        tag_source(live_trades, True)
        .union(tag_source(filter_to_shared_days(file_trades, live_trades), False))
        .groupBy(*key_columns, *value_columns)
        .agg(
            F.count_if("live").alias("live_rows"),
            F.count_if(~F.col("live")).alias("file_rows"),
        )
        .groupBy(*key_columns)
        .agg(
            F.bool_or(F.least("live_rows", "file_rows") == 0).alias("one_sided"),
            F.sum("live_rows").alias("live_rows"),
            F.sum("file_rows").alias("file_rows"),
        )
    )
    finding = (
        F.when(F.col("live_rows") == 0, "file_only")
        .when(F.col("file_rows") == 0, "live_only")
        .otherwise("differs")
    )
    return filter_to_shared_days(
        comparison.filter("one_sided"), comparison.filter("file_rows > 0")
    ).select(*key_columns, finding.alias("finding"), "live_rows", "file_rows")


def find_out_of_sequence_trades(trades: DataFrame) -> DataFrame:
    """Return trades timestamped before one with a lower sequence number, per symbol and day.

    Trades with equal sequence numbers are scanned in timestamp order, so never flag each other.
    """
    sequenced_trades = trades.filter("seqnum != 0").select(
        "ticker", "day", "seqnum", "ts_ns"
    )
    return (
        add_running_aggregates(
            sequenced_trades,
            ["ticker", "day"],
            ["seqnum", "ts_ns"],
            latest_ns=(F.max, F.col("ts_ns")),
        )
        .filter("ts_ns < latest_ns")
        .selectExpr(*sequenced_trades.columns, "latest_ns - ts_ns AS behind_ns")
    )


def link_corrections(trades: DataFrame) -> DataFrame:
    """Return the first and last report of every corrected or cancelled trade.

    Venues reuse trade IDs, so reports are linked only within a symbol, day and exchange. Few trades
    are corrected, so a Bloom filter on their keys drops most other rows before the shuffle.
    """
    key_columns = ["ticker", "day", "exchange", "raw_id"]
    report = F.struct(*TRADE_ORDER, "correction")
    trades_with_id = trades.filter("raw_id != ''")
    return (
        apply_bloom_filter(
            trades_with_id, trades_with_id.filter("correction != 0"), key_columns
        )
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("reports"),
            F.bool_or(F.col("correction") != 0).alias("corrected"),
            F.min(report).alias("earliest"),
            F.max(report).alias("latest"),
        )
        .filter("corrected")
        .selectExpr(
            *key_columns,
            "reports",
            "earliest.price AS first_price",
            "earliest.correction AS first_correction",
            "latest.price AS last_price",
            "latest.correction AS last_correction",
            "latest.ts_ns - earliest.ts_ns AS delay_ns",
        )
    )


def official_close_check(trades: DataFrame, conventions: Conventions) -> DataFrame:
    """Compare each day's official closing print with its last eligible regular-session trade."""
    is_official_close = F.array_contains(
        "conditions", OFFICIAL_CLOSE_CONDITION
    ) & F.expr("correction = 0 AND price > 0")
    is_regular_trade = is_eligible(conventions) & (
        trading_session(F.col("ts")) == "regular"
    )
    trade = F.struct(*TRADE_ORDER)
    return (
        trades.groupBy("ticker", "day")
        .agg(
            F.count_if(is_official_close).alias("prints"),
            F.max(F.when(is_official_close, trade))["price"].alias("official_close"),
            F.max(F.when(is_regular_trade, trade))["price"].alias("last_price"),
        )
        .filter("prints > 0")
        .withColumn("gap", relative_change("last_price", "official_close"))
    )
