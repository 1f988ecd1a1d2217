"""Append-only minute bars that are published once and never revised."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.feeds import Conventions
from barwright.functions.market_time import MINUTE, floor_timestamp, market_day
from barwright.operators.bars import finalize_bars, merge_states, to_single_trade_states
from barwright.operators.trades import eligible_trades
from barwright.sources.filesystem import escape_glob
from barwright.streaming.runner import start

CLOSED_BARS_FOLDER = "closed_minute_bars"
LATE_TRADES_FOLDER = "too_late_trades"
ALLOWED_LATENESS_SECONDS = 5 * MINUTE

_BAR_SCHEMA = """
    ts timestamp, ticker string, open double, high double, low double, close double, volume bigint,
    liquidity double, vwap double, count bigint
"""


def publish_closed_bars(
    messages: DataFrame,
    conventions: Conventions,
    root: str,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Write final minute bars and trades past the allowed lateness to two folders under `root`.

    Batches must be in arrival order.
    """
    outputs = {
        CLOSED_BARS_FOLDER: build_closed_bars(messages, conventions, lateness_seconds),
        LATE_TRADES_FOLDER: eligible_trades(messages, conventions).filter(
            ~_is_on_time(lateness_seconds)
        ),
    }
    queries = []
    for name, df in outputs.items():
        writer = df.withColumn("day", market_day(F.col("ts"))).writeStream.format(
            "parquet"
        )
        writer = writer.partitionBy("day").option("path", f"{root}/{name}")
        queries.append(start(writer, root, name, every))
    return queries


def build_closed_bars(
    messages: DataFrame, conventions: Conventions, lateness_seconds: int
) -> DataFrame:
    """Stream minute bars, emitting each once a message arrives `lateness_seconds` after its end.

    Any message advances the watermark, so the receiver closes the last minutes of a session by
    sending a heartbeat: a message whose trade fields are all null.

    An event-time watermark alone would let a single future-dated trade close every open window.
    Spark uses the minimum of a query's watermarks, so a second one on arrival time holds it back.
    Arrival times also feed the first watermark, so it can never be the lower of the two.
    """
    trades = eligible_trades(messages, conventions).filter(
        _is_on_time(lateness_seconds)
    )
    arrival_times = messages.select(F.col("received_at").alias("ts"))
    watermarked = (
        to_single_trade_states(trades)
        .unionByName(arrival_times, allowMissingColumns=True)
        .withWatermark("ts", "0 seconds")
        .unionByName(
            arrival_times.withWatermark("ts", f"{lateness_seconds} seconds"), True
        )
    )
    merged = merge_states(watermarked, [F.window("ts", "1 minute"), "ticker"])
    return finalize_bars(
        merged.filter("count > 0"), [F.col("window.start").alias("ts"), "ticker"]
    )


def read_closed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Read the bars published so far."""
    return (
        spark.read.schema(_BAR_SCHEMA)
        .parquet(escape_glob(f"{root}/{CLOSED_BARS_FOLDER}"))
        .drop("day")
    )


def _is_on_time(lateness_seconds: int) -> Column:
    deadline = floor_timestamp(F.col("ts"), MINUTE) + timedelta(
        seconds=MINUTE + lateness_seconds
    )
    return F.col("received_at") < deadline
