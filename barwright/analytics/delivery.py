"""Feed completeness and timeliness checks: missing files and fields, outages and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.feeds import Conventions
from barwright.functions.market_time import HOUR, MINUTE, floor_timestamp, market_day
from barwright.functions.parsing import file_date
from barwright.operators.snapshots import PROFILE_COLUMNS
from barwright.operators.trades import stored_trades
from barwright.session import checkpoint_frame

CANDIDATE_WATERMARK_DELAYS = (0, MINUTE, 5 * MINUTE, 15 * MINUTE, HOUR)


def delivery_calendar(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count each day's snapshots and its trades delivered in early, on-time and late files.

    The result has a row for every day from the first to the last file date, plus any other day with
    a trade. Zero `on_time_trades` or `snapshots` on a weekday indicates a missing file or a holiday.
    `last_filed` is the date of the latest file with trades for that day, which shows how long the
    day's bars kept changing.
    """
    trade_counts = (
        trades.groupBy("day", "file_name")
        .count()
        .withColumn("filed", file_date(F.col("file_name")))
        .groupBy("day")
        .agg(
            F.sum("count").alias("trades"),
            F.expr("sum(if(filed = day, count, 0)) AS on_time_trades"),
            F.expr("sum(if(filed < day, count, 0)) AS early_trades"),
            F.expr("sum(if(filed > day, count, 0)) AS late_trades"),
            F.min("filed").alias("first_filed"),
            F.max("filed").alias("last_filed"),
        )
    )
    snapshot_counts = snapshots.groupBy(F.col("ts").alias("day")).agg(
        F.count("*").alias("snapshots")
    )
    daily_counts = checkpoint_frame(trade_counts.join(snapshot_counts, "day", "full"))
    snapshot_date = F.when(F.isnotnull("snapshots"), F.col("day"))
    first_date = F.least("first_filed", snapshot_date)
    last_date = F.greatest("last_filed", snapshot_date)
    calendar = (
        daily_counts.agg(
            F.sequence(
                F.unix_date(F.min(first_date)), F.unix_date(F.max(last_date))
            ).alias("days")
        )
        .select(F.explode("days").alias("number"))
        .select(F.date_from_unix_date("number").alias("day"))
    )
    return (
        daily_counts.join(calendar, "day", "full")
        .drop("first_filed")
        .fillna(0)
        .withColumn("weekend", F.weekday("day") >= 5)
    )


def compute_snapshot_completeness(snapshots: DataFrame) -> DataFrame:
    """Count, per date and field, the symbols that have a value or have `lost` or `gained` one.

    Changes are relative to each symbol's previous snapshot. Many losses on one date indicate an
    upstream failure. Only a bitmask of populated fields is shuffled, not the values themselves.
    """
    fields = [name for name in PROFILE_COLUMNS if name != "active"]
    is_string = {name: sql_type == "string" for name, sql_type in snapshots.dtypes}
    presence_checks = [
        f"{name} > ''" if is_string[name] else f"{name} IS NOT NULL" for name in fields
    ]
    bitmask_sql = " | ".join(
        f"if({check}, {1 << bit}, 0)" for bit, check in enumerate(presence_checks)
    )
    return (
        snapshots.groupBy("ticker", "ts")
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("has"))
        .withColumn(
            "had", F.lag("has").over(Window.partitionBy("ticker").orderBy("ts"))
        )
        .groupBy("ts", "has", "had")
        .count()
        .select("*", F.posexplode(F.lit(fields)).alias("bit", "field"))
        .groupBy("ts", "field")
        .agg(
            F.sum("count").alias("tickers"),
            F.expr("sum(count * getbit(has, bit)) AS filled"),
            F.expr("sum(count * getbit(coalesce(had & ~has, 0), bit)) AS lost"),
            F.expr("sum(count * getbit(coalesce(has & ~had, 0), bit)) AS gained"),
        )
    )


def find_live_feed_outages(
    messages: DataFrame, batch_trades: DataFrame, conventions: Conventions
) -> DataFrame:
    """Find intraday intervals in which the batch files have trades but the live feed has none.

    Covers every day from the first to the last message arrival, so an outage can span a whole day.
    A minute with no trades in either source neither starts nor ends an outage.
    """
    arrival_day = market_day(F.col("received_at"))
    first_day, last_day = messages.agg(F.min(arrival_day), F.max(arrival_day)).first()
    live_trades = stored_trades(messages, conventions)
    batch_trades = batch_trades.filter(
        F.col("day").between(F.lit(first_day), F.lit(last_day))
    )
    combined_trades = live_trades.selectExpr("day", "ts", "true AS live").union(
        batch_trades.selectExpr("day", "ts", "false AS live")
    )
    day_window = Window.partitionBy("day").orderBy("minute")
    return (
        combined_trades.groupBy(
            "day", floor_timestamp(F.col("ts"), MINUTE).alias("minute")
        )
        .agg(
            F.count_if("live").alias("heard"), F.count_if(~F.col("live")).alias("filed")
        )
        .withColumn("heard_so_far", F.sum("heard").over(day_window))
        .filter("heard = 0")
        .groupBy("day", "heard_so_far")
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.sum("filed").alias("missed_trades"),
        )
        .drop("heard_so_far")
    )


def compute_late_arrival_rates(
    live_trades: DataFrame, waits: Sequence[int] = CANDIDATE_WATERMARK_DELAYS
) -> DataFrame:
    """Measure the daily trades and volume that would miss their minute bar at each watermark delay.

    `waits` lists the delays in seconds. The result shows how much data would be dropped by
    finalizing bars sooner.
    """
    arrival_offset = F.unix_seconds("received_at") - F.unix_seconds(
        floor_timestamp(F.col("ts"), MINUTE)
    )

    def build_late_metrics(delay_seconds: int) -> Column:
        is_late = arrival_offset >= MINUTE + delay_seconds
        missed_volume = F.sum(F.when(is_late, F.col("size")).otherwise(0))
        return F.struct(
            F.lit(delay_seconds).alias("wait_seconds"),
            F.count("*").alias("trades"),
            F.count_if(is_late).alias("missed_trades"),
            F.try_divide(missed_volume, F.sum("size")).alias("missed_volume_share"),
        )

    return (
        live_trades.groupBy(market_day(F.col("received_at")).alias("day"))
        .agg(F.array(*map(build_late_metrics, waits)).alias("costs"))
        .select("day", F.inline("costs"))
    )
