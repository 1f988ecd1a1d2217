"""Trade-level analytics: venue market share, off-exchange pricing, order flow and volume bars."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.feeds import OFF_EXCHANGE_VENUE, TAPES
from barwright.functions.arithmetic import floor_div
from barwright.functions.market_time import (
    HALF_HOUR,
    MINUTE,
    NANOS_PER_SECOND,
    floor_timestamp,
    nanos_to_timestamp,
    market_day,
)
from barwright.operators.bars import (
    TRADE_ORDER,
    finalize_bars,
    merge_states,
    to_single_trade_states,
)
from barwright.operators.slices import (
    SLICE_COLUMN,
    assign_range_slices,
    add_running_aggregates,
)
from barwright.operators.trades import decode_label

SUBTOTAL_LABEL = "ALL"


def compute_venue_market_share(
    trades: DataFrame, venue_names: Mapping[int, str]
) -> DataFrame:
    """Compute each venue's share of daily volume per tape, with subtotals labelled 'ALL'."""
    venue_totals = trades.groupBy("day", "tape", "exchange").agg(
        F.count("*").alias("trades"),
        F.sum("size").alias("volume"),
        F.sum(F.col("price") * F.col("size")).alias("liquidity"),
    )
    measures = ("trades", "volume", "liquidity")
    grouping_sets = [
        ("day", "tape", "exchange"),
        ("day", "tape"),
        ("day", "exchange"),
        ("day",),
    ]
    tape_volume = F.max("volume").over(Window.partitionBy("day", "tape"))
    return (
        venue_totals.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "day",
            F.coalesce(decode_label(F.col("tape"), TAPES), F.lit(SUBTOTAL_LABEL)).alias(
                "tape"
            ),
            F.coalesce(
                decode_label(F.col("exchange"), venue_names), F.lit(SUBTOTAL_LABEL)
            ).alias("venue"),
            *measures,
            F.try_divide("volume", tape_volume).alias("volume_share"),
        )
    )


def compute_off_exchange_price_gap(
    trades: DataFrame, max_age_seconds: int = MINUTE
) -> DataFrame:
    """Compare each off-exchange trade's price with the symbol's latest on-exchange trade.

    The reference trade must be at most `max_age_seconds` old. Both kinds of trade are scanned
    together in timestamp order, which avoids a self-join.
    """
    trade_columns = ["ticker", *TRADE_ORDER, "size"]
    flagged_trades = trades.select(
        *trade_columns, (F.col("exchange") == OFF_EXCHANGE_VENUE).alias("off_exchange")
    )
    on_exchange_trade = F.when(~F.col("off_exchange"), F.struct(*TRADE_ORDER))
    age_ns = F.col("ts_ns") - F.col("latest.ts_ns")
    is_recent = age_ns <= max_age_seconds * NANOS_PER_SECOND
    return (
        add_running_aggregates(
            flagged_trades,
            ["ticker"],
            ["ts_ns", "off_exchange"],
            latest=(F.max, on_exchange_trade),
        )
        .filter("off_exchange")
        .select(
            *trade_columns,
            F.when(is_recent, F.col("latest.price")).alias("reference_price"),
            F.when(is_recent, age_ns).alias("age_ns"),
        )
        .withColumn("gap", F.col("price") - F.col("reference_price"))
    )


def compute_order_flow_imbalance(trades: DataFrame) -> DataFrame:
    """Compute buy and sell volume per half hour, classifying trades with the tick rule.

    A trade is a buy if the most recent price change that day was an uptick, and a sell if it was a
    downtick. Trades are split into segments by symbol, half hour and range slice. The first pass
    classifies every trade from a segment's first price change onward. A second pass classifies the
    earlier trades using only one summary row per segment.
    """
    segment_keys = ["ticker", "ts", SLICE_COLUMN]
    segment_window = Window.partitionBy(*segment_keys).orderBy(*TRADE_ORDER)
    day_window = Window.partitionBy("ticker", market_day(F.col("ts"))).orderBy(
        "ts", SLICE_COLUMN
    )
    running_frame = (Window.unboundedPreceding, Window.currentRow)

    def get_tick_direction(price_column: str, previous_price: Column) -> Column:
        return F.when(F.col(price_column) > previous_price, 1).when(
            F.col(price_column) < previous_price, -1
        )

    segment_summaries = (
        assign_range_slices(
            trades.select("ticker", *TRADE_ORDER, "size"), ["ticker"], TRADE_ORDER
        )
        .withColumn(
            "ts", floor_timestamp(nanos_to_timestamp(F.col("ts_ns")), HALF_HOUR)
        )
        .withColumns(
            {
                "place": F.row_number().over(segment_window),
                "tick": get_tick_direction(
                    "price", F.lag("price").over(segment_window)
                ),
            }
        )
        .withColumn(
            "sign",
            F.last("tick", ignorenulls=True).over(
                segment_window.rowsBetween(*running_frame)
            ),
        )
        .groupBy(*segment_keys)
        .agg(
            F.min_by("price", "place").alias("open"),
            F.max_by("price", "place").alias("close"),
            F.max_by("sign", "place").alias("closing_sign"),
            F.expr("sum(if(sign > 0, size, 0)) AS bought"),
            F.expr("sum(if(sign < 0, size, 0)) AS sold"),
            F.expr("sum(if(sign IS NULL, size, 0)) AS at_open"),
        )
    )
    previous_sign = F.last(F.coalesce("closing_sign", "tick"), ignorenulls=True).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segment_summaries.withColumn(
            "tick", get_tick_direction("open", F.lag("close").over(day_window))
        )
        .withColumn("sign", F.coalesce("tick", previous_sign))
        .groupBy("ticker", "ts")
        .agg(
            F.expr("sum(bought + if(sign > 0, at_open, 0)) AS buy_volume"),
            F.expr("sum(sold + if(sign < 0, at_open, 0)) AS sell_volume"),
            F.expr("sum(if(sign IS NULL, at_open, 0)) AS unsigned_volume"),
        )
        .withColumn(
            "imbalance",
            F.expr("try_divide(buy_volume - sell_volume, buy_volume + sell_volume)"),
        )
    )


def volume_bars(trades: DataFrame, shares_per_bar: int = 10_000) -> DataFrame:
    """Aggregate each symbol's trades into bars of equal volume instead of equal duration.

    Trades are never split across bars, so a large trade can leave gaps in the bar numbers.
    """
    sort_columns = [*TRADE_ORDER, "size"]
    cumulative_trades = add_running_aggregates(
        trades.select("ticker", *sort_columns),
        ["ticker"],
        sort_columns,
        shares_before=(F.sum, F.col("size")),
    )
    bar_no = floor_div(F.zeroifnull("shares_before"), shares_per_bar).alias("bar_no")
    time_bounds = [
        F.col("open_ts_ns").alias("first_ts_ns"),
        F.col("close_ts_ns").alias("last_ts_ns"),
    ]
    return finalize_bars(
        merge_states(to_single_trade_states(cumulative_trades), ["ticker", bar_no]),
        ["ticker", "bar_no", *time_bounds],
    )
