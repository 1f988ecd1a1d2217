"""Open, high, low, close, volume and VWAP bars, built from mergeable partial states.

A *state* is a partial aggregate of any set of trades, stored in plain columns. It keeps the
timestamp and sequence number of its first and last trade, so a single associative and commutative
merge covers aggregating trades, rolling up a level, adding late-arriving data and merging on read.
A single trade is the smallest state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.market_time import (
    HOUR,
    nanos_to_timestamp,
    market_day,
    second_of_day,
)
from barwright.operators.levels import Level, get_rollup_sources
from barwright.operators.slices import census, spread

STATE_COLUMNS = {
    "open": "double",
    "open_ts_ns": "bigint",
    "open_seqnum": "bigint",
    "high": "double",
    "low": "double",
    "close": "double",
    "close_ts_ns": "bigint",
    "close_seqnum": "bigint",
    "volume": "bigint",
    "liquidity": "double",
    "count": "bigint",
}
MEASURES = ("open", "high", "low", "close", "volume", "liquidity", "vwap", "count")
BAR_KEY = ("ticker", "ts")

# A block is one hour of one symbol, in New York time. No intraday bar crosses a block boundary.
BLOCK_COLUMNS = ("day", "ticker", "hour")

# Price breaks ties on timestamp and sequence number, so bars do not depend on input row order.
TRADE_ORDER = ("ts_ns", "seqnum", "price")


def to_single_trade_states(trades: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade state, keeping its existing columns."""
    return trades.selectExpr(
        "*",
        *(f"price AS {measure}" for measure in ("open", "high", "low", "close")),
        *(
            f"{key} AS {prefix}_{key}"
            for prefix in ("open", "close")
            for key in ("ts_ns", "seqnum")
        ),
        "size AS volume",
        "price * size AS liquidity",
        "1L AS count",
    )


def merge_states(
    states: DataFrame, keys: Sequence[str | Column], **extra: Column
) -> DataFrame:
    """Merge states into one per key, adding each `extra` aggregate as a named column.

    Spark aggregates map-side before the shuffle, so a hot symbol shuffles one row per bar and input
    partition regardless of its trade count.
    """
    merged = states.groupBy(*keys).agg(
        F.expr("min(struct(open_ts_ns, open_seqnum, open)) AS first_trade"),
        F.expr("max(struct(close_ts_ns, close_seqnum, close)) AS last_trade"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        *(
            F.expr(f"sum({measure}) AS {measure}")
            for measure in ("volume", "liquidity", "count")
        ),
        *(aggregate.alias(name) for name, aggregate in extra.items()),
    )
    key_names = merged.columns[: len(keys)]
    flattened = merged.select("*", "first_trade.*", "last_trade.*")
    return flattened.select(*key_names, *STATE_COLUMNS, *extra)


def aggregate_trade_states(
    trades: DataFrame, level: Level, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate eligible trades into one state per symbol, time bucket and any `by` columns."""
    bucket = level.bucket_of_instant(F.col("ts")).alias("ts")
    return merge_states(to_single_trade_states(trades), [*by, "ticker", bucket])


def roll_up(states: DataFrame, finer: Level, coarser: Level) -> DataFrame:
    """Roll up states from `finer` to `coarser`. The finer buckets must nest in the coarser ones."""
    return merge_states(
        states, ["ticker", coarser.bucket_of(F.col("ts"), finer).alias("ts")]
    )


def block_key_columns(timestamp: Column) -> list[str | Column]:
    """Return the grouping key used to detect skewed blocks. It needs no time zone conversion."""
    return ["ticker", F.floor(F.unix_seconds(timestamp) / HOUR)]


def states_in_blocks(
    trades: DataFrame, level: Level, bucket_sizes: Sequence[int] | None = None
) -> DataFrame:
    """Run `aggregate_trade_states` for an intraday level, range-partitioned evenly by block.

    Coarser intraday levels can then be rolled up and written without another shuffle. Trade rows
    are narrower than states, so they are aggregated before the shuffle only if a block is skewed.
    Pass `bucket_sizes`, the trade count per `census` bucket of `block_key_columns`, to skip the
    skew detection pass.
    """

    def add_block_columns(df: DataFrame) -> DataFrame:
        hour = (second_of_day(F.col("ts")) / HOUR).cast("int")
        return df.withColumns({"day": market_day(F.col("ts")), "hour": hour})

    count, is_skewed = census(trades, block_key_columns(F.col("ts")), bucket_sizes)
    if is_skewed:
        return spread(
            add_block_columns(aggregate_trade_states(trades, level)),
            count,
            BLOCK_COLUMNS,
            in_ranges=True,
        )
    projected = add_block_columns(trades).select(
        *BLOCK_COLUMNS, "size", "price", "seqnum", "ts_ns"
    )
    partitioned = spread(projected, count, BLOCK_COLUMNS, in_ranges=True)
    return roll_up_within_blocks(
        to_single_trade_states(
            partitioned.withColumn("ts", nanos_to_timestamp(F.col("ts_ns")))
        ),
        level,
    )


def roll_up_within_blocks(states: DataFrame, level: Level) -> DataFrame:
    """Roll up states already partitioned by block to an intraday level, without a shuffle."""
    return merge_states(
        states, [*BLOCK_COLUMNS, level.bucket_of_instant(F.col("ts")).alias("ts")]
    )


def finalize_bars(
    merged: DataFrame,
    keys: Sequence[str | Column] = ("ts", "ticker"),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Convert fully merged states to bars. VWAP is derived last, and is null for zero volume."""
    with_vwap = merged.withColumn("vwap", F.try_divide("liquidity", "volume"))
    return with_vwap.select(*keys, *MEASURES, *extra)


def build_bars(trades: DataFrame, level: Level) -> DataFrame:
    """Aggregate eligible trades into bars. Buckets with no trades produce no row."""
    return finalize_bars(aggregate_trade_states(trades, level))


def build_rollup_bars(
    states: DataFrame, base: Level, levels: Sequence[Level]
) -> DataFrame:
    """Union the bars of `levels`, each rolled up from the nearest finer one, starting at `base`."""
    states_by_level = {base: states}
    for level, source in get_rollup_sources([base, *levels]).items():
        states_by_level[level] = roll_up(states_by_level[source], source, level)
    return union_levels(
        {level: finalize_bars(states_by_level[level]) for level in levels}
    )


def get_most_traded_symbols(bars: DataFrame, count: int) -> list[str]:
    """Return the top `count` symbols by trade count in bars or states, breaking ties by ticker."""
    trade_counts = bars.groupBy("ticker").agg(F.sum("count").alias("trades"))
    return [
        row.ticker
        for row in trade_counts.orderBy(F.desc("trades"), "ticker").take(count)
    ]


def union_levels(bars_by_level: Mapping[Level, DataFrame]) -> DataFrame:
    """Union the bars of several levels, adding `level` and setting `ts` to the start timestamp."""
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(level.name).alias("level"), "*").withColumn(
                "ts", level.start_instant(F.col("ts"))
            )
            for level, df in bars_by_level.items()
        ),
    )
