"""Best bid and offer analytics: execution cost, trade direction and quoted liquidity.

A quote is in effect from its timestamp until the symbol's next quote or the end of its New York
day, whichever comes first. A trade's prevailing quote is the last one strictly before it. If that
quote is invalid (see `is_valid_quote`), the trade has no quote: earlier ones are not a fallback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.arithmetic import is_positive_finite
from barwright.functions.market_time import (
    NANOS_PER_SECOND,
    REGULAR_CLOSE,
    REGULAR_OPEN,
    nanos_to_timestamp,
    market_day,
    market_timestamp,
)
from barwright.operators.bars import TRADE_ORDER
from barwright.operators.slices import RunningAggregate, add_running_aggregates

QUOTE_ORDER_COLUMNS = ("ts_ns", "quote_id")
QUOTE_PRICE_COLUMNS = ("bid_price", "ask_price")

# Prices within this distance of the midpoint are treated as equal to it, to absorb rounding error.
_MIDPOINT_TOLERANCE = 1e-7

_SYMBOL_DAY_KEYS = ["ticker", "day"]
_QUOTE_VENUE_COLUMNS = ("bid_exchange", "ask_exchange")


def prepare_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Keep quotes with a symbol and a positive timestamp, rename it to `ts_ns` and add `day`."""
    return (
        raw_quotes.filter("ticker IS NOT NULL AND sip_timestamp > 0")
        .withColumnRenamed("sip_timestamp", "ts_ns")
        .withColumn("day", market_day(nanos_to_timestamp(F.col("ts_ns"))))
    )


def is_valid_quote(bid: Column, ask: Column) -> Column:
    """Return whether both prices are positive, finite and not crossed. Never null."""
    return (
        is_positive_finite(bid) & is_positive_finite(ask) & (bid <= ask)
    ).eqNullSafe(True)


def with_prevailing_quotes(
    trades: DataFrame, quotes: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Add the prevailing `quote_id`, `bid_price` and `ask_price`, or nulls without a valid quote.

    This as-of join unions trades and quotes and scans them in evenly sized, time-ordered slices, so
    it generates no row pairs and spreads a high-volume symbol over many tasks. Additional running
    `aggregates` are computed in the same scan.
    """
    quote_struct = F.struct(*QUOTE_ORDER_COLUMNS, *QUOTE_PRICE_COLUMNS).alias("quote")
    events = trades.unionByName(
        quotes.select(*_SYMBOL_DAY_KEYS, "ts_ns", quote_struct),
        allowMissingColumns=True,
    )
    sort_keys = ["ts_ns", F.isnotnull("quote"), "seqnum", "price"]
    enriched_events = add_running_aggregates(
        events,
        _SYMBOL_DAY_KEYS,
        sort_keys,
        in_force=(F.max, F.col("quote")),
        **aggregates,
    )
    quote = F.col("in_force")
    is_valid = is_valid_quote(quote["bid_price"], quote["ask_price"])
    quote_columns = (
        F.when(is_valid, quote[name]).alias(name)
        for name in ("quote_id", *QUOTE_PRICE_COLUMNS)
    )
    return enriched_events.filter("quote IS NULL").select(
        *trades.columns, *quote_columns, *aggregates
    )


def compute_effective_spread(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute size-weighted quoted and effective spreads per symbol and venue.

    A trade's effective spread is twice its distance from the midpoint.
    """
    projected_trades = trades.select(
        *_SYMBOL_DAY_KEYS, *TRADE_ORDER, "size", "exchange"
    )
    quoted_size = F.when(F.isnotnull("quote_id"), F.col("size"))
    effective_spread = 2 * F.abs(_distance_from_midpoint())

    def size_weighted_avg(value: Column) -> Column:
        return F.try_divide(F.sum(value * quoted_size), F.sum(quoted_size))

    return (
        with_prevailing_quotes(projected_trades, quotes)
        .groupBy("ticker", "exchange")
        .agg(
            F.count("*").alias("trades"),
            F.count(quoted_size).alias("quoted_trades"),
            F.zeroifnull(F.sum(quoted_size)).alias("quoted_volume"),
            size_weighted_avg(_spread()).alias("quoted_spread"),
            size_weighted_avg(effective_spread).alias("effective_spread"),
            size_weighted_avg(10_000 * effective_spread / _midpoint()).alias(
                "effective_bps"
            ),
        )
    )


def compute_realized_spread(
    trades: DataFrame, quotes: DataFrame, horizon_seconds: int = 300
) -> DataFrame:
    """Decompose the effective spread into realized spread and price impact per symbol and venue.

    Results are size-weighted, in basis points. Price impact is twice the midpoint's move in the
    trade's direction over the horizon, and the realized spread is the remainder (Huang and Stoll,
    1996). A trade is measured only if it is away from the midpoint and has a valid same-day quote
    both at trade time and at the horizon.
    """
    projected_trades = trades.select(
        *_SYMBOL_DAY_KEYS, *TRADE_ORDER, "size", "exchange"
    )
    trades_with_midpoint = with_prevailing_quotes(projected_trades, quotes).select(
        *projected_trades.columns,
        _midpoint().alias("midpoint"),
        _distance_from_midpoint().alias("paid"),
    )
    # Shift quote timestamps back so the as-of join picks the quote prevailing at the horizon.
    shifted_quotes = quotes.withColumn(
        "ts_ns", F.col("ts_ns") - horizon_seconds * NANOS_PER_SECOND
    )
    midpoint = F.col("midpoint")
    signed_half_spread = F.col("paid")
    measured_size = F.when(
        (signed_half_spread != 0) & F.isnotnull("quote_id"), F.col("size")
    )
    impact = F.signum(signed_half_spread) * (_midpoint() - midpoint)

    def size_weighted_bps(half_spread: Column) -> Column:
        total = F.sum(20_000 * half_spread / midpoint * measured_size)
        return F.try_divide(total, F.sum(measured_size))

    return (
        with_prevailing_quotes(trades_with_midpoint, shifted_quotes)
        .groupBy("ticker", "exchange")
        .agg(
            F.count("*").alias("trades"),
            F.count(measured_size).alias("measured_trades"),
            F.zeroifnull(F.sum(measured_size)).alias("measured_volume"),
            size_weighted_bps(F.abs(signed_half_spread)).alias("effective_bps"),
            size_weighted_bps(F.abs(signed_half_spread) - impact).alias("realized_bps"),
            size_weighted_bps(impact).alias("impact_bps"),
        )
    )


def signed_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Classify each trade as a buy or a sell using the Lee and Ready (1991) algorithm.

    A trade above the midpoint is a buy (quote test). At the midpoint or without a valid quote, it
    is a buy if the day's latest price change was up (tick test). `basis` records the test used.
    """
    price = F.col("price")
    previous_price = F.col("previous.price")
    trade = F.when(price.isNotNull(), F.struct(*TRADE_ORDER))
    trades_with_quotes = with_prevailing_quotes(
        trades.select(*_SYMBOL_DAY_KEYS, *TRADE_ORDER, "size"),
        quotes,
        previous=(F.max, trade),
    )
    price_change = F.when(
        price != previous_price,
        F.struct(*TRADE_ORDER, (price > previous_price).alias("up")),
    )
    # Among duplicate rows only one carries the price change, so it must sort before the others.
    trades_with_ticks = add_running_aggregates(
        trades_with_quotes.withColumn("change", price_change).drop(
            "previous", "quote_id"
        ),
        _SYMBOL_DAY_KEYS,
        [*TRADE_ORDER, F.isnull("change")],
        last_change=(F.max, F.col("change")),
    )
    is_buy_by_quote = F.when(
        _distance_from_midpoint() != 0, _distance_from_midpoint() > 0
    )
    is_buy_by_tick = F.coalesce("change.up", "last_change.up")
    is_buy = F.coalesce(is_buy_by_quote, is_buy_by_tick)
    basis = F.when(is_buy_by_quote.isNotNull(), "quote").when(
        is_buy_by_tick.isNotNull(), "tick"
    )
    return trades_with_ticks.select(
        "ticker",
        *TRADE_ORDER,
        "size",
        *QUOTE_PRICE_COLUMNS,
        F.when(is_buy, "buy").when(~is_buy, "sell").otherwise("unsigned").alias("side"),
        basis.otherwise("none").alias("basis"),
    )


def find_trade_throughs(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return trades priced outside a valid quote, with the quote and `breach` ('above'/'below')."""
    price, bid, ask = map(F.col, ("price", *QUOTE_PRICE_COLUMNS))
    breach = F.when(price > ask, "above").when(price < bid, "below")
    return (
        with_prevailing_quotes(trades, quotes)
        .withColumn("breach", breach)
        .filter("breach IS NOT NULL")
    )


def compute_quoted_liquidity(quotes: DataFrame) -> DataFrame:
    """Compute time-weighted spread and depth, and invalid-quote time, per symbol and session."""
    depth = F.zeroifnull("bid_size").cast("double") + F.zeroifnull("ask_size")
    is_valid = is_valid_quote(*map(F.col, QUOTE_PRICE_COLUMNS))
    elapsed = F.col("elapsed")

    def time_weighted_avg(value: Column) -> Column:
        return F.sum(F.when(is_valid, value * elapsed)) / F.sum(
            F.when(is_valid, elapsed)
        )

    return (
        _compute_quote_durations(quotes, depth.alias("depth"))
        .groupBy(*_SYMBOL_DAY_KEYS, "session")
        .agg(
            F.sum(F.when(is_valid, elapsed).otherwise(0)).alias("usable_ns"),
            F.sum(F.when(is_valid, 0).otherwise(elapsed)).alias("unusable_ns"),
            time_weighted_avg(_spread()).alias("spread"),
            time_weighted_avg(F.try_divide(10_000 * _spread(), _midpoint())).alias(
                "spread_bps"
            ),
            time_weighted_avg(F.col("depth")).alias("depth"),
        )
    )


def compute_venue_quote_leadership(quotes: DataFrame) -> DataFrame:
    """Compute each venue's time at the best bid and offer, and its mean size, per symbol.

    Only the time that valid quotes are in effect during regular hours counts. `time_share` is the
    venue's fraction of that time on its `side`. Unknown venues are grouped under null, and null
    sizes count as 0.
    """
    unpivot_expr = (
        "stack(2, 'bid', bid_exchange, bid_size, 'ask', ask_exchange, ask_size)"
    )
    elapsed = F.col("elapsed")
    size = F.zeroifnull("size").cast("double")
    total_best_ns = F.sum("best_ns").over(Window.partitionBy("ticker", "side"))
    return (
        _compute_quote_durations(quotes, *_QUOTE_VENUE_COLUMNS, "bid_size", "ask_size")
        .filter(
            (F.col("session") == "regular")
            & is_valid_quote(*map(F.col, QUOTE_PRICE_COLUMNS))
        )
        .selectExpr("ticker", "elapsed", f"{unpivot_expr} AS (side, exchange, size)")
        .groupBy("ticker", "side", "exchange")
        .agg(
            F.count("*").alias("quotes"),
            F.sum(elapsed).alias("best_ns"),
            (F.sum(size * elapsed) / F.sum(elapsed)).alias("mean_size"),
        )
        .withColumn("time_share", F.col("best_ns") / total_best_ns)
    )


def find_locked_or_crossed_markets(quotes: DataFrame) -> DataFrame:
    """Return each run of a symbol's consecutive quotes with bid >= ask, however short.

    A run ends at the day's next quote that is neither locked nor crossed; `end_ns` is null if there
    is none. A run is 'crossed' if the bid ever exceeded the ask and 'locked' otherwise. Venues come
    from its first quote. A quote with a missing, non-positive or non-finite price is neither.
    """
    bid, ask = map(F.col, QUOTE_PRICE_COLUMNS)
    is_locked_or_crossed = is_valid_quote(ask, bid)
    projected_quotes = quotes.select(
        *_SYMBOL_DAY_KEYS,
        *QUOTE_ORDER_COLUMNS,
        *QUOTE_PRICE_COLUMNS,
        *_QUOTE_VENUE_COLUMNS,
    )
    return (
        _with_lookahead_aggregates(
            projected_quotes,
            ended_by=(
                F.min,
                F.when(~is_locked_or_crossed, F.struct(*QUOTE_ORDER_COLUMNS)),
            ),
        )
        .filter(is_locked_or_crossed)
        .groupBy(*_SYMBOL_DAY_KEYS, "ended_by")
        .agg(
            F.min(F.struct(*QUOTE_ORDER_COLUMNS, *_QUOTE_VENUE_COLUMNS)).alias("first"),
            F.count("*").alias("quotes"),
            F.max(bid - ask).alias("max_cross"),
        )
        .select(
            *_SYMBOL_DAY_KEYS,
            F.col("first.ts_ns").alias("start_ns"),
            F.col("ended_by.ts_ns").alias("end_ns"),
            F.when(F.col("max_cross") > 0, "crossed").otherwise("locked").alias("kind"),
            *("quotes", "max_cross", "first.bid_exchange", "first.ask_exchange"),
        )
    )


def _with_lookahead_aggregates(
    quotes: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Add aggregates over the subsequent quotes of the same symbol and day."""
    return add_running_aggregates(
        quotes,
        _SYMBOL_DAY_KEYS,
        [F.desc(name) for name in QUOTE_ORDER_COLUMNS],
        **aggregates,
    )


def _compute_quote_durations(
    quotes: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Return one row per quote and `session` it is in effect, with the `elapsed` nanoseconds."""
    projected_quotes = quotes.select(
        *_SYMBOL_DAY_KEYS, *QUOTE_ORDER_COLUMNS, *QUOTE_PRICE_COLUMNS, *extra_columns
    )
    # Use offsets from the quote's timestamp: the end of the last representable day would overflow.
    end_offset = F.least("closes_in", F.col("next_ns") - F.col("ts_ns"))
    return (
        _with_lookahead_aggregates(projected_quotes, next_ns=(F.min, F.col("ts_ns")))
        .select("*", F.inline(_session_time_offsets()))
        .withColumn("elapsed", end_offset - F.greatest("opens_in", F.lit(0)))
        .filter("elapsed > 0")
    )


def _session_time_offsets() -> Column:
    """Return the day's three sessions, with open and close as nanosecond offsets from `ts_ns`."""
    day = F.col("day")
    boundaries = [
        market_timestamp(day, second) for second in (0, REGULAR_OPEN, REGULAR_CLOSE)
    ]
    boundaries.append(market_timestamp(F.date_add(day, 1)))
    epoch_seconds = (
        F.unix_seconds(boundary).cast("decimal(12)") for boundary in boundaries
    )
    offsets = [
        (seconds * NANOS_PER_SECOND - F.col("ts_ns")).cast("bigint")
        for seconds in epoch_seconds
    ]
    sessions = (
        F.struct(
            F.lit(name).alias("session"),
            open_offset.alias("opens_in"),
            close_offset.alias("closes_in"),
        )
        for name, open_offset, close_offset in zip(
            ("pre", "regular", "post"), offsets, offsets[1:]
        )
    )
    return F.array(*sessions)


def _spread() -> Column:
    return F.col("ask_price") - F.col("bid_price")


def _midpoint() -> Column:
    return (F.col("bid_price") + F.col("ask_price")) / 2


def _distance_from_midpoint() -> Column:
    distance = F.col("price") - _midpoint()
    return F.when(F.abs(distance) < _MIDPOINT_TOLERANCE, 0.0).otherwise(distance)
