"""Symbol history, listing changes and lineage, derived from daily snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.asof import join_as_of
from barwright.operators.components import find_connected_components
from barwright.operators.snapshots import deduplicate_snapshots
from barwright.session import checkpoint_frame

TRACKED_COLUMNS = (
    "active",
    "name",
    "primary_exchange",
    "cik",
    "composite_figi",
    "sic_code",
    "weighted_shares_outstanding",
)


def build_ticker_history(
    snapshots: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history per symbol, with a new version when `tracked_columns` change.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). `valid_to` is null
    for the latest version.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("ts")
    tracked_values = F.struct(*tracked_columns)
    changes = (
        deduplicate_snapshots(snapshots, tracked_columns)
        .withColumns(
            {
                "changed": ~tracked_values.eqNullSafe(
                    F.lag(tracked_values).over(ticker_window)
                ),
                "place": F.row_number().over(ticker_window),
                "end": F.count("*").over(Window.partitionBy("ticker")) + 1,
            }
        )
        .filter("changed")
    )
    return changes.select(
        "ticker",
        F.row_number().over(ticker_window).alias("version"),
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(ticker_window).alias("valid_to"),
        (F.coalesce(F.lead("place").over(ticker_window), "end") - F.col("place")).alias(
            "snapshots"
        ),
        *tracked_columns,
    )


def detect_listing_changes(snapshots: DataFrame) -> DataFrame:
    """Detect symbols that were 'added', 'removed' or 'returned' between consecutive snapshots."""
    calendar_window = Window.orderBy("ts")
    calendar = _get_snapshot_dates(snapshots).withColumns(
        {
            "date_before": F.lag("ts").over(calendar_window),
            "date_after": F.lead("ts").over(calendar_window),
        }
    )
    ticker_window = Window.partitionBy("ticker").orderBy("ts")
    previous_active_date = F.lag("ts").over(ticker_window)
    next_active_date = F.lead("ts").over(ticker_window)
    listing_event = F.when(previous_active_date.isNull(), "added").when(
        previous_active_date != F.col("date_before"), "returned"
    )
    delisting_event = F.when(
        ~next_active_date.eqNullSafe(F.col("date_after")), "removed"
    )
    return (
        snapshots.filter("active")
        .select("ticker", "ts")
        .distinct()
        .join(F.broadcast(calendar), "ts")
        .withColumns({"arrival": listing_event, "departure": delisting_event})
        .selectExpr(
            "ticker",
            "stack(2, ts, date_before, arrival, date_after, ts, departure)",
        )
        .toDF("ticker", "ts", "previous_ts", "change")
        .dropna()
    )


def find_unlisted_trading(daily_bars: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find daily bars whose symbol is not listed as active in the latest snapshot as of that day."""
    bars = checkpoint_frame(
        daily_bars.selectExpr("ticker", "ts AS day", "count AS trades", "volume")
    )
    snapshot_dates = _get_snapshot_dates(snapshots).withColumnRenamed(
        "ts", "snapshot_date"
    )
    calendar = join_as_of(
        bars.select("day").distinct(), snapshot_dates, [], "day", "snapshot_date"
    )
    listing_status = deduplicate_snapshots(snapshots, ["active"]).withColumnRenamed(
        "ts", "snapshot_date"
    )
    reason = (
        F.when(F.isnull("snapshot_date"), "no_snapshot")
        .when(F.isnull("active"), "absent")
        .otherwise("inactive")
    )
    return (
        bars.join(F.broadcast(calendar), "day")
        .join(listing_status, ["ticker", "snapshot_date"], "left")
        .filter("active IS NOT TRUE")
        .select(
            "ticker", "day", "snapshot_date", reason.alias("reason"), "trades", "volume"
        )
    )


def build_symbol_lineage(snapshots: DataFrame) -> DataFrame:
    """Group symbols that are transitively connected by renames or symbol reuse.

    Two symbols are connected if they ever had the same security ID. Each symbol gets an edge only
    to that security's lexicographically smallest symbol (its anchor), which yields the same
    connected components without generating all pairs.
    """
    security_id = F.nullif("composite_figi", F.lit("")).alias("security")
    ticker_securities = checkpoint_frame(
        snapshots.filter("ticker != ''")
        .groupBy("ticker", security_id)
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    )
    anchors = (
        ticker_securities.dropna()
        .groupBy("security")
        .agg(F.min("ticker").alias("anchor"))
    )
    components = find_connected_components(
        ticker_securities.join(anchors, "security").select("ticker", "anchor")
    )
    anchor_counts = anchors.groupBy(F.col("anchor").alias("ticker")).agg(
        F.count("*").alias("anchored")
    )
    members = checkpoint_frame(
        ticker_securities.groupBy("ticker")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(anchor_counts, "ticker", "left")
        .join(components.withColumnRenamed("node", "ticker"), "ticker", "left")
        .withColumn("lineage", F.coalesce("root", "ticker"))
    )
    lineage_stats = members.groupBy("lineage").agg(
        F.count("*").alias("lineage_size"),
        F.zeroifnull(F.sum("anchored")).alias("securities"),
    )
    return members.join(lineage_stats, "lineage").select(
        "ticker", "lineage", "lineage_size", "securities", "first_seen", "last_seen"
    )


def _get_snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates, which are few enough to sort in one task or broadcast."""
    return snapshots.select("ts").distinct()
