"""Load daily files atomically and exactly once.

A file's rows, bars and load log entry are committed together. The log is therefore the source of
truth for what is stored, and a run interrupted at any point can safely be restarted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barwright.feeds import TEST_SYMBOL, TRADE_FEED, Conventions, Feed
from barwright.functions.market_time import nanos_to_timestamp
from barwright.functions.parsing import date_of_name
from barwright.operators.bars import block_key_columns
from barwright.operators.slices import histogram_bucket
from barwright.operators.snapshots import select_valid_snapshots, screened_snapshots
from barwright.operators.trades import (
    reports_to_trades,
    is_eligible,
    report_day,
    screened_reports,
    fill_defaults,
)
from barwright.session import collect_bounded, create_local_frame
from barwright.sources.csv_scan import malformed
from barwright.sources.manifest import MAX_LISTED_FILES
from barwright.warehouse.cascade import apply_trade_changes, collect_distinct_days
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.settings import save_conventions
from barwright.warehouse.store import Update, retried
from barwright.warehouse.tables import (
    LOAD_LOG,
    MALFORMED_RECORDS,
    QUARANTINE_TABLES,
    TICKERS,
    TRADES,
)

# A load that has not finished within this time is assumed to have crashed.
_MAX_LOAD_DURATION = timedelta(hours=3)

# Without a shuffle, each task holding a fragment of an input file writes its own Parquet file for
# that day. To avoid small files, skip the shuffle only if the fragment count is within this limit
# and the fragments, excluding the first and last, have roughly this many rows or more.
_MAX_FILE_FRAGMENTS = 16
_ROWS_PER_FRAGMENT = 100_000

_EPOCH = date(1970, 1, 1)
_ROW_COUNT_FIELDS = ("invalid_rows", "test_rows", "stored_rows")


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading daily files.

    Files are committed in batches. The batch limits bound how much data is cached at once and how
    much work a crash loses. A file whose compressed size exceeds `bytes_per_batch` gets its own
    batch. A daily file replaces that day's live trades unless `keep_live` is set. With `reload`, it
    also replaces a previously loaded file of the same name instead of being skipped.
    """

    files_per_batch: int = 250
    bytes_per_batch: int = 32 * 2**30
    keep_live: bool = False
    reload: bool = False


@dataclass(frozen=True)
class FileLoadResult:
    """Result of loading one file: an error, or its row counts by status and the days it covers."""

    file_name: str
    problem: str | None = None
    invalid_rows: int = 0
    test_rows: int = 0
    stored_rows: int = 0
    days: Sequence[date] = ()
    stamp: str | None = None


def load_rows(
    warehouse: Warehouse,
    feed: Feed,
    df: DataFrame,
    options: LoadOptions = LoadOptions(),
) -> list[FileLoadResult]:
    """Load daily files from a DataFrame that has the feed's columns plus `file_name`."""
    file_names = sorted(_collect_file_names(df))
    null_str = F.lit(None).cast("string")
    records = df.withColumns(
        {"file_path": null_str, "problem": null_str, "record": null_str}
    )
    results = []
    for offset in range(0, len(file_names), options.files_per_batch):
        files = dict.fromkeys(file_names[offset : offset + options.files_per_batch])
        in_batch = F.col("file_name").between(min(files), max(files))
        results += load_records(
            warehouse, feed, records.filter(in_batch), files, options
        )
    return results


@retried
def announce_loads(warehouse: Warehouse, feed: Feed, stamps: Mapping[str, str]) -> None:
    """Append a 'started' entry to the load log for each file name and stamp."""
    attempts = [FileLoadResult(name, stamp=stamp) for name, stamp in stamps.items()]
    with warehouse.store.update() as update:
        save_conventions(update, warehouse.conventions)
        update.append(
            LOAD_LOG, build_log_entries(warehouse.spark, feed, attempts, "started")
        )
        update.hold_off_gathering(_MAX_LOAD_DURATION)


@retried
def load_records(
    warehouse: Warehouse,
    feed: Feed,
    records: DataFrame,
    files: Mapping[str, str | None],
    options: LoadOptions,
) -> list[FileLoadResult]:
    """Store the records of new files in one transaction, rejecting files with malformed records.

    `files` maps every file name in the batch, including files with no records, to the error that
    prevented it from being scanned, or None.
    """
    if options.reload and feed is not TRADE_FEED:
        raise ValueError("only trade files can be reloaded")
    conventions = warehouse.conventions
    validate = screened_reports if feed is TRADE_FEED else screened_snapshots
    # Only malformed records need the long file path, so null it elsewhere to keep the cache small.
    records = records.withColumn(
        "file_path", F.when(F.isnotnull("problem"), F.col("file_path"))
    )
    with warehouse.store.update() as update:
        loaded = (
            set()
            if options.reload
            else files.keys() & get_loaded_file_names(update, feed)
        )
        records = update.cache(
            validate(records.filter(~F.col("file_name").isin(loaded)), conventions)
        )
        results_by_name = {
            name: FileLoadResult(name, files[name]) for name in files.keys() - loaded
        }
        file_stats, bucket_sizes = _compute_file_stats(records, feed, conventions)
        results_by_name.update(
            (stats.file_name, _to_load_result(stats)) for stats in file_stats
        )
        results = [results_by_name[name] for name in sorted(results_by_name)]
        accepted = [result.file_name for result in results if not result.problem]

        if len(accepted) < len(results):
            _quarantine_malformed(update, malformed(records))
            records = records.filter(F.col("file_name").isin(accepted))
        if any(result.invalid_rows for result in results):
            update.append(QUARANTINE_TABLES[feed.name], _filter_invalid(records))
        if accepted and feed is TRADE_FEED:
            _store_trades(
                update,
                conventions,
                records,
                accepted,
                file_stats,
                bucket_sizes,
                options,
            )
        elif accepted:
            save_conventions(update, conventions)
            stored_rows = sum(result.stored_rows for result in results)
            update.append(
                TICKERS, select_valid_snapshots(records), shuffled_rows=stored_rows
            )
        if results:
            update.append(LOAD_LOG, build_log_entries(warehouse.spark, feed, results))
        update.allow_gathering()
    return results


def load_live(update: Update, conventions: Conventions, messages: DataFrame) -> None:
    """Store live messages as provisional trades with a null `file_name`."""
    live_records = messages.withColumn("file_name", F.lit(None).cast("string"))
    reports = update.cache(screened_reports(live_records, conventions))
    counts = (
        _add_histogram_bucket(reports, conventions)
        .groupBy("reason", "bucket")
        .count()
        .collect()
    )
    stored_rows = sum(count for reason, _, count in counts if reason is None)
    bucket_sizes = [count for _, bucket, count in counts if bucket is not None]
    trades = reports_to_trades(reports.filter("reason IS NULL"))
    apply_trade_changes(
        update,
        conventions,
        add=trades,
        shuffled_rows=stored_rows,
        bucket_sizes=bucket_sizes,
    )
    if {row.reason for row in counts} - {None, TEST_SYMBOL}:
        update.append(QUARANTINE_TABLES[TRADE_FEED.name], _filter_invalid(reports))


def get_loaded_file_names(update: Update, feed: Feed) -> set[str]:
    """Return the names of a feed's successfully loaded files."""
    return _collect_file_names(_read_completed_loads(update, feed))


def build_log_entries(
    spark: SparkSession,
    feed: Feed,
    results: Sequence[FileLoadResult],
    status: str | None = None,
) -> DataFrame:
    """Build load log rows. If `status` is omitted, each result is logged as 'failed' or 'done'."""
    now = datetime.now(UTC)
    entries = []
    for result in results:
        load_status = status or ("failed" if result.problem else "done")
        details = (result.problem, result.days, result.stamp)
        entries.append((feed.name, result.file_name, load_status, now, *details))
    return create_local_frame(spark, entries, LOAD_LOG.schema)


def import_load_log(warehouse: Warehouse, entries: DataFrame) -> None:
    """Import the load log of previous runs so that their completed files are not loaded again."""
    empty_log = create_local_frame(warehouse.spark, [], LOAD_LOG.schema)
    warehouse.store.append(
        LOAD_LOG, entries.unionByName(empty_log, allowMissingColumns=True)
    )


def _collect_file_names(df: DataFrame) -> set[str]:
    rows = collect_bounded(df.select("file_name").distinct(), MAX_LISTED_FILES, "files")
    return {name for (name,) in rows}


def _read_completed_loads(update: Update, feed: Feed) -> DataFrame:
    return (
        update.read(LOAD_LOG)
        .filter(F.col("feed") == feed.name)
        .filter("load_status = 'done'")
    )


def _store_trades(
    update: Update,
    conventions: Conventions,
    reports: DataFrame,
    file_names: list[str],
    file_stats: Sequence[Row],
    bucket_sizes: Sequence[int],
    options: LoadOptions,
) -> None:
    """Store each file's trades, replacing its day's live trades and, on reload, its old rows."""
    days = (
        set()
        if options.keep_live
        else {date_of_name(name) for name in file_names} - {None}
    )
    is_superseded = F.col("file_name").isNull() & F.col("day").isin(days)
    late_trade_days = _get_late_trade_days(file_stats) if options.reload else ()
    if options.reload:
        is_reloaded = F.col("file_name").isin(file_names)
        previous_loads = _read_completed_loads(update, TRADE_FEED).filter(is_reloaded)
        days |= collect_distinct_days(
            previous_loads.select(F.explode("days").alias("day"))
        )
        is_superseded |= is_reloaded
        quarantine = QUARANTINE_TABLES[TRADE_FEED.name]
        update.replace(
            quarantine, update.read(quarantine).filter(~is_reloaded.eqNullSafe(True))
        )
    trades = reports_to_trades(reports.filter("reason IS NULL"))
    primary_days = _get_primary_days(file_stats)
    shuffled_rows = sum(stats.stored_rows for stats in file_stats if not stats.problem)
    shuffled_rows -= sum(
        stats.busiest.rows for stats in file_stats if stats.file_name in primary_days
    )
    apply_trade_changes(
        update,
        conventions,
        add=trades,
        remove=is_superseded,
        remove_from=TRADES.holding(days),
        in_ranges=_is_on_file_day(primary_days),
        shuffled_rows=shuffled_rows,
        resent_days=late_trade_days,
        bucket_sizes=bucket_sizes,
    )


def _get_late_trade_days(file_stats: Sequence[Row]) -> set[date]:
    """Return the days that have trades in these files but are not any file's busiest day."""
    stored = [stats for stats in file_stats if stats.stored_rows and not stats.problem]
    return {day for stats in stored for day in stats.days} - {
        stats.busiest.day for stats in stored
    }


def _get_primary_days(file_stats: Sequence[Row]) -> dict[str, date]:
    """Map each file to its busiest day, if those rows span few enough tasks to skip the shuffle."""
    return {
        stats.file_name: stats.busiest.day
        for stats in file_stats
        if stats.stored_rows and not stats.problem
        if stats.busiest.pieces
        <= min(_MAX_FILE_FRAGMENTS, 2 + stats.busiest.rows // _ROWS_PER_FRAGMENT)
    }


def _is_on_file_day(day_by_file: Mapping[str, date]) -> Column | bool:
    """Return a predicate matching trades that fall on the day given for their file."""
    if not day_by_file:
        return False
    day_file_keys = [
        f"{(day - _EPOCH).days} {name}" for name, day in day_by_file.items()
    ]
    return F.concat_ws(" ", F.unix_date("day"), "file_name").isin(day_file_keys)


def _quarantine_malformed(update: Update, records: DataFrame) -> None:
    """Replace each file's malformed records, since failed files are retried on every run."""
    paths = records.select("file_path").distinct()
    retained = update.read(MALFORMED_RECORDS).join(paths, "file_path", "anti")
    update.replace(MALFORMED_RECORDS, retained.unionByName(records))


def _filter_invalid(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason") != TEST_SYMBOL)


def _add_histogram_bucket(
    validated_df: DataFrame, conventions: Conventions
) -> DataFrame:
    """Add the histogram `bucket` of each report's block, or null if it is excluded from bars."""
    bucket = histogram_bucket(
        block_key_columns(nanos_to_timestamp(F.col("sip_timestamp")))
    )
    is_bar_eligible = F.isnull("reason") & is_eligible(conventions)
    return fill_defaults(validated_df).withColumn(
        "bucket", F.when(is_bar_eligible, bucket)
    )


def _compute_file_stats(
    records: DataFrame, feed: Feed, conventions: Conventions
) -> tuple[list[Row], list[int]]:
    """Count each file's validated records by status: stored, test or invalid.

    `busiest` holds the `day` with the most stored `rows` and how many tasks they span (`pieces`).

    The same pass computes the bucket sizes used to plan the bar shuffle. These include valid
    records from files that fail, so they are upper bounds.
    """
    fragment_key = ["file_name", "problem", "fate", "day", "task"]
    if feed is TRADE_FEED:
        records = _add_histogram_bucket(records, conventions).withColumn(
            "day", report_day()
        )
        grouping_sets = [fragment_key, ["bucket"]]
    else:
        records = records.withColumns(
            {"bucket": F.lit(None).cast("bigint"), "day": F.col("ts")}
        )
        grouping_sets = [fragment_key]
    row_status = (
        F.when(F.isnull("reason"), "stored_rows")
        .when(F.col("reason") == TEST_SYMBOL, "test_rows")
        .otherwise("invalid_rows")
    )
    counts = (
        records.withColumns({"fate": row_status, "task": F.spark_partition_id()})
        .groupingSets(grouping_sets, *fragment_key, "bucket")
        .count()
        .repartition("file_name", "bucket")
        .groupBy("file_name", "bucket", "problem", "fate", "day")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("pieces"))
        .groupBy("file_name", "bucket")
        .agg(
            F.sum("rows").alias("records"),
            F.min("problem").alias("problem"),
            F.expr("sum(rows) FILTER (WHERE problem IS NOT NULL) AS malformed"),
            F.expr(
                "sort_array(collect_set(day) FILTER (WHERE fate = 'stored_rows')) AS days"
            ),
            F.expr(
                "max(struct(rows, day, pieces)) FILTER (WHERE fate = 'stored_rows') AS busiest"
            ),
            *(
                F.expr(f"sum(if(fate = '{name}', rows, 0)) AS {name}")
                for name in _ROW_COUNT_FIELDS
            ),
        )
        .collect()
    )
    file_stats = [row for row in counts if row.file_name is not None]
    return file_stats, [row.records for row in counts if row.bucket is not None]


def _to_load_result(stats: Row) -> FileLoadResult:
    if stats.problem:
        error = f"malformed records: {stats.malformed}, such as {stats.problem}"
        return FileLoadResult(stats.file_name, error)
    return FileLoadResult(
        stats.file_name,
        days=stats.days,
        **{name: stats[name] for name in _ROW_COUNT_FIELDS},
    )
