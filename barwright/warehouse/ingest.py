"""Ingest folders of daily gzip CSV files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from barwright.feeds import TICKER_FEED, TRADE_FEED, Feed
from barwright.functions.parsing import date_of_name
from barwright.session import create_local_frame
from barwright.sources.csv_scan import (
    CsvFile,
    find_corrupt_files,
    get_header_error,
    is_read_failure,
    read_headers,
    scan,
)
from barwright.sources.manifest import DEFAULT_FOLDERS, list_files, get_pending_files
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.loads import (
    FileLoadResult,
    LoadOptions,
    announce_loads,
    load_records,
)
from barwright.warehouse.tables import LOAD_LOG

_OUTCOME_SCHEMA = """
    file_path string, outcome string, invalid_rows bigint, test_rows bigint, stored_rows bigint,
    problem string
"""


def ingest_folders(
    warehouse: Warehouse,
    trades_folder: str = DEFAULT_FOLDERS[TRADE_FEED.name],
    tickers_folder: str = DEFAULT_FOLDERS[TICKER_FEED.name],
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load the pending files of both feeds and return a per-file report (see `ingest_listed`)."""
    ticker_report = ingest_folder(warehouse, TICKER_FEED, tickers_folder, options)
    trade_report = ingest_folder(warehouse, TRADE_FEED, trades_folder, options)
    return ticker_report.unionByName(trade_report)


def ingest_folder(
    warehouse: Warehouse, feed: Feed, folder: str, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Load the pending files of one feed, searching `folder` recursively."""
    manifest = list_files(warehouse.spark, {feed.name: folder})
    return ingest_listed(warehouse, feed, manifest, options)


def ingest_listed(
    warehouse: Warehouse,
    feed: Feed,
    manifest: DataFrame,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load the pending files in `manifest` in batches.

    Returns a report with an `outcome` for every listed file: 'loaded' (with invalid, test and
    stored row counts), 'skipped', or 'failed' (with the error in `problem`). A failed file stores
    no rows, does not block other files and is retried on the next run.
    """
    load_log = warehouse.store.read(LOAD_LOG)
    pending = get_pending_files(
        manifest, load_log.limit(0) if options.reload else load_log
    )
    files = manifest.join(pending, "file_path", "semi").collect()
    paths_by_name = {file.file_name: file.file_path for file in files}
    outcomes = []
    for batch in _batch_files(files, options):
        for result in _load_files(warehouse, feed, batch, options):
            outcome = "failed" if result.problem else "loaded"
            counts = (result.invalid_rows, result.test_rows, result.stored_rows)
            outcomes.append(
                (paths_by_name[result.file_name], outcome, *counts, result.problem)
            )
    return (
        manifest.select("file_path", "feed")
        .join(
            create_local_frame(warehouse.spark, outcomes, _OUTCOME_SCHEMA),
            "file_path",
            "left",
        )
        .withColumn("outcome", F.coalesce("outcome", F.lit("skipped")))
        .fillna(0)
    )


def reload_trade_file(warehouse: Warehouse, path: str) -> FileLoadResult:
    """Reload a trade file, replacing the rows previously loaded under its name on all days.

    If the new version fails to load, the existing rows are kept.
    """
    files = list_files(warehouse.spark, {TRADE_FEED.name: path}).collect()
    if len(files) != 1:
        raise ValueError(f"{path} is not a single daily file")
    return _load_files(warehouse, TRADE_FEED, files, LoadOptions(reload=True))[0]


def _batch_files(listed: Sequence[Row], options: LoadOptions) -> Iterator[list[Row]]:
    """Yield batches of files in name order, limited by file count and total size."""
    batch, batch_bytes = [], 0
    for file in sorted(listed, key=lambda file: file.file_name):
        is_full = len(batch) >= options.files_per_batch
        if batch and (
            is_full or batch_bytes + file.size_bytes > options.bytes_per_batch
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(file)
        batch_bytes += file.size_bytes
    if batch:
        yield batch


def _load_files(
    warehouse: Warehouse, feed: Feed, listed: Sequence[Row], options: LoadOptions
) -> list[FileLoadResult]:
    """Load a batch. On a read failure, find all corrupt files and retry without them."""
    announce_loads(warehouse, feed, {file.file_name: file.stamp for file in listed})
    files = read_headers(warehouse.spark, listed)
    errors = {file.name: _precheck_file(feed, file) for file in files}

    def get_valid_files() -> list[CsvFile]:
        return [file for file in files if not errors[file.name]]

    def load_batch() -> list[FileLoadResult]:
        records = scan(warehouse.spark, feed, get_valid_files())
        return load_records(warehouse, feed, records, errors, options)

    try:
        return load_batch()
    except (Py4JJavaError, PySparkException) as exc:
        corrupt_files = (
            find_corrupt_files(warehouse.spark, get_valid_files())
            if is_read_failure(exc)
            else []
        )
        if not corrupt_files:
            raise
    errors.update((file.name, "cannot be read to its end") for file in corrupt_files)
    return load_batch()


def _precheck_file(feed: Feed, file: CsvFile) -> str | None:
    """Validate a file's name and header before scanning. Return the error, or None if valid."""
    if feed is TICKER_FEED and date_of_name(file.name) is None:
        return "name starts with no date"
    return get_header_error(feed, file.header)
