"""Discover daily files and determine which ones still need to be loaded."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.feeds import FILE_SUFFIX, TICKER_FEED, TRADE_FEED
from barwright.functions.parsing import file_date
from barwright.session import create_local_frame
from barwright.sources.filesystem import FileSystem, escape_glob

DEFAULT_FOLDERS = {TICKER_FEED.name: "csv/tickers", TRADE_FEED.name: "csv/trades"}

# A feed has about one file per day, so exceeding this limit indicates the wrong folder.
MAX_LISTED_FILES = 1_000_000

_DAILY_FILE_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*{FILE_SUFFIX}",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = (
    "file_path string, feed string, file_name string, size_bytes bigint, stamp string"
)


def list_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Recursively list the `*.csv.gz` files under each feed's folder without opening them.

    A missing folder is treated as empty. The file system is queried directly because Spark's own
    listing skips empty files and names that start with `_` or `.`. `stamp` combines size and
    modification time for change detection.
    """
    entries = (
        (path, feed, path.rpartition("/")[2], size, f"{size}@{modified_ms}")
        for feed, folder in folders.items()
        for path, size, modified_ms in FileSystem(spark, folder).files_under(
            folder, FILE_SUFFIX
        )
    )
    files = list(islice(entries, MAX_LISTED_FILES + 1))
    if len(files) > MAX_LISTED_FILES:
        raise ValueError(f"expected at most {MAX_LISTED_FILES} files")
    return create_local_frame(spark, files, _LISTING_SCHEMA)


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each `file_path` once, regardless of age. See `is_skipped_by_stream` for omissions."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    file_stream = reader.options(**_DAILY_FILE_OPTIONS, maxFileAge="36500d").load(
        escape_glob(folder)
    )
    return file_stream.select(F.col("path").alias("file_path"))


def is_skipped_by_stream() -> Column:
    """Return a predicate for the hidden or empty files that Spark's file streams may skip."""
    return F.col("file_path").rlike("/[_.]") | (F.col("size_bytes") == 0)


def add_load_order(files: DataFrame) -> DataFrame:
    """Add `file_date` and a 1-based `load_order` per feed. A feed has about one file per day."""
    feed_window = Window.partitionBy("feed").orderBy("file_name", "file_path")
    return files.select(
        "file_path",
        "feed",
        "file_name",
        file_date(F.col("file_name")).alias("file_date"),
        F.row_number().over(feed_window).alias("load_order"),
        "size_bytes",
    )


def select_feed_files(inventory: DataFrame, folders: Mapping[str, str]) -> DataFrame:
    """Select the daily feed files from a table of `file_path`s, such as a bucket inventory."""
    path = F.col("file_path")
    feed = F.coalesce(
        *(
            F.when(path.startswith(f"{folder}/"), name)
            for name, folder in folders.items()
        )
    )
    return inventory.filter(feed.isNotNull() & path.endswith(FILE_SUFFIX)).select(
        path, feed.alias("feed"), F.substring_index(path, "/", -1).alias("file_name")
    )


def get_pending_files(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return the files not marked as done in the load log, with their attempt counts.

    Files are deduplicated by feed and file name, keeping the lexicographically smallest path.
    """
    load_history = load_log.groupBy("feed", "file_name").agg(
        F.bool_or(F.col("load_status") == "done").alias("done"),
        F.count_if(F.col("load_status") == "started").alias("attempts"),
    )
    return (
        files.groupBy("feed", "file_name")
        .agg(F.min("file_path").alias("file_path"))
        .join(load_history, ["feed", "file_name"], "left")
        .filter("done IS NOT TRUE")
        .select(
            "feed", "file_name", "file_path", F.zeroifnull("attempts").alias("attempts")
        )
    )


def get_unfinished_loads(load_log: DataFrame) -> DataFrame:
    """Return each `feed` and `file_name` whose latest load attempt did not complete.

    `failed_stamp` is the file's stamp at the time of the failure. It is empty if the attempt was
    interrupted, since an interruption does not imply that the file is bad.
    """
    return (
        load_log.groupBy("feed", "file_name")
        .agg(
            F.max_by("load_status", "logged_at").alias("status"),
            F.expr("max_by(stamp, logged_at) FILTER (WHERE stamp IS NOT NULL)").alias(
                "stamp"
            ),
        )
        .filter("status != 'done'")
        .selectExpr(
            "feed", "file_name", "if(status = 'failed', stamp, NULL) AS failed_stamp"
        )
        .fillna({"failed_stamp": ""})
    )
