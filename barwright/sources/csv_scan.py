"""Read a feed's CSV files into typed columns, matching columns by header name.

Given a schema, Spark's CSV reader binds columns by position and would silently swap reordered ones.
To avoid this, files are grouped by header and read as strings, then each value is parsed strictly.
"""

from __future__ import annotations

import csv
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barwright.feeds import FILE_SUFFIX, Feed
from barwright.functions.parsing import parse_as, default_for_type
from barwright.session import checkpoint_frame, create_local_frame, new_work_folder
from barwright.sources.filesystem import FileSystem, escape_glob
from barwright.sources.manifest import list_files

HEADER_READER_THREADS = 8

# Gzip is not splittable, so one task has to decompress a whole file. Records from large files are
# repartitioned before type parsing, so that each task gets about this many compressed bytes.
PACKED_BYTES_PER_TASK = 16 * 2**20

_NO_HEADER_ERROR = "no readable header"

_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unsplit_record",
}
_TO_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class CsvFile:
    """A listed CSV file and its header, which is empty if it cannot be read.

    Spark treats names starting with `_` or `.` as hidden, so for such a file `source` is a copy.
    """

    path: str
    name: str
    size_bytes: int
    header: tuple[str, ...]
    source: str


def read_folder(
    spark: SparkSession, feed: Feed, folder: str, quarantine: str
) -> DataFrame:
    """Read the well-formed records of all daily files under `folder`.

    Malformed records are appended to the Parquet folder `quarantine`.
    """
    files = read_headers(spark, list_files(spark, {feed.name: folder}).collect())
    records = checkpoint_frame(scan(spark, feed, files))
    malformed(records).write.mode("append").parquet(quarantine)
    return filter_well_formed(records)


def read_headers(spark: SparkSession, listed: Sequence[Row]) -> list[CsvFile]:
    """Read the header of each listed file, copying hidden files to a path that Spark can read."""
    if not listed:
        return []
    file_system = FileSystem(spark, listed[0].file_path)
    hidden_paths = {
        row.file_path for row in listed if row.file_name.startswith(("_", "."))
    }
    staging_folder = new_work_folder(spark, "unhidden") if hidden_paths else None

    def build_csv_file(row: Row) -> CsvFile:
        try:
            with file_system.lines_of(row.file_path) as lines:
                header = next(csv.reader(f"{line}\n" for line in lines), ())
        except (Py4JJavaError, csv.Error):
            header = ()
        source = row.file_path
        if header and source in hidden_paths:
            source = f"{staging_folder}/{uuid.uuid4().hex}{FILE_SUFFIX}"
            file_system.copy_to_new(row.file_path, source)
        return CsvFile(
            row.file_path, row.file_name, row.size_bytes, tuple(header), source
        )

    with ThreadPoolExecutor(HEADER_READER_THREADS) as pool:
        return list(pool.map(build_csv_file, listed))


def is_read_failure(error: Exception) -> bool:
    """Return whether a job failed while reading an input file, such as a truncated gzip file."""
    return "FAILED_READ_FILE" in str(error)


def find_corrupt_files(spark: SparkSession, files: Sequence[CsvFile]) -> list[CsvFile]:
    """Return the files that cannot be read in full. Each is decompressed once, in its own job."""

    def is_corrupt(file: CsvFile) -> bool:
        try:
            spark.read.text(escape_glob(file.source)).count()
        except (Py4JJavaError, PySparkException) as error:
            if not is_read_failure(error):
                raise
            return True
        return False

    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(is_corrupt), file)
            for file in files
        ]
    return [file for file, future in zip(files, futures) if future.result()]


def get_header_error(feed: Feed, header: Sequence[str]) -> str | None:
    """Return an error message if the header is empty or lacks a feed column, otherwise None."""
    if not header:
        return _NO_HEADER_ERROR
    missing_columns = [name for name in feed.columns if name not in header]
    return f"header lacks {', '.join(missing_columns)}" if missing_columns else None


def scan(spark: SparkSession, feed: Feed, files: Sequence[CsvFile]) -> DataFrame:
    """Read all records of the files, with `file_path`, `file_name` and the feed's typed columns.

    A malformed record has its error in `problem` and its text in `record`. Both are null for
    well-formed records. A file with no readable header yields one malformed record.
    """
    files_by_header = defaultdict(list)
    for file in files:
        files_by_header[file.header].append(file)
    null_values = [None] * len(feed.columns)
    unreadable_df = create_local_frame(
        spark,
        [
            (file.path, file.name, *null_values, _NO_HEADER_ERROR, None)
            for file in files_by_header.pop((), [])
        ],
        f"file_path string, file_name string, {feed.schema}, problem string, record string",
    )
    scans = [
        _scan_same_header(spark, feed, file_group)
        for file_group in files_by_header.values()
    ]
    return reduce(DataFrame.union, scans, unreadable_df)


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the scanned records that parsed successfully."""
    return records.filter("problem IS NULL").drop("problem", "record")


def malformed(records: DataFrame) -> DataFrame:
    """Return the file path, error and text of each scanned record that failed to parse."""
    return records.filter("problem IS NOT NULL").select(
        "file_path", "problem", "record"
    )


def _scan_same_header(
    spark: SparkSession, feed: Feed, files: Sequence[CsvFile]
) -> DataFrame:
    """Read and parse files that share a header. See `scan` for the output schema."""
    header = files[0].header
    fields = [
        (
            name
            if name in feed.columns and header.index(name) == position
            else f"extra_{position}"
        )
        for position, name in enumerate(header)
    ]
    missing_columns = {
        name: F.lit(None).cast("string") for name in feed.columns if name not in fields
    }
    parsed_columns = {}
    parse_errors = []
    output_columns = []
    for name, sql_type in feed.columns.items():
        parsed_columns[f"parsed_{name}"] = parse_as(F.col(name), sql_type)
        value = F.col(f"parsed_{name}")
        if sql_type != "string":
            parse_errors.append(
                F.when(F.isnotnull(name) & value.isNull(), f"bad value in {name}")
            )
        if name not in feed.optional:
            value = F.coalesce(value, default_for_type(sql_type))
        output_columns.append(value.alias(name))

    field_count_error = F.when(F.isnotnull("unsplit_record"), "wrong number of fields")
    first_error = F.coalesce(
        F.lit(get_header_error(feed, header)), field_count_error, *parse_errors
    )
    record_text = F.coalesce(
        "unsplit_record", F.to_csv(F.struct(*fields), _TO_CSV_OPTIONS)
    )
    files_by_copy_name = {
        file.source.rpartition("/")[2]: file
        for file in files
        if file.source != file.path
    }
    return (
        _read_string_fields(spark, files, fields)
        .withColumns(missing_columns)
        .withColumns(parsed_columns)
        .withColumn("problem", first_error)
        .select(
            _restore_listed_value(
                "file_path",
                {
                    copy_name: file.path
                    for copy_name, file in files_by_copy_name.items()
                },
            ),
            _restore_listed_value(
                "file_name",
                {
                    copy_name: file.name
                    for copy_name, file in files_by_copy_name.items()
                },
            ),
            *output_columns,
            "problem",
            F.when(F.isnotnull("problem"), record_text).alias("record"),
        )
    )


def _read_string_fields(
    spark: SparkSession, files: Sequence[CsvFile], fields: Sequence[str]
) -> DataFrame:
    """Read fields as strings, keeping records with the wrong field count in `unsplit_record`."""

    def read_files(file_group: Sequence[CsvFile]) -> DataFrame:
        return (
            spark.read.schema(
                ", ".join(f"{name} string" for name in (*fields, "unsplit_record"))
            )
            .options(**_CSV_OPTIONS)
            .csv([escape_glob(file.source) for file in file_group])
            .select("*", "_metadata.file_path", "_metadata.file_name")
        )

    parallelism = spark.sparkContext.defaultParallelism
    # Medium-sized files are not worth a shuffle if there are enough to keep every core busy.
    bytes_per_core = min(
        sum(file.size_bytes for file in files) / parallelism, 8 * PACKED_BYTES_PER_TASK
    )
    size_threshold = max(bytes_per_core, PACKED_BYTES_PER_TASK)
    small_files = [file for file in files if file.size_bytes <= size_threshold]
    large_files = [file for file in files if file.size_bytes > size_threshold]
    if not large_files:
        return read_files(small_files)
    num_partitions = max(
        sum(file.size_bytes for file in large_files) // PACKED_BYTES_PER_TASK,
        parallelism,
    )
    # Row IDs are stable across task retries, and hash partitioning on them needs no sort.
    repartitioned_df = read_files(large_files).repartition(
        num_partitions, F.monotonically_increasing_id()
    )
    return (
        read_files(small_files).union(repartitioned_df)
        if small_files
        else repartitioned_df
    )


def _restore_listed_value(
    column: str, originals_by_copy_name: Mapping[str, str]
) -> Column:
    """Return a record's file path or name as listed, mapping copied files to their originals."""
    value = _decode_uri_path(F.col(column))
    if originals_by_copy_name:
        lookup = F.map_from_arrays(
            F.lit(list(originals_by_copy_name)),
            F.lit(list(originals_by_copy_name.values())),
        )
        value = F.coalesce(lookup[F.col("file_name")], value)
    return value.alias(column)


def _decode_uri_path(uri: Column) -> Column:
    """Percent-decode a URI, preserving plus signs, which `url_decode` would turn into spaces."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)
