"""Partitioned Parquet tables with atomic multi-table commits.

A load touches the trades, six bar levels and the load log, and plain Parquet has no transaction
across tables. So Spark writes every change into new folders, then commits a small manifest, the
*version*, listing the folders that make up the tables. A job that fails before the commit has no
visible effect, and a running query never loses a file, because nothing is overwritten or deleted.

    <root>/trades/batch=<id>/day=2025-03-21/part-*.parquet
    <root>/_versions/<number>.json

Each stream has its own writer ID, and all batch jobs share one. Concurrent updates from different
writers both commit, unless they replace the same folder or disagree on the shared `notes` metadata.
In every other concurrent case the later update fails, and can be rerun with `retried`.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager, suppress
from copy import deepcopy
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from barwright.functions.market_time import market_day
from barwright.operators.levels import truncate_date
from barwright.operators.slices import spread
from barwright.session import (
    CODEGEN_SETTINGS,
    create_local_frame,
    overridden,
    get_session_id,
    max_split_size_settings,
)
from barwright.sources.filesystem import FileSystem, escape_glob

# Predicate that selects partitions by the start date of their day, month or year.
PeriodFilter = Callable[[date], bool]
Transform = Callable[[DataFrame], DataFrame]

BATCH_WRITER = "batch"

# Number of folders in one partition and generation that triggers compaction to the next generation.
GATHERED_FOLDERS = 8

# A task caches or sorts its whole input at once, which takes four to ten times the size on disk.
FILE_BYTES_PER_TASK = 32 * 2**20

_MAX_COMMIT_ATTEMPTS = 5
_VERSIONS_FOLDER = "_versions"

# Marks a batch that is already merged, so the table's `merge` would be a no-op on its rows.
_MERGED_SUFFIX = "-merged"

# Maps each session ID to the identity of the store it watches and the callback to run on commit.
_commit_listeners: dict[str, tuple[tuple[str, str], Callable[[], None]]] = {}

_WRITE_SETTINGS = {
    **CODEGEN_SETTINGS,
    # The default encoding, INT96, has no min/max statistics, so time filters could not skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce the partitions of cached DataFrames when an update is small.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The cache only lives for a single update, so compressing it is not worth the time.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


class ConcurrentUpdateError(RuntimeError):
    """Another writer committed first. The failed update has no visible effect and can be rerun."""


def retried(job: Callable) -> Callable:
    """Decorate a job that makes a single update so it is retried a few times on commit conflict."""

    @wraps(job)
    def wrapper(*args, **kwargs):
        for _ in range(_MAX_COMMIT_ATTEMPTS - 1):
            with suppress(ConcurrentUpdateError):
                return job(*args, **kwargs)
        return job(*args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class Table:
    """A table definition: schema, sort order within files and time partitioning.

    `period` is 'day', 'month', 'year' or None. It also names the partition column, which holds the
    start date of the period containing the `dated_by` column, in New York time.
    `merge` combines rows with the same key during compaction. A `compact` table has few rows per
    symbol and partition, so its writes skip range partitioning and the sampling it requires.
    """

    name: str
    schema: str
    order: tuple[str, ...] = ()
    period: str | None = None
    dated_by: str = "ts"
    merge: Transform | None = field(default=None, compare=False)
    compact: bool = False

    @property
    def columns(self) -> list[str]:
        return _get_column_names(self.schema)

    @property
    def stored_schema(self) -> str:
        """The schema including the partition column."""
        is_derived = self.period not in (None, self.dated_by)
        return f"{self.schema}, {self.period} date" if is_derived else self.schema

    def period_of(self, day: date) -> date:
        """Return the partition date for a day, or `date.min` if the table is unpartitioned."""
        period_starts = {
            "day": day,
            "month": day.replace(day=1),
            "year": date(day.year, 1, 1),
        }
        return period_starts.get(self.period, date.min)

    def holding(self, days: Iterable[date]) -> PeriodFilter:
        """Return a filter for the partitions containing `days`, or finer partitions within them."""
        periods = {self.period_of(day) for day in days}
        return lambda period: self.period_of(period) in periods

    def covering(self, start: date | None, end: date | None) -> PeriodFilter:
        """Return a filter for the partitions covering an inclusive range. None means unbounded."""
        lower = self.period_of(start or date.min)
        upper = self.period_of(end or date.max)
        return lambda period: lower <= period <= upper


@dataclass
class Version:
    """A snapshot of every table's folders, shared metadata (`notes`) and per-writer progress."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    progress: dict[str, dict[str, Any]] = field(default_factory=dict)

    def folders_of(
        self, table: Table, period_filter: PeriodFilter | None = None
    ) -> list[str]:
        folders = self.folders.get(table.name, [])
        return [
            folder
            for folder in folders
            if period_filter is None or period_filter(_parse_partition_date(folder))
        ]

    def periods_of(self, table: Table) -> list[date]:
        """Return the partition date of each folder, so a partition appears once per write."""
        return [_parse_partition_date(folder) for folder in self.folders_of(table)]

    def merged_periods(self, table: Table) -> set[date]:
        """Return the partitions that consist of a single pre-merged write and need no merging."""
        write_counts = Counter(self.periods_of(table))
        merged = (
            _parse_partition_date(folder)
            for folder in self.folders_of(table)
            if _MERGED_SUFFIX in folder
        )
        return {period for period in merged if write_counts[period] == 1}


class Store:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._identity = (
            spark.sparkContext.applicationId,
            self._files.qualified(self.root),
        )
        self._seen = Version()

    def current(self) -> Version:
        """Return the latest committed version. Callers must not mutate it."""
        version = self._seen
        version_number = self._latest_number(version.number)
        if not version_number:
            return Version()
        if version_number != version.number:
            with self._files.lines_of(self._version_path(version_number)) as lines:
                version = self._seen = Version(**json.loads("".join(lines)))
        return version

    def on_publish(self, callback: Callable[[], None]) -> None:
        """Register a callback for this application's commits to the store.

        Each session has at most one callback, so this replaces any earlier one.
        """
        _commit_listeners[get_session_id(self.spark)] = (self._identity, callback)

    def read(
        self,
        table: Table,
        period_filter: PeriodFilter | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read a table with its partition column, pruning partitions before listing files."""
        schema = table.stored_schema
        folders = (version or self.current()).folders_of(table, period_filter)
        if not folders:
            return create_local_frame(self.spark, [], schema)
        base_path = f"{self.root}/{table.name}"
        paths = [escape_glob(f"{base_path}/{folder}") for folder in folders]
        rows = (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )
        return rows.select(_get_column_names(schema))

    @contextmanager
    def update(self, writer: str = BATCH_WRITER) -> Iterator[Update]:
        """Open a transaction across all tables and commit it atomically when the block exits."""
        before = self.current()
        with closing(Update(self, deepcopy(before), writer)) as update:
            yield update
            after = update.finished_version()
            if after != before or update.progress != before.progress.get(writer, {}):
                after.progress[writer] = {
                    **update.progress,
                    "began_at_version": before.number,
                }
                self._publish_on_latest(before, after, writer)

    @retried
    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a single table and commit."""
        with self.update() as update:
            update.append(table, rows)

    def write(
        self, table: Table, rows: DataFrame, generation: int = 0, merged: bool = False
    ) -> list[str]:
        """Write partitioned, sorted rows to a new uncommitted batch and return its folders."""
        batch_id = uuid.uuid4().hex[:12] + (_MERGED_SUFFIX if merged else "")
        batch_folder = f"{_batch_prefix(datetime.now(UTC))}-{batch_id}-g{generation}"
        path = f"{self.root}/{table.name}/{batch_folder}"
        writer = rows.write.option("compression", "zstd")
        if table.period is None:
            writer.parquet(path)
            return [batch_folder]
        writer.partitionBy(table.period).parquet(path)
        names = self._files.names_in(path)
        return sorted(
            f"{batch_folder}/{name}"
            for name in names
            if name.startswith(f"{table.period}=")
        )

    def publish(self, version: Version) -> None:
        """Commit `version` under the next version number and notify listeners."""
        version.number += 1
        try:
            self._files.write_new(
                self._version_path(version.number), json.dumps(vars(version))
            )
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{self.root} was changed by another writer"
            ) from error
        for store_id, callback in list(_commit_listeners.values()):
            if store_id == self._identity:
                callback()

    def unused_paths(self, max_update_duration: timedelta | None = None) -> list[str]:
        """List the replaced or never committed paths that a retention job can delete.

        While writers are running, pass `max_update_duration` to exclude batches that may still be
        committed. Let queries on older versions finish before deleting anything.
        """
        cutoff_prefix = max_update_duration and _batch_prefix(
            datetime.now(UTC) - max_update_duration
        )
        version = self.current()
        if not version.number:
            return []
        table_folders = version.folders.items()
        used = {
            f"{self.root}/{name}/{folder}"
            for name, folders in table_folders
            for folder in folders
        }
        used.add(self._version_path(version.number))
        used_parents = {path.rpartition("/")[0] for path in used}
        unused = []
        pending = [
            f"{self.root}/{name}" for name in (*version.folders, _VERSIONS_FOLDER)
        ]
        while pending:
            parent = pending.pop()
            for name in self._files.names_in(parent):
                path = f"{parent}/{name}"
                if path in used_parents:
                    pending.append(path)
                elif (
                    cutoff_prefix
                    and name >= cutoff_prefix
                    and name.startswith(("batch=", "draft-"))
                ):
                    continue
                elif path not in used and (
                    "=" in name or parent.endswith(_VERSIONS_FOLDER)
                ):
                    unused.append(path)
        return sorted(unused)

    @retried
    def _publish_on_latest(self, before: Version, after: Version, writer: str) -> None:
        self.publish(_rebase_version(self.current(), before, after, writer))

    def _version_path(self, version_number: int) -> str:
        return f"{self.root}/{_VERSIONS_FOLDER}/{version_number:010}.json"

    def _latest_number(self, version_number: int) -> int:
        """Probe forward to the latest version, listing the folder only if the given one is absent."""
        folder = f"{self.root}/{_VERSIONS_FOLDER}"
        if not self._files.exists(
            self._version_path(version_number)
        ) and self._files.exists(folder):
            stems = (
                name.removesuffix(".json") for name in self._files.names_in(folder)
            )
            version_number = max(map(int, filter(str.isdigit, stems)), default=0)
        while self._files.exists(self._version_path(version_number + 1)):
            version_number += 1
        return version_number


class Update:
    """An open transaction: uncommitted changes to a store, including the writer's `progress`."""

    def __init__(self, store: Store, version: Version, writer: str) -> None:
        self.store = store
        self.version = version
        self.progress = dict(version.progress.get(writer, {}))
        self._pool = ThreadPoolExecutor()
        self._writes: list[tuple[Table, Future[list[str]]]] = []
        self._cleanup = ExitStack()

    def read(
        self, table: Table, period_filter: PeriodFilter | None = None
    ) -> DataFrame:
        """Read the table as of the start of the update, excluding partitions removed since."""
        return self.store.read(table, period_filter, self.version)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        post_shuffle: Transform | None = None,
        in_ranges: bool | Column = False,
        merged: bool = False,
        shuffled_rows: int = 0,
    ) -> None:
        """Append rows asynchronously. Coarse levels cannot saturate a cluster, so writes overlap.

        Spark scans the rows twice, once to sample range bounds and once to shuffle. Expensive
        derived columns can be deferred to `post_shuffle`, which runs once, on the shuffled rows.
        `in_ranges` marks rows that are already evenly range-partitioned, which skip the shuffle and
        are only sorted within partitions. Pass True for all rows, or a condition for a subset.
        `merged` guarantees that no two rows need merging, so readers can skip that step.
        `shuffled_rows` is the number of rows to shuffle, used to scale the task count so that a
        large write gets more tasks instead of larger ones.
        """
        repartitioned_df = _repartition_for_write(
            table, rows, post_shuffle, in_ranges, shuffled_rows
        )
        self._start_write(table, repartitioned_df, 0, merged)

    def retire(self, table: Table, period_filter: PeriodFilter | None = None) -> None:
        """Logically delete the matching partitions (all by default). Their files stay in place."""
        self._retire_folders(table, self.version.folders_of(table, period_filter))

    def carry_over(
        self, table: Table, period_filter: PeriodFilter, keep_condition: Column
    ) -> DataFrame:
        """Preserve matching rows from partitions that are about to be removed, without a shuffle.

        Returns the rows from each partition's first merged write, for the caller to append along
        with the replacement rows. Rows from other writes are copied here as a separate write, so
        readers and compaction still merge them.
        """

        def read_retained_rows(folders: Iterable[str]) -> DataFrame:
            version = Version(folders={table.name: sorted(folders)})
            return self.store.read(table, version=version).filter(keep_condition)

        stored_folders = self.version.folders_of(table, period_filter)
        first_merged = {
            _parse_partition_date(folder): folder
            for folder in reversed(stored_folders)
            if _MERGED_SUFFIX in folder
        }
        if other_folders := set(stored_folders).difference(first_merged.values()):
            self.append(table, read_retained_rows(other_folders), in_ranges=True)
        return read_retained_rows(first_merged.values())

    def gather(self) -> None:
        """Compact the small folders of the tables that this update writes to.

        Compaction is tiered: only folders of the same generation are combined, so after n updates a
        partition has about log n folders, and each row has been rewritten about log n times.
        """
        if any(
            progress.get("held_until", 0) > time.time()
            for progress in self.version.progress.values()
        ):
            return
        for table in {table for table, _ in self._writes}:
            tiers = {
                folder: _parse_compaction_tier(folder)
                for folder in self.version.folders_of(table)
            }
            tier_sizes = Counter(tiers.values())
            to_compact = [
                folder
                for folder, tier in tiers.items()
                if tier_sizes[tier] >= GATHERED_FOLDERS
            ]
            for generation in {tiers[folder][0] for folder in to_compact}:
                folders = [
                    folder for folder in to_compact if tiers[folder][0] == generation
                ]
                rows = self.store.read(
                    table, version=Version(folders={table.name: folders})
                )
                rows = table.merge(rows) if table.merge else rows
                self._retire_folders(table, folders)
                repartitioned_df = _repartition_for_write(table, rows, None)
                self._start_write(
                    table, repartitioned_df, generation + 1, table.merge is not None
                )

    def hold_off_gathering(self, max_duration: timedelta) -> None:
        """Pause compaction by streams, which would conflict with a long update of those folders."""
        self.progress["held_until"] = time.time() + max_duration.total_seconds()

    def allow_gathering(self) -> None:
        self.progress.pop("held_until", None)

    def replace(
        self, table: Table, rows: DataFrame, period_filter: PeriodFilter | None = None
    ) -> None:
        """Overwrite the matching partitions (the whole table by default) with `rows`."""
        self.retire(table, period_filter)
        self.append(table, rows)

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame that feeds several tables until the update ends, keeping lineage."""
        self._configure(df.sparkSession)
        self._cleanup.callback(df.unpersist)
        return df.persist()

    def wait_for(self, table: Table) -> None:
        """Wait for the writes to one table, raising the error if one failed."""
        for target_table, future in self._writes:
            if target_table == table:
                future.result()

    def finished_version(self) -> Version:
        """Wait for all writes and return the version with their folders. Raises if one failed."""
        for table, future in self._writes:
            self.version.folders.setdefault(table.name, []).extend(future.result())
        return self.version

    def close(self) -> None:
        """Wait for running writes to finish, then unpersist their cached DataFrames."""
        self._pool.shutdown(cancel_futures=True)
        self._cleanup.close()

    def _configure(self, spark: SparkSession) -> None:
        settings = {
            **_WRITE_SETTINGS,
            **max_split_size_settings(spark, FILE_BYTES_PER_TASK),
        }
        self._cleanup.enter_context(overridden(spark, settings))

    def _start_write(
        self, table: Table, rows: DataFrame, generation: int, merged: bool
    ) -> None:
        self._configure(rows.sparkSession)
        write_fn = inheritable_thread_target(self.store.spark)(self.store.write)
        self._writes.append(
            (table, self._pool.submit(write_fn, table, rows, generation, merged))
        )

    def _retire_folders(self, table: Table, folders: list[str]) -> None:
        if folders:
            remaining = set(self.version.folders_of(table)).difference(folders)
            self.version.folders[table.name] = sorted(remaining)


def _rebase_version(
    latest: Version, before: Version, after: Version, writer: str
) -> Version:
    """Apply a writer's changes between `before` and `after` on top of `latest`.

    Folders that other writers added concurrently are kept, as if appended after this update.
    """
    if latest.number == before.number:
        return after
    if (
        latest.progress.get(writer) != before.progress.get(writer)
        or latest.notes != after.notes
    ):
        raise ConcurrentUpdateError(f"another update got ahead of this one by {writer}")
    folders = dict(latest.folders)
    for name, after_folders in after.folders.items():
        before_folders = set(before.folders.get(name, ()))
        latest_folders = set(latest.folders.get(name, ()))
        removed = before_folders.difference(after_folders)
        if not removed <= latest_folders:
            raise ConcurrentUpdateError(
                f"another writer has replaced the same part of {name}"
            )
        folders[name] = sorted(
            (latest_folders - removed) | (set(after_folders) - before_folders)
        )
    progress = {**latest.progress, writer: after.progress[writer]}
    return Version(latest.number, folders, after.notes, progress)


def _batch_prefix(timestamp: datetime) -> str:
    return f"batch={timestamp:%Y%m%dT%H%M%S}"


def _parse_compaction_tier(folder: str) -> tuple[int, date]:
    """Return a folder's compaction generation and partition date."""
    return int(folder.partition("/")[0].partition("-g")[2] or 0), _parse_partition_date(
        folder
    )


def _parse_partition_date(folder: str) -> date:
    _, _, partition = folder.partition("/")
    return date.fromisoformat(partition.partition("=")[2]) if partition else date.min


def _repartition_for_write(
    table: Table,
    rows: DataFrame,
    post_shuffle: Transform | None,
    in_ranges: bool | Column = False,
    shuffled_rows: int = 0,
) -> DataFrame:
    """Add the partition column, repartition evenly, select the stored columns and sort."""
    order = list(table.order)
    if table.period:
        time_col = F.col(table.dated_by)
        day = (
            time_col
            if rows.schema[table.dated_by].dataType == DateType()
            else market_day(time_col)
        )
        rows = rows.withColumn(table.period, truncate_date(table.period, day))
        order.insert(0, table.period)
    if isinstance(in_ranges, Column):
        skip_shuffle = in_ranges.eqNullSafe(True)
        shuffled_df = _shuffled(table, rows.filter(~skip_shuffle), order, shuffled_rows)
        rows = rows.filter(skip_shuffle).union(shuffled_df.select(rows.columns))
    elif not in_ranges:
        rows = _shuffled(table, rows, order, shuffled_rows)
    rows = (post_shuffle(rows) if post_shuffle else rows).select(
        _get_column_names(table.stored_schema)
    )
    return rows.sortWithinPartitions(*order) if order else rows


def _shuffled(table: Table, rows: DataFrame, order: list[str], count: int) -> DataFrame:
    if table.compact or not order:
        return rows.hint("rebalance", *order[:-1])
    # Range partitioning splits a skewed day or symbol over non-overlapping files, which Parquet
    # statistics can skip. The input partition ID acts as a salt that also splits identical keys.
    salted_df = rows.withColumn("origin", F.spark_partition_id())
    return spread(salted_df, count, [*order, "origin"], in_ranges=True)


def _get_column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names
