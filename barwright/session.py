"""Spark session setup, the cluster's shared work folder, and related helpers."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.sources.filesystem import escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The JVM does not JIT-compile methods above this size, which strict parsing or a long rule list can
# generate. With this limit, Spark splits up the stage's code so that it does not run interpreted.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SESSION_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One update compiles more classes than the default cache size of 100, and every micro-batch
    # reuses them. Artifact isolation would give each stream its own class loader and codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is copied several times, all in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}

# Maps (session ID, config key) to the original value, followed by the active override values.
_active_overrides: dict[tuple[str, str], list[str]] = {}
_overrides_lock = threading.Lock()

# Paths written by `materialize_frame` within the innermost active `scratch_tables` block.
_scratch_paths: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("barwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_session_id(spark: SparkSession) -> str:
    """Return the JVM session's UUID, which is the same for every Python object that wraps it."""
    return spark._jsparkSession.sessionUUID()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Blocks in different threads may overlap."""
    session_id = get_session_id(spark)

    def remove_override(key: str, value: str) -> None:
        with _overrides_lock:
            values = _active_overrides[session_id, key]
            del values[-1 - values[::-1].index(value)]
            spark.conf.set(key, values[-1])
            if len(values) == 1:
                del _active_overrides[session_id, key]

    with ExitStack() as cleanup:
        for key, value in settings.items():
            with _overrides_lock:
                previous_value = spark.conf.get(key)
                spark.conf.set(key, value)
                _active_overrides.setdefault(
                    (session_id, key), [previous_value]
                ).append(value)
            cleanup.callback(remove_override, key, value)
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    On a cluster it must be set in `spark.checkpoint.dir`. Only a local session, whose executors all
    run on this machine, falls back to a temporary folder, which is deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="barwright-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for the tables of a single run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_frame(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet and read it back, for results that are large or only partly read.

    Unlike `checkpoint_frame`, this stores the data compactly, allows column pruning and releases
    upstream shuffle files immediately. Python UDFs receive Arrow batches of about 4 MiB.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, prefix)
    if (created_paths := _scratch_paths.get()) is not None:
        created_paths.append(path)
    with overridden(spark, _MATERIALIZE_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables this thread writes with `materialize_frame` when the block exits or fails.

    They would otherwise stay in the shared folder indefinitely. Results must be written elsewhere
    before the block exits. Nothing else in the shared folder is deleted.
    """
    created_paths: list[str] = []
    token = _scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, created_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_split_size_settings(spark: SparkSession, max_bytes: int) -> dict[str, str]:
    """Return settings that cap input splits at `max_bytes`, or the session's limit if lower."""
    key = "spark.sql.files.maxPartitionBytes"
    digits, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    configured_bytes = int(digits) * 1024 ** ("", *"kmgtp").index(unit)
    return {key: str(min(configured_bytes, max_bytes))}


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame. Raise ValueError rather than truncate if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
