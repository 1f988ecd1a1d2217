"""Helpers for running streaming queries that apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barwright.sources.filesystem import escape_glob
from barwright.sources.raw_tables import LIVE_MESSAGE_SCHEMA
from barwright.warehouse.store import Store, Update, retried

ARRIVAL_ORDER = ("received_at", "message_id")

# A batch is cached while it is written, so a backlog is processed in batches of this size.
BYTES_PER_TRIGGER = 2**30

BatchHandler = Callable[[Update, DataFrame], object]


def read_messages(
    spark: SparkSession,
    folder: str,
    schema: str = LIVE_MESSAGE_SCHEMA,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream the messages that a receiver writes to `folder` as Parquet files."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    return reader.parquet(escape_glob(folder))


def start(
    writer: DataStreamWriter, root: str, name: str, every: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under `root`, resuming from any existing checkpoint.

    `every` is the trigger interval, such as '1 minute'. Without one, the query processes all
    available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def start_update_query(
    stream: DataFrame, store: Store, name: str, step: BatchHandler, every: str | None
) -> StreamingQuery:
    """Start a query that commits each micro-batch as a single store update."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_once(store, name, step, batch, batch_id, query_id)

    return start(
        stream.writeStream.foreachBatch(process_batch), store.root, name, every
    )


@retried
def apply_once(
    store: Store,
    name: str,
    step: BatchHandler,
    batch: DataFrame,
    batch_id: int,
    query_id: str,
) -> None:
    """Apply a batch idempotently and compact the small files left by earlier batches.

    After a crash, Spark redelivers the last batch. The batch id is committed atomically with its
    changes, so the store can tell whether they were applied. A query that has lost its checkpoint
    gets a new id and restarts from batch 0, so its batch ids are not comparable and it is rejected.
    """
    with store.update(writer=f"stream:{name}") as update:
        last_batch_id = update.progress.get("batch_id", -1)
        if (
            batch_id < last_batch_id
            or update.progress.get("query_id", query_id) != query_id
        ):
            raise RuntimeError(
                f"the saved progress of stream {name} is behind {store.root}"
            )
        if batch_id > last_batch_id:
            step(update, batch)
            update.gather()
            update.progress.update(query_id=query_id, batch_id=batch_id)
