"""Streaming ingestion of trades and bars into the warehouse, from the live feed or a folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.feeds import TRADE_FEED, Feed
from barwright.sources.manifest import (
    is_skipped_by_stream,
    list_files,
    get_unfinished_loads,
    watch_files,
)
from barwright.streaming.replays import drop_replays
from barwright.streaming.runner import start, start_update_query
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.ingest import ingest_listed
from barwright.warehouse.loads import LoadOptions, load_live
from barwright.warehouse.store import Update
from barwright.warehouse.tables import LOAD_LOG

_logger = logging.getLogger(__name__)


def ingest_live(
    messages: DataFrame,
    warehouse: Warehouse,
    skip_replays: bool = False,
    name: str = "live",
    every: str | None = None,
) -> StreamingQuery:
    """Store live trades and add them to every bar level by event time, however late they arrive.

    A trade that the feed replays under a new message id is counted again unless `skip_replays` is
    set. Daily files can be loaded while the stream runs.
    """

    def process_batch(update: Update, batch: DataFrame) -> None:
        new_messages = drop_replays(update, batch) if skip_replays else batch
        load_live(update, warehouse.conventions, new_messages)

    return start_update_query(messages, warehouse.store, name, process_batch, every)


def watch_folder(
    warehouse: Warehouse,
    folder: str,
    feed: Feed = TRADE_FEED,
    every: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> StreamingQuery:
    """Load each daily file as it appears at any depth under `folder`.

    The stream yields new file paths, and each batch is loaded as in the nightly ingest: with the
    feed's fixed schema, matching columns by header name, and atomically. Both share the same load
    log, so no file is loaded twice. Failures are recorded there and logged as warnings.

    A file stream reports each file at most once, so every trigger also picks up files the stream
    skipped and files that changed after a failed load, such as an upload that has since completed.
    """
    spark = warehouse.spark

    def process_batch(new_files: DataFrame, _batch_id: int) -> None:
        is_new = F.col("file_path").isin(
            [path for (path,) in new_files.dropna().collect()]
        )
        listing = (
            list_files(spark, {feed.name: folder})
            .join(
                get_unfinished_loads(warehouse.store.read(LOAD_LOG)),
                ["feed", "file_name"],
                "left",
            )
            .filter(
                F.coalesce(
                    F.col("stamp") != F.col("failed_stamp"),
                    is_new | is_skipped_by_stream(),
                )
            )
        )
        report = ingest_listed(warehouse, feed, listing, options)
        for failure in report.filter("outcome = 'failed'").collect():
            _logger.warning("%s was not loaded: %s", failure.file_path, failure.problem)

    heartbeats = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    file_stream = watch_files(spark, folder).union(
        heartbeats.select(F.lit(None).cast("string"))
    )
    writer = file_stream.writeStream.foreachBatch(process_batch)
    return start(writer, warehouse.store.root, f"{feed.name}-folder", every)
