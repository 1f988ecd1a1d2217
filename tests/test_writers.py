"""Tests for concurrent writers and long-running streams."""

from datetime import timedelta

import pytest

from barwright.feeds import TRADE_FEED
from barwright.streaming.runner import apply_once
from barwright.warehouse import store as store_module
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.ingest import ingest_folder
from barwright.warehouse.loads import LoadOptions, load_live
from barwright.warehouse.store import (
    ConcurrentUpdateError,
    Store,
    Table,
    Update,
    Version,
)
from barwright.warehouse.tables import QUARANTINE_TABLES, TRADES
from tests.builders import make_message, make_raw_df, report, values, write_daily_files
from tests.comparison import assert_warehouse_matches

NUMBERS_TABLE = Table("numbers", "id bigint")


def apply_micro_batch(warehouse, batch_id, *messages):
    def process_batch(update, batch_df):
        load_live(update, warehouse.conventions, batch_df)

    batch_df = make_raw_df(warehouse.spark, "live_trades", messages)
    apply_once(warehouse.store, "live", process_batch, batch_df, batch_id, "query")


def test_append_is_preserved_by_concurrent_rewrite(spark, warehouse):
    store = warehouse.store
    store.append(NUMBERS_TABLE, spark.range(2))
    with store.update("slow") as slow_update:
        slow_update.replace(
            NUMBERS_TABLE, slow_update.read(NUMBERS_TABLE).selectExpr("id + 10 AS id")
        )
        store.append(NUMBERS_TABLE, spark.range(5, 6))
    assert values(store.read(NUMBERS_TABLE), "id") == [5, 10, 11]


@pytest.mark.parametrize("clash", ["folders", "notes"])
def test_conflicting_writers_cannot_both_commit(spark, warehouse, clash):
    store = warehouse.store
    store.append(NUMBERS_TABLE, spark.range(2))
    with pytest.raises(ConcurrentUpdateError), store.update("slow") as slow_update:
        slow_update.replace(NUMBERS_TABLE, spark.range(7, 8))
        with store.update("fast") as fast_update:
            if clash == "folders":
                fast_update.replace(NUMBERS_TABLE, fast_update.read(NUMBERS_TABLE))
            else:
                fast_update.version.notes["unit"] = "dozens"
    assert values(store.read(NUMBERS_TABLE), "id") == [0, 1]


def test_rejects_duplicate_version_number(spark, warehouse):
    warehouse.store.publish(Version(notes={"by": "first"}))
    with pytest.raises(ConcurrentUpdateError):
        Store(spark, warehouse.store.root).publish(Version(notes={"by": "second"}))
    assert warehouse.store.current().notes == {"by": "first"}


@pytest.mark.parametrize("keep_live", [False, True])
def test_concurrent_file_load_and_live_stream_both_commit(
    warehouse, tmp_path, monkeypatch, keep_live
):
    monkeypatch.setattr(store_module, "GATHERED_FOLDERS", 2)
    file_trade = report("2024-01-02 09:30", 5.0)
    original_finished_version = Update.finished_version
    messages = [
        make_message(i, f"2024-01-0{day} 10:00") for i, day in enumerate([2, 3, 3])
    ]
    stream_writer = Warehouse(warehouse.spark, warehouse.store.root)
    pending_batches = list(enumerate(messages))
    apply_micro_batch(stream_writer, *pending_batches.pop(0))
    attempts = []

    def finish_after_pending_batches(update):
        if update.store is warehouse.store and "held_until" not in update.progress:
            attempts.append(update)
            while pending_batches:
                apply_micro_batch(stream_writer, *pending_batches.pop(0))
        return original_finished_version(update)

    monkeypatch.setattr(Update, "finished_version", finish_after_pending_batches)
    input_dir = write_daily_files(tmp_path / "trades", [file_trade])
    ingest_folder(warehouse, TRADE_FEED, input_dir, LoadOptions(keep_live=keep_live))
    assert len(attempts) == 1
    assert_warehouse_matches(
        warehouse, [file_trade, *(messages if keep_live else messages[1:])]
    )


def test_auto_compaction_preserves_trades_and_bars(warehouse, monkeypatch):
    monkeypatch.setattr(store_module, "GATHERED_FOLDERS", 2)
    messages = [make_message(i, "2024-01-02 10:00", None, 9.0 - i) for i in range(6)]
    for batch_id, message in enumerate(messages):
        apply_micro_batch(warehouse, batch_id, message)
    assert_warehouse_matches(warehouse, messages)
    assert len(warehouse.version.folders_of(TRADES)) == 3
    assert not warehouse.version.folders_of(QUARANTINE_TABLES["trades"])


def test_folder_count_grows_logarithmically_with_batch_count(spark, warehouse):
    def process_batch(update, batch_df):
        update.append(NUMBERS_TABLE, batch_df)

    store, folder_counts = warehouse.store, []
    for batch_id in range(80):
        batch_df = spark.range(batch_id, batch_id + 1, 1, 1)
        apply_once(store, "count", process_batch, batch_df, batch_id, "")
        folder_counts.append(len(store.current().folders_of(NUMBERS_TABLE)))
    assert max(folder_counts) <= 2 * store_module.GATHERED_FOLDERS
    assert values(store.read(NUMBERS_TABLE), "id") == list(range(80))


def test_unused_paths_excludes_uncommitted_batches_within_grace_period(
    spark, warehouse
):
    store = warehouse.store
    store.append(NUMBERS_TABLE, spark.range(2))
    store.write(NUMBERS_TABLE, spark.range(2))
    assert (len(store.unused_paths()), store.unused_paths(timedelta(hours=1))) == (
        1,
        [],
    )
