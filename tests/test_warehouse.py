"""Tests for writing, reading and maintaining the trade and bar tables."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barwright.feeds import TEST_SYMBOL_RULES, TICKER_FEED, TRADE_FEED, Conventions
from barwright.functions.symbol_rules import SymbolRule
from barwright.operators.levels import DAILY_BARS, MINUTE_BARS, SECOND_BARS, Level
from barwright.warehouse import maintenance
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.loads import load_live, load_rows
from barwright.warehouse.reports import audit_levels, summarize_monthly_deletions
from barwright.warehouse.store import ConcurrentUpdateError, Table
from barwright.warehouse.tables import get_bar_table
from tests.builders import (
    make_message,
    make_raw_df,
    report,
    make_reports_df,
    make_snapshot,
    make_snapshots_df,
    values,
)
from tests.comparison import assert_warehouse_matches

TRADE_REPORTS = [
    report("2024-12-30 09:30", 10.0, ticker="BBB"),
    report("2024-12-30 09:31", 11.0),
    report("2024-12-30 09:30", 12.0),
    report("2024-12-31 23:59", 13.0),
    report("2025-01-02 00:00", 14.0),
    report("2025-01-02 10:00", 15.0, ticker="BBB"),
]


def load(warehouse, rows):
    load_rows(warehouse, TRADE_FEED, make_reports_df(warehouse.spark, rows))


def load_live_messages(warehouse, messages):
    batch_df = make_raw_df(warehouse.spark, "live_trades", messages)
    with warehouse.store.update() as update:
        load_live(update, warehouse.conventions, batch_df)


def get_input_partitions(df):
    return {Path(file).parent.name for file in df.inputFiles()}


@pytest.fixture
def loaded(warehouse):
    load(warehouse, TRADE_REPORTS)
    return warehouse


def test_tables_are_partitioned_by_new_york_period_and_sorted(loaded):
    days = {"day=2024-12-30", "day=2024-12-31", "day=2025-01-02"}
    second_df, minute_df, half_hour_df, daily_df, *_ = map(loaded.states, loaded.levels)
    assert all(
        get_input_partitions(df) == days
        for df in (loaded.trades(), second_df, minute_df)
    )
    assert get_input_partitions(half_hour_df) == {
        "month=2024-12-01",
        "month=2025-01-01",
    }
    assert get_input_partitions(daily_df) == {"year=2024-01-01", "year=2025-01-01"}
    for file in Path(loaded.store.root).glob("[at]*/**/*.parquet"):
        keys = pq.read_table(
            file, columns=["ticker", "ts"], partitioning=None
        ).to_pylist()
        assert keys == sorted(keys, key=lambda key: (key["ticker"], key["ts"]))


def test_write_stores_timestamp_statistics_and_preserves_session_config(loaded):
    file = loaded.states(MINUTE_BARS).inputFiles()[0].removeprefix("file:")
    metadata = pq.read_metadata(file)
    assert (
        metadata.row_group(0)
        .column(metadata.schema.names.index("ts"))
        .statistics.has_min_max
    )
    assert loaded.spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_range_query_prunes_partitions(loaded):
    bars_df = loaded.bars(
        MINUTE_BARS, ["AAA"], datetime(2024, 12, 30, 9, 31), date(2025, 1, 2)
    )
    assert values(bars_df, "close") == [11.0, 13.0]
    assert get_input_partitions(bars_df) == {"day=2024-12-30", "day=2024-12-31"}
    assert values(loaded.bars(DAILY_BARS, start=date(2024, 12, 31)), "close") == [
        13.0,
        14.0,
        15.0,
    ]
    assert values(loaded.trades(["BBB"], end=date(2025, 1, 1)), "price") == [10.0]
    assert loaded.bars(MINUTE_BARS, []).isEmpty()


def test_late_arriving_trade_updates_open_at_every_level(loaded):
    late_trade = report(
        "2024-12-30 09:30", 9.0, sequence_number=0, file_name="2025-06-02.csv.gz"
    )
    load(loaded, [late_trade])
    assert_warehouse_matches(loaded, [*TRADE_REPORTS, late_trade])
    assert loaded.all_bars().filter("open = 9").count() == len(loaded.levels)


def test_set_up_replaces_levels_for_subsequent_loads(loaded):
    weekly_level = Level("weekly", "week")
    loaded.set_up([MINUTE_BARS, weekly_level])
    reopened = Warehouse(loaded.spark, loaded.store.root)
    new_trade = report("2025-01-06 09:30")
    load(reopened, [new_trade])
    assert reopened.levels == (MINUTE_BARS, weekly_level)
    assert_warehouse_matches(reopened, [*TRADE_REPORTS, new_trade])
    assert values(
        audit_levels(reopened).select("consistent").distinct(), "consistent"
    ) == [True]
    with pytest.raises(ValueError, match="does not keep"):
        reopened.bars(SECOND_BARS)


def test_conventions_are_persisted(warehouse):
    rule = SymbolRule("BBB", valid_to=date(2025, 1, 1))
    warehouse.conventions = Conventions((rule,), {0: "None", 10: "Ten"}, (12,))
    load(warehouse, TRADE_REPORTS)
    assert (
        Warehouse(warehouse.spark, warehouse.store.root).conventions
        == warehouse.conventions
    )


def test_rejects_conventions_incompatible_with_stored_rows(loaded):
    new_trades = [report("2025-01-06 09:30", conditions=[15])]
    loaded.conventions = Conventions(venues={0: "None", 10: "Renamed"})
    with pytest.raises(ValueError, match="labels"):
        load(loaded, new_trades)
    loaded.conventions = Conventions(excluded_conditions=())
    with pytest.raises(ValueError, match="set the warehouse up again"):
        load(loaded, new_trades)
    loaded.set_up()
    load(loaded, new_trades)
    assert_warehouse_matches(loaded, TRADE_REPORTS + new_trades)


def test_rejects_direct_bar_writes_when_trades_are_stored(loaded):
    with pytest.raises(ValueError, match="stores trades"):
        loaded.add_to_bars(loaded.eligible_trades())


def test_rejects_level_name_that_collides_with_another_table(warehouse):
    with pytest.raises(ValueError, match="trades"):
        warehouse.set_up([Level("trades", 60)])


def test_purge_matches_fresh_load_under_new_rules(loaded):
    rules = (*TEST_SYMBOL_RULES, SymbolRule("AAA", valid_from=date(2024, 12, 31)))
    days = ("2024-12-31", "2025-01-02")
    snapshots = [
        make_snapshot(ticker, day) for ticker in ("AAA", "BBB") for day in days
    ]
    load_rows(loaded, TICKER_FEED, make_raw_df(loaded.spark, "raw_tickers", snapshots))
    stricter = Warehouse(loaded.spark, loaded.store.root, Conventions(rules))
    unaffected_files = set(loaded.trades(end=date(2024, 12, 31)).inputFiles())
    summary_df = summarize_monthly_deletions(
        stricter, maintenance.purge_test_symbols(stricter)
    )
    assert values(summary_df, "ts", "deleted_trades", "close") == [
        (date(2024, 12, 1), 1, 11.0),
        (date(2025, 1, 1), 1, None),
    ]
    assert_warehouse_matches(stricter, TRADE_REPORTS)
    assert values(stricter.stored_snapshots(), "ticker") == ["AAA", "BBB", "BBB"]
    assert unaffected_files < set(stricter.trades().inputFiles())


def test_official_files_supersede_live_trades_only_for_covered_days(warehouse):
    live_only_trade = make_message(2, "2025-01-03 09:30", None, 21.0)
    load_live_messages(
        warehouse, [make_message(1, "2025-01-02 09:30", None, 20.0), live_only_trade]
    )
    load(warehouse, TRADE_REPORTS)
    assert_warehouse_matches(warehouse, [*TRADE_REPORTS, live_only_trade])

    load_live_messages(
        warehouse, [make_message(3, "2025-01-04 09:30", "2025-01-02 11:00", 22.0)]
    )
    for _ in range(2):
        maintenance.drop_superseded_live_trades(warehouse)
        assert_warehouse_matches(warehouse, [*TRADE_REPORTS, live_only_trade])


def test_compaction_leaves_one_mergeable_state_per_bar(loaded):
    late_trades = [
        report("2024-12-30 09:30", price, file_name=f"{price}.csv.gz")
        for price in (1.0, 2.0)
    ]
    load(loaded, late_trades[:1])
    assert loaded.states(DAILY_BARS).count() > loaded.bars(DAILY_BARS).count()
    maintenance.compact(loaded)
    for level in loaded.levels:
        assert loaded.states(level).count() == loaded.bars(level).count()

    compacted_version = loaded.store.current()
    maintenance.compact(loaded)
    assert loaded.store.current() == compacted_version
    load(loaded, late_trades[1:])
    assert_warehouse_matches(loaded, TRADE_REPORTS + late_trades)


def test_interrupted_compaction_leaves_data_unchanged(loaded, monkeypatch):
    def fail_publish(version):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loaded.store, "publish", fail_publish)
        maintenance.compact_level(loaded, MINUTE_BARS, min_batches=1)
    assert_warehouse_matches(loaded, TRADE_REPORTS)
    maintenance.compact_level(loaded, MINUTE_BARS, min_batches=1)
    assert_warehouse_matches(loaded, TRADE_REPORTS)


def test_unused_paths_lists_only_replaced_and_uncommitted_paths(loaded):
    store = loaded.store
    table = get_bar_table(DAILY_BARS)
    assert store.unused_paths() == []
    orphan_dir, _ = store.write(table, store.read(table))
    replaced_dir, _ = store.current().folders_of(table)
    old_version_df = loaded.bars(DAILY_BARS)
    with store.update() as update:
        update.retire(table, table.holding([date(2024, 6, 1)]))
    unused_paths = {
        f"{store.root}/{table.name}/{name}"
        for name in (orphan_dir.split("/")[0], replaced_dir)
    }
    assert set(store.unused_paths()) == {
        *unused_paths,
        f"{store.root}/_versions/0000000001.json",
    }
    assert (old_version_df.count(), loaded.bars(DAILY_BARS).count()) == (5, 2)


def test_warehouse_copy_without_unused_paths_is_complete(loaded, tmp_path):
    late_trade = report("2024-12-30 09:30", file_name="2025-06-02.csv.gz")
    load(loaded, [late_trade])
    maintenance.compact(loaded)
    unused_paths = set(loaded.store.unused_paths())
    copy_root = shutil.copytree(
        loaded.store.root,
        tmp_path / "copy",
        ignore=lambda directory, names: [
            name for name in names if f"{directory}/{name}" in unused_paths
        ],
    )
    assert_warehouse_matches(
        Warehouse(loaded.spark, str(copy_root)), [*TRADE_REPORTS, late_trade]
    )


def test_audit_detects_bars_without_trades(loaded):
    with loaded.store.update() as update:
        update.append(
            get_bar_table(DAILY_BARS), loaded.states(DAILY_BARS).replace("BBB", "CCC")
        )
    mismatches_df = (
        audit_levels(loaded)
        .filter("NOT consistent")
        .select("level", "ticker")
        .distinct()
    )
    assert values(mismatches_df, "level", "ticker") == [
        ("agg1d", "AAA"),
        ("agg1d", "CCC"),
    ]


def test_audit_reports_no_false_positives_during_concurrent_load(loaded, monkeypatch):
    writer = Warehouse(loaded.spark, loaded.store.root)
    original_read = loaded.store.read

    def read_with_concurrent_load(*args):
        df = original_read(*args)
        load(writer, [report("2025-01-06 09:30")])
        return df

    monkeypatch.setattr(loaded.store, "read", read_with_concurrent_load)
    assert audit_levels(loaded).filter("NOT consistent").isEmpty()


def test_slower_concurrent_writer_fails_without_committing(spark, warehouse):
    store = warehouse.store
    numbers_table = Table("numbers", "id bigint")
    with pytest.raises(ConcurrentUpdateError), store.update() as slow_update:
        slow_update.append(numbers_table, spark.range(5))
        store.append(numbers_table, spark.range(2))
    assert values(store.read(numbers_table), "id") == [0, 1]


def test_upsert_does_not_overwrite_newer_profile_with_older_snapshot(spark, warehouse):
    old_rows = [
        make_snapshot("AAA", "2024-01-02", name="Old name", city="Old town", sic_code=1)
    ]
    new_rows = [
        make_snapshot("AAA", "2024-01-03", name=name) for name in ("New name", "New")
    ]
    for rows in (new_rows, old_rows, new_rows[1:]):
        profiles_df = maintenance.upsert_profiles(
            warehouse.store, make_snapshots_df(spark, rows)
        )
    assert values(profiles_df, "first_seen", "ts", "name", "city", "sic_code") == [
        (date(2024, 1, 2), date(2024, 1, 3), "New name", "", None)
    ]
