"""Tests for shuffles, caching and task sizes in warehouse loads, maintenance and reads."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from barwright.feeds import TICKER_FEED, TRADE_FEED, Conventions
from barwright.functions.symbol_rules import SymbolRule
from barwright.operators import bars, slices
from barwright.operators.levels import MINUTE_BARS, STANDARD_LEVELS
from barwright.warehouse import cascade
from barwright.warehouse import store as store_module
from barwright.warehouse.ingest import ingest_folder
from barwright.warehouse.loads import LoadOptions, load_live, load_rows
from barwright.warehouse.maintenance import compact, purge_test_symbols
from barwright.warehouse.store import Store
from barwright.warehouse.tables import TRADES, get_bar_table
from tests.builders import (
    make_raw_df,
    report,
    make_reports_df,
    make_snapshot,
    values,
    write_daily_files,
)
from tests.comparison import assert_warehouse_matches

TRADE_REPORTS = [
    report(
        f"2024-01-0{day} {hour}:{minute}:0{second}", 10.0 + second + day, ticker=ticker
    )
    for ticker in ("AAA", "BBB")
    for day in (2, 3)
    for hour in (10, 11)
    for minute in (10, 29, 30)
    for second in (1, 1, 2)
]

TRADE_REPORTS_WITH_EXTRA_TICKER = [
    *TRADE_REPORTS,
    *({**row, "ticker": "CCC"} for row in TRADE_REPORTS),
]

RESENT_FILE_NAME = "2024-02-01.csv.gz"
ON_TIME_REPORTS = [report(f"2024-02-01 10:0{minute}") for minute in range(6)]
LATE_REPORT = report("2024-01-02 10:10:01", 99.0, file_name=RESENT_FILE_NAME)
OTHER_LATE_REPORT = report("2024-01-03 10:10:01", 1.0, file_name=RESENT_FILE_NAME)


@pytest.fixture
def writes(monkeypatch):
    """Capture and execute the latest DataFrame written to each trade or bar table."""
    original_write, dfs_by_table = Store.write, {}

    def spy_write(store, table, df, *args):
        if "ts" in table.columns:
            dfs_by_table[table.name] = df
            df.collect()
        return original_write(store, table, df, *args)

    monkeypatch.setattr(Store, "write", spy_write)
    return dfs_by_table


@pytest.fixture
def shuffled_trades(monkeypatch):
    """Record the row count per partition for each shuffle into the trades table."""
    original_shuffle = store_module._shuffled
    partition_sizes = []

    def spy_shuffle(table, *args):
        df = original_shuffle(table, *args)
        if table is TRADES:
            partition_sizes.append(
                values(df.groupBy(F.spark_partition_id()).count(), "count")
            )
        return df

    monkeypatch.setattr(store_module, "_shuffled", spy_shuffle)
    return partition_sizes


def get_executed_shuffles(df, capsys):
    """Return the exchanges in the executed plan, excluding those that AQE removed."""
    df.explain()
    exchanges, initial_plan_indent = [], None
    for line in capsys.readouterr().out.splitlines():
        if (
            initial_plan_indent is not None
            and len(line) - len(line.lstrip(" :+-")) >= initial_plan_indent
        ):
            continue
        initial_plan_indent = line.index("==") if "== Initial Plan ==" in line else None
        if "Exchange" in line:
            exchanges.append(line.partition("Exchange ")[2].partition("(")[0])
    return exchanges


def test_update_caches_input_in_bounded_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FILE_BYTES_PER_TASK", 2**20, raising=False)
    spark.range(0, 1200, 1, 12).write.parquet(str(tmp_path / "numbers"))
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.files.minPartitionNum", "1")
    reader_session.conf.set("spark.sql.files.maxPartitionBytes", "1GB")
    with warehouse.store.update() as update:
        cached_df = update.cache(reader_session.read.parquet(str(tmp_path / "numbers")))
        assert (
            values(cached_df.groupBy(F.spark_partition_id()).count(), "count")
            == [100] * 12
        )
    assert reader_session.conf.get("spark.sql.files.maxPartitionBytes") == "1GB"


def test_intraday_levels_share_one_shuffle(spark, warehouse, writes, capsys):
    load_rows(warehouse, TRADE_FEED, make_reports_df(spark, TRADE_REPORTS))
    assert get_executed_shuffles(writes["agg30m"], capsys) == ["rangepartitioning"]
    assert_warehouse_matches(warehouse, TRADE_REPORTS)


@pytest.mark.parametrize("copies", [0, 100])
def test_multi_partition_load_stores_one_state_per_bar(
    spark, warehouse, monkeypatch, copies
):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 20)
    dst_overlap_rows = [
        report(f"2024-11-03 01:30{offset}") for offset in ("-04:00", "-05:00")
    ]
    rows = [
        *TRADE_REPORTS,
        *dst_overlap_rows,
        report(sip_timestamp=None),
        *TRADE_REPORTS[:1] * copies,
    ]
    load_rows(warehouse, TRADE_FEED, make_reports_df(spark, rows))
    assert_warehouse_matches(warehouse, rows)
    for level in warehouse.levels[:3]:
        keys = values(warehouse.states(level), "ticker", "ts")
        assert len(keys) == len(set(keys))


def test_purge_does_not_shuffle_retained_trades(spark, warehouse, writes, capsys):
    load_rows(warehouse, TRADE_FEED, make_reports_df(spark, TRADE_REPORTS))
    warehouse.conventions = Conventions((SymbolRule("BBB"),))
    purge_test_symbols(warehouse)
    assert get_executed_shuffles(writes["trades"], capsys) == []
    assert get_executed_shuffles(writes["agg30m"], capsys) == ["rangepartitioning"]
    assert_warehouse_matches(warehouse, TRADE_REPORTS)


def test_purge_rebuilds_bars_only_for_matching_symbols(
    spark, warehouse, monkeypatch, capsys
):
    boundary_row = report("2024-01-03 00:00", 7.0, ticker="BBB")
    load_rows(
        warehouse,
        TRADE_FEED,
        make_reports_df(spark, [*TRADE_REPORTS_WITH_EXTRA_TICKER, boundary_row]),
    )
    original_build = cascade.states_in_blocks
    build_inputs = []

    def spy_build(trades_df, *args):
        build_inputs.append(trades_df)
        return original_build(trades_df, *args)

    monkeypatch.setattr(cascade, "states_in_blocks", spy_build)
    warehouse.conventions = Conventions(
        (SymbolRule("BBB", valid_from=date(2024, 1, 3)),)
    )
    deleted_df = purge_test_symbols(warehouse)
    (remaining_df,) = build_inputs
    assert values(remaining_df, "ticker", "price") == [("BBB", 7.0)]
    assert values(deleted_df, "ticker", "day") == [("BBB", date(2024, 1, 3))] * (
        len(TRADE_REPORTS) // 4
    )
    assert not any(
        "/trades/" in file
        for file in remaining_df.inputFiles() + deleted_df.inputFiles()
    )
    assert get_executed_shuffles(warehouse.bars(MINUTE_BARS), capsys) == []
    assert_warehouse_matches(
        warehouse, [*TRADE_REPORTS_WITH_EXTRA_TICKER, boundary_row]
    )


def test_purge_preserves_edge_case_rows_and_partial_bars_from_multiple_loads(
    spark, warehouse
):
    edge_case_rows = [report(ticker=None), report(sip_timestamp=None, ticker="BBB")] * 2
    edge_case_rows += [report("2024-01-03 10:10", ticker="BBB", correction=1)] * 2
    for rows in (
        [*TRADE_REPORTS_WITH_EXTRA_TICKER, *edge_case_rows],
        [LATE_REPORT, LATE_REPORT, OTHER_LATE_REPORT],
    ):
        load_rows(warehouse, TRADE_FEED, make_reports_df(spark, rows))
    dated_rule = SymbolRule("BBB", valid_from=date(2024, 1, 3))
    for rules, expected_count in [
        ((), 0),
        ((dated_rule,), len(TRADE_REPORTS) // 4 + 2),
        ((dated_rule, SymbolRule("^$")), 2),
    ]:
        warehouse.conventions = Conventions(rules)
        deleted_df = purge_test_symbols(warehouse)
        assert (deleted_df.columns, deleted_df.count()) == (
            TRADES.columns,
            expected_count,
        )
        assert_warehouse_matches(
            warehouse,
            [
                *TRADE_REPORTS_WITH_EXTRA_TICKER,
                *edge_case_rows,
                LATE_REPORT,
                LATE_REPORT,
                OTHER_LATE_REPORT,
            ],
        )
    compact(warehouse)
    assert warehouse.states(MINUTE_BARS).count() == warehouse.bars(MINUTE_BARS).count()


def test_merge_on_read_applies_only_when_bars_may_be_partial(spark, warehouse, capsys):
    load_rows(warehouse, TRADE_FEED, make_reports_df(spark, TRADE_REPORTS))
    assert get_executed_shuffles(warehouse.all_bars(), capsys) == []

    late_row = report("2024-01-02 10:10", 1.0, file_name="2024-01-04.csv.gz")
    load_rows(warehouse, TRADE_FEED, make_reports_df(spark, [late_row]))
    assert_warehouse_matches(warehouse, [*TRADE_REPORTS, late_row])

    counts = values(warehouse.bars(MINUTE_BARS), "count")
    states_df = warehouse.states(MINUTE_BARS)
    with warehouse.store.update() as update:
        update.replace(get_bar_table(MINUTE_BARS), states_df.union(states_df))
    assert values(warehouse.bars(MINUTE_BARS), "count") == [
        2 * count for count in counts
    ]


def test_reload_does_not_shuffle_unaffected_days(spark, warehouse, writes, capsys):
    load_rows(warehouse, TRADE_FEED, make_reports_df(spark, TRADE_REPORTS[:-1]))
    resent_rows = [
        row
        for row in TRADE_REPORTS
        if row["file_name"] == TRADE_REPORTS[-1]["file_name"]
    ]
    load_rows(
        warehouse,
        TRADE_FEED,
        make_reports_df(spark, resent_rows),
        LoadOptions(reload=True),
    )
    assert get_executed_shuffles(writes["agg1m"], capsys) == ["rangepartitioning"]
    assert_warehouse_matches(warehouse, TRADE_REPORTS)


def test_ingest_shuffles_only_late_trades(warehouse, shuffled_trades, tmp_path):
    rows = [
        *TRADE_REPORTS,
        report("2024-01-02 10:10", 1.0, file_name="2024-01-03.csv.gz"),
    ]
    ingest_folder(warehouse, TRADE_FEED, write_daily_files(tmp_path / "in", rows))
    assert shuffled_trades == [[1]]
    assert_warehouse_matches(warehouse, rows)


def test_unclustered_input_is_shuffled_into_bounded_partitions(
    spark, warehouse, shuffled_trades, monkeypatch
):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 6)
    load_rows(
        warehouse,
        TRADE_FEED,
        make_reports_df(spark, TRADE_REPORTS).repartition(8, "sip_timestamp"),
    )
    (partition_sizes,) = shuffled_trades
    assert sum(partition_sizes) == len(TRADE_REPORTS) and max(partition_sizes) <= 8
    assert_warehouse_matches(warehouse, TRADE_REPORTS)


def test_live_backlog_is_shuffled_into_bounded_partitions(
    spark, warehouse, shuffled_trades, monkeypatch
):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 6)
    with warehouse.store.update() as update:
        load_live(update, warehouse.conventions, make_reports_df(spark, TRADE_REPORTS))
    (partition_sizes,) = shuffled_trades
    assert (
        sum(partition_sizes) == warehouse.trades().count() == len(TRADE_REPORTS)
        and max(partition_sizes) <= 8
    )


def test_snapshots_are_written_to_bounded_files(spark, warehouse, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 5)
    rows = [make_snapshot(f"S{i}", "2024-01-02") for i in range(80)]
    load_rows(warehouse, TICKER_FEED, make_raw_df(spark, "raw_tickers", rows))
    rows_per_file = values(
        warehouse.stored_snapshots().groupBy(F.input_file_name()).count(), "count"
    )
    assert sum(rows_per_file) == 80 and max(rows_per_file) <= 6


def test_load_and_reload_do_not_shuffle_input_clustered_by_file(
    spark, warehouse, shuffled_trades
):
    load_rows(
        warehouse, TRADE_FEED, make_reports_df(spark, TRADE_REPORTS[:-1]).coalesce(2)
    )
    resent_df = make_reports_df(
        spark,
        [
            row
            for row in TRADE_REPORTS
            if row["file_name"] == TRADE_REPORTS[-1]["file_name"]
        ],
    )
    load_rows(warehouse, TRADE_FEED, resent_df.coalesce(2), LoadOptions(reload=True))
    assert shuffled_trades == [[], []]
    assert_warehouse_matches(warehouse, TRADE_REPORTS)


def reload_late_trades(spark, warehouse, late_rows):
    """Reload a file with `late_rows` and return the periods of the finest level's replaced partitions."""
    load_rows(
        warehouse,
        TRADE_FEED,
        make_reports_df(
            spark,
            [
                *TRADE_REPORTS,
                *ON_TIME_REPORTS[1:],
                LATE_REPORT,
                LATE_REPORT,
                OTHER_LATE_REPORT,
            ],
        ),
    )
    table = get_bar_table(warehouse.levels[0])
    period_by_folder = dict(
        zip(warehouse.version.folders_of(table), warehouse.version.periods_of(table))
    )
    load_rows(
        warehouse,
        TRADE_FEED,
        make_reports_df(spark, [*ON_TIME_REPORTS, *late_rows]),
        LoadOptions(reload=True),
    )
    assert_warehouse_matches(warehouse, [*TRADE_REPORTS, *ON_TIME_REPORTS, *late_rows])
    return {
        period_by_folder[folder]
        for folder in period_by_folder.keys() - warehouse.version.folders_of(table)
    }


def test_reload_keeps_bars_for_days_with_no_removed_trades(spark, warehouse):
    late_rows = [
        LATE_REPORT,
        LATE_REPORT,
        LATE_REPORT,
        {**LATE_REPORT, "price": 0.5},
        OTHER_LATE_REPORT,
        {**OTHER_LATE_REPORT, "correction": 1},
    ]
    assert reload_late_trades(spark, warehouse, late_rows) == {date(2024, 2, 1)}


@pytest.mark.parametrize("change", [{"price": 98.0}, {"correction": 1}])
def test_reload_rebuilds_earlier_day_only_if_its_late_trade_changed(
    spark, warehouse, change
):
    late_rows = [
        LATE_REPORT,
        {**LATE_REPORT, **change},
        OTHER_LATE_REPORT,
        OTHER_LATE_REPORT,
    ]
    assert reload_late_trades(spark, warehouse, late_rows) == {
        date(2024, 1, 2),
        date(2024, 2, 1),
    }


def test_month_rebuild_does_not_double_count_resent_trades_from_other_days(
    spark, warehouse
):
    warehouse.set_up(STANDARD_LEVELS[2:])
    replaced_periods = reload_late_trades(
        spark, warehouse, [LATE_REPORT, OTHER_LATE_REPORT, OTHER_LATE_REPORT]
    )
    assert replaced_periods == {date(2024, 1, 1), date(2024, 2, 1)}


def test_only_alternate_intraday_levels_are_cached(spark, warehouse, writes, capsys):
    load_rows(warehouse, TRADE_FEED, make_reports_df(spark, TRADE_REPORTS))
    has_uncached_aggregate = []
    for level in warehouse.levels[:3]:
        writes[level.name].explain()
        has_uncached_aggregate.append(
            "Aggregate" in capsys.readouterr().out.partition("InMemoryTableScan")[0]
        )
    assert has_uncached_aggregate == [False, True, False]


def test_writes_wait_for_upstream_cache_to_materialize(spark, warehouse, monkeypatch):
    original_write = Store.write
    completed_writes = []
    completed_before_start = {}

    def spy_write(store, table, *args):
        completed_before_start[table.name] = set(completed_writes)
        folders = original_write(store, table, *args)
        completed_writes.append(table.name)
        return folders

    monkeypatch.setattr(Store, "write", spy_write)
    rows = [
        *TRADE_REPORTS,
        *[report(ticker=None), report(sip_timestamp=None), report(size=None)] * 2,
    ]
    load_rows(warehouse, TRADE_FEED, make_reports_df(spark, rows))
    cached_sources = ["agg1s", "agg1s", "agg30m", "agg1d", "agg1mo"]
    for level, source in zip(warehouse.levels[1:], cached_sources, strict=True):
        assert source in completed_before_start[level.name]
    assert_warehouse_matches(warehouse, rows)


@pytest.mark.parametrize("live", [False, True])
@pytest.mark.parametrize("copies", [0, 100])
def test_load_detects_skewed_hour_without_extra_scan(
    spark, warehouse, monkeypatch, live, copies
):
    census_results = []

    def census_on_empty_df(df, *args):
        census_results.append(slices.census(df.limit(0), *args))
        return census_results[-1]

    monkeypatch.setattr(slices, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(bars, "census", census_on_empty_df)
    eligible_rows = [
        *TRADE_REPORTS,
        report(ticker=None),
        report(sip_timestamp=None),
        *TRADE_REPORTS[:1] * copies,
    ]
    ineligible_rows = [
        report(correction=1),
        report(price=None),
        report(ticker="ZVZZT"),
        report(tape=None),
    ]
    rows = [*eligible_rows, *ineligible_rows * 30]
    if live:
        with warehouse.store.update() as update:
            load_live(update, warehouse.conventions, make_reports_df(spark, rows))
    else:
        load_rows(warehouse, TRADE_FEED, make_reports_df(spark, rows))
    assert census_results == [(len(eligible_rows), copies > 0)]
    assert_warehouse_matches(warehouse, rows)
