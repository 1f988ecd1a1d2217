"""Tests for daily file ingestion: idempotency, atomicity and failure recovery."""

from datetime import date

import pytest

from barwright.feeds import TICKER_FEED, TRADE_FEED
from barwright.operators.levels import MONTHLY_BARS
from barwright.session import create_local_frame
from barwright.warehouse import ingest
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.ingest import ingest_folder, ingest_folders, reload_trade_file
from barwright.warehouse.loads import LoadOptions, import_load_log, load_rows
from barwright.warehouse.reports import add_previous_count
from barwright.warehouse.store import Store
from barwright.warehouse.tables import (
    LOAD_LOG,
    MALFORMED_RECORDS,
    QUARANTINE_TABLES,
    TRADES,
)
from tests.builders import (
    report,
    make_reports_df,
    make_snapshot,
    values,
    write_daily_files,
    write_gzip,
)
from tests.comparison import assert_warehouse_matches

TRADE_REPORTS = [
    report("2024-01-02 09:30", 10.0),
    report("2024-01-02 09:30", 10.0),
    report("2024-01-02 09:31", 99.0, correction=1),
    report("2024-01-02 09:32", ticker="ZVZZT"),
    report("2024-01-03 04:00", 11.0, file_name="2024-01-02.csv.gz"),
    report("2024-01-03 09:30", 12.0, id="not a number"),
    report("2024-01-03 09:31", tape=9),
    report("2023-12-29 15:59", 9.0, file_name="2024-01-03.csv.gz"),
]
ROW_COUNT_COLUMNS = ("invalid_rows", "test_rows", "stored_rows")


class SimulatedCrash(Exception):
    pass


def get_outcomes_by_file(ingest_report_df, *columns):
    rows = values(ingest_report_df, "file_path", "outcome", *columns)
    return {"/".join(path.split("/")[-2:]): tuple(fields) for path, *fields in rows}


def test_ingest_is_idempotent(warehouse, tmp_path):
    trades_dir = write_daily_files(tmp_path / "trades", TRADE_REPORTS)
    assert get_outcomes_by_file(
        ingest_folder(warehouse, TRADE_FEED, trades_dir), *ROW_COUNT_COLUMNS
    ) == {
        "trades/2024-01-02.csv.gz": ("loaded", 0, 1, 4),
        "trades/2024-01-03.csv.gz": ("loaded", 1, 0, 2),
    }
    assert_warehouse_matches(warehouse, TRADE_REPORTS)
    assert values(
        warehouse.store.read(QUARANTINE_TABLES["trades"]), "tape", "reason"
    ) == [(9, "tape")]

    version = warehouse.store.current()
    assert (
        values(ingest_folder(warehouse, TRADE_FEED, trades_dir), "outcome")
        == ["skipped"] * 2
    )
    assert (
        load_rows(
            warehouse, TRADE_FEED, make_reports_df(warehouse.spark, TRADE_REPORTS)
        )
        == []
    )
    assert warehouse.store.current() == version


def test_skips_only_files_marked_done_in_imported_load_log(warehouse, tmp_path):
    log_entries = [
        ("trades", "2024-01-02.csv.gz", "done"),
        ("trades", "2024-01-03.csv.gz", "failed"),
        ("tickers", "2024-01-03.csv.gz", "done"),
    ]
    schema = "feed string, file_name string, load_status string"
    import_load_log(warehouse, create_local_frame(warehouse.spark, log_entries, schema))
    ingest_folder(
        warehouse, TRADE_FEED, write_daily_files(tmp_path / "trades", TRADE_REPORTS)
    )
    assert_warehouse_matches(warehouse, TRADE_REPORTS[5:])


def test_bad_file_stores_no_rows_and_does_not_block_other_files(warehouse, tmp_path):
    trades_dir = tmp_path / "trades"
    tickers_dir = tmp_path / "tickers"
    # The file defects below are synthetic.
    malformed_file_rows = [report("2024-01-04"), report("2024-01-04", size="n/a")]
    large_file_rows = [report("2024-01-05", id=str(7**i)) for i in range(900)]
    write_daily_files(trades_dir, TRADE_REPORTS + malformed_file_rows + large_file_rows)
    truncated_file = trades_dir / "2024-01-05.csv.gz"
    truncated_file.write_bytes(truncated_file.read_bytes()[:-2000])
    write_gzip(trades_dir / "2024-01-08.csv.gz", "ticker,price\n")
    (trades_dir / "2024-01-09.csv.gz").write_text("not gzip")
    write_gzip(trades_dir / "2024-01-10.csv.gz", ",".join(TRADE_FEED.columns))
    write_daily_files(trades_dir / "resent", [report("2024-01-02", 77.0)])
    snapshots = [
        make_snapshot("AAA", day, active="true") for day in ("2024-01-02", "latest")
    ]
    write_daily_files(tickers_dir, snapshots, TICKER_FEED)

    outcomes = get_outcomes_by_file(
        ingest_folders(warehouse, str(trades_dir), str(tickers_dir)), "problem"
    )
    assert outcomes.pop("trades/2024-01-08.csv.gz")[1].startswith(
        "header lacks conditions"
    )
    assert outcomes == {
        "trades/2024-01-02.csv.gz": ("loaded", None),
        "resent/2024-01-02.csv.gz": ("skipped", None),
        "trades/2024-01-03.csv.gz": ("loaded", None),
        "trades/2024-01-04.csv.gz": (
            "failed",
            "malformed records: 1, such as bad value in size",
        ),
        "trades/2024-01-05.csv.gz": ("failed", "cannot be read to its end"),
        "trades/2024-01-09.csv.gz": ("failed", "no readable header"),
        "trades/2024-01-10.csv.gz": ("loaded", None),
        "tickers/2024-01-02.csv.gz": ("loaded", None),
        "tickers/latest.csv.gz": ("failed", "name starts with no date"),
    }
    assert_warehouse_matches(warehouse, TRADE_REPORTS)
    assert values(warehouse.stored_snapshots(), "ts", "name") == [
        (date(2024, 1, 2), "")
    ]
    ingest_folder(warehouse, TRADE_FEED, str(trades_dir))
    assert values(warehouse.store.read(MALFORMED_RECORDS), "problem") == [
        "bad value in size"
    ]

    write_daily_files(trades_dir, malformed_file_rows[:1])
    retried_df = ingest_folder(warehouse, TRADE_FEED, str(trades_dir)).filter(
        "outcome = 'loaded'"
    )
    assert list(get_outcomes_by_file(retried_df)) == ["trades/2024-01-04.csv.gz"]
    assert_warehouse_matches(warehouse, TRADE_REPORTS + malformed_file_rows[:1])


def test_hidden_paths_are_loaded_and_empty_file_fails(warehouse, tmp_path):
    paths = [
        "_old/2024-01-02.csv.gz",
        ".new/2024-01-03.csv.gz",
        "all/_a.csv.gz",
        "all/.b.csv.gz",
    ]
    rows = [
        report(price=i + 1.0, file_name=path.split("/")[1])
        for i, path in enumerate(paths)
    ]
    for path, row in zip(paths, rows):
        write_daily_files((tmp_path / "trades" / path).parent, [row])
    (tmp_path / "trades" / "empty.csv.gz").touch()
    outcomes = get_outcomes_by_file(
        ingest_folder(warehouse, TRADE_FEED, str(tmp_path / "trades")), "stored_rows"
    )
    assert outcomes == dict.fromkeys(paths, ("loaded", 1)) | {
        "trades/empty.csv.gz": ("failed", 0)
    }
    assert values(warehouse.trades(), "file_name") == sorted(
        row["file_name"] for row in rows
    )


def test_multiple_corrupt_files_cause_only_one_retry(warehouse, tmp_path, monkeypatch):
    large_file_rows = [
        report(f"2024-02-0{day}", id=str(7**i)) for day in (1, 2, 3) for i in range(900)
    ]
    trades_dir = write_daily_files(tmp_path / "trades", TRADE_REPORTS + large_file_rows)
    original_scan = ingest.scan
    files_per_scan = []
    # Truncate these files to simulate corruption.
    for file in (tmp_path / "trades").glob("2024-02-*"):
        file.write_bytes(file.read_bytes()[:-2000])
    monkeypatch.setattr(
        ingest,
        "scan",
        lambda *args: files_per_scan.append(len(args[2])) or original_scan(*args),
    )
    outcomes = values(ingest_folder(warehouse, TRADE_FEED, trades_dir), "outcome")
    assert (outcomes, files_per_scan) == (["failed"] * 3 + ["loaded"] * 2, [5, 2])


@pytest.mark.parametrize(
    "fatal_step", ["trades", "agg1s", "agg1d", "load_log", "publish"]
)
def test_interrupted_load_resumes_on_next_run(warehouse, tmp_path, fatal_step):
    class CrashingStore(Store):
        """Raises SimulatedCrash at `fatal_step` while loading the second file."""

        def write(self, table, *args):
            if table.name == fatal_step and self.current().folders_of(TRADES):
                raise SimulatedCrash
            return super().write(table, *args)

        def publish(self, version):
            if self.current().folders_of(TRADES) not in (
                [],
                version.folders_of(TRADES),
            ):
                raise SimulatedCrash
            super().publish(version)

    trades_dir = write_daily_files(tmp_path / "trades", TRADE_REPORTS)
    crashing_warehouse = Warehouse(warehouse.spark, warehouse.store.root)
    crashing_warehouse.store = CrashingStore(warehouse.spark, warehouse.store.root)
    with pytest.raises(SimulatedCrash):
        ingest_folder(
            crashing_warehouse, TRADE_FEED, trades_dir, LoadOptions(bytes_per_batch=1)
        )
    assert_warehouse_matches(warehouse, TRADE_REPORTS[:5])

    assert values(ingest_folder(warehouse, TRADE_FEED, trades_dir), "outcome") == [
        "loaded",
        "skipped",
    ]
    assert_warehouse_matches(warehouse, TRADE_REPORTS)
    assert warehouse.store.read(LOAD_LOG).filter("load_status = 'done'").count() == 2
    assert warehouse.store.read(QUARANTINE_TABLES["trades"]).count() == 1


def test_reload_replaces_file_rows_on_all_affected_days(warehouse, tmp_path):
    ingest_folder(
        warehouse, TRADE_FEED, write_daily_files(tmp_path / "trades", TRADE_REPORTS)
    )
    corrected_rows = [
        report("2024-01-03 09:30", 12.5),
        report("2024-01-03 09:31", exchange=99),
        report("2024-02-01 09:30", 13.0, file_name="2024-01-03.csv.gz"),
    ]
    path = f"{write_daily_files(tmp_path / 'resent', corrected_rows)}/2024-01-03.csv.gz"
    previous_bars_df = warehouse.bars(MONTHLY_BARS)
    assert reload_trade_file(warehouse, path).stored_rows == 2
    revised_bars_df = add_previous_count(warehouse.bars(MONTHLY_BARS), previous_bars_df)
    assert values(revised_bars_df, "count_before", "count") == [(0, 1), (4, 4)]
    assert_warehouse_matches(warehouse, TRADE_REPORTS[:5] + corrected_rows)
    assert values(warehouse.store.read(QUARANTINE_TABLES["trades"]), "reason") == [
        "venue"
    ]


def test_failed_reload_preserves_previous_version(warehouse, tmp_path):
    trades_dir = write_daily_files(tmp_path / "trades", TRADE_REPORTS)
    ingest_folder(warehouse, TRADE_FEED, trades_dir)
    write_daily_files(tmp_path / "trades", [report("2024-01-03", size="n/a")])
    assert reload_trade_file(warehouse, f"{trades_dir}/2024-01-03.csv.gz").problem
    assert_warehouse_matches(warehouse, TRADE_REPORTS)
