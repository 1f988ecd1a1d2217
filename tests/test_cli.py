"""End-to-end tests for the CLI, using synthetic input files."""

from itertools import count

import pytest

from barwright.cli import main
from barwright.commands import MONITORS
from tests.builders import (
    make_message,
    make_raw_df,
    report,
    values,
    write_daily_files,
    write_gzip,
)

TRADE_REPORTS = [
    report(),
    report("2024-01-03 10:00", 11.0),
    report(price=50.0, ticker="CBOE"),
]


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


@pytest.fixture
def result(spark, run, tmp_path):
    output_paths = (str(tmp_path / f"output-{i}") for i in count())

    def run_and_read_output(*args):
        output_path = next(output_paths)
        assert run(*args, "--output", output_path) == 0
        return spark.read.parquet(output_path)

    return run_and_read_output


@pytest.fixture
def folders(tmp_path):
    trades_dir = write_daily_files(tmp_path / "trades", TRADE_REPORTS)
    return ["--trades-dir", trades_dir, "--tickers-dir", tmp_path / "missing"]


@pytest.fixture
def inbox(spark, tmp_path):
    messages = [
        make_message(1, "2024-01-04 09:30"),
        make_message(2, "2024-01-04 10:00", None, 12.0),
    ]
    make_raw_df(spark, "live_trades", messages).write.parquet(str(tmp_path / "inbox"))
    return tmp_path / "inbox"


def test_warehouse_lifecycle(run, result, folders, inbox, tmp_path):
    root = tmp_path / "warehouse"
    trades_dir = tmp_path / "trades"
    assert run("setup", root, "five=300", "agg1d=day") == 0
    assert values(result("files", root, *folders), "load_order", "attempts") == [
        (1, 0),
        (2, 0),
    ]
    assert values(
        result("ingest", root, "--whole-symbols", *folders), "stored_rows"
    ) == [1, 2]
    assert values(
        result("bars", root, "five", "--start", "2024-01-03T10:00"), "close"
    ) == [11.0]

    write_daily_files(
        trades_dir, [report("2024-01-03 10:00", 11.5), report("2024-01-05", 13.0)]
    )
    assert run("live", root, inbox) == run("watch", root, trades_dir) == 0
    assert run("reload", root, trades_dir / "2024-01-03.csv.gz") == 0
    assert result("purge", root).isEmpty()
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text("regex,from,to\nCBO,,\n")
    assert values(result("purge", root, "--rules", rules_path), "ticker") == ["CBOE"]
    assert run("compact", root, "--min-batches", 2) == run("audit", root) == 0
    assert values(result("sql", root, "SELECT * FROM agg1d"), "close") == [
        10.0,
        11.5,
        12.0,
        13.0,
    ]
    assert values(result("totals", root), "stored_rows", "bars") == [(1, 1)] * 3 + [
        (2, 1)
    ]

    write_gzip(trades_dir / "2024-01-08.csv.gz", "ticker\n")
    assert run("ingest", root, *folders) == 1


def test_each_monitor_writes_output_table(spark, run, folders, inbox, tmp_path):
    root = tmp_path / "warehouse"
    assert run("ingest", root, *folders) == 0
    for monitor_name in MONITORS:
        assert run("monitor", root, inbox, monitor_name, tmp_path / monitor_name) == 0
        output_files = [
            str(path) for path in (tmp_path / monitor_name).glob("[!_]*/**/*.parquet")
        ]
        assert "AAA" in values(
            spark.read.schema("ticker string").parquet(*output_files), "ticker"
        )


def test_scan_output_is_valid_input_for_try_rules_and_jobs(
    run, result, folders, tmp_path, capsys
):
    raw_dir = tmp_path / "raw"
    scan_args = ["scan", "trades", tmp_path / "trades", tmp_path / "quarantine"]
    assert run(*scan_args, "--output", raw_dir / "raw_trades.parquet") == 0
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text("regex,from,to\n[AC],,2024-01-03\nCBO,,\nIDLE,,\n")
    rule_matches = values(
        result("try-rules", rules_path, raw_dir),
        "regex",
        "trades",
        "tickers",
        "sole_trades",
    )
    assert rule_matches == [("CBO", 1, 1, 0), ("IDLE", 0, 0, 0), ("[AC]", 2, 2, 1)]

    assert run("run", "bars_1y", raw_dir) == 0
    stdout = capsys.readouterr().out
    assert "AAA" in stdout and "CBOE" not in stdout
