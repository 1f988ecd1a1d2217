"""Tests for listing and parsing daily CSV files. All file contents, including corrupt ones, are synthetic."""

from datetime import date

from barwright.feeds import TICKER_FEED, TRADE_FEED
from barwright.sources import csv_scan
from barwright.sources.manifest import add_load_order, list_files
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.builders import report, make_snapshot, values, write_daily_files, write_gzip

HEADER = ",".join(TRADE_FEED.columns)
RECORD = "AAA,[12],0,4,7,1,10.5,2,3,100,1,12,4"


def scan_csv_folder(spark, folder, feed=TRADE_FEED):
    files_df = list_files(spark, {feed.name: str(folder)})
    return csv_scan.scan(spark, feed, csv_scan.read_headers(spark, files_df.collect()))


def test_manifest_lists_files_recursively_ordered_by_name(spark, tmp_path):
    names = [
        "z/2024-01-02.csv.gz",
        "a/2024-01-03.csv.gz",
        "k=v/2024-01-03.csv.gz",
        "latest.csv.gz",
    ]
    for name in [*names, "notes.txt", "2024-01-04.CSV.GZ", "2024-01-05.csv.gz.tmp"]:
        write_gzip(tmp_path / name, HEADER)
    manifest_df = add_load_order(list_files(spark, {"trades": str(tmp_path)}))
    dates = [date(2024, 1, 2), date(2024, 1, 3), date(2024, 1, 3), None]
    assert values(
        manifest_df, "load_order", "file_path", "file_date", "size_bytes"
    ) == [
        (
            load_order,
            f"file:{tmp_path / name}",
            file_date,
            (tmp_path / name).stat().st_size,
        )
        for load_order, (name, file_date) in enumerate(zip(names, dates), start=1)
    ]


def test_missing_or_empty_folder_returns_no_files(spark, tmp_path):
    folders = {"trades": str(tmp_path), "tickers": str(tmp_path / "missing")}
    assert list_files(spark, folders).isEmpty()
    assert scan_csv_folder(spark, tmp_path).isEmpty()


def test_resolves_columns_by_name_and_ignores_extra_columns(spark, tmp_path):
    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    write_gzip(tmp_path / "plain.csv.gz", f"{HEADER}\n{RECORD}\n")
    write_gzip(
        tmp_path / "reversed.csv.gz",
        f"{reverse_fields(HEADER)}\n{reverse_fields(RECORD)}\n",
    )
    write_gzip(
        tmp_path / "extra.csv.gz", f'"a\nnote",{HEADER},price,PRICE\nx,{RECORD},y,z\n'
    )
    write_gzip(tmp_path / "windows.csv.gz", f"{HEADER}\r\n{RECORD}\r\n")
    write_gzip(tmp_path / "bare.csv.gz", f"{HEADER}\n")
    expected = (None, "AAA", [12], 0, 4, "7", 1, 10.5, 2, 3, 100.0, 1, 12, 4)
    assert (
        values(scan_csv_folder(spark, tmp_path), "problem", *TRADE_FEED.columns)
        == [expected] * 4
    )


def test_empty_fields_default_to_zero_values_unless_nullable(spark, tmp_path):
    write_gzip(tmp_path / "a.csv.gz", "\n".join([HEADER, "," * 12, '"",' * 12 + '""']))
    expected = (None, "", [], None, 0, "", 0, 0.0, 0, 0, 0.0, 0, None, 0)
    assert (
        values(scan_csv_folder(spark, tmp_path), "problem", *TRADE_FEED.columns)
        == [expected] * 2
    )


def test_values_are_parsed_strictly(spark, tmp_path):
    valid_values = {
        "conditions": ["[]", "12,37", "[1, 300]"],
        "price": ["1e-4", "-.5", "NaN", "-inf"],
    }
    invalid_values = {
        "conditions": ["[12", "[1,,2]", "[1,]", "[x]", "[40000]", "1.5"],
        "exchange": ["4.0", " 4", "32768", "٤"],
        "sip_timestamp": [str(2**63)],
        "price": ["1.5d", "0x1p3", "1 ", "1\n"],
    }
    rows = [
        report(id=expected_error, **{column: raw_value})
        for values_by_column, error_template in (
            (valid_values, "none"),
            (invalid_values, "bad value in {}"),
        )
        for column, raw_values in values_by_column.items()
        for expected_error in [error_template.format(column)]
        for raw_value in raw_values
    ]
    records_df = scan_csv_folder(spark, write_daily_files(tmp_path, rows)).fillna(
        "none"
    )
    assert values(records_df, "id", "problem") == sorted(
        (row["id"], row["id"]) for row in rows
    )


def test_quarantines_malformed_records_with_raw_text_and_path(spark, tmp_path):
    malformed = [f"{RECORD},", RECORD[:-2], RECORD.replace("10.5", " ten ")]
    bad_records_path = write_gzip(
        tmp_path / "in/a.csv.gz", "\n".join([HEADER, RECORD, *malformed])
    )
    bad_header_path = write_gzip(
        tmp_path / "in/b.csv.gz", f"{HEADER.replace('tape', 'Tape')}\n{RECORD}\n"
    )
    bad_gzip_path = tmp_path / "in/c.csv.gz"
    bad_gzip_path.write_text("not gzip")
    quarantine_dir = str(tmp_path / "quarantine")
    assert (
        csv_scan.read_folder(
            spark, TRADE_FEED, str(tmp_path / "in"), quarantine_dir
        ).count()
        == 1
    )
    assert set(
        values(spark.read.parquet(quarantine_dir), "file_path", "record", "problem")
    ) == {
        (f"file:{bad_records_path}", malformed[0], "wrong number of fields"),
        (f"file:{bad_records_path}", malformed[1], "wrong number of fields"),
        (f"file:{bad_records_path}", malformed[2], "bad value in price"),
        (f"file:{bad_header_path}", RECORD, "header lacks tape"),
        (f"file:{bad_gzip_path}", None, "no readable header"),
    }


def test_free_text_fields_round_trip(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        '"',
        '""',
        '\\"',
        "\n",
        "\r",
        "#hash",
        "\\N",
        "null",
        "\0,",
        "é" * 50_000,
    ]
    rows = [
        make_snapshot(text, "2024-01-02", active="true", description=text)
        for text in texts
    ]
    records_df = scan_csv_folder(
        spark, write_daily_files(tmp_path, rows, TICKER_FEED), TICKER_FEED
    )
    expected = [(text, text, None) for text in sorted(texts)]
    assert values(records_df, "ticker", "description", "problem") == expected


def test_glob_and_url_characters_in_paths_are_treated_literally(spark, tmp_path):
    path = write_gzip(
        tmp_path / "in [1]" / "a+b %20{c}*ü.csv.gz", f"{HEADER}\n{RECORD}\n"
    )
    records_df = scan_csv_folder(spark, path.parent)
    assert values(records_df, "file_path", "file_name") == [(f"file:{path}", path.name)]


def test_large_file_is_parsed_across_multiple_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_scan, "PACKED_BYTES_PER_TASK", 100)
    rows = [report(sequence_number=i) for i in range(500)]
    records_df = scan_csv_folder(spark, write_daily_files(tmp_path, rows))
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert values(records_df, "sequence_number") == list(range(500))


def test_small_files_are_not_shuffled_with_large_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_scan, "PACKED_BYTES_PER_TASK", 1000)
    rows = [report(sequence_number=i) for i in range(2000)]
    rows += [report("2024-01-03 09:30", sequence_number=i) for i in range(2000, 2040)]
    records_df = scan_csv_folder(spark, write_daily_files(tmp_path, rows))
    partition_files = values(
        records_df.selectExpr("file_name", "spark_partition_id()").distinct(),
        "file_name",
    )
    assert (
        partition_files.count("2024-01-02.csv.gz") > 1
        and partition_files.count("2024-01-03.csv.gz") == 1
    )
    assert values(records_df, "sequence_number") == list(range(2040))
