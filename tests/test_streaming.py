"""Tests for streaming jobs, stopped and restarted after each batch of synthetic messages."""

from datetime import date

import pytest

from barwright.feeds import TRADE_FEED, Conventions
from barwright.operators.levels import DAILY_BARS
from barwright.sources.raw_tables import QUOTE_SCHEMA
from barwright.streaming import alerts, closed_bars, ingest, monitors, replays, throughs
from barwright.streaming.runner import apply_once, read_messages, start_update_query
from barwright.warehouse.ingest import ingest_folder
from barwright.warehouse.tables import QUARANTINE_TABLES
from tests.builders import (
    make_message,
    parse_timestamp,
    make_quote,
    make_raw_df,
    report,
    trades,
    values,
    write_daily_files,
)
from tests.comparison import assert_warehouse_matches

CONVENTIONS = Conventions()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends messages to an input directory and returns a stream over it."""
    input_dir = str(tmp_path / "inbox")

    def append_messages(*messages):
        make_raw_df(spark, "live_trades", messages).write.mode("append").parquet(
            input_dir
        )
        return read_messages(spark, input_dir)

    return append_messages


@pytest.fixture
def store(warehouse):
    return warehouse.store


def test_live_ingest_matches_single_batch_load(warehouse, deliver):
    first_batch = [
        make_message(1, "2024-01-03 09:30"),
        make_message(2, "2024-01-03 09:30", tape=0),
    ]
    second_batch = [
        make_message(3, "2024-01-03 09:31", "2023-05-01 10:00"),
        {**first_batch[0], "message_id": 4},
    ]
    for messages in (first_batch, second_batch):
        ingest.ingest_live(deliver(*messages), warehouse).awaitTermination()
    assert_warehouse_matches(warehouse, first_batch + second_batch)
    assert values(warehouse.store.read(QUARANTINE_TABLES["trades"]), "reason") == [
        "tape"
    ]


def test_live_ingest_can_skip_replays(warehouse, deliver):
    for message_id in (1, 2):
        stream = deliver(make_message(message_id, "2024-01-03 09:30"))
        ingest.ingest_live(stream, warehouse, skip_replays=True).awaitTermination()
    assert_warehouse_matches(warehouse, [report("2024-01-03 09:30")])


def test_batch_replayed_after_crash_is_written_exactly_once(
    warehouse, deliver, monkeypatch
):
    messages = [
        make_message(1, "2024-01-03 09:30"),
        make_message(2, "2024-01-03 09:31"),
    ]
    original_publish = warehouse.store.publish

    def publish_then_fail(version):
        original_publish(version)
        raise RuntimeError("died before Spark saved its progress")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="died before"):
        patch.setattr(warehouse.store, "publish", publish_then_fail)
        ingest.ingest_live(deliver(messages[0]), warehouse).awaitTermination()
    ingest.ingest_live(deliver(messages[1]), warehouse).awaitTermination()
    assert_warehouse_matches(warehouse, messages)


def test_stream_with_lost_checkpoint_fails_instead_of_reprocessing(spark, store):
    def noop_step(update, batch_df):
        pass

    apply_once(store, "live", noop_step, spark.range(1), batch_id=5, query_id="same")
    with pytest.raises(RuntimeError, match="is behind"):
        apply_once(
            store, "live", noop_step, spark.range(1), batch_id=0, query_id="same"
        )


def test_detects_checkpoint_lost_after_first_batch(spark, store, deliver):
    def noop_step(update, batch_df):
        pass

    apply_once(
        store, "live", noop_step, spark.range(1), batch_id=0, query_id="the lost query"
    )
    stream = deliver(make_message(1, "2024-01-03 09:30"))
    with pytest.raises(Exception, match="is behind"):
        start_update_query(stream, store, "live", noop_step, None).awaitTermination()
    other_query = start_update_query(stream, store, "other", noop_step, None)
    other_query.awaitTermination()
    assert store.current().progress["stream:other"]["query_id"] == other_query.id


def test_watch_folder_loads_hidden_files_and_retries_partial_uploads(
    warehouse, tmp_path, caplog
):
    rows = [report(id=str(7**i)) for i in range(900)]
    folder = write_daily_files(tmp_path / "trades", rows)
    file_path = tmp_path / "trades" / rows[0]["file_name"]
    full_content = file_path.read_bytes()
    file_path.write_bytes(full_content[:-2000])
    for _ in range(2):
        ingest.watch_folder(warehouse, folder).awaitTermination()
    assert caplog.text.count("cannot be read to its end") == 1

    file_path.write_bytes(full_content)
    hidden_rows = [report("2024-01-03 09:30"), report(file_name="_extra.csv.gz")]
    write_daily_files(tmp_path / "trades" / "_backfill", hidden_rows[:1])
    write_daily_files(tmp_path / "trades", hidden_rows[1:])
    for _ in range(2):
        ingest.watch_folder(warehouse, folder).awaitTermination()
        assert warehouse.trades().count() == len(rows + hidden_rows)


def test_watch_folder_loads_each_file_once(warehouse, tmp_path):
    rows = [report(f"2024-01-0{day} 09:30", float(day)) for day in (2, 3, 4)]
    folder = write_daily_files(tmp_path / "trades", rows[:1])
    ingest_folder(warehouse, TRADE_FEED, folder)
    for subdir, row in (("2024/01", rows[2]), ("", rows[1])):
        write_daily_files(tmp_path / "trades" / subdir, [row])
        ingest.watch_folder(warehouse, folder).awaitTermination()
    assert_warehouse_matches(warehouse, rows)


def test_minute_bar_is_published_once_after_allowed_lateness(spark, deliver, tmp_path):
    output_root = str(tmp_path / "live")

    def publish_and_read_bars(*messages):
        queries = closed_bars.publish_closed_bars(
            deliver(*messages), CONVENTIONS, output_root
        )
        for query in queries:
            query.awaitTermination()
        return values(
            closed_bars.read_closed_bars(spark, output_root), "close", "count"
        )

    # The second trade's timestamp is a day ahead, which must not close the first trade's bar.
    assert not publish_and_read_bars(
        make_message(1, "2024-01-03 09:30:10", None, 1.0),
        make_message(2, "2024-01-03 09:35:59", "2024-01-04 09:30", 9.0),
    )
    assert publish_and_read_bars(
        make_message(3, "2024-01-03 09:35:59.999999", "2024-01-03 09:30:20", 2.0),
        make_message(4, "2024-01-03 09:36", "2024-01-03 09:30:30", 3.0),
    ) == [(2.0, 2)]
    assert publish_and_read_bars({"received_at": parse_timestamp("2024-01-05")}) == [
        (2.0, 2),
        (9.0, 1),
    ]
    assert values(
        spark.read.parquet(f"{output_root}/{closed_bars.LATE_TRADES_FOLDER}"),
        "message_id",
    ) == [4]
    state_df = spark.read.format("statestore").load(
        f"{output_root}/_streams/{closed_bars.CLOSED_BARS_FOLDER}"
    )
    assert state_df.filter("key.ticker IS NOT NULL").isEmpty()


def test_deduplication_keeps_first_message_per_trade(store, deliver):
    batches = [
        [
            make_message(1, "2024-01-03 09:31", "2024-01-03 09:30"),
            make_message(2, "2024-01-03 09:30"),
            make_message(3, "2024-01-03 09:30", id=None, sip_timestamp=None),
        ],
        [
            make_message(4, "2025-06-01", "2024-01-03 09:30", 99.0),
            make_message(5, "2025-06-01", id=None, sip_timestamp=None),
            make_message(6, "2025-06-01", id="", sip_timestamp=None),
            make_message(7, "2025-06-01", id=None, sip_timestamp=0),
        ],
    ]
    for messages in batches:
        replays.start_message_deduplication(
            deliver(*messages), store
        ).awaitTermination()
    assert values(store.read(replays.FIRST_MESSAGES), "message_id") == [2, 3, 6, 7]


def test_late_trade_updates_daily_totals_but_not_last_price(store, deliver):
    for message_id, trade_time in enumerate(
        ["2024-01-03 10:00", "2024-01-03 09:30", "2024-01-02 15:00"], 1
    ):
        stream = deliver(
            make_message(message_id, "2024-01-03 10:01", trade_time, float(message_id))
        )
        monitors.track_last_prices(stream, CONVENTIONS, store).awaitTermination()
    last_prices = values(
        store.read(monitors.LAST_PRICES), "day", "price", "day_volume", "day_trades"
    )
    assert last_prices == [(date(2024, 1, 3), 1.0, 200, 2)]


def test_late_trade_updates_rolling_vwap_windows(store, deliver):
    for message_id, trade_time in enumerate(
        ["2024-01-03 09:33", "2024-01-03 09:30:59"], 1
    ):
        stream = deliver(
            make_message(message_id, "2024-02-01", trade_time, float(message_id))
        )
        monitors.track_rolling_vwap(stream, CONVENTIONS, store).awaitTermination()
    windows = values(monitors.read_rolling_vwap(store), "ts", "vwap")
    assert windows[0][0] == parse_timestamp("2024-01-03 09:26")
    assert [vwap for _, vwap in windows] == [2, 2, 2, 1.5, 1.5, 1, 1, 1]


def test_late_trade_merges_two_bursts_across_midnight(store, deliver):
    def track_and_read_burst_sizes(*trade_times):
        stream = deliver(
            *(make_message(1, "2024-02-01", trade_time) for trade_time in trade_times)
        )
        monitors.track_bursts(stream, CONVENTIONS, store).awaitTermination()
        return [
            count
            for _, count in values(monitors.read_bursts(store), "first_ts", "trades")
        ]

    separate_burst_times = (
        "2024-01-03 23:58:30",
        "2024-01-04 00:00:30",
        "2024-01-04 00:01:30.000001",
    )
    assert track_and_read_burst_sizes(*separate_burst_times) == [1, 1, 1]
    assert track_and_read_burst_sizes("2024-01-03 23:59:30") == [3, 1]


def test_price_alert_fires_only_on_zone_change(spark, warehouse, store, deliver):
    historical_rows = [
        report("2024-01-02 15:59", 100.0),
        report("2024-01-03 15:59", 200.0),
    ]
    warehouse.set_up([DAILY_BARS])
    warehouse.add_to_bars(trades(spark, historical_rows))
    indexed_prices = enumerate([104.0, 106.0, 107.0, 94.0, 100.0, 94.0], 1)
    live_messages = [
        make_message(message_id, "2024-01-03 10:00", None, price)
        for message_id, price in indexed_prices
    ]
    next_day_messages = [
        make_message(7, "2024-01-04 10:00", None, 94.0),
        make_message(8, "2024-01-04 10:01", "2024-01-03 11:00", 90.0),
        make_message(9, "2024-01-04 10:02", None, 1.0, ticker="NEW"),
    ]
    for messages in (live_messages[:2], live_messages[2:], next_day_messages):
        alerts.start_price_alerts(
            deliver(*messages), warehouse, store
        ).awaitTermination()
    assert values(
        store.read(alerts.PRICE_ALERTS), "message_id", "zone", "previous_close"
    ) == [
        (2, "above", 100.0),
        (4, "below", 100.0),
        (6, "below", 100.0),
        (7, "below", 200.0),
    ]


def test_price_alerts_cache_previous_closes_and_refresh_after_load(
    spark, warehouse, store, deliver, monkeypatch
):
    original_lookup = alerts._closes_before
    lookup_calls = []
    monkeypatch.setattr(
        alerts,
        "_closes_before",
        lambda *args: lookup_calls.append(1) or original_lookup(*args),
    )
    warehouse.set_up([DAILY_BARS])
    query = alerts.start_price_alerts(
        deliver(), warehouse, store, every="100 milliseconds"
    )
    try:
        for message_id, (day, close) in enumerate([(2, 100.0), (4, 1.0), (3, 200.0)]):
            warehouse.add_to_bars(
                trades(spark, [report(f"2024-01-0{day} 09:30", close)])
            )
            deliver(make_message(message_id, "2024-01-04 10:00", None, 100.0))
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(alerts.PRICE_ALERTS), "message_id", "previous_close") == [
        (2, 200.0)
    ]
    assert len(lookup_calls) == 2


def test_trade_through_detection_uses_prevailing_quote_at_trade_time(
    spark, store, deliver, tmp_path
):
    quotes_dir = str(tmp_path / "quotes")

    def detect_trade_throughs(messages, quote_rows):
        make_raw_df(spark, "raw_quotes", quote_rows).write.mode("append").parquet(
            quotes_dir
        )
        streams = deliver(*messages), read_messages(spark, quotes_dir, QUOTE_SCHEMA)
        throughs.start_trade_through_detection(
            *streams, CONVENTIONS, store
        ).awaitTermination()
        return values(
            store.read(throughs.TRADE_THROUGHS), "message_id", "quote_id", "breach"
        )

    early_trades = [
        make_message(1, "2024-01-03 10:10", None, 20.0),
        make_message(2, "2024-01-03 12:00", None, 5.0),
    ]
    assert (
        detect_trade_throughs(
            early_trades, [make_quote(1, "2024-01-03 09:30", 9.0, 11.0)]
        )
        == []
    )
    delayed_quotes = [
        make_quote(2, "2024-01-03 10:05", 21.0, 22.0),
        make_quote(3, "2024-01-03 11:00", 3.0, 4.0),
    ]
    assert detect_trade_throughs([], delayed_quotes) == [(1, 2, "below")]
    late_trades = [make_message(3, "2024-01-04", "2024-01-03 10:05", 12.0)]
    heartbeat = make_quote(None, "2024-01-04", None, None, ticker=None)
    assert detect_trade_throughs(late_trades, [heartbeat]) == [
        (1, 2, "below"),
        (2, 3, "above"),
        (3, 1, "above"),
    ]
