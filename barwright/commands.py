"""CLI subcommand handlers. A truthy return value sets the exit status to 1."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from barwright.analytics.rule_review import count_rule_hits
from barwright.feeds import FEEDS, TEST_SYMBOL_RULES, TICKER_FEED, TRADE_FEED
from barwright.functions.symbol_rules import to_full_match_rules
from barwright.operators.levels import STANDARD_LEVELS
from barwright.plans.registry import JOBS
from barwright.session import checkpoint_frame
from barwright.sources.csv_scan import read_folder
from barwright.sources.manifest import add_load_order, list_files, get_pending_files
from barwright.sources.raw_tables import RawTables
from barwright.sources.rule_file import read_rule_file
from barwright.streaming import alerts, closed_bars, monitors, replays
from barwright.streaming.ingest import ingest_live, watch_folder
from barwright.streaming.runner import read_messages
from barwright.warehouse import maintenance, reports
from barwright.warehouse.catalog import Warehouse
from barwright.warehouse.ingest import ingest_folders, reload_trade_file
from barwright.warehouse.loads import LoadOptions
from barwright.warehouse.store import Store
from barwright.warehouse.tables import LOAD_LOG
from barwright.warehouse.views import SqlViews

MAX_DISPLAY_ROWS = 100

_TRACKERS = {
    "last-prices": monitors.track_last_prices,
    "rolling-vwap": monitors.track_rolling_vwap,
    "bursts": monitors.track_bursts,
}
MONITORS = ("closed-bars", "first-messages", "alerts", *_TRACKERS)


def setup(options: Namespace) -> None:
    """Build bar levels from the stored trades, replacing any existing levels."""
    _warehouse(options).set_up(options.levels or STANDARD_LEVELS)


def files(options: Namespace) -> None:
    """List the daily files in load order, with attempt counts for pending files."""
    folders = {
        TRADE_FEED.name: options.trades_dir,
        TICKER_FEED.name: options.tickers_dir,
    }
    files_df = list_files(options.spark, folders)
    pending_df = get_pending_files(files_df, _warehouse(options).store.read(LOAD_LOG))
    attempts_df = pending_df.select("file_path", "attempts")
    manifest_df = add_load_order(files_df).join(attempts_df, "file_path", "left")
    _write_or_show(manifest_df.orderBy("feed", "load_order"), options)


def ingest(options: Namespace) -> bool:
    """Ingest the daily files that have not been loaded yet."""
    load_options = LoadOptions(
        options.files_per_batch, options.bytes_per_batch, options.keep_live
    )
    report_df = ingest_folders(
        _warehouse(options), options.trades_dir, options.tickers_dir, load_options
    )
    _write_or_show(report_df.orderBy("outcome", "file_path"), options)
    return not report_df.filter("outcome = 'failed'").isEmpty()


def reload(options: Namespace) -> bool:
    """Reload a trade file, replacing the previously loaded file of the same name."""
    result = reload_trade_file(_warehouse(options), options.file)
    print(
        f"{result.file_name}: {result.problem or f'{result.stored_rows} trades stored'}"
    )
    return result.problem is not None


def watch(options: Namespace) -> None:
    """Watch a folder and ingest daily trade files as they arrive."""
    watch_folder(
        _warehouse(options), options.folder, every=options.every
    ).awaitTermination()


def live(options: Namespace) -> None:
    """Ingest live messages from Parquet files as they arrive in a folder."""
    messages_df = read_messages(options.spark, options.folder)
    warehouse = _warehouse(options)
    ingest_live(
        messages_df, warehouse, options.skip_replays, every=options.every
    ).awaitTermination()


def monitor(options: Namespace) -> None:
    """Maintain a streaming table from the messages in a folder, using a warehouse's rules."""
    warehouse = _warehouse(options)
    store = Store(options.spark, options.target)
    messages_df = read_messages(options.spark, options.folder)
    conventions = warehouse.conventions
    trigger_interval = options.every
    if options.kind == "closed-bars":
        queries = closed_bars.publish_closed_bars(
            messages_df, conventions, store.root, every=trigger_interval
        )
    elif options.kind == "first-messages":
        queries = [
            replays.start_message_deduplication(messages_df, store, trigger_interval)
        ]
    elif options.kind == "alerts":
        queries = [
            alerts.start_price_alerts(
                messages_df, warehouse, store, every=trigger_interval
            )
        ]
    else:
        queries = [
            _TRACKERS[options.kind](
                messages_df, conventions, store, every=trigger_interval
            )
        ]
    while queries:
        # Poll the queries in turn so that a failure in any of them ends the command.
        queries = [query for query in queries if not query.awaitTermination(1)]


def purge(options: Namespace) -> None:
    """Delete stored trades and snapshots that match the current test-symbol rules."""
    deleted_df = maintenance.purge_test_symbols(_warehouse(options))
    _write_or_show(
        deleted_df.groupBy("ticker").count().toDF("ticker", "deleted_trades"), options
    )


def compact(options: Namespace) -> None:
    """Drop superseded live trades, compact small files and list unused paths."""
    warehouse = _warehouse(options)
    maintenance.drop_superseded_live_trades(warehouse)
    maintenance.compact(warehouse, options.min_batches)
    for path in warehouse.store.unused_paths(timedelta(hours=options.spare_hours)):
        print(path)


def audit(options: Namespace) -> bool:
    """List the symbols and years for which a bar level does not reconcile with the trades."""
    mismatches_df = checkpoint_frame(
        reports.audit_levels(_warehouse(options)).filter("NOT consistent")
    )
    _write_or_show(mismatches_df, options)
    return not mismatches_df.isEmpty()


def totals(options: Namespace) -> None:
    """Show daily control totals for trades and bars."""
    _write_or_show(
        reports.compute_daily_totals(_warehouse(options)).orderBy("day"), options
    )


def bars(options: Namespace) -> None:
    """Query the bars of one level."""
    warehouse = _warehouse(options)
    level = warehouse.level(options.level)
    bars_df = warehouse.bars(level, options.tickers, options.start, options.end)
    _write_or_show(bars_df.orderBy("ticker", "ts"), options)


def sql(options: Namespace) -> None:
    """Run Spark SQL against the trades, tickers and agg1s through agg1y views."""
    SqlViews(_warehouse(options))
    _write_or_show(options.spark.sql(options.statement), options)


def scan(options: Namespace) -> None:
    """Read a folder of daily files as a raw table, quarantining malformed records."""
    feed = FEEDS[options.feed]
    _write_or_show(
        read_folder(options.spark, feed, options.folder, options.quarantine), options
    )


def try_rules(options: Namespace) -> None:
    """Dry-run a rule file, showing what each rule would remove from the raw trades."""
    raw_trades_df = RawTables(options.spark, options.data_dir).read("raw_trades")
    _write_or_show(
        count_rule_hits(raw_trades_df, read_rule_file(options.spark, options.rules)),
        options,
    )


def run(options: Namespace) -> None:
    """Run a built-in job on a folder of raw Parquet tables, or an analysis on a warehouse."""
    _write_or_show(JOBS[options.job](options.spark, options.data_dir), options)


def _warehouse(options: Namespace) -> Warehouse:
    """Open the warehouse with its persisted rules, unless the CLI options override them."""
    warehouse = Warehouse(options.spark, options.warehouse)
    if options.rules or options.whole_symbols:
        rules = (
            read_rule_file(options.spark, options.rules)
            if options.rules
            else TEST_SYMBOL_RULES
        )
        rules = to_full_match_rules(rules) if options.whole_symbols else rules
        warehouse.conventions = replace(warehouse.conventions, rules=rules)
    return warehouse


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
