"""Load, repair and query a warehouse of US equity trades and bars."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from barwright import commands
from barwright.feeds import FEEDS
from barwright.functions.market_time import MARKET_ZONE
from barwright.operators.levels import Level
from barwright.plans.registry import JOBS
from barwright.session import build_session
from barwright.sources.manifest import DEFAULT_FOLDERS
from barwright.warehouse.loads import LoadOptions


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit status is 1 if a file failed to load or an audit found a gap."""
    options = _build_parser().parse_args(arguments)
    # No result depends on this zone. It only makes printed times and SQL literals New York times.
    options.spark = spark or build_session(
        settings={"spark.sql.session.timeZone": MARKET_ZONE.key}
    )
    return 1 if options.command(options) else 0


def _level(text: str) -> Level:
    name, _, span = text.partition("=")
    return Level(name, int(span) if span.isdigit() else span)


def _build_parser() -> ArgumentParser:
    warehouse, folders, stream, result = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse.add_argument("warehouse", help="root folder of the warehouse")
    warehouse.add_argument(
        "--rules", help="CSV file of test-symbol rules: regex,from,to"
    )
    warehouse.add_argument(
        "--whole-symbols",
        action="store_true",
        help="match those rules, or else the standard ones, against whole symbols only",
    )
    for feed, folder in DEFAULT_FOLDERS.items():
        folders.add_argument(
            f"--{feed}-dir", default=folder, help="by default %(default)s"
        )
    stream.add_argument("folder", help="the folder to watch")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = ArgumentParser(prog="barwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        about = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=shared, help=about, description=about
        )
        subparser.set_defaults(command=command)
        return subparser

    add(commands.setup, warehouse).add_argument(
        "levels",
        nargs="*",
        type=_level,
        help="NAME=SECONDS or NAME=day|week|month|quarter|year",
    )
    add(commands.files, warehouse, folders, result)
    ingest = add(commands.ingest, warehouse, folders, result)
    ingest.add_argument(
        "--files-per-batch", type=int, default=LoadOptions.files_per_batch
    )
    ingest.add_argument(
        "--bytes-per-batch", type=int, default=LoadOptions.bytes_per_batch
    )
    ingest.add_argument(
        "--keep-live", action="store_true", help="leave the live trades in place"
    )
    add(commands.reload, warehouse).add_argument("file")
    add(commands.watch, warehouse, stream)
    add(commands.live, warehouse, stream).add_argument(
        "--skip-replays", action="store_true"
    )
    monitor = add(commands.monitor, warehouse, stream)
    monitor.add_argument("kind", choices=commands.MONITORS)
    monitor.add_argument("target", help="a folder of its own for the live table")

    add(commands.purge, warehouse, result)
    compact = add(commands.compact, warehouse)
    compact.add_argument(
        "--min-batches",
        type=int,
        default=8,
        help="rewrite partitions written to this often",
    )
    compact.add_argument(
        "--spare-hours",
        type=float,
        default=24,
        help="list nothing that was written more recently",
    )
    add(commands.audit, warehouse, result)
    add(commands.totals, warehouse, result)

    bars = add(commands.bars, warehouse, result)
    bars.add_argument("level", help="such as agg1m")
    bars.add_argument("--tickers", nargs="+")
    bars.add_argument(
        "--start", type=datetime.fromisoformat, help="New York time, included"
    )
    bars.add_argument(
        "--end", type=datetime.fromisoformat, help="New York time, excluded"
    )
    add(commands.sql, warehouse, result).add_argument("statement")

    scan = add(commands.scan, result)
    scan.add_argument("feed", choices=FEEDS)
    scan.add_argument("folder")
    scan.add_argument("quarantine", help="Parquet folder for the malformed records")
    try_rules = add(commands.try_rules, result)
    try_rules.add_argument("rules", help="CSV file of test-symbol rules: regex,from,to")
    try_rules.add_argument("data_dir")
    run = add(commands.run, result)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.formatter_class = RawDescriptionHelpFormatter
    run.epilog = "\n".join(
        f"{name:27}{job.__doc__}" for name, job in sorted(JOBS.items())
    )
    return parser
