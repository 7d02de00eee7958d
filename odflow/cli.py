"""Build and publish origin-destination mobility networks from device pings."""

from __future__ import annotations

import argparse
import csv
import logging
import os
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from odflow.analytics.contacts import write_contact_network
from odflow.analytics.devices import write_device_sample
from odflow.analytics.positions import remove_position_spikes
from odflow.analytics.privacy import write_pseudonymised
from odflow.catalogue import all_queries
from odflow.filesystem import Folder
from odflow.functions import naming
from odflow.functions.clock import UTC, date_range, parse_window
from odflow.jobs import export, late, load, publish, requests
from odflow.session import build_session
from odflow.sources.archive import scan_date_range
from odflow.sources.tables import read_pings, read_table, with_date
from odflow.streaming import landing, networks, presence, sessions
from odflow.streaming.runner import read_ping_stream

EXIT_FAILED_DAYS = 1
EXIT_BAD_ARGUMENTS = 2
PREVIEW_ROWS = 200

FILE_KINDS = {
    "matrix": naming.MATRIX_FILES,
    "window": naming.WINDOW_FILES,
    "zone": naming.ZONE_FILES,
    "municipal": naming.MUNICIPAL_FILES,
}
STREAMS = {
    "landing": landing.start_landing,
    "municipal-network": networks.start_municipal_network,
    "endpoint-flows": networks.start_endpoint_flows,
    "area-presence": presence.start_area_presence,
    "device-sessions": sessions.start_device_sessions,
    "surge-alerts": presence.start_surge_alerts,
}

Option = Callable[[argparse.ArgumentParser], object]
CommandResult = Sequence[publish.DayReport] | DataFrame | None


def option(*flags: str, **kwargs) -> Option:
    """Define a reusable CLI option. Accepts the same arguments as `add_argument`."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


DATE = option("-d", "--date", required=True, help="day to process, yyyy-mm-dd")
DATE_END = option(
    "-D", "--date_end", "--date-end", help="last day of a range, inclusive"
)
DATASET = option(
    "-db", "--dataset", required=True, help="root of the year=/month=/day= folders"
)
OUTPUT = option("-o", "--output", required=True, help="folder to write to")
ZONES = option(
    "-l", "--location", required=True, help="CSV of zones, with a CVEGEO column"
)
DWELL = option(
    "-w", "--dwell", required=True, type=int, help="seconds that a move must exceed"
)
TAG = option(
    "-sf", "--suffix", "--tag", default="", help="tag to put in front of the file names"
)
TIME_ZONE = option(
    "--tz", default=UTC, help="time zone of clocks and bands (default: UTC)"
)
LEGACY_KEYS = option(
    "--legacy-keys", action="store_true", help="write 2004 for the key 02004"
)
INPUT = option("-i", "--input", required=True, help="file or folder to read")
TABLES = option("--tables", required=True, help="folder of <name>.parquet tables")
NETWORK_OPTIONS = (DATASET, OUTPUT, DWELL, TAG, TIME_ZONE)

_COMMANDS: list[
    tuple[Callable[[SparkSession, Namespace], CommandResult], Sequence[Option]]
] = []


def command(*options: Option) -> Callable:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(handler: Callable) -> Callable:
        _COMMANDS.append((handler, options))
        return handler

    return register


def _get_job_args(args: Namespace) -> tuple:
    return args.dataset, date_range(args.date, args.date_end), args.output


def _read_stored_pings(spark: SparkSession, args: Namespace) -> DataFrame:
    pings = scan_date_range(
        spark, args.dataset, args.date, args.date_end, skip_missing=True
    )
    return pings.drop("date")


def _get_network_options(args: Namespace) -> dict:
    return {"dwell": args.dwell, "tag": args.suffix, "tz": args.tz}


@command(DATE, DATE_END, DATASET, OUTPUT, TIME_ZONE, LEGACY_KEYS)
def endpoint_matrix(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish the first-to-last-ping municipal OD matrix for each time band."""
    pad_state = not args.legacy_keys
    return publish.publish_endpoint_matrices(
        spark, *_get_job_args(args), tz=args.tz, pad_state=pad_state
    )


@command(
    option("-s", "--start", dest="date", required=True, help="first day, yyyy-mm-dd"),
    option("-e", "--end", dest="date_end", required=True, help="last day, inclusive"),
    *(DATASET, OUTPUT, TIME_ZONE, LEGACY_KEYS),
)
def backfill(spark: SparkSession, args: Namespace) -> CommandResult:
    """Backfill endpoint matrices for a date range, continuing if a day fails."""
    pad_state = not args.legacy_keys
    return publish.backfill_endpoint_matrices(
        spark, *_get_job_args(args), tz=args.tz, pad_state=pad_state
    )


@command(
    DATE,
    DATE_END,
    option("-t", "--time", required=True, help="hh:mm-hh:mm"),
    ZONES,
    *NETWORK_OPTIONS,
)
def window_network(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish the network of moves between listed zones within a time-of-day window."""
    filters = {"window": parse_window(args.time), "zone_csv": args.location}
    return publish.publish_window_networks(
        spark, *_get_job_args(args), **filters, **_get_network_options(args)
    )


@command(DATE, DATE_END, ZONES, *NETWORK_OPTIONS)
def zone_network(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish the network of moves between listed zones for each time band."""
    settings = {"zone_csv": args.location, **_get_network_options(args)}
    return publish.publish_zone_networks(spark, *_get_job_args(args), **settings)


@command(DATE, DATE_END, *NETWORK_OPTIONS)
def municipal_network(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish the network of moves between all municipalities for each time band."""
    return publish.publish_municipal_networks(
        spark, *_get_job_args(args), **_get_network_options(args)
    )


@command(
    *NETWORK_OPTIONS,
    option("--stop-after", type=int, help="most days to export in this run"),
)
def export_all(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish municipal networks for every day whose output is missing or stale."""
    settings = {"stop_after": args.stop_after, **_get_network_options(args)}
    return export.export_municipal_networks(
        spark, args.dataset, args.output, **settings
    )


@command(TABLES, OUTPUT)
def serve_requests(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish a network for each valid row of the window_requests table."""
    window_requests, zones = (
        read_table(spark, args.tables, t) for t in ("window_requests", "zone_list")
    )
    return requests.serve_requests(
        window_requests, zones, read_pings(spark, args.tables), args.output
    ).report


@command(INPUT, DATASET, TIME_ZONE)
def load_pings(spark: SparkSession, args: Namespace) -> CommandResult:
    """Load raw pings, overwriting the affected date partitions, and report data quality issues."""
    return load.load_pings(
        spark.read.parquet(args.input), args.dataset, args.tz
    ).orderBy("date")


@command(INPUT, *NETWORK_OPTIONS)
def rerun_late(spark: SparkSession, args: Namespace) -> CommandResult:
    """Add late-arriving pings to the archive and republish municipal networks for the affected days."""
    pings = spark.read.parquet(args.input)
    return late.rerun_late_days(
        pings, args.dataset, args.output, **_get_network_options(args)
    )


@command(
    INPUT,
    DATASET,
    option("--quarantine", required=True, help="archive for rejected rows"),
)
def upsert_late(spark: SparkSession, args: Namespace) -> CommandResult:
    """Upsert late-arriving pings and corrections into the archive."""
    days = late.upsert_late_pings(
        spark.read.parquet(args.input), args.dataset, args.quarantine
    )
    return [publish.DayReport(day, publish.OK) for day in days]


@command(DATE, DATE_END, DATASET, OUTPUT)
def remove_spikes(spark: SparkSession, args: Namespace) -> CommandResult:
    """Copy a date range to a new archive, dropping position fixes that imply impossible speeds."""
    spikes = remove_position_spikes(_read_stored_pings(spark, args), args.output)
    return spikes.selectExpr(
        "count(*) as n_spikes", "count(distinct caid) as n_devices"
    )


@command(DATE, DATE_END, DATASET, OUTPUT, option("--share", type=float, default=0.1))
def sample_devices(spark: SparkSession, args: Namespace) -> CommandResult:
    """Copy all pings from a deterministic sample of devices to a new archive for test runs."""
    sampled_devices = write_device_sample(
        _read_stored_pings(spark, args), args.output, args.share
    )
    return sampled_devices.selectExpr(
        "count(*) as n_devices", "sum(n_pings) as n_pings"
    )


@command(
    *(DATE, DATE_END, DATASET, OUTPUT),
    option(
        "--secret-variable",
        default="ODFLOW_SECRET",
        help="environment variable to read",
    ),
)
def pseudonymise(spark: SparkSession, args: Namespace) -> CommandResult:
    """Copy days into another archive, with ids that change daily and without positions."""
    if Folder(spark, args.output).location() == Folder(spark, args.dataset).location():
        raise ValueError("the copy cannot take the place of the original pings")
    if not (secret := os.environ.get(args.secret_variable)):
        raise ValueError(
            f"put the secret in the environment variable {args.secret_variable}"
        )
    write_pseudonymised(_read_stored_pings(spark, args), secret, args.output)
    pseudonymised_pings = scan_date_range(
        spark, args.output, args.date, args.date_end, skip_missing=True
    )
    return pseudonymised_pings.groupBy("date").count().orderBy("date")


@command(
    *(DATE, DATE_END, DATASET, OUTPUT),
    option("--metres", type=float, default=100, help="greatest distance of a contact"),
    option(
        "--seconds", type=int, default=300, help="greatest time between its two pings"
    ),
)
def contact_network(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write each day's proximity contacts between device pairs to a new table."""
    limits = {"metres": args.metres, "seconds": args.seconds}
    devices = write_contact_network(
        with_date(_read_stored_pings(spark, args)), args.output, **limits
    )
    return devices.selectExpr(
        "count(*) as n_device_days", "sum(n_contacts) div 2 as n_pairs"
    )


@command(INPUT, OUTPUT, option("--kind", required=True, choices=FILE_KINDS))
def import_published(spark: SparkSession, args: Namespace) -> CommandResult:
    """Import a directory of published CSV files into a single Parquet table."""
    table = load.import_published(spark, args.input, FILE_KINDS[args.kind], args.output)
    return table.groupBy("date").count().orderBy("date")


@command(
    option("job", choices=STREAMS),
    INPUT,
    option("--store", required=True, help="folder for the job's checkpoint and tables"),
    option(
        "--every", help="interval such as '5 minutes'; without it, catch up and stop"
    ),
    option("--files-per-batch", type=int, help="most files to take in one batch"),
    option("--zone-list", help="Parquet table of cvegeo and area, for area-presence"),
)
def stream(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a streaming job on a directory of incoming ping files."""
    start_stream = STREAMS[args.job]
    if start_stream is presence.start_area_presence:
        if not args.zone_list:
            raise ValueError("area-presence needs --zone-list")
        start_stream = partial(
            start_stream, zone_list=spark.read.parquet(args.zone_list)
        )
    pings = read_ping_stream(spark, args.input, args.files_per_batch)
    start_stream(pings, args.store, args.every).awaitTermination()


@command(
    option("name", help="one of the names that `odflow list` shows"),
    TABLES,
    option(
        "-o",
        "--output",
        help="new Parquet table to write; without it, show the first rows",
    ),
)
def query(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a built-in query against a directory of tables."""
    queries = all_queries()
    if args.name not in queries:
        raise ValueError(
            f"there is no query {args.name!r}; `odflow list` shows them all"
        )
    result = queries[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(prog="odflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    for handler, options in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def _print_day_reports(reports: Sequence[publish.DayReport]) -> int:
    for report in reports:
        device_summary = f"{report.total_caid} devices" if report.total_caid else None
        print(
            *filter(None, [report.date, report.status, device_summary, report.error]),
            sep="  ",
        )
        for file in report.files:
            print(f"    {file.name}  {file.n_rows} rows")
        for name in report.withdrawn:
            print(f"    {name}  withdrawn")
        for name in report.remaining:
            print(f"    {name}  remains from an earlier run")
    statuses = {report.status for report in reports}
    return (
        EXIT_FAILED_DAYS
        if publish.FAILED in statuses or statuses == {publish.MISSING}
        else 0
    )


def _print_table(df: DataFrame) -> None:
    """Print every row as tab-separated text, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 0 on success, 1 if a day failed or none was found, and 2 on invalid input."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in all_queries().items():
            print(f"{name:30}{query_fn.__doc__}")
        return 0
    logging.basicConfig(format="odflow: %(message)s")
    logging.getLogger("odflow").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(), args)
    except (FileNotFoundError, ValueError) as error:
        print(f"odflow: {error}", file=sys.stderr)
        return EXIT_BAD_ARGUMENTS if isinstance(error, ValueError) else EXIT_FAILED_DAYS
    if isinstance(result, DataFrame):
        _print_table(result)
        return 0
    return _print_day_reports(result or [])
