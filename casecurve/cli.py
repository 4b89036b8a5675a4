"""Command-line interface with one subcommand per schedulable job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casecurve.functions.dates import PUBLICATION_PERIOD, Period
from casecurve.jobs import publish
from casecurve.jobs.corrections import report_revisions_merge
from casecurve.jobs.ingest import DeliveryStore
from casecurve.jobs.load import report_validation
from casecurve.jobs.name_repair import report_name_repair
from casecurve.jobs.nightly import OPEN_ENDED_PERIOD, ReportStore, run_nightly
from casecurve.jobs.refresh import (
    CASE_TREND_FIELDS,
    backfill_month,
    refresh_until,
    open_rate_trend_table,
)
from casecurve.jobs.upkeep import published_table_retention
from casecurve.plans.population import compute_county_populations
from casecurve.plans.runs import RETENTION_DAYS
from casecurve.query_index import QUERIES
from casecurve.session import build_session
from casecurve.sinks.catalog import load_table
from casecurve.sinks.database import Database
from casecurve.sinks.dated_table import TARGET_FILE_BYTES, DatedTable, read_dated_table
from casecurve.sinks.registry import FolderRegistry
from casecurve.sources.csv_text import read_report_files
from casecurve.sources.schemas import SCHEMAS
from casecurve.sources.tables import Tables, TablesWithStoredReports
from casecurve.streaming.rates import CountyMetrics, ThresholdAlerts
from casecurve.streaming.sums import ArrivalWindows, DailyCounts
from casecurve.streaming.versions import CurrentRevisions, ReportDedup

_PUBLICATIONS = {
    "metro": publish.publish_metro,
    "counties": publish.publish_counties,
    "areas": publish.publish_areas,
    "counts": publish.publish_counts,
}
_BASIC_STREAMS = {
    "daily-counts": DailyCounts,
    "arrival-windows": ArrivalWindows,
    "report-dedup": ReportDedup,
    "current-revisions": CurrentRevisions,
}
_RATE_STREAMS = {"county-metrics": CountyMetrics, "threshold-alerts": ThresholdAlerts}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("casecurve").setLevel(logging.INFO)
    args.run(build_session(f"casecurve {args.command}", hive=args.hive), args)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """run a query, and show its first rows or write them all"""
    _write_or_show(QUERIES[args.name](spark, args.input), args.output)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """run a Spark SQL statement over the input tables"""
    _write_or_show(Tables(spark, args.input).sql(args.statement), args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """publish a table named for this run, and register it"""
    job = (
        _PUBLICATIONS[args.what]
        if args.what
        else partial(publish.publish_area, area=args.area)
    )
    period = Period(args.first, args.last)
    tables = Tables(spark, args.input)
    if args.reports:
        tables = TablesWithStoredReports(spark, args.input, args.reports, period)
    print(
        job(tables, _build_publisher(spark, args), args.clock or datetime.now(), period)
    )


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """load reports, delivered files and revisions into a store, and publish the county metrics from it"""
    inputs = Tables(spark, args.input)
    store = ReportStore(spark, args.store)
    period = Period(args.first, args.last)
    print(
        run_nightly(
            inputs,
            store,
            period,
            _build_publisher(spark, args),
            args.clock or datetime.now(),
        )
    )


def _build_publisher(spark: SparkSession, args: Namespace) -> publish.Publisher:
    if args.folder:
        publisher = publish.Publisher.to_folder(spark, args.folder)
    else:
        publisher = publish.Publisher.to_database(Database.configured(spark))
    registry = (
        FolderRegistry(spark, args.registry) if args.registry else publisher.registry
    )
    return replace(publisher, registry=registry, once=args.once)


def _retire(spark: SparkSession, args: Namespace) -> None:
    """store the registry without its expired entries, and the list of published tables to drop"""
    published_table_retention(spark, args.input, args.keep_days, args.output).groupBy(
        "status"
    ).count().show()


def _repair_names(spark: SparkSession, args: Namespace) -> None:
    """write the reports with place names in their standard spelling"""
    report_name_repair(spark, args.input, args.output).groupBy(
        "repaired"
    ).count().show()


def _load_catalog(spark: SparkSession, args: Namespace) -> None:
    """load input tables into a catalog database"""
    for name in args.tables:
        load_table(Tables(spark, args.input).read(name), args.database, name)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """load delivered CSV files, quarantining invalid files and lines"""
    deliveries = (
        read_report_files(spark, args.input)
        if args.loose_files
        else Tables(spark, args.input).deliveries
    )
    DeliveryStore(spark, args.store).load(deliveries)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """split the reports into valid and quarantined rows"""
    report_validation(spark, args.input, args.output).groupBy("reason").count().show()


def _merge_revisions(spark: SparkSession, args: Namespace) -> None:
    """merge corrections and withdrawals into a stored table of reports"""
    report_revisions_merge(spark, args.input, args.table)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """add the reports that have arrived since the last refresh to the stored county metrics"""
    tables = Tables(spark, args.input)
    table = open_rate_trend_table(spark, args.table)
    refresh_until(
        table,
        tables.reports,
        compute_county_populations(tables.census, tables.labels),
        args.until,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """recompute months of a stored table of new cases"""
    table = DatedTable(spark, args.table, CASE_TREND_FIELDS)
    for month in args.months:
        backfill_month(table, Tables(spark, args.input).reports, month)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """keep a stored table current from the Parquet files that land in a folder"""
    if args.job in _RATE_STREAMS:
        if not args.input:
            raise SystemExit(f"casecurve stream {args.job}: --input is required")
        tables = Tables(spark, args.input)
        job = _RATE_STREAMS[args.job](
            spark, args.state, compute_county_populations(tables.census, tables.labels)
        )
    else:
        job = _BASIC_STREAMS[args.job](spark, args.state)
    job.start(
        args.landing, interval=args.interval, max_files=args.max_files
    ).awaitTermination()


def _export(spark: SparkSession, args: Namespace) -> None:
    """show a stored table, or write it out as plain Parquet"""
    period = (
        Period(args.first or date.min, args.last or date.max)
        if args.first or args.last
        else None
    )
    _write_or_show(read_dated_table(spark, args.table, period), args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """compact the small files of a stored table, and list the folders that it no longer needs"""
    DatedTable.open(spark, args.table).compact(args.target_bytes)
    _list_unused_folders(spark, args)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """list the folders that a stored table no longer needs"""
    for folder in DatedTable.open(spark, args.table).unused_folders():
        print(folder)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="casecurve", description="Epidemic case curves on Spark."
    )
    parser.add_argument(
        "--hive",
        action="store_true",
        help="use a Hive-compatible metastore as the catalog",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        reads_input: bool = True,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if reads_input:
            subparser.add_argument(
                "--input",
                required=True,
                help="folder of <table>.parquet, or catalog:<database>",
            )
        return subparser.add_argument

    add_argument = add_command("query", _run_query)
    add_argument(
        "name", choices=QUERIES, metavar="NAME", help="a name from 'casecurve list'"
    )
    add_argument("--output", help="a new folder for the result")

    add_argument = add_command("sql", _run_sql)
    add_argument(
        "statement", help="with tables in braces: SELECT count(*) FROM {daily_reports}"
    )
    add_argument("--output", help="a new folder for the result")

    add_argument = add_command("publish", _publish)
    target_group = subparsers.choices["publish"].add_mutually_exclusive_group(
        required=True
    )
    target_group.add_argument("what", nargs="?", choices=_PUBLICATIONS)
    target_group.add_argument(
        "--area", help="publish this one area of the area_rules table"
    )
    add_argument(
        "--reports",
        help="take the reports from this stored table, and not from the input",
    )
    _add_publishing_options(add_argument, PUBLICATION_PERIOD)

    add_argument = add_command("nightly", _nightly)
    add_argument(
        "--store",
        required=True,
        help="the folder of the stored reports, deliveries and revisions",
    )
    _add_publishing_options(add_argument, OPEN_ENDED_PERIOD)

    add_argument = add_command("retire", _retire)
    add_argument(
        "--output",
        required=True,
        help="the folder of the stored tables registry and to_drop",
    )
    add_argument(
        "--keep-days",
        type=int,
        default=RETENTION_DAYS,
        help="how long a replaced table stays (%(default)s)",
    )

    add_argument = add_command("repair-names", _repair_names)
    add_argument(
        "--output", required=True, help="a folder without a daily_reports.parquet"
    )

    add_argument = add_command("load-catalog", _load_catalog)
    add_argument("tables", nargs="+", choices=SCHEMAS, metavar="TABLE")
    add_argument("--database", required=True)

    add_argument = add_command("ingest", _ingest)
    add_argument(
        "--store",
        required=True,
        help="the folder of the loaded reports, the quarantine and the ledger",
    )
    add_argument(
        "--loose-files",
        action="store_true",
        help="the input is a folder of *.csv files",
    )

    add_argument = add_command("validate", _validate)
    add_argument("--output", required=True, help="a new folder for both parts")

    add_argument = add_command("merge-revisions", _merge_revisions)
    add_argument("--table", required=True, help="the folder of the stored table")

    add_argument = add_command("refresh", _refresh)
    add_argument("--table", required=True, help="the folder of the stored table")
    add_argument(
        "--until",
        required=True,
        type=datetime.fromisoformat,
        help="take reports that arrived before this (UTC)",
    )

    add_argument = add_command("backfill", _backfill)
    add_argument("months", nargs="+", type=_parse_month, metavar="YYYY-MM")
    add_argument("--table", required=True, help="the folder of the stored table")

    add_argument = add_command("stream", _stream, reads_input=False)
    add_argument("job", choices=[*_BASIC_STREAMS, *_RATE_STREAMS])
    add_argument(
        "--input",
        help=f"where the census and the labels are; needed by {' and '.join(_RATE_STREAMS)}",
    )
    add_argument("--landing", required=True, help="the folder to watch")
    add_argument(
        "--state", required=True, help="the folder of the job's checkpoint and tables"
    )
    add_argument(
        "--interval", help="keep running, with a batch this often, such as '10 minutes'"
    )
    add_argument("--max-files", type=int, help="the most files to take in one batch")

    add_argument = add_command("export", _export, reads_input=False)
    add_argument("--table", required=True, help="the folder of the stored table")
    add_argument("--output", help="a new folder for its rows")
    add_argument("--first", type=date.fromisoformat, help="first date to read")
    add_argument("--last", type=date.fromisoformat, help="last date to read")

    add_argument = add_command("compact", _compact, reads_input=False)
    add_argument("--table", required=True, help="the folder of the stored table")
    add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of file to aim for (%(default)s)",
    )

    add_argument = add_command("unused", _list_unused_folders, reads_input=False)
    add_argument("--table", required=True, help="the folder of the stored table")
    return parser


def _add_publishing_options(add_argument: Callable, default_period: Period) -> None:
    add_argument(
        "--folder",
        help="publish as Parquet here, and not to the database in spark.casecurve.jdbc.url",
    )
    add_argument(
        "--registry",
        help="register the run in this folder, and not beside the published tables",
    )
    add_argument(
        "--first",
        type=date.fromisoformat,
        default=default_period.first,
        help="first date (%(default)s)",
    )
    add_argument(
        "--last",
        type=date.fromisoformat,
        default=default_period.last,
        help="last date (%(default)s)",
    )
    add_argument(
        "--clock", type=datetime.fromisoformat, help="the time that names the run (now)"
    )
    add_argument(
        "--once",
        action="store_true",
        help="do not append again if this minute's table is complete",
    )
