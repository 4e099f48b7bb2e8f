"""Run one job. A job that returns a summary prints it as JSON."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tripmart.clock import utc_now
from tripmart.operators.checks import CheckScope
from tripmart.operators.mart import LOOKBACK_DAYS
from tripmart.plans.batch_ingest import ingest_batch
from tripmart.plans.batch_withdrawal import withdraw_batch
from tripmart.plans.health_check import read_site_tables, write_health_reports
from tripmart.plans.inbox_ingest import InboxArchive, ingest_inbox
from tripmart.plans.mart_build import Mart
from tripmart.plans.meter_load import MeterWarehouse
from tripmart.plans.report_extracts import ReportExtracts
from tripmart.plans.trip_store import TripStore
from tripmart.queries.index import get_named_queries
from tripmart.session import build_session
from tripmart.sources.batches import read_inbox
from tripmart.sources.catalog import register_tables

UNHEALTHY_EXIT_CODE = 2

Job = Callable[[SparkSession, argparse.Namespace], dict | None]


def _ingest_batch(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Ingest one CSV or Parquet trip batch into Silver and Gold."""
    store = TripStore(spark, options.root)
    return ingest_batch(
        store, options.source, scope=options.check, time_format=options.time_format
    )


def _withdraw_batch(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Roll back an accepted batch from Silver and Gold, preserving later corrections."""
    return withdraw_batch(TripStore(spark, options.root), options.digest, options.check)


def _ingest_inbox(spark: SparkSession, options: argparse.Namespace) -> dict | None:
    """Ingest and archive a folder of small CSV files, quarantining invalid files."""
    files_df = read_inbox(spark, options.source)
    summary = ingest_inbox(TripStore(spark, options.root), files_df, options.check)
    InboxArchive(spark, f"{options.root}/inbox_archive").add(files_df)
    return summary


def _load_meter_file(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Load one monthly meter file through Bronze, Silver and Gold."""
    return MeterWarehouse(
        spark, f"{options.root}/meter", options.check, options.namespace
    ).load_file(options.source)


def _build_mart(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build or refresh the serving mart from Silver, and test it."""
    silver_df = TripStore(spark, options.root).silver.read()
    Mart(spark, f"{options.root}/mart", options.check).build(
        silver_df, options.lookback_days
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export Gold and the latest check results as sorted CSV."""
    tables = read_site_tables(TripStore(spark, options.root))
    ReportExtracts(spark, f"{options.root}/extracts").export(
        tables.gold, tables.check_results
    )


def _report_health(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Write the health report as JSON, and exit with 2 if it failed validation or was refused."""
    tables = read_site_tables(
        TripStore(spark, options.root),
        options.max_data_age_days,
        options.max_run_age_hours,
    )
    outcome = write_health_reports(tables, utc_now(), f"{options.root}/health")
    return {
        "healthy": outcome.is_healthy,
        **outcome.reports.first().asDict(recursive=True),
    }


def _register_tables(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Register the stored tables in the catalog: trip and mart tables in NAMESPACE, meter tables in NAMESPACE_meter."""
    mart = Mart(spark, f"{options.root}/mart").table
    tables_by_namespace = {
        options.namespace: TripStore(spark, options.root).tables()
        | {mart.location.name: mart},
        f"{options.namespace}_meter": MeterWarehouse(
            spark, f"{options.root}/meter"
        ).tables(),
    }
    registered = {}
    for namespace, tables in tables_by_namespace.items():
        existing_tables = {
            name: table for name, table in tables.items() if table.location.exists()
        }
        register_tables(spark, namespace, existing_tables)
        registered[namespace] = list(existing_tables)
    return registered


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables, and write its result as Parquet or show its first rows."""
    result_df = get_named_queries()[options.name](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _describe_queries() -> str:
    return "queries:\n" + "\n".join(
        f"  {name}\n      {query.__doc__}"
        for name, query in get_named_queries().items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    root = argparse.ArgumentParser(add_help=False)
    root.add_argument("--root", required=True, help="folder of the stored tables")
    check = argparse.ArgumentParser(add_help=False)
    check.add_argument(
        "--check",
        type=CheckScope,
        choices=list(CheckScope),
        default=CheckScope.ALL_DATES,
        help="what to check",
    )

    def add_job(
        name: str, job: Job, *parent_parsers: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parent_parsers, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    batch_parser = add_job("ingest-batch", _ingest_batch, root, check)
    batch_parser.add_argument("source", help="a .csv or .parquet file or folder")
    batch_parser.add_argument(
        "--time-format",
        help="the Spark datetime pattern of text times that are not in ISO form",
    )
    add_job("withdraw-batch", _withdraw_batch, root, check).add_argument(
        "digest", help="the source_sha256 of its run"
    )
    add_job("ingest-inbox", _ingest_inbox, root, check).add_argument(
        "source", help="the inbox folder"
    )
    meter_parser = add_job("load-meter-file", _load_meter_file, root, check)
    meter_parser.add_argument("source", help="a Parquet file or folder")
    meter_parser.add_argument(
        "--namespace",
        help="keep the tables registered under this name in Spark's catalog",
    )
    add_job("build-mart", _build_mart, root, check).add_argument(
        "--lookback-days", type=int, default=LOOKBACK_DAYS
    )
    add_job("export", _export, root)
    add_job("register", _register_tables, root).add_argument("namespace")
    health_parser = add_job("health", _report_health, root)
    health_parser.add_argument(
        "--max-data-age-days", type=float, help="warn if the newest trip is older"
    )
    health_parser.add_argument(
        "--max-run-age-hours", type=float, help="warn if the latest success is older"
    )
    query_parser = add_job("query", _run_query)
    query_parser.epilog, query_parser.formatter_class = (
        _describe_queries(),
        argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    query_parser.add_argument("--output", help="new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse ``argv``, run the selected job and return the exit code."""
    options = _build_parser().parse_args(argv)
    summary = options.job(spark or build_session(), options) or {}
    if summary:
        print(json.dumps(summary, indent=2, default=str))
    return 0 if summary.get("healthy", True) else UNHEALTHY_EXIT_CODE
