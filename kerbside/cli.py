"""Command-line interface with one subcommand per batch job. All paths are file system URIs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbside.catalogue import discover_queries
from kerbside.functions.text import register_functions
from kerbside.operators.spine import Period
from kerbside.plans import gold, landing, live, refresh, silver, sql_access
from kerbside.plans.daily import DailyRun
from kerbside.plans.journal import Journal
from kerbside.session import build_session, object_store_settings
from kerbside.sources.fetch import RequestPolicy
from kerbside.storage.bronze import BronzeStore
from kerbside.storage.tables import ParquetTables
from kerbside.storage.warehouse import Warehouse

MAX_DISPLAY_ROWS = 50

OPTIONS = {
    "replies": dict(required=True, help="folder of the recorded replies"),
    "bronze": dict(required=True, help="folder of the bronze CSV datasets"),
    "warehouse": dict(
        required=True, help="folder of the silver and gold tables and the export"
    ),
    "start": dict(
        type=date.fromisoformat, default=gold.REPORTING_PERIOD.start, help="first day"
    ),
    "end": dict(
        type=date.fromisoformat,
        default=gold.REPORTING_PERIOD.end,
        help="day after last",
    ),
    "run-id": dict(
        help="name of this run; give it again to restart the run after a stop"
    ),
    "allow-failures": dict(
        action="store_true", help="land what there is if requests failed"
    ),
    "min-pause": dict(
        type=float, default=RequestPolicy.min_pause, help="least pause per host, in s"
    ),
    "statement": dict(required=True, help="one SQL statement"),
    "name": dict(required=True, help="name of the query, as listed in the README"),
    "tables": dict(required=True, help="folder of the input tables"),
    "output": dict(help="new folder to write the whole result to, as Parquet"),
}

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _build_crawl(spark: SparkSession, given: argparse.Namespace) -> live.Crawler:
    year_range = given.start.year, (given.end - timedelta(days=1)).year
    store = ParquetTables(spark, given.replies)
    return live.Crawler(
        store, pacing=RequestPolicy(given.min_pause), weather_years=year_range
    )


def _fetch(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Fetch Lisbon district data from the public APIs and record the responses."""
    crawler = _build_crawl(spark, given)
    crawler.run(live.build_lisbon_seeds(spark), date.today())
    return live.build_fetch_report(crawler.store).groupBy("service", "status").count()


def _land(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Ingest recorded responses into the nine bronze datasets."""
    responses = ParquetTables(spark, given.replies)
    bronze = landing.ingest(spark, responses, given.bronze, not given.allow_failures)
    return landing.landed_counts(bronze)


def _silver(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Rebuild the six silver tables from the bronze datasets."""
    return silver.build_silver(spark, given.bronze, given.warehouse)


def _gold(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Rebuild the date dimension, fact table and export from the silver tables."""
    return gold.build_gold(spark, given.warehouse, Period(given.start, given.end))


def _refresh(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run silver and then gold."""
    period = Period(given.start, given.end)
    warehouse = refresh.refresh(
        spark, given.bronze, given.warehouse, given.run_id, period
    )
    return refresh.output_summary(warehouse)


def _daily(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Fetch and land every source, then run silver and gold."""
    warehouse = Warehouse(spark, given.warehouse)
    daily_run = DailyRun(
        _build_crawl(spark, given),
        live.build_lisbon_seeds(spark),
        BronzeStore(spark, given.bronze),
        warehouse,
        Period(given.start, given.end),
        fail_on_error=not given.allow_failures,
    )
    return daily_run.run(Journal(warehouse, given.run_id)).orderBy("finish_no")


def _publish(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Register the silver and gold tables and normalizar_texto in the session catalog."""
    sql_access.register_catalog_objects(Warehouse(spark, given.warehouse))
    return sql_access.summarize_catalog_tables(spark)


def _run_sql(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run SQL on the silver and gold tables, with normalizar_texto registered."""
    register_functions(spark)
    Warehouse(spark, given.warehouse).create_views(refresh.OUTPUTS)
    return _write_and_reload(spark.sql(given.statement), given.output)


def _run_query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run one of the built-in queries."""
    queries = discover_queries()
    if given.name not in queries:
        raise SystemExit(
            f"no query {given.name!r}; choose from {', '.join(sorted(queries))}"
        )
    return _write_and_reload(queries[given.name](spark, given.tables), given.output)


def _write_and_reload(result: DataFrame, uri: str | None) -> DataFrame:
    if uri is None:
        return result
    result.write.parquet(uri)
    return result.sparkSession.read.parquet(uri)


COMMANDS: dict[str, tuple[Job, str]] = {
    "fetch": (_fetch, "replies start end min-pause"),
    "land": (_land, "replies bronze allow-failures"),
    "silver": (_silver, "bronze warehouse"),
    "gold": (_gold, "warehouse start end"),
    "refresh": (_refresh, "bronze warehouse start end run-id"),
    "daily": (
        _daily,
        "replies bronze warehouse start end run-id min-pause allow-failures",
    ),
    "publish": (_publish, "warehouse"),
    "sql": (_run_sql, "warehouse statement output"),
    "query": (_run_query, "name tables output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its summary."""
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--s3-endpoint", help="URL of the S3-compatible store behind s3a:// URIs"
    )
    parser.add_argument("--s3-region", help="region of that store")
    parser.add_argument(
        "--s3-credentials", help="URI of a Hadoop credential store with its keys"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("kerbside").setLevel(logging.INFO)
    settings = object_store_settings(
        args.s3_endpoint, args.s3_region, args.s3_credentials
    )
    args.job(build_session(args.master, settings), args).show(
        MAX_DISPLAY_ROWS, truncate=False
    )
