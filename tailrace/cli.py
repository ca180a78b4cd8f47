"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import SparkSession

from tailrace import tables
from tailrace.market import NZ, RECENT_SINCE, Market
from tailrace.plans.audit import audit_warehouse, sort_for_presentation, stored_report
from tailrace.plans.corrections import release_quarantine, withdraw_load
from tailrace.plans.daily_summary import build_daily_summary, update_daily_summary
from tailrace.plans.export import export_prices
from tailrace.plans.loading import backfill_prices
from tailrace.plans.market_run import run_market_pipeline, run_price_pipeline
from tailrace.plans.price_store import PriceStore
from tailrace.plans.publishing import rebuild_analytics
from tailrace.quality.headers import audit_price_headers
from tailrace.quality.report import QualityGateError, enforce_quality_gate
from tailrace.queries.catalog import discover_queries
from tailrace.session import build_session
from tailrace.sources.deliveries import read_whole_files
from tailrace.sources.landing import PRICE_FOLDER, LandingZone
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.live import update_live_tables

log = logging.getLogger("tailrace")
Options = argparse.Namespace

# Queries that compute an analytical table. Results are displayed in that table's sort order.
_QUERY_TO_TABLE = {
    "daily_benchmark_prices": tables.DAILY_BENCHMARKS,
    "monthly_benchmark_prices": tables.MONTHLY_BENCHMARKS,
    "hourly_profile": tables.HOURLY_PROFILE,
    "national_storage": tables.NATIONAL_STORAGE,
    "price_vs_storage": tables.PRICE_VS_STORAGE,
}


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.schema, options.location)


def _build_market(options: Options) -> Market:
    return replace(NZ, extra_price_rules=dict(getattr(options, "rule", [])))


def _build_store(spark: SparkSession, options: Options) -> PriceStore:
    return PriceStore(_warehouse(spark, options), _build_market(options))


def _run(spark: SparkSession, options: Options) -> None:
    """Run the full pipeline: load, clean, publish, report and enforce the quality gate."""
    run_market_pipeline(
        spark,
        options.landing,
        options.schema,
        options.since,
        location=options.location,
        reload_rewritten=options.reload_rewritten,
        market=_build_market(options),
    )


def _run_prices(spark: SparkSession, options: Options) -> None:
    """Load and clean new price files, and publish only the benchmark tables."""
    run_price_pipeline(
        LandingZone(spark, options.landing), _build_store(spark, options)
    )


def _run_backfill(spark: SparkSession, options: Options) -> None:
    """Load the whole price folder, unless the raw table exists."""
    backfill_prices(LandingZone(spark, options.landing), _warehouse(spark, options))


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge a batch of corrections, and refresh the daily summary if it exists."""
    store = _build_store(spark, options)
    updates_df = spark.read.parquet(options.updates)
    if store.warehouse.has(tables.DAILY_NODE_PRICES.name):
        update_daily_summary(store, options.batch, updates_df)
    else:
        store.merge_updates(options.batch, updates_df)


def _run_release(spark: SparkSession, options: Options) -> None:
    """Revalidate quarantined rows against updated rules, and merge those that now pass."""
    changes_df = release_quarantine(_build_store(spark, options), dict(options.rule))
    log.info("Prices inserted or updated: %d", changes_df.count())


def _run_withdraw(spark: SparkSession, options: Options) -> None:
    """Roll back a faulty load, and restore the prices it overwrote."""
    affected_keys_df = withdraw_load(_build_store(spark, options), options.load_time)
    log.info("Prices restored or deleted: %d", affected_keys_df.count())


def _run_export(spark: SparkSession, options: Options) -> None:
    """Write the clean prices as monthly gzipped CSV files, and show their control totals."""
    store = _build_store(spark, options)
    store.recover()
    export_prices(store.clean.read(), options.folder).orderBy("source_month").show(
        options.rows
    )


def _run_summarise(spark: SparkSession, options: Options) -> None:
    """Build the daily summary of every node from all clean prices."""
    build_daily_summary(_build_store(spark, options))


def _run_rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild the analytical tables from the clean tables."""
    store = _build_store(spark, options)
    store.recover()
    rebuild_analytics(store, options.since)


def _run_live(spark: SparkSession, options: Options) -> None:
    """Update alerts, monitors and live summaries from the raw table."""
    update_live_tables(_warehouse(spark, options), _build_market(options))


def _run_report(spark: SparkSession, options: Options) -> None:
    """Report on the stored tables and enforce the quality gate."""
    enforce_quality_gate(stored_report(_build_store(spark, options)))


def _run_audit(spark: SparkSession, options: Options) -> None:
    """Show the load ledger, the quarantine summary and the published tables."""
    audit = audit_warehouse(spark, options.schema, options.location)
    audit.figures.orderBy("audit", "position").show(
        audit.figures.count(), truncate=False
    )
    for name, df in audit.published.items():
        print(name)
        df.show(options.rows, truncate=False)


def _run_inspect(spark: SparkSession, options: Options) -> None:
    """Show the landing zone inventory and any price files with unexpected headers."""
    zone = LandingZone(spark, options.landing)
    zone.inventory().show()
    audit_df = audit_price_headers(read_whole_files(zone, PRICE_FOLDER))
    audit_df.where("status <> 'ok'").show(options.rows, truncate=False)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a folder of Parquet extracts."""
    result_df = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
        return
    if options.name in _QUERY_TO_TABLE:
        result_df = sort_for_presentation(result_df, _QUERY_TO_TABLE[options.name])
    result_df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "landing": {"help": "root of the landing zone"},
        "schema": {"help": "catalog schema of the tables"},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "see the list below",
        },
        "updates": {"help": "Parquet with the columns of the raw price table"},
        "batch": {"help": "a name for these updates; giving it again repeats nothing"},
        "data_dir": {"help": "folder with the extracts"},
        "load_time": {
            "type": datetime.fromisoformat,
            "help": "such as 2026-07-01T04:30:00.25Z",
        },
        "folder": {
            "help": "where the files go, in place of those of an earlier export"
        },
        "--rule": {
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("NAME", "CONDITION"),
            "help": "change or add a quality rule, as a SQL condition on a typed price",
        },
        "--location": {"help": "folder of the tables, if not the catalog's default"},
        "--since": {
            "type": date.fromisoformat,
            "default": RECENT_SINCE,
            "help": "first trading date of the hourly profile and the node premiums",
        },
        "--reload-rewritten": {
            "action": "store_true",
            "help": "load files again if they change",
        },
        "--output": {
            "help": "write the whole result to this new folder instead of showing it"
        },
        "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    }
    warehouse_args = ("schema", "--location")
    commands = {
        "run": (
            _run,
            "landing",
            *warehouse_args,
            "--since",
            "--reload-rewritten",
            "--rule",
        ),
        "prices": (_run_prices, "landing", *warehouse_args, "--rule"),
        "backfill": (_run_backfill, "landing", *warehouse_args),
        "merge": (_merge, *warehouse_args, "updates", "batch", "--rule"),
        "release": (_run_release, *warehouse_args, "--rule"),
        "withdraw": (_run_withdraw, *warehouse_args, "load_time", "--rule"),
        "summarise": (_run_summarise, *warehouse_args),
        "rebuild": (_run_rebuild, *warehouse_args, "--since"),
        "live": (_run_live, *warehouse_args, "--rule"),
        "export": (_run_export, *warehouse_args, "folder", "--rows"),
        "report": (_run_report, *warehouse_args),
        "audit": (_run_audit, *warehouse_args, "--rows"),
        "inspect": (_run_inspect, "landing", "--rows"),
        "query": (_run_query, "name", "data_dir", "--output", "--rows"),
    }
    parser = argparse.ArgumentParser(prog="tailrace")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command, (job, *arg_names) in commands.items():
        subparser = subparsers.add_parser(
            command, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arg_names:
            subparser.add_argument(name, **argument_specs[name])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if the quality gate fails or an input file is missing."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.job(build_session(), options)
    except (QualityGateError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
