"""Reporting on a warehouse's current state: the run report, two audits and the published tables."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql.functions import array_join, col, desc, expr, lit, row_number

from tailrace import tables
from tailrace.plans.price_store import PriceStore
from tailrace.quality.loads import build_load_ledger
from tailrace.quality.rejects import summarise_quarantine
from tailrace.quality.report import compute_node_totals, run_report
from tailrace.session import checkpointed
from tailrace.sources.batch_table import BatchTable
from tailrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Display sort order for each analytical table. The tables are stored unsorted.
PRESENTATION_ORDER = {
    tables.DAILY_BENCHMARKS: ("trading_date", "poc"),
    tables.MONTHLY_BENCHMARKS: ("month",),
    tables.HOURLY_PROFILE: ("season", "hour"),
    tables.NATIONAL_STORAGE: ("date",),
    tables.PRICE_VS_STORAGE: ("month",),
    tables.NODE_PREMIUM: ("-premium_vs_ota", "poc"),
}
_METRIC_COLUMNS = ("audit", "position", "item", "row_count", "first_day", "last_day")


class AuditReport(NamedTuple):
    """The numbered metrics of both audits (`figures`) and the sorted `published` tables by name."""

    figures: DataFrame
    published: dict[str, DataFrame]


def audit_warehouse(
    spark: SparkSession, schema: str, location: str | None = None
) -> AuditReport:
    """Read the load ledger, quarantine summary and analytical tables without modifying them.

    Raises FileNotFoundError if no run has stored and cleaned prices in this warehouse.
    """
    warehouse = Warehouse(spark, schema, location)
    specs = tables.RAW_PRICES, tables.QUARANTINE
    if not all(warehouse.has(spec.name) for spec in specs):
        raise FileNotFoundError(f"{warehouse.location} holds no cleaned prices")
    raw, quarantined = (BatchTable(warehouse, spec).read() for spec in specs)
    ledger = build_load_ledger(raw).toDF("item", "row_count")
    quarantine_summary = summarise_quarantine(quarantined).withColumn(
        "item", array_join("failed_rules", ",")
    )
    metrics = _number_audit_rows(
        ledger, "ledger", Window.orderBy(desc("item"))
    ).unionByName(
        _number_audit_rows(
            quarantine_summary, "quarantine", Window.orderBy(desc("row_count"), "item")
        ),
        allowMissingColumns=True,
    )
    table_names = filter(warehouse.has, PRESENTATION_ORDER)
    return AuditReport(
        checkpointed(metrics.select(*_METRIC_COLUMNS)),
        {
            name: sort_for_presentation(warehouse.read(name), name)
            for name in table_names
        },
    )


def sort_for_presentation(df: DataFrame, table_name: str) -> DataFrame:
    """Sort a DataFrame with an analytical table's columns into that table's display order."""
    return df.orderBy(*map(expr, PRESENTATION_ORDER[table_name]))


def _number_audit_rows(df: DataFrame, audit_name: str, window: WindowSpec) -> DataFrame:
    """Add the audit name and row number.

    An audit has one row per month or rule combination, so a single-partition window is safe.
    """
    return df.withColumns(
        {"audit": lit(audit_name), "position": row_number().over(window)}
    )


def stored_report(store: PriceStore) -> Row:
    """Compute and log the run report from the current state of the tables.

    Reads no raw files, and only the clean price partitions that no earlier report has counted.
    """
    store.recover()
    report = run_report(
        store.raw.receipts(), _node_totals(store), store.quarantine.read()
    ).first()
    log.info("Run report: %s", report)
    return report


def _node_totals(store: PriceStore) -> DataFrame:
    warehouse = store.warehouse
    table_name = tables.NODE_TOTALS
    with store.clean.rewritten_spans(table_name) as partitions:
        totals = compute_node_totals(
            store.clean.read_spans(partitions), store.clean.span, store.market
        )
        if warehouse.has(table_name):
            totals = totals.union(
                warehouse.read(table_name).where(~col("span").isin(partitions))
            )
        if partitions:
            totals = warehouse.replace(
                table_name, totals, "What each partition of prices holds per node"
            )
    return totals
