"""Run report, quality gate, and audits of loads, rejected rows, headers and completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tailrace.cleaning.prices import current_layers, layers_to_prices, price_rules
from tailrace.market import NZ
from tailrace.quality import completeness, headers, loads, profile, rejects, report
from tailrace.queries.cleaning import grid_points, quarantined_prices
from tailrace.queries.inputs import (
    read_daily_lake_storage,
    read_price_curves,
    read_raw_prices,
    read_valid_prices,
)
from tailrace.session import checkpointed, create_local_dataframe
from tailrace.sources.extracts import read_extract


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per layer, date range, nodes, and days with an unexpected period count."""
    return report.build_dry_run_report(read_raw_prices(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate's check results and whether they would fail a run."""
    metrics = run_report(spark, data_dir).first()
    try:
        results, run_failed = report.enforce_quality_gate(metrics), False
    except report.QualityGateError as error:
        results, run_failed = error.results, True
    schema_ddl = (
        "check_name STRING, observed BIGINT, passed BOOLEAN, run_failed BOOLEAN"
    )
    return create_local_dataframe(
        spark, [(*result, run_failed) for result in results], schema_ddl
    )


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows for each of the latest twelve source file months."""
    return loads.build_load_ledger(read_raw_prices(spark, data_dir))


def load_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count before and after each load."""
    return loads.compute_load_deltas(read_raw_prices(spark, data_dir))


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's raw row count with its current, superseded and quarantined rows."""
    return loads.file_reconciliation(read_raw_prices(spark, data_dir))


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency of the initial delivery and last redelivery of each month's prices."""
    return loads.compute_delivery_latency(read_valid_prices(spark, data_dir))


def approx_load_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key and node counts per year without deduplicating."""
    return loads.estimate_cardinality(read_valid_prices(spark, data_dir))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw price field's most frequent missing, unparseable, rejected and valid values."""
    return profile.profile_fields(read_raw_prices(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by combination of failed rules, most frequent first."""
    summary_df = rejects.summarise_quarantine(quarantined_prices(spark, data_dir))
    return summary_df.orderBy(desc("row_count"))


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and nodes that failed each validation rule."""
    raw_df = read_raw_prices(spark, data_dir)
    rejected_df = quarantined_prices(spark, data_dir)
    return rejects.rule_failure_counts(raw_df, rejected_df, list(price_rules()))


def placeholder_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a node reported the placeholder price."""
    return rejects.placeholder_runs(quarantined_prices(spark, data_dir))


def unrecovered_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find half-hours that were rejected for an invalid price and have no valid delivery."""
    rejected_df = quarantined_prices(spark, data_dir)
    return rejects.find_unrecovered_rejects(
        rejected_df, read_valid_prices(spark, data_dir)
    )


def period_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which the northern benchmark does not have 46, 48 or 50 periods."""
    return completeness.period_count_audit(
        read_valid_prices(spark, data_dir, [NZ.north.node])
    )


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node-days with missing or extra periods for their calendar day."""
    return completeness.audit_calendar(read_valid_prices(spark, data_dir))


def overrun_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices past the end of their trading day and the next-day prices they overlap."""
    layers_df = current_layers(
        completeness.filter_near_midnight(read_valid_prices(spark, data_dir))
    )
    return completeness.find_overrun_periods(layers_to_prices(checkpointed(layers_df)))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each node's half-hourly price series."""
    return completeness.price_gaps(read_price_curves(spark, data_dir))


def short_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate half-hourly prices for gaps of up to three hours."""
    return completeness.interpolate_gaps(price_gaps(spark, data_dir))


def node_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each node's date coverage, flagging nodes with no location or no prices."""
    return completeness.compute_node_coverage(
        read_valid_prices(spark, data_dir), grid_points(spark, data_dir)
    )


def incomplete_storage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days excluded from national storage and the lakes with missing readings."""
    return completeness.find_incomplete_storage_days(
        read_daily_lake_storage(spark, data_dir)
    )


def header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sanitised column names and name collisions for storage and register file headers."""
    return headers.audit_header_names(read_extract(spark, data_dir, "reference_files"))


def price_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each price file has the expected header, since columns are loaded by position."""
    return headers.audit_price_headers(read_extract(spark, data_dir, "price_files"))
