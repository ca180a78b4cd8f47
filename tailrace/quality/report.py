"""The end-of-run report and the quality gate that uses it to pass or fail the run."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when, zeroifnull

from tailrace.cleaning.prices import NODE_DAY_KEY, PRICE_KEY, flag_price_validity
from tailrace.functions.bitsets import count_distinct_members
from tailrace.market import NZ, Market
from tailrace.quality.completeness import (
    has_invalid_period_count,
    count_periods_per_day,
)

_INVALID_DAYS_COLUMN = "days_with_odd_period_counts"


def _sum_or_zero(name: str) -> Column:
    return zeroifnull(F.sum(name)).alias(name)


def compute_node_totals(
    prices: DataFrame, partition: Column, market: Market = NZ
) -> DataFrame:
    """Aggregate clean prices into run report metrics per partition and node."""
    return (
        count_periods_per_day(prices, market)
        .groupBy(partition, "poc")
        .agg(
            F.sum("periods").alias("silver_rows"),
            F.min("trading_date").alias("first_day"),
            F.max("trading_date").alias("last_day"),
            count_if(has_invalid_period_count(market)).alias(_INVALID_DAYS_COLUMN),
        )
    )


def run_report(
    receipts: DataFrame, totals: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Build a one-row report from raw batch counts, `compute_node_totals` and the quarantine."""
    raw = receipts.select(col("row_count").alias("bronze_rows"))
    rejects = quarantine.agg(count("*").alias("quarantined_rows"))
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return _aggregate_report(reduce(union_by_name, [raw, totals, rejects]))


def build_dry_run_report(raw: DataFrame, market: Market = NZ) -> DataFrame:
    """Compute the `run_report` result directly from `raw`, in one scan and with no writes."""
    key_if_valid = {name: when(col("is_valid"), col(name)) for name in PRICE_KEY}
    by_node_day = (
        flag_price_validity(raw, market)
        .withColumns(key_if_valid)
        .groupBy(*NODE_DAY_KEY)
    )
    counts = by_node_day.agg(
        count("*").alias("bronze_rows"),
        count_if(~col("is_valid")).alias("quarantined_rows"),
        count_distinct_members(col("trading_period"), market.max_period).alias(
            "periods"
        ),
    )
    metrics = {
        "silver_rows": col("periods"),
        "first_day": col("trading_date"),
        "last_day": col("trading_date"),
        _INVALID_DAYS_COLUMN: has_invalid_period_count(market).cast("int"),
    }
    return _aggregate_report(counts.withColumns(metrics))


def _aggregate_report(subtotals: DataFrame) -> DataFrame:
    return subtotals.agg(
        *map(_sum_or_zero, ("bronze_rows", "silver_rows", "quarantined_rows")),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        count_distinct("poc").alias("nodes"),
        _sum_or_zero(_INVALID_DAYS_COLUMN),
    )


class QualityCheck(NamedTuple):
    """A named condition on one column of the report."""

    name: str
    measure: str
    accepts: Callable[[int], bool]


class CheckResult(NamedTuple):
    """The observed value and pass/fail status of a quality check."""

    name: str
    observed: int
    passed: bool


QUALITY_CHECKS = (
    QualityCheck("silver_not_empty", "silver_rows", lambda rows: rows > 0),
    QualityCheck("no_odd_period_days", _INVALID_DAYS_COLUMN, lambda days: days == 0),
)


class QualityGateError(RuntimeError):
    """Raised when a run's tables were published but failed the quality gate."""

    def __init__(self, report: Row, results: Sequence[CheckResult]):
        failures = [
            f"{name} (observed {value})"
            for name, value, passed in results
            if not passed
        ]
        super().__init__(f"Quality gate failed: {', '.join(failures)}")
        self.report = report
        self.results = list(results)


def enforce_quality_gate(
    report: Row, checks: Sequence[QualityCheck] = QUALITY_CHECKS
) -> list[CheckResult]:
    """Evaluate every check and return the results, or raise QualityGateError listing failures."""
    results = [
        CheckResult(name, report[measure], predicate(report[measure]))
        for name, measure, predicate in checks
    ]
    if not all(result.passed for result in results):
        raise QualityGateError(report, results)
    return results
