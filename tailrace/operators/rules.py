"""Named data quality rules for any DataFrame.

A rule is a SQL condition or a Column that a valid row satisfies. A rule that evaluates to null
counts as failed, so every row is either valid or rejected.

Validation results deliberately pass through a one-element generator to block predicate pushdown.
Catalyst would push a filter on a plain column below the projection that parses the text, and
re-parse a field for every rule that references it, which doubles the cost of a scan. Filters on
other columns are still pushed down.
"""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, explode, expr, lit, when

Rules = Mapping[str, Column | str]


class RuleSplit(NamedTuple):
    """The valid and rejected rows of a DataFrame. Rejected rows include `failed_rules`."""

    passed: DataFrame
    rejected: DataFrame


def meets(rule: Column | str) -> Column:
    """Return whether a row satisfies one rule; never null."""
    return (expr(rule) if isinstance(rule, str) else rule).eqNullSafe(True)


def meets_all(rules: Rules) -> Column:
    """Return whether a row satisfies every rule; never null."""
    return reduce(operator.and_, map(meets, rules.values()), lit(True))


def with_validity_flag(df: DataFrame, rules: Rules, output_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row satisfies every rule."""
    return df.withColumn(output_col, explode(array(meets_all(rules))))


def filter_valid(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that satisfy every rule."""
    return with_validity_flag(df, rules, "_passed").where("_passed").drop("_passed")


def failed_rule_names(rules: Rules) -> Column:
    """Return the names of all rules that a row fails, in rule order."""
    empty_array = array().cast("array<string>")
    names = [
        when(meets(rule), empty_array).otherwise(lit([name]))
        for name, rule in rules.items()
    ]
    return concat(empty_array, *names)


def filter_rejected(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, with the names of those rules in `failed_rules`."""
    failures_if_rejected = when(~meets_all(rules), array(failed_rule_names(rules)))
    return df.withColumn("failed_rules", explode(failures_if_rejected))


def apply_rules(df: DataFrame, rules: Rules) -> RuleSplit:
    """Split a DataFrame into valid and rejected rows."""
    return RuleSplit(filter_valid(df, rules), filter_rejected(df, rules))
