"""Statistics that return null when undefined, rather than an error or floating-point noise.

The two-column aggregates expect rows in which both values are present or both are null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    covar_pop,
    greatest,
    lit,
    reduce,
    size,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

# Means of equal values can differ by rounding error, depending on the order of summation.
RELATIVE_TOLERANCE = 1e-13


def has_variance(value: Column | str) -> Column:
    """Check whether a group's values differ by more than floating-point noise."""
    min_value = F.min(value)
    return F.max(value) - min_value > F.abs(min_value) * RELATIVE_TOLERANCE


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return a group's Pearson correlation of x and y, or null if either is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_variance(x) & has_variance(y), try_divide(covar_pop(x, y), stddev_product)
    )


def slope(x: Column | str, y: Column | str) -> Column:
    """Return a group's least-squares regression slope of y on x, or null if x is constant."""
    return when(has_variance(x), try_divide(covar_pop(x, y), var_pop(x)))


def intercept(x: Column | str, y: Column | str) -> Column:
    """Return a group's least-squares regression intercept of y on x."""
    return avg(y) - slope(x, y) * avg(x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array of non-null values, or null if it is empty."""
    return try_divide(reduce(values, lit(0.0), lambda acc, x: acc + x), size(values))


def nearest_rank(percentile: Column | int, count: Column) -> Column:
    """Return the 1-based nearest rank of a percentile among `count` values in ascending order."""
    rank = call_function("div", count.cast("bigint") * percentile + 99, lit(100))
    return greatest(rank, lit(1)).cast("int")


def percent_of(value: str, base: str) -> Column:
    """Return `value` as a percentage of `base`, or null if `base` is 0."""
    return try_divide(col(value) * 100, base)
