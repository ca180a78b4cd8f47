"""Join helpers: size-checked broadcasts, skew-aware aggregation and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    octet_length,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tailrace.session import checkpointed

MAX_BROADCAST_BYTES = 100 * 2**20


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate row size as eight bytes per field and array element, plus each string's length."""
    string_bytes = [
        octet_length(name) for name, dtype in rows.dtypes if dtype == "string"
    ]
    array_bytes = [
        array_size(name) * 8 for name, dtype in rows.dtypes if dtype.startswith("array")
    ]
    return sum(
        map(zeroifnull, string_bytes + array_bytes), lit(8 * (len(rows.columns) + 1))
    )


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialise a join side, estimate its size, and add a broadcast hint if it is small.

    Spark's own estimate of a filtered scan is the size of the whole table, and by the time
    adaptive query execution (AQE) has runtime statistics, the large side has been shuffled. Above
    `max_bytes` a sort-merge hint is added instead, so that AQE can split skewed partitions.
    Supports scalar and numeric array columns.
    """
    materialised = checkpointed(rows)
    return broadcast_by_size(
        materialised,
        materialised.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0,
        max_bytes,
    )


def broadcast_by_size(
    rows: DataFrame, size: int, limit: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast or merge hint to a materialised side, given its `estimate_row_bytes` sum."""
    return broadcast(rows) if size <= limit else rows.hint("merge")


def aggregate_for_skewed_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by a potentially skewed key, for joining back to the input rows.

    AQE splits a skewed join only if both sides come directly from the join's own shuffles.
    Grouping by a struct prevents the join from reusing the aggregate's partitioning instead.
    """
    grouped = rows.groupBy(struct(key).alias("_key")).agg(*aggregates)
    return grouped.select(f"_key.{key}", *grouped.columns[1:])


def deduplicate_skewed(rows: DataFrame, *key: str) -> DataFrame:
    """Keep one arbitrary row per key from the result of a join on a potentially skewed key.

    Plain `dropDuplicates` would reuse the join's partitions, preventing AQE from splitting them.
    """
    return rows.withColumn("_key", struct(*key)).dropDuplicates(["_key"]).drop("_key")


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    left_date: str,
    right_date: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the latest right row dated on or before it, or nulls if there is none.

    `right` must be unique per `by` and date. Each of its rows is exploded over the dates on which
    it is the latest, which makes this an equi-join: the right side grows to one row per calendar
    day at most, and the left side is never sorted by time or grouped. The same bound keeps the
    window over `right` small, even without `by`.
    """
    right = checkpointed(right)
    max_date = right.agg(F.max(right_date)).first()[0]
    end_date = lit(max_date).cast("date")
    next_date = lead(right_date).over(Window.partitionBy(*by).orderBy(right_date))
    daily_right = (
        right.withColumn("_until", coalesce(date_sub(next_date, 1), end_date))
        .withColumn(
            "_day", explode(sequence(unix_date(right_date), unix_date("_until")))
        )
        .drop("_until")
    )
    join_date = when(col(left_date) > end_date, end_date).otherwise(col(left_date))
    keyed_left = left.withColumn("_day", unix_date(join_date))
    return keyed_left.join(daily_right, [*by, "_day"], "left").drop("_day")
