"""Top-N selection and prefix sums that avoid shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

Columns = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Columns, order: Columns, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key in the given order, numbered from 1 in `rank_col`.

    Spark applies the limit inside every map task as well as after the shuffle, so even a skewed
    key shuffles at most `n` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_key(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the first row per key. The result is deterministic if `order` has no ties."""
    return top_n_per_key(df, keys, order, 1, "_position").drop("_position")


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, amount: Column, order: Column, block: Column
) -> DataFrame:
    """Add the sum of `amount` over all rows that are strictly earlier in `order`.

    `block` must be a non-null, order-preserving bucketing of `order`, such as a timestamp's date.
    Each block is summed in its own task, and only one subtotal per block is accumulated across
    blocks. `df` is read twice, so checkpoint it if it is expensive to compute.
    """
    bucketed = df.withColumns({"_block": block, "_amount": amount, "_order": order})
    subtotals = bucketed.groupBy("_block").agg(F.sum("_amount").alias("_subtotal"))
    block_offset = F.sum("_subtotal").over(Window.orderBy("_block")) - col("_subtotal")
    offsets = subtotals.select("_block", block_offset.alias("_carried"))

    block_window = Window.partitionBy("_block").orderBy("_order")
    ties_window = block_window.rangeBetween(Window.currentRow, Window.currentRow)
    block_prefix_sum = F.sum("_amount").over(block_window) - F.sum("_amount").over(
        ties_window
    )
    prefix_sum = (col("_carried") + block_prefix_sum).alias(output_col)
    return bucketed.join(offsets, "_block").select(*df.columns, prefix_sum)
