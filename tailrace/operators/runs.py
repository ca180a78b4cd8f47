"""Find runs of consecutive positions in a series (gaps and islands).

Each series is first partitioned into blocks of positions, and each block is reduced in its own
task. Only the partial runs are then merged per key, so a skewed series is distributed like any
other. Rows must be unique per key and position.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag, lit

BLOCK_STEPS = 4096

Measures = Mapping[str, Callable[[str], Column]]


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    measures: Measures,
    step: int = 1,
    block_steps: int = BLOCK_STEPS,
) -> DataFrame:
    """Return one row per key and maximal run of integer positions that are `step` apart.

    The output has the keys, `run_first`, `run_last`, `run_length` and the measures. `measures` maps
    a column to an aggregate that can be reapplied to partial results, such as `F.sum` or `F.max`.
    """
    unit_runs = df.select(
        *keys,
        position.alias("run_first"),
        position.alias("run_last"),
        lit(1).alias("run_length"),
        floor(position / (step * block_steps)).alias("_block"),
        *measures,
    )
    aggregates = {
        "run_first": F.min,
        "run_last": F.max,
        "run_length": F.sum,
        **measures,
    }
    partial_runs = _merge_adjacent_runs(unit_runs, [*keys, "_block"], aggregates, step)
    return _merge_adjacent_runs(partial_runs, keys, aggregates, step)


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], aggregates: Measures, step: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("run_first")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        runs.withColumn(
            "_break", col("run_first") - lag("run_last").over(window) != step
        )
        .withColumn("_run", count_if("_break").over(cumulative_window))
        .groupBy(*keys, "_run")
        .agg(*[aggregate(name).alias(name) for name, aggregate in aggregates.items()])
        .drop("_run")
    )
