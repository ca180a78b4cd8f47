"""Pairwise comparison of node prices within a region, and clustering into pricing zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, unix_date

from tailrace.operators.components import connected_components
from tailrace.operators.pairwise import compare_series
from tailrace.operators.slots import CURVE


def compare_node_pairs(curves: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute price difference and correlation per node pair in a region, over shared periods."""
    series = curves.select("poc", unix_date("trading_date"), CURVE)
    series = series.toDF("member", "position", CURVE)
    regions = grid.select("poc", "region").toDF("member", "group")
    column_mapping = {
        "a": "poc_a",
        "b": "poc_b",
        "group": "region",
        "shared": "periods",
    }
    return compare_series(series, regions).withColumnsRenamed(column_mapping)


def price_zones(
    curves: DataFrame,
    pair_stats: DataFrame,
    min_periods: int = 48,
    max_difference: float = 3.0,
) -> DataFrame:
    """Assign each node in `curves` to a zone, identified by the zone's lowest node code.

    Two nodes share an edge if their `compare_node_pairs` row has at least `min_periods` periods
    and a mean absolute difference of at most `max_difference`. Zones are the connected components.
    """
    is_edge = (col("periods") >= min_periods) & (col("mean_abs_diff") <= max_difference)
    zones = connected_components(pair_stats.where(is_edge), "poc_a", "poc_b").toDF(
        "poc", "zone_id"
    )
    zone_sizes = zones.groupBy("zone_id").agg(count("*").alias("zone_nodes"))
    return (
        curves.select("poc")
        .distinct()
        .join(zones.join(zone_sizes, "zone_id"), "poc", "left")
        .select(
            "poc",
            coalesce("zone_id", "poc").alias("zone_id"),
            coalesce("zone_nodes", lit(1)).alias("zone_nodes"),
        )
    )
