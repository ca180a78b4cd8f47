"""Pack short series into arrays, and resolve the versions (layers) of a series by priority.

The values of a day share their key and usually their version. Packed into one array, the `curve`,
they are shuffled as one row instead of dozens, and selecting the latest version of every value
sorts only those rows. Packing is a fixed-width hash aggregate with map-side partial aggregation,
so heavily duplicated values add no shuffle cost.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    ifnull,
    isnotnull,
    posexplode,
    reduce,
    size,
    transform,
    when,
    zip_with,
)

from tailrace.functions import bitsets

CURVE = "curve"
FILLED = "filled"


@dataclass(frozen=True)
class SlotSpec:
    """Mapping from long-format rows to a curve: column `number` gives the slot for column `value`.

    Slots are numbered from 1 to `count`, and a slot without a value is null.
    """

    number: str
    value: str
    count: int

    def collect(self, aggregate: str = "max") -> Column:
        """Apply a SQL aggregate to each slot's values and collect the results into an array."""
        slot_exprs = (
            f"{aggregate}(`{self.value}`) FILTER (WHERE `{self.number}` = {number})"
            for number in range(1, self.count + 1)
        )
        return expr(f"array({', '.join(slot_exprs)})")

    def collect_filled(self) -> Column:
        """Aggregate the slots that have a row into a bitset named `filled`."""
        return bitsets.collect_bitset(col(self.number), self.count).alias(FILLED)

    def pack(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pack rows into one `curve` and `filled` bitset per key, keeping each slot's maximum."""
        return df.groupBy(*keys).agg(self.collect().alias(CURVE), self.collect_filled())

    def unpack(self, curves: DataFrame) -> DataFrame:
        """Explode each `curve` into one row per non-null value, keeping all input columns."""
        exploded = curves.select("*", posexplode(CURVE).alias(self.number, self.value))
        return exploded.where(isnotnull(self.value)).withColumn(
            self.number, col(self.number) + 1
        )

    def uncovered(
        self, keys: Sequence[str], priority_order: Sequence[Column]
    ) -> Column:
        """Return a window expression for the slots a layer fills and no higher-priority one does."""
        window = Window.partitionBy(*keys).orderBy(*priority_order)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        superseded_slots = bitsets.union_over(col(FILLED), preceding_window, self.count)
        return bitsets.difference(col(FILLED), superseded_slots, self.count)

    def pool_ties(
        self, layers: DataFrame, keys: Sequence[str], priority_order: Sequence[Column]
    ) -> DataFrame:
        """Give equal-priority layers the same merged curve, as if their rows were packed together."""
        window = Window.partitionBy(*keys).orderBy(*priority_order)
        ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        merged_columns = {
            CURVE: merge_curves(collect_list(CURVE).over(ties_window), greatest),
            FILLED: bitsets.union_over(col(FILLED), ties_window, self.count),
        }
        return layers.withColumns(merged_columns)

    def overlay(
        self,
        layers: DataFrame,
        keys: Sequence[str],
        priority_order: Sequence[Column],
        output_col: str = CURVE,
    ) -> DataFrame:
        """Write each curve to `output_col`, masking slots filled by its key's higher-priority layers.

        The result is null for a fully superseded layer, so at most `count` per key are non-null.
        """
        visible_slots = col("_showing")
        masked_curve = transform(
            CURVE,
            lambda value, index: when(
                bitsets.has_member(visible_slots, index + 1), value
            ),
        )
        visible_curve = when(visible_slots == col(FILLED), col(CURVE)).when(
            bitsets.set_size(visible_slots, self.count) > 0, masked_curve
        )
        with_visible_slots = layers.withColumn(
            "_showing", self.uncovered(keys, priority_order)
        )
        return with_visible_slots.withColumn(output_col, visible_curve).drop("_showing")


def merge_curves(
    curves: Column, combine: Callable[[Column, Column], Column] = ifnull
) -> Column:
    """Merge a non-empty array of curves element-wise. Curves from `overlay` never overlap."""

    def merge(acc: Column, curve: Column) -> Column:
        return zip_with(acc, curve, lambda left, right: combine(left, right))

    return reduce(F.slice(curves, 2, size(curves)), curves[0], merge)
