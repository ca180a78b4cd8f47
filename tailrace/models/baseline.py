"""Baseline price per node, excluding spikes and other outliers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tailrace.analytics.extremes import yearly_sorted_prices
from tailrace.functions.stats import RELATIVE_TOLERANCE
from tailrace.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MEASURES = ("kept_periods", "baseline_price", "baseline_stddev")
_COLUMNS = (
    "poc STRING, year INT, periods BIGINT, "
    "kept_periods BIGINT, baseline_price DOUBLE, baseline_stddev DOUBLE"
)


def compute_baseline_prices(curves: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each node-year's mean and standard deviation after sigma clipping at `num_stddevs`.

    Removing outliers lowers the standard deviation and exposes new ones, so clipping repeats until
    convergence. Each node-year is one small array, so iterating needs no extra pass over the data.
    """

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [
                _sigma_clip(prices.values.to_numpy(), num_stddevs)
                for prices in batch["ascending"]
            ]
            output_batch = batch.drop_columns("ascending")
            for name, values in zip(_MEASURES, zip(*stats)):
                output_batch = output_batch.append_column(name, pa.array(values))
            yield output_batch

    return yearly_sorted_prices(curves).mapInArrow(clip_batches, _COLUMNS)


def _sigma_clip(
    sorted_prices: np.ndarray, num_stddevs: float
) -> tuple[int, float, float]:
    """Return the count, mean and population standard deviation after sigma clipping."""
    while sorted_prices[0] < sorted_prices[-1]:
        mean = sorted_prices.mean()
        stddev = sorted_prices.std()
        # Keep values exactly on the threshold, regardless of floating-point rounding.
        inliers = sorted_prices[
            np.abs(sorted_prices - mean)
            <= num_stddevs * stddev * (1 + RELATIVE_TOLERANCE)
        ]
        if len(inliers) in (len(sorted_prices), 0):
            return len(sorted_prices), mean, stddev
        sorted_prices = inliers
    return len(sorted_prices), sorted_prices[0], 0.0
