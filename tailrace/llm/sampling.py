"""Deterministic, size-limited sampling for model training, independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def uniform_draw(*key_columns: Column | str) -> Column:
    """Hash the key columns to a uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*key_columns), 11) / 2.0**53


def bounded_sample(df: DataFrame, max_rows: int, *key_columns: str) -> DataFrame:
    """Sample up to `max_rows` rows by lowest key hash, prefiltering to about twice that many."""
    sample_key = uniform_draw(*key_columns)
    return (
        df.where(sample_key < 2 * max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )
