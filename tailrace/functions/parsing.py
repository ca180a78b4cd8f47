"""Parse typed values from raw strings. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nullif, regexp_extract, when


def as_date(name: str) -> Column:
    """Parse a year-month-day string column as a date.

    A plain Spark cast would read a spreadsheet serial such as `45839` as a year, so years outside
    1 to 9999 return null.
    """
    day = col(name).try_cast("date")
    return when(day.between(expr("DATE '0001-01-01'"), expr("DATE '9999-12-31'")), day)


def as_int(name: str) -> Column:
    """Parse a string column as a 32-bit integer. Fractional values return null."""
    return col(name).try_cast("int")


def as_double(name: str) -> Column:
    """Parse a string column as a double: decimal or scientific notation, NaN or Infinity."""
    return col(name).try_cast("double")


def extract_path_key(path: Column | str, pattern: str) -> Column:
    """Extract the first capture group of `pattern` from a file path, or null if nothing matches."""
    return nullif(regexp_extract(path, pattern, 1), lit(""))
