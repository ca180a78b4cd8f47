"""Header audits for source files. `files` has one row per file, with `path` and `content`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from tailrace.functions import headers
from tailrace.sources.deliveries import PRICE_HEADER


def audit_header_names(files: DataFrame) -> DataFrame:
    """List each CSV file's header fields with their normalised names, flagging name collisions."""
    line = headers.first_line(headers.strip_bom("content"))
    fields = (
        files.where(col("path").endswith(".csv") & (col("content") != ""))
        .select(
            "path",
            posexplode(headers.split_csv_fields(line)).alias("position", "raw_name"),
        )
        .withColumn("position", col("position") + 1)
        .withColumn("clean_name", headers.normalise_header_expr(col("raw_name")))
    )
    name_count = count("*").over(Window.partitionBy("path", "clean_name"))
    return fields.withColumn("collides", name_count > 1)


def audit_price_headers(files: DataFrame) -> DataFrame:
    """Classify each price file's header. Fields are loaded by position regardless of the header."""
    text = headers.strip_bom("content")
    header = headers.ascii_lower(headers.first_line(text, skip_blank=True))
    parsed = files.select(
        "path",
        headers.split_csv_fields(header).alias("fields"),
        headers.count_non_blank_lines(text).cast("bigint").alias("lines"),
    )
    expected = lit([name.lower() for name in PRICE_HEADER])
    fields = col("fields")
    is_empty = col("lines") == 0
    status = (
        when(is_empty, "empty")
        .when(fields == expected, "ok")
        .when(sort_array(fields) == sort_array(expected), "reordered")
        .when(F.slice(fields, 1, len(PRICE_HEADER)) == expected, "extra_columns")
        .otherwise("unknown_columns")
    )
    return parsed.select(
        "path",
        status.alias("status"),
        when(is_empty, 0).otherwise(size(fields)).alias("header_fields"),
        greatest(col("lines") - 1, lit(0)).alias("data_rows"),
    )
