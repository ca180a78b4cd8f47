"""Data profiling of raw field values, for review before changing a validation rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnull, lit, trim, when

from tailrace.cleaning.prices import PRICE, key_rules, parse_price_fields, value_rules
from tailrace.market import NZ, Market
from tailrace.operators.ranking import top_n_per_key
from tailrace.operators.rules import meets, meets_all
from tailrace.session import checkpointed
from tailrace.sources.deliveries import PRICE_FIELDS


def profile_fields(raw: DataFrame, top: int = 10, market: Market = NZ) -> DataFrame:
    """Return the `top` most frequent raw values per `field` and `kind`, with group totals.

    Each value is classified independently as 'missing', 'unreadable', 'rejected' or 'valid'.
    Values are aggregated first, so each distinct value is parsed only once.
    """
    values = raw.unpivot("_ingested_at", list(PRICE_FIELDS), "field", "raw_text")
    counts = values.groupBy("field", "raw_text").agg(
        count("*").alias("occurrences"),
        F.min("_ingested_at").alias("first_loaded_at"),
        F.max("_ingested_at").alias("last_loaded_at"),
    )
    parser_input = counts.withColumns(dict.fromkeys(PRICE_FIELDS, col("raw_text")))
    classified = checkpointed(
        parser_input.withColumns(parse_price_fields()).select(
            *counts.columns, _classify_value(market)
        )
    )
    keys = ["field", "kind"]
    totals = classified.groupBy(*keys).agg(
        F.sum("occurrences").alias("kind_rows"), count("*").alias("kind_texts")
    )
    top_values = top_n_per_key(
        classified, keys, [desc("occurrences"), "raw_text"], top, "text_rank"
    )
    return top_values.select(*keys, "text_rank", *counts.columns[1:]).join(totals, keys)


def _classify_value(market: Market) -> Column:
    """Classify a value that was parsed as every field, using only its source field's rules."""
    parsed_columns = ("trading_date", "trading_period", "poc", PRICE)
    checks = [*map(meets, key_rules(market).values()), meets_all(value_rules(market))]
    kind = when(coalesce(trim("raw_text"), lit("")) == "", "missing")
    for field, parsed, is_valid in zip(PRICE_FIELDS, parsed_columns, checks):
        status = (
            when(isnull(parsed), "unreadable")
            .when(is_valid, "valid")
            .otherwise("rejected")
        )
        kind = kind.when(col("field") == field, status)
    return kind.alias("kind")
