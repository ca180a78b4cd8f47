"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. Its
output is written as Parquet to the shared scratch directory before the next stage reads it, so
losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tailrace.llm import jaccard, lines, mixing, packing, quality
from tailrace.llm.queries import read_table
from tailrace.llm.texts import WORD_PATTERN
from tailrace.session import in_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or by the tree model trained on `labels`."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop documents left with no words as a result."""
    is_unchanged = col("n_removed_lines") == 0
    return (
        lines.deduplicate_lines(docs)
        .where(is_unchanged | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(_quoted_columns(docs))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.ShingleConfig(words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow the weights 1, 2, 3, 1, ..."""
    mix = mixing.mix_sources(docs, mixing.cycling_weights, mixing.word_count("text"))
    return mix.rows.select(_quoted_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 token IDs."""
    return packing.pack_sequences(docs)


def _quoted_columns(docs: DataFrame) -> list[str]:
    """Return backtick-quoted column names, so dots are not parsed as nested field access."""
    return ["`" + name.replace("`", "``") + "`" for name in docs.columns]


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = in_scratch(stage(spark, docs, sf_dir))
    return docs
