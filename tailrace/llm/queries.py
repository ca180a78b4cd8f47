"""Predefined corpus queries. Each applies one operator to a full table in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    length,
    monotonically_increasing_id,
)

from tailrace.llm import (
    embeddings,
    extraction,
    jaccard,
    language,
    layouts,
    lines,
    mixing,
    packing,
    quality,
    token_files,
    urls,
)
from tailrace.session import checkpointed, new_scratch_path
from tailrace.sources.filesystem import QualifiedPath

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table.

    Sets a small Arrow batch size unless the session already configures one. This saves a few
    hundred megabytes per Python worker and does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vector's same-label matches (cosine >= 0.98) and flag the vectors to keep."""
    return embeddings.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's position and checksum."""
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path, end_id=0
    )
    QualifiedPath(spark, path).remove_at_exit()
    decoded = token_files.read_token_files(spark, path)
    return decoded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return packing.explode_sequence_pieces(
        packing.pack_sequences(read_table(spark, data_dir, "documents"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language.fit_language_model(docs.where(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix with source weights 1, 2, 3, 1, ..."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = checkpointed(
        docs.select(
            monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "source",
            mixing.word_count("text").alias("size"),
        )
    )
    mix = mixing.mix_sources(doc_sizes, mixing.cycling_weights, col("size"))
    sampled_sizes = mix.rows.groupBy("row_id").agg(
        F.sum("size").alias("taken"), F.min("shard").alias("first_shard")
    )
    sources = broadcast(mix.sources.withColumnRenamed("source", "name"))
    return (
        doc_sizes.join(sampled_sizes, "row_id", "left")
        .join(sources, col("source").eqNullSafe(col("name")))
        .fillna({"taken": 0})
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_shard"
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the boosted trees."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.score_documents(docs, model)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    return urls.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs = read_table(spark, data_dir, "documents")
    return lines.deduplicate_lines(docs.select("doc_id", "text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic layouts and page markup."""
    pages = read_table(spark, data_dir, "pages")
    labelled = layouts.generate_labelled_pages(spark).union(
        extraction.label_pages_from_markup(pages)
    )
    texts = extraction.extract_main_text(pages, extraction.fit_content_model(labelled))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (Jaccard similarity >= 0.85 on 4-word shingles)."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.group_near_duplicates(
        docs, jaccard.ShingleConfig(words=4, percent=85)
    )
