"""Read and write token ids as range-coded blocks, ordered by document id.

The directory has one Parquet file per shard, and each shard covers a range of document ids. Each
row is a block of whole documents: its position (`shard`, `shard_start`), its `n_tokens`, its
documents (`doc_ids`, `doc_tokens`) and the token ids compressed by `range_coder` (`code`). Parquet
is only the container: it provides Spark's commit protocol on any file system and lets a reader
locate a block without decoding the others.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from tailrace.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tailrace.llm.texts import lengths_to_offsets
from tailrace.llm.tokens import ID_TYPE, SharedTokenizer
from tailrace.operators.joins import broadcast_if_small
from tailrace.sources.filesystem import escape_glob

BLOCK_TOKENS = 2**22
_BLOCK_SCHEMA = """shard INT, shard_start LONG, n_tokens LONG, doc_ids ARRAY<LONG>,
    doc_tokens ARRAY<LONG>, code BINARY"""
_DOCUMENT_SCHEMA = "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
# Rows are megabytes in size, so the writer must check the page size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    block_tokens: int = BLOCK_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to `path`, which must not exist.

    Null or empty text is stored as just `end_id`, and text longer than `block_tokens` gets an
    oversized block. Rows with duplicate ids are all stored, ordered by text; null ids sort last.
    There are at most `spark.sql.shuffle.partitions` shards. Other columns are ignored, and empty
    input produces a directory with no blocks.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    sort_key = asc_nulls_last("doc_id")
    sorted_docs = (
        docs.select(
            docs[id_column].cast("long").alias("doc_id"),
            docs[text_column].alias("text"),
        )
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key, "text")
    )
    encode = partial(_encode_shard, tokenizer, end_id, block_tokens)
    sorted_docs.mapInArrow(encode, _BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files into one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, and `ids` holds its token ids as little-endian
    uint32. A corrupt block fails the read.
    """
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(escape_glob(path))
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shard_offsets = broadcast_if_small(
        shard_sizes.select("shard", offset.alias("earlier_shards"))
    )
    return blocks.join(shard_offsets, "shard").mapInArrow(
        _decode_blocks, _DOCUMENT_SCHEMA
    )


def _encode_shard(
    tokenizer: SharedTokenizer,
    end_id: int,
    block_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_ids = []
    lengths = []
    buffer = bytearray()
    start = 0
    for doc_id, ids in tokenizer.documents(batches, end_id):
        if buffer and len(buffer) + len(ids) > block_tokens * ID_TYPE.itemsize:
            yield _build_block_row(start, doc_ids, lengths, buffer)
            doc_ids, lengths, buffer, start = [], [], bytearray(), start + sum(lengths)
        doc_ids.append(doc_id)
        lengths.append(len(ids) // ID_TYPE.itemsize)
        buffer += ids
    if buffer:
        yield _build_block_row(start, doc_ids, lengths, buffer)


def _build_block_row(
    start: int, doc_ids: list, lengths: list[int], ids: bytearray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "shard_start": [start],
            "n_tokens": [sum(lengths)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_tokens": [lengths],
            "code": [encode_block(np.frombuffer(ids, ID_TYPE))],
        }
    )


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (block,) = batch.slice(row_index, 1).to_pylist()
            ids = decode_block(block["code"])
            bounds = lengths_to_offsets(block["doc_tokens"])
            if not len(ids) == bounds[-1] == block["n_tokens"]:
                raise CorruptBlockError(
                    f"A block of shard {block['shard']} doesn't fit its documents"
                )
            byte_offsets = (bounds * ID_TYPE.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["earlier_shards"]
                    + block["shard_start"]
                    + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers),
                }
            )
