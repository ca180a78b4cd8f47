"""Distributed listing and reading of files into DataFrames.

Spark's built-in file sources skip empty files and names starting with `_` or `.`, and require all
paths in one in-memory list. Loaders must list every delivered file and read exactly the planned
ones at any scale, so these tasks use PyArrow file systems instead.
"""

import codecs
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, split, timestamp_micros

from tailrace.session import register_pickle_by_value
from tailrace.sources.filesystem import QualifiedPath

register_pickle_by_value(__name__)

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "micros": pa.int64(),
    }
)
_ENTRY_SCHEMA = "path STRING, is_folder BOOLEAN, size_bytes BIGINT, micros BIGINT"
_ENTRIES_PER_BATCH = 10_000
_CHUNK_SCHEMA = "path STRING, is_header BOOLEAN, chunk BINARY"
_CHUNK_BYTES = 2**20
# Match Spark's CSV reader: a line containing only spaces and control characters is blank.
_NON_BLANK_PATTERN = r"[^\x00-\x20]"

Chunks = Iterator[tuple[bool, bytes]]


def list_files(
    spark: SparkSession, root: QualifiedPath, folders: Sequence[str]
) -> DataFrame:
    """List the `path` (relative to `root`), `size_bytes` and `modified_at` of files in `folders`.

    Each top-level folder is listed by its own task. The entries are then rebalanced across the
    cluster, and each subfolder is listed recursively by the task that receives it.
    """
    uri = _arrow_uri(root)
    folders_df = spark.range(len(folders), numPartitions=len(folders)).select(
        lit(list(folders))[col("id")].alias("path"), lit(True).alias("is_folder")
    )
    return (
        folders_df.mapInArrow(partial(_expand_folders, uri, False), _ENTRY_SCHEMA)
        .hint("rebalance", "path")
        .mapInArrow(partial(_expand_folders, uri, True), _ENTRY_SCHEMA)
        .select("path", "size_bytes", timestamp_micros("micros").alias("modified_at"))
    )


def read_lines(root: QualifiedPath, files_df: DataFrame) -> DataFrame:
    """Read each non-blank `line` of the listed files, flagging the first per file as `is_header`.

    Compression is inferred from the extension. An unreadable file fails the job with its path.
    """
    line = col("line")
    return (
        _read_chunks(root, files_df, _split_header_and_body)
        .withColumn("line", explode(split(col("chunk").cast("string"), "\n")))
        .where((F.ascii(line) > 0x20) | line.rlike(_NON_BLANK_PATTERN))
        .drop("chunk")
    )


def read_texts(root: QualifiedPath, files_df: DataFrame) -> DataFrame:
    """Read the full decompressed `content` of each file listed in `files_df.path`."""
    contents_df = _read_chunks(
        root, files_df, lambda stream: iter([(False, stream.read())])
    )
    return contents_df.select("path", col("chunk").cast("string").alias("content"))


def _arrow_uri(root: QualifiedPath) -> str:
    parts = urlsplit(root.uri)
    return (
        f"{_ARROW_SCHEMES.get(parts.scheme, parts.scheme)}://{parts.netloc}{parts.path}"
    )


def _expand_folders(
    uri: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its children and yield file entries unchanged."""
    file_system, base_path = fs.FileSystem.from_uri(uri)

    def expand_entry(entry: dict) -> Iterator[dict]:
        if not entry["is_folder"]:
            yield entry
            return
        selector = fs.FileSelector(f"{base_path}/{entry['path']}", allow_not_found=True)
        for info in file_system.get_file_info(selector):
            child = _file_info_to_entry(info, base_path)
            yield from expand_entry(child) if recursive else [child]

    expanded_entries = (
        child
        for batch in batches
        for entry in batch.to_pylist()
        for child in expand_entry(entry)
    )
    while entries := list(islice(expanded_entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_ARROW_SCHEMA)


def _file_info_to_entry(info: fs.FileInfo, base_path: str) -> dict:
    return {
        "path": info.path.removeprefix(f"{base_path}/"),
        "is_folder": info.type == fs.FileType.Directory,
        "size_bytes": info.size,
        "micros": None if info.mtime_ns is None else info.mtime_ns // 1000,
    }


def _read_chunks(
    root: QualifiedPath, files_df: DataFrame, chunker: Callable[[pa.NativeFile], Chunks]
) -> DataFrame:
    read_files = partial(_read_files, _arrow_uri(root), chunker)
    return files_df.select("path").mapInArrow(read_files, _CHUNK_SCHEMA)


def _read_files(
    uri: str,
    chunker: Callable[[pa.NativeFile], Chunks],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = fs.FileSystem.from_uri(uri)
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            with file_system.open_input_stream(f"{base_path}/{path}") as stream:
                for is_header, chunk in chunker(stream):
                    rows.append({"path": path, "is_header": is_header, "chunk": chunk})
                    buffered_bytes += len(chunk) + len(path)
                    if buffered_bytes >= _CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
        except OSError as error:
            raise OSError(f"Cannot read {path}: {error}") from error
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _split_header_and_body(stream: pa.NativeFile) -> Chunks:
    """Yield the first non-blank line as the header, then the body in chunks of complete lines."""
    chunks = _iter_line_chunks(stream)
    for chunk in chunks:
        if first_non_blank := re.search(_NON_BLANK_PATTERN.encode(), chunk):
            header, _, body = chunk[
                chunk.rfind(b"\n", 0, first_non_blank.start()) + 1 :
            ].partition(b"\n")
            yield from [(True, header), (False, body)]
            break
    yield from ((False, chunk) for chunk in chunks)


def _iter_line_chunks(stream: pa.NativeFile) -> Iterator[bytes]:
    """Yield chunks of complete lines, with line endings normalised to LF.

    A CRLF split across two reads only adds a blank line.
    """
    partial_line = b""
    data = stream.read(_CHUNK_BYTES).removeprefix(codecs.BOM_UTF8)
    while data:
        text = partial_line + data.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
        complete_lines, _, partial_line = text.rpartition(b"\n")
        yield complete_lines
        data = stream.read(_CHUNK_BYTES)
    yield partial_line
