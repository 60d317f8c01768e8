"""Byte-level file I/O inside Spark tasks.

Spark's built-in sources cannot read an arbitrary byte range or write a file with a specific name.
These helpers use Arrow file systems, which support both.
"""

import codecs
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from tempfile import SpooledTemporaryFile
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftally.sources.filesystem import Folder

# Tasks flush buffered rows as a batch once they reach roughly this many bytes.
BATCH_BYTES = 4 * 2**20

# Chunk size for transferring a row's file content to the Python worker.
PIECE_BYTES = 2**20

# Read buffer size when scanning for a line ending.
SEARCH_BYTES = 2**14

# Chunk size for incremental decoding. Block-sized Python strings fragment the heap, so worker
# memory would grow with every block read.
DECODE_BYTES = 2**14

# Maps Hadoop config keys for S3-compatible stores to Arrow S3FileSystem options.
S3_SETTINGS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
}


def open_folder(folder: Folder) -> fs.FileSystem:
    """Return an Arrow file system rooted at ``folder`` that can be serialized to tasks."""
    scheme, _, path = folder.qualified_path.partition(":")
    if scheme == "file":
        filesystem, root = fs.LocalFileSystem(), path
    elif scheme in ("s3", "s3a"):
        options = {option: folder.setting(key) for key, option in S3_SETTINGS.items()}
        filesystem = fs.S3FileSystem(**options)
        root = path.lstrip("/")
    else:
        filesystem, root = fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")
    return fs.SubTreeFileSystem(root, filesystem)


def is_hidden(path: str) -> bool:
    """Return whether Spark ignores a file because of its name or a parent folder's name."""
    return path.endswith("._COPYING_") or any(
        part[:1] in (".", "_") for part in path.split("/")
    )


def list_files(
    spark: SparkSession, filesystem: fs.FileSystem, folders: Sequence[str]
) -> DataFrame:
    """List non-hidden files with ``location``, ``size_bytes`` and ``modified`` (in microseconds).

    Each of ``folders`` is listed recursively by its own task.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i in (i for batch in batches for i in batch["id"].to_pylist()):
            files = [
                {
                    "location": file.path,
                    "size_bytes": file.size,
                    "modified": file.mtime_ns // 1000,
                }
                for file in filesystem.get_file_info(
                    fs.FileSelector(folders[i], recursive=True)
                )
                if file.is_file and not is_hidden(file.path)
            ]
            if files:
                yield pa.RecordBatch.from_pylist(files)

    indices_df = spark.range(0, len(folders), numPartitions=max(len(folders), 1))
    return indices_df.mapInArrow(
        list_partition, "location string, size_bytes long, modified long"
    )


@contextmanager
def whole_file(filesystem: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file that replaces ``path`` on success and is deleted on failure."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.landing-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def with_values(
    rows: DataFrame, action: Callable[[dict], dict], columns_ddl: str
) -> DataFrame:
    """Apply ``action`` to each file or block row and append its results as ``columns_ddl``."""
    result_schema = StructType.fromDDL(columns_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for end in range(1, len(batch) + 1):
                results.append(action(batch[end - 1 : end].to_pylist()[0]))
                buffered_bytes += sum(map(_get_value_size, results[-1].values()))
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    yield _append_columns(
                        batch[end - len(results) : end], results, arrow_schema
                    )
                    results, buffered_bytes = [], 0

    return rows.mapInArrow(map_partition, StructType([*rows.schema, *result_schema]))


def map_file_content(
    rows: DataFrame, action: Callable[[dict, BinaryIO], dict], columns_ddl: str
) -> DataFrame:
    """Replace ``content`` with ``columns_ddl``, computed by ``action`` from the row and its bytes.

    Content is streamed in chunks and spills to a temporary file if it exceeds one chunk. Worker
    memory is therefore bounded by Spark's Arrow batch limit, regardless of content size.
    """
    metadata_schema = rows.drop("content").schema
    result_schema = StructType.fromDDL(columns_ddl)
    arrow_schema = to_arrow_schema(result_schema)
    names = metadata_schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = SpooledTemporaryFile(PIECE_BYTES)
        try:
            for batch in batches:
                completed_files = batch.select(names).filter(batch["is_last"])
                metadata_rows, results = completed_files.to_pylist(), []
                for chunk, is_last in zip(batch["piece"], batch["is_last"].to_pylist()):
                    file.write(chunk.as_buffer())
                    if is_last:
                        with file:
                            file.seek(0)
                            results.append(action(metadata_rows[len(results)], file))
                        file = SpooledTemporaryFile(PIECE_BYTES)
                if results:
                    yield _append_columns(completed_files, results, arrow_schema)
        finally:
            file.close()

    chunks_df = rows.select(
        *names, inline(_split_into_chunks(coalesce("content", lit(b""))))
    )
    return chunks_df.mapInArrow(
        map_partition, StructType([*metadata_schema, *result_schema])
    )


def split_into_blocks(
    df: DataFrame, block_bytes: int, num_tasks: int | None = None
) -> DataFrame:
    """Return one row per file block (``start`` to ``end``), repartitioned if ``num_tasks`` is set.

    ``df`` must have ``location`` and ``size_bytes``. An empty file produces one empty block.
    """
    last_byte = greatest(col("size_bytes") - 1, lit(0))
    blocks_df = df.withColumn(
        "start", explode(sequence(lit(0), last_byte, lit(block_bytes)))
    ).withColumn("end", least(col("start") + block_bytes, "size_bytes"))
    return (
        blocks_df.repartition(num_tasks, "location", "start")
        if num_tasks
        else blocks_df
    )


def with_content(ranges_df: DataFrame, filesystem: fs.FileSystem) -> DataFrame:
    """Add a ``content`` column with bytes ``start`` to ``end`` of the file at ``location``."""

    def read_content(row: dict) -> dict:
        with filesystem.open_input_file(row["location"]) as file:
            return {
                "content": _buffer_to_scalar(
                    _read_byte_range(file, row["start"], row["end"]), pa.binary()
                )
            }

    return with_values(ranges_df, read_content, "content binary")


def concat_files(
    folder: Folder, head: bytes, target: Folder, block_bytes: int, num_tasks: int
) -> None:
    """Concatenate the files in ``folder`` into a new file, writing their header ``head`` once.

    ``target`` must be on a mounted file system. Each output block is written in place by a single
    task, so tasks can run in parallel and be retried safely.
    """
    filesystem = open_folder(folder)
    path = target.mounted_path
    with open(path, "xb") as file:
        file.write(head)

    def copy_range(row: dict) -> dict:
        shift = len(head) - row["first"]
        with filesystem.open_input_file(row["location"]) as part, open(
            path, "r+b"
        ) as file:
            file.seek(row["start"])
            return {
                "copied": file.write(
                    _read_byte_range(part, row["start"] + shift, row["end"] + shift)
                )
            }

    body_size = col("size_bytes") - len(head)
    body_start = col("first")
    body_end = col("behind")
    block_start = col("block")
    offsets = sequence(
        body_start - body_start % block_bytes, body_end - 1, lit(block_bytes)
    )
    ranges_df = (
        list_files(folder.spark, filesystem, [""])
        .where(body_size > 0)
        .withColumn(
            "behind", len(head) + F.sum(body_size).over(Window.orderBy("location"))
        )
        .withColumn("first", body_end - body_size)
        .withColumn("block", explode(offsets))
        .withColumn("start", greatest(block_start, body_start))
        .withColumn("end", least(block_start + block_bytes, body_end))
        .repartition(num_tasks, "block")
    )
    with_values(ranges_df, copy_range, "copied long").write.format("noop").mode(
        "append"
    ).save()


def with_lines(ranges_df: DataFrame, filesystem: fs.FileSystem) -> DataFrame:
    """Add a ``text`` column with the complete line after each line feed from ``start`` to ``end``.

    Together, a file's blocks cover every line except the first exactly once. The optional
    ``skipped_lines`` and ``extra_lines`` columns advance the start and end, respectively. Bytes
    that are invalid in the row's ``codec`` are replaced.
    """

    def read_lines(row: dict) -> dict:
        line_feed = "\n".encode(row["codec"])
        with filesystem.open_input_file(row["location"]) as file:
            start = _find_line_start(
                file, line_feed, row["start"], row.get("skipped_lines") or 0
            )
            end = _find_line_start(
                file, line_feed, row["end"], row.get("extra_lines") or 0
            )
            return {
                "text": _decode_to_scalar(
                    _read_byte_range(file, start, end), row["codec"]
                )
            }

    return with_values(ranges_df, read_lines, "text string")


def _append_columns(
    batch: pa.RecordBatch, rows: list[dict], layout: pa.Schema
) -> pa.RecordBatch:
    result_batch = pa.RecordBatch.from_pylist(rows, layout)
    return pa.record_batch(
        batch.columns + result_batch.columns, batch.schema.names + layout.names
    )


def _split_into_chunks(content: Column) -> Column:
    """Split binary content into an ordered, non-empty array of (``piece``, ``is_last``) structs."""

    def build_chunks(data: Column) -> Column:
        size, step = length(data), lit(PIECE_BYTES)
        return transform(
            sequence(lit(1), greatest(size, lit(1)), step),
            lambda start: struct(
                data.substr(start, step).alias("piece"),
                (size - start < step).alias("is_last"),
            ),
        )

    # Bind the content to a lambda argument, since every column reference copies it out of the row.
    return transform(array(content), build_chunks)[0]


def _read_byte_range(file: pa.NativeFile, start: int, end: int) -> pa.Buffer:
    """Read a byte range into an Arrow buffer, keeping it off the Python heap."""
    file.seek(start)
    return file.read_buffer(end - start)


def _decode_to_scalar(content: pa.Buffer, codec: str) -> pa.Scalar:
    chunks = (
        bytes(content[i : i + DECODE_BYTES])
        for i in range(0, len(content), DECODE_BYTES)
    )
    utf8_stream = pa.BufferOutputStream()
    for text in codecs.iterdecode(chunks, codec, "replace"):
        utf8_stream.write(text.encode())
    return _buffer_to_scalar(utf8_stream.getvalue(), pa.string())


def _buffer_to_scalar(content: pa.Buffer, kind: pa.DataType) -> pa.Scalar:
    offsets = pa.py_buffer(np.array([0, len(content)], np.int32))
    return pa.Array.from_buffers(kind, 1, [None, offsets, content])[0]


def _get_value_size(value: object) -> int:
    if isinstance(value, pa.BinaryScalar):
        return len(value.as_buffer())
    return len(value) if isinstance(value, str | bytes) else 0


def _find_line_start(
    file: pa.NativeFile, line_feed: bytes, start: int, skip_lines: int
) -> int:
    """Skip ``skip_lines`` line feeds and return the offset after the next one, or the file size."""
    unit_dtype = np.dtype(f"u{len(line_feed)}")
    for offset in range(start, file.size(), SEARCH_BYTES):
        content = file.read_at(min(SEARCH_BYTES, file.size() - offset), offset)
        code_units = np.frombuffer(
            content, unit_dtype, len(content) // unit_dtype.itemsize
        )
        line_feed_indices = np.flatnonzero(
            code_units == np.frombuffer(line_feed, unit_dtype)
        )
        if skip_lines < len(line_feed_indices):
            return (
                offset + (int(line_feed_indices[skip_lines]) + 1) * unit_dtype.itemsize
            )
        skip_lines -= len(line_feed_indices)
    return file.size()
