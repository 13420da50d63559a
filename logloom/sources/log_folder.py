"""Read a directory tree of log files as DataFrames of files, fingerprints and numbered lines.

Spark's built-in file sources are a poor fit for imports: they skip empty files, read a whole file
to fingerprint its first 32 KiB, and can't prune files based on a join. Instead, the file listing
is a regular DataFrame, tasks read only the byte ranges specified by its rows, and all decoding and
splitting happens in Spark. Large files are split across multiple tasks.
"""

from __future__ import annotations

import codecs
import hashlib
import math
import os
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.functions.files import FINGERPRINT_BYTES, is_log_file
from logloom.settings import DEFAULT_PATTERN
from logloom.sources.filesystem import (
    create_file,
    is_folder,
    qualify,
    resolve,
    list_subfolders,
)

BLOCK_BYTES = 16 * 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024

# A block holds complete lines: its byte offset, the number of preceding lines, and the raw bytes.
BLOCK_SCHEMA = "start bigint, lines_before bigint, content binary"

_LINE_ENDING = re.compile(rb"\r\n?|\n")
_LOOKAHEAD_BYTES = 64 * 1024
_BATCH_ROWS = 10_000

# Permanent errors, and the number of Spark task retries allowed for any other error.
_NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    NotADirectoryError,
    PermissionError,
    EOFError,
)
_MAX_RETRIES = 2


class LogFolder:
    """A log folder accessible to all executors. Every ``file_path`` is relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = qualify(spark, location)
        if not is_folder(self.location):
            raise FileNotFoundError(f"The log folder {location} doesn't exist")

    def list_files(self) -> DataFrame:
        """List all files recursively, with ``file_path``, ``size_bytes`` and ``modified_on``.

        Non-UTF-8 bytes in file names are backslash-escaped; such files can't be opened.
        """
        shards = pa.Table.from_pylist(self._split_tree())
        schema = "file_path string, size_bytes bigint, modified_on timestamp_ntz"
        return self.visit(self.spark.createDataFrame(shards), _list_shard, schema)

    def scan(self, pattern: str = DEFAULT_PATTERN) -> DataFrame:
        """Return the non-empty log files that match the pattern, with their fingerprints."""
        files_df = self.list_files().where(
            is_log_file(pattern) & (F.col("size_bytes") > 0)
        )
        return self.with_fingerprints(files_df).where("error IS NULL").drop("error")

    def with_fingerprints(
        self, files_df: DataFrame, wanted: Column | None = None
    ) -> DataFrame:
        """Add ``file_hash``, computed from each file's leading bytes, or ``error`` on failure.

        Both are null for files that don't match ``wanted``. See `format_error_or_retry`.
        """
        schema = f"{files_df.schema.toDDL()}, file_hash binary, error string"
        files_df = files_df.withColumn(
            "wanted", F.lit(True) if wanted is None else wanted
        )
        return self.visit(self.spread(files_df), _fingerprint_file, schema)

    def read_lines(
        self,
        files_df: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        report_errors: bool = False,
    ) -> DataFrame:
        """Return one row per line, with the file's columns plus ``line_no`` and ``line``.

        ``files_df`` requires ``file_path`` and ``size_bytes``. It is evaluated more than once, so
        it should be materialized. Only files larger than a block need an extra pass to count lines.

        With ``report_errors``, an unreadable block yields one blank line with an ``error`` (see
        `format_error_or_retry`) instead of failing the job. Callers must then discard the other
        lines of that file.
        """
        if report_errors:
            files_df = files_df.withColumn("error", F.lit(None).cast("string"))
        files_df = files_df.where("size_bytes > 0")
        block_count, total_bytes, max_file_bytes = files_df.selectExpr(
            f"nvl(sum(ceil(size_bytes / {block_bytes})), 0)",
            "nvl(sum(size_bytes), 0)",
            "nvl(max(size_bytes), 0)",
        ).first()
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            1, min(block_count, num_cores), math.ceil(total_bytes / TASK_BYTES)
        )

        def read_blocks(ranges_df: DataFrame) -> DataFrame:
            ranges_df = ranges_df.repartition(num_tasks, "file_path", "start")
            read_fn = partial(
                _read_block, block_bytes=block_bytes, report_errors=report_errors
            )
            return self.visit(
                ranges_df, read_fn, f"{files_df.schema.toDDL()}, {BLOCK_SCHEMA}"
            )

        offsets_expr = f"explode(sequence(0L, size_bytes - 1, {block_bytes}L)) AS start"
        ranges_df = files_df.selectExpr("*", offsets_expr, "0L AS lines_before")
        if max_file_bytes > block_bytes:
            error_cols = ["error"] if report_errors else []
            counts_df = read_blocks(
                ranges_df.where(f"start + {block_bytes} < size_bytes")
            ).select(
                "file_path",
                "start",
                *error_cols,
                (F.size(_pieces()) - 1).alias("line_count"),
            )
            preceding_window = Window.partitionBy("file_path").orderBy("start")
            preceding_window = preceding_window.rowsBetween(
                Window.unboundedPreceding, -1
            )
            ranges_df = (
                ranges_df.drop(*error_cols)
                .join(counts_df, ["file_path", "start"], "left")
                .withColumn(
                    "lines_before",
                    F.zeroifnull(F.sum("line_count").over(preceding_window)),
                )
            )
        return split_lines(read_blocks(ranges_df))

    def write_files(self, files_df: DataFrame, chunk_bytes: int = BLOCK_BYTES) -> None:
        """Write each ``content`` to its ``file_path``, skipping files that already exist.

        Spark splits the content into chunks, so no Python worker holds an entire large file.
        """
        offsets_expr = (
            f"explode(sequence(0, greatest(size_bytes - 1, 0), {chunk_bytes})) AS start"
        )
        chunk_expr = f"substring(content, start + 1, {chunk_bytes}) AS content"
        chunks_df = (
            files_df.selectExpr("file_path", "content", "length(content) AS size_bytes")
            .selectExpr("*", offsets_expr)
            .selectExpr("file_path", "size_bytes", "start", chunk_expr)
        )
        chunks_df.mapInArrow(
            partial(_write_file_chunks, self.location), "written bigint"
        ).count()

    def spread(self, files_df: DataFrame, total_bytes: int = 0) -> DataFrame:
        """Repartition files across all cores, or into more tasks if ``total_bytes`` is large.

        The metadata rows are so small that Spark would otherwise process them in a single task.
        """
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(total_bytes / TASK_BYTES),
        )
        return files_df.repartition(num_tasks, "file_path")

    def visit(
        self, df: DataFrame, work: Callable[..., Iterator[dict]], schema: str
    ) -> DataFrame:
        """Flat-map ``work(filesystem, root, **row)`` over ``df``; each yielded dict is a row."""
        location = self.location
        spark_schema = StructType.fromDDL(schema).toNullable()
        arrow_schema = to_arrow_schema(spark_schema)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve(location)
            results, buffered_bytes = [], 0
            for row in (row for batch in batches for row in batch.to_pylist()):
                for result in work(filesystem, root, **row):
                    results.append(result)
                    buffered_bytes += len(result.get("content", b""))
                    if buffered_bytes >= BLOCK_BYTES or len(results) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(results, arrow_schema)
                        results, buffered_bytes = [], 0
            if results:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)

        return df.mapInArrow(process_batches, spark_schema)

    def _split_tree(self) -> list[dict]:
        """Shard the tree breadth-first until there are enough subtrees to list on all cores.

        A mounted filesystem needs one stat call per file, so the files in intermediate folders are
        sharded too. Object stores return sizes along with names in a folder listing.
        """
        num_cores, shards, level = self.spark.sparkContext.defaultParallelism, [], [""]
        is_mounted = isinstance(resolve(self.location)[0], LocalFileSystem)
        with suppress(UnicodeDecodeError):
            while 0 < len(level) < num_cores:
                next_level = [
                    f"{parent}/{name}"
                    for parent in level
                    for name in list_subfolders(self.location + parent)
                ]
                num_shards = num_cores // len(level) if is_mounted else 1
                shards += [
                    (folder, False, i, num_shards)
                    for folder in level
                    for i in range(num_shards)
                ]
                level = next_level
        shards += [(folder, True, 0, 1) for folder in level]
        return [
            dict(zip(("folder", "recursive", "share", "shares"), shard))
            for shard in shards
        ]


def format_error_or_retry(error: OSError | EOFError) -> str:
    """Return the error message for a failed file. Must be called inside a Spark task.

    Potentially transient errors are re-raised until the task has been retried `_MAX_RETRIES` times.
    """
    if (
        not isinstance(error, _NON_RETRYABLE_ERRORS)
        and TaskContext.get().attemptNumber() < _MAX_RETRIES
    ):
        raise error
    return f"{type(error).__name__}: {error}"


def split_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks (`BLOCK_SCHEMA`) into one row per line, keeping their other columns.

    Lines end at CRLF, CR or LF. Invalid UTF-8 is replaced with U+FFFD and a leading byte order mark
    is stripped. Blank lines are kept so that ``line_no`` matches what an editor shows.
    """
    file_cols = blocks_df.drop("start", "lines_before", "content").columns
    return (
        blocks_df.select(*file_cols, "lines_before", _pieces().alias("pieces"))
        .selectExpr("*", "size(pieces) - 1 AS last")
        .selectExpr(
            *file_cols,
            "lines_before",
            "last",
            "posexplode_outer(pieces) AS (index, line)",
        )
        .where("index < last OR line != ''")
        .selectExpr(*file_cols, "lines_before + index + 1 AS line_no", "line")
    )


def _pieces() -> Column:
    """Split a block's text on line endings. The last element is the text after the final one."""
    content = F.col("content")
    has_bom = (F.col("start") == 0) & (
        F.substring(content, 1, 3) == F.lit(codecs.BOM_UTF8)
    )
    text = (
        F.when(has_bom, F.substr(content, F.lit(4))).otherwise(content).cast("string")
    )
    text = F.make_valid_utf8(text)
    for line_ending in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_ending), F.lit("\n"))
    return F.split(text, "\n")


def _list_shard(
    filesystem: FileSystem,
    root: str,
    folder: str,
    recursive: bool,
    share: int,
    shares: int,
) -> Iterator[dict]:
    if isinstance(filesystem, LocalFileSystem):
        entries = _list_mounted_files(
            os.fsencode(root + folder), recursive, share, shares
        )
    else:
        entries = _list_remote_files(filesystem, root + folder, recursive)
    for path, size, mtime_ns in entries:
        file_path = path.decode(errors="backslashreplace")[len(root) + 1 :]
        yield {
            "file_path": file_path,
            "size_bytes": size,
            "modified_on": mtime_ns // 1000,
        }


def _list_mounted_files(
    folder: bytes, recursive: bool, share: int, shares: int
) -> Iterator[tuple]:
    """Yield one shard of a folder's files, skipping any that are deleted during the listing."""
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            if recursive and entry.is_dir():
                yield from _list_mounted_files(entry.path, recursive, share, shares)
            elif zlib.crc32(entry.name) % shares == share and entry.is_file():
                with suppress(FileNotFoundError):
                    yield entry.path, entry.stat().st_size, entry.stat().st_mtime_ns


def _list_remote_files(
    filesystem: FileSystem, folder: str, recursive: bool
) -> Iterator[tuple]:
    selector = FileSelector(folder, recursive=recursive, allow_not_found=True)
    for entry in filesystem.get_file_info(selector):
        if entry.is_file:
            try:
                path = entry.path.encode()
            except UnicodeDecodeError as error:
                path = error.object
            yield path, entry.size, entry.mtime_ns or 0


def _fingerprint_file(
    filesystem: FileSystem, root: str, wanted: bool, **file
) -> Iterator[dict]:
    if wanted:
        try:
            with filesystem.open_input_file(f"{root}/{file['file_path']}") as source:
                file["file_hash"] = hashlib.sha1(
                    source.read(FINGERPRINT_BYTES)
                ).digest()
        except OSError as error:
            file["error"] = format_error_or_retry(error)
    yield file


def _read_block(
    filesystem: FileSystem, root: str, block_bytes: int, report_errors: bool, **block
) -> Iterator[dict]:
    """Read the lines that start within a byte range, reading past it to complete the last line."""
    range_end = min(block["start"] + block_bytes, block["size_bytes"])
    try:
        with filesystem.open_input_file(f"{root}/{block['file_path']}") as source:
            if source.size() < block["size_bytes"]:
                raise EOFError(f"{block['file_path']} has shrunk since it was listed")
            read_start = _next_line_start(source, block["start"], range_end)
            if read_start < range_end:
                read_end = _next_line_start(source, range_end, block["size_bytes"])
                yield block | {
                    "content": source.read_at(read_end - read_start, read_start)
                }
    except (OSError, EOFError) as error:
        if not report_errors:
            raise
        yield block | {"content": b"\n", "error": format_error_or_retry(error)}


def _next_line_start(source: pa.NativeFile, position: int, limit: int) -> int:
    """Return the offset of the first line starting at or after ``position``, at most ``limit``."""
    if position == 0:
        return 0
    for offset in range(position - 1, limit, _LOOKAHEAD_BYTES):
        # Read one extra byte to detect a CRLF that spans two reads.
        match = _LINE_ENDING.search(source.read_at(_LOOKAHEAD_BYTES + 1, offset))
        if match and match.start() < _LOOKAHEAD_BYTES:
            return min(offset + match.end(), limit)
    return limit


def _write_file_chunks(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write files directly from Arrow buffers. A file's chunks must be contiguous and in order."""
    filesystem, root = resolve(location)
    chunks = (chunk for batch in batches for chunk in zip(*batch.columns))
    num_written = 0
    for file_path, size, start, first_chunk in chunks:
        if start.as_py() == 0:
            contents = chain([first_chunk], (content for *_, content in chunks))
            num_written += _write_file(
                filesystem, root, file_path.as_py(), size.as_py(), contents
            )
    yield pa.record_batch({"written": [num_written]})


def _write_file(
    filesystem: FileSystem,
    root: str,
    file_path: str,
    size: int,
    chunks: Iterator[pa.Scalar],
) -> bool:
    """Write ``chunks`` until the file reaches ``size`` bytes. Return False if it already exists."""
    if {"", ".", ".."} & set(file_path.split("/")):
        raise ValueError(f"Not a plain relative path: {file_path!r}")
    path = f"{root}/{file_path}"
    if filesystem.get_file_info(path).is_file:
        return False
    with create_file(filesystem, path) as target:
        for chunk in chunks:
            target.write(chunk.as_buffer())
            if target.tell() == size:
                return True
        raise EOFError(f"The content of {file_path} broke off")
