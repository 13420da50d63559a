"""Uniform file access from the driver and executors, on local disks, HDFS and object stores.

This is the only module that deletes anything, and it deletes only inside folders that
`create_unique_folder` created in this process.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

SCHEME_AND_AUTHORITY = r"^([a-z][a-z0-9+.-]*):(//[^/]*)?"

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Nothing here reads _SUCCESS markers, and Parquet has its own checksums. Skipping Hadoop's
# marker and local .crc files more than halves the number of files created per write.
_LEAN_WRITE = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_owned_folders: set[str] = set()


def qualify(spark: SparkSession, location: str | os.PathLike) -> str:
    """Return the location as a fully qualified URI, so Spark and Arrow resolve it identically."""
    location = os.fspath(location)
    if re.match(SCHEME_AND_AUTHORITY, location):
        return location.rstrip("/")
    default_fs = _default_filesystem(spark)
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(location)}"
    return f"{default_fs.rstrip('/')}/{location.strip('/')}"


@lru_cache(maxsize=4)
def _default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value


def escape_globs(location: str) -> str:
    """Escape glob characters so Spark's readers treat the location as a literal path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", location)


def resolve(location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified location to an Arrow file system and a path within it."""
    uri_match = re.match(SCHEME_AND_AUTHORITY, location)
    scheme = uri_match[1]
    authority = uri_match[2] or "//"
    path = location[uri_match.end() :]
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority}{quote(path)}"
    )


def is_folder(location: str) -> bool:
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path).type == FileType.Directory


def list_children(location: str) -> list[FileInfo]:
    """List a folder's entries non-recursively. Return an empty list if it doesn't exist."""
    filesystem, path = resolve(location)
    return filesystem.get_file_info(FileSelector(path, allow_not_found=True))


def list_subfolders(location: str) -> list[str]:
    """Return the sorted subfolder names. On a local file system, avoid a stat call per file."""
    filesystem, path = resolve(location)
    if isinstance(filesystem, LocalFileSystem) and os.path.isdir(path):
        with os.scandir(os.fsencode(path)) as entries:
            return sorted(entry.name.decode() for entry in entries if entry.is_dir())
    return sorted(
        c.base_name for c in list_children(location) if c.type == FileType.Directory
    )


def require_empty(spark: SparkSession, folder: str | os.PathLike) -> str:
    """Check that an output folder is new or empty and return its qualified location."""
    location = qualify(spark, folder)
    if list_children(location):
        raise FileExistsError(f"The output folder {folder} isn't empty")
    return location


def open_file(location: str) -> pa.NativeFile:
    filesystem, path = resolve(location)
    return filesystem.open_input_file(path)


def read_bytes(location: str) -> bytes:
    with open_file(location) as source:
        return source.read()


@contextmanager
def create_file(filesystem: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a new file atomically by writing to a temporary path and renaming it on success."""
    if filesystem.get_file_info(path).type != FileType.NotFound:
        raise FileExistsError(path)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}{os.path.splitext(path)[1]}"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None
        ) as output_stream:
            yield output_stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def create_unique_folder(parent: str, prefix: str) -> str:
    """Create an empty, uniquely named folder and register it as owned by this process."""
    location = f"{parent}/{prefix}{uuid.uuid4().hex}"
    filesystem, path = resolve(location)
    filesystem.create_dir(path)
    _owned_folders.add(location)
    return location


def write_parquet(
    rows: DataFrame, folder: str, *partition_by: str, **options: str
) -> None:
    """Write rows as Parquet to a folder created by `create_unique_folder`."""
    writer = rows.write.mode("append").options(**_LEAN_WRITE, **options)
    writer.partitionBy(*partition_by).parquet(folder)


def remove_if_owned(location: str) -> bool:
    """Delete a folder created by `create_unique_folder` in this process, or one of its partitions.

    Any other location is left untouched. Return whether this process owned the folder.
    """
    parent, _, name = location.rpartition("/")
    if location not in _owned_folders and not (
        parent in _owned_folders and "=" in name
    ):
        return False
    filesystem, path = resolve(location)
    with suppress(FileNotFoundError):
        filesystem.delete_dir(path)
    _owned_folders.discard(location)
    return True
