"""Column expressions for matching and fingerprinting log files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.text import matches_glob
from logloom.settings import ARCHIVE_SUFFIX, DEFAULT_PATTERN, validate_pattern

FINGERPRINT_BYTES = 32 * 1024


def file_name(file_path: Column | str = "file_path") -> Column:
    return F.substring_index(file_path, "/", -1)


def is_log_file(pattern: str = DEFAULT_PATTERN) -> Column:
    """Check whether the file name in ``file_path`` matches the pattern and is not an archive."""
    validate_pattern(pattern)
    return matches_glob(file_name(), pattern) & ~matches_glob(
        file_name(), f"*{ARCHIVE_SUFFIX}"
    )


def is_archive(pattern: str = DEFAULT_PATTERN) -> Column:
    """Check whether ``file_path`` is the archive of a file that matches the pattern."""
    validate_pattern(pattern)
    return matches_glob(file_name(), pattern + ARCHIVE_SUFFIX)


def fingerprint(content: Column | str = "content") -> Column:
    """Return the SHA-1 of a file's first 32 KiB, which identifies it across renames and moves."""
    return F.unhex(F.sha1(F.substring(content, 1, FINGERPRINT_BYTES)))
