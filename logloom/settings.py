"""Import settings for file selection, parsing, filtering and retention."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

DEFAULT_PATTERN = "syslog_*"
DEFAULT_DAYS_TO_KEEP = 90
ARCHIVE_SUFFIX = ".gz"


def validate_pattern(pattern: str) -> None:
    if not pattern.strip():
        raise ValueError("The file pattern must not be empty")
    if pattern.lower().endswith(ARCHIVE_SUFFIX):
        raise ValueError(
            f"The file pattern must not end in {ARCHIVE_SUFFIX}: those are archives"
        )


def validate_days_to_keep(days_to_keep: int) -> None:
    if days_to_keep < 1:
        raise ValueError(f"At least 1 day must be kept, not {days_to_keep}")


@dataclass(frozen=True)
class ImportSettings:
    """Settings shared by the batch import and the folder watcher.

    Attributes:
        pattern: Glob for the file names to import (``*`` and ``?`` only, ASCII case-insensitive).
        excluded: Hosts and apps whose messages are dropped (ASCII case-insensitive).
        days_to_keep: Number of most recent days to retain, counting only days with messages.
        archive: Whether to write a gzip copy next to each fully processed file.
        assumed_year: Year for RFC 3164 lines, which don't include one. By default it is inferred
            from the file's modification time.
        assumed_offset_minutes: Minutes east of UTC for RFC 3164 lines, which have no time zone.
        database_url: JDBC URL of a database whose staging table receives each batch's rows.
    """

    pattern: str = DEFAULT_PATTERN
    excluded: Collection[str] = ()
    days_to_keep: int = DEFAULT_DAYS_TO_KEEP
    archive: bool = False
    assumed_year: int | None = None
    assumed_offset_minutes: int = 0
    database_url: str | None = field(default=None, repr=False)

    @property
    def reading_rules(self) -> str:
        """The settings that determine which rows a file produces, serialized for storage."""
        return repr(
            (sorted(self.excluded), self.assumed_year, self.assumed_offset_minutes)
        )

    def __post_init__(self) -> None:
        validate_pattern(self.pattern)
        validate_days_to_keep(self.days_to_keep)
        if isinstance(self.excluded, str):
            raise TypeError("excluded takes a collection of names, not one string")
