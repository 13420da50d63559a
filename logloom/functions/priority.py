"""Decode a syslog priority (facility * 8 + severity) into facility and severity names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conventional keywords for the codes in RFC 5424, section 6.2.1, ordered by code.
SEVERITIES = ("emerg", "alert", "crit", "err", "warning", "notice", "info", "debug")
FACILITIES = tuple(
    "kern user mail daemon auth syslog lpr news uucp cron authpriv ftp ntp audit alert clock "
    "local0 local1 local2 local3 local4 local5 local6 local7".split()
)
MAX_PRIORITY = len(FACILITIES) * len(SEVERITIES) - 1

CRITICAL_SEVERITIES = SEVERITIES[:3]
ERROR_SEVERITIES = SEVERITIES[:4]


def is_valid_priority(pri: Column) -> Column:
    return F.coalesce(pri.between(0, MAX_PRIORITY), F.lit(False))


def facility_name(pri: Column) -> Column:
    return F.when(
        is_valid_priority(pri), _lookup_keyword(FACILITIES, F.shiftright(pri, 3))
    )


def severity_name(pri: Column) -> Column:
    return F.when(is_valid_priority(pri), _lookup_keyword(SEVERITIES, pri % 8))


def severity_code(name: Column) -> Column:
    """Return the severity code, from 0 (most severe) to 7 (least), or null for an unknown name."""
    return (
        F.nullif(F.array_position(_array_literal(SEVERITIES), name), F.lit(0)) - 1
    ).cast("int")


def _lookup_keyword(keywords: Sequence[str], code: Column) -> Column:
    return F.get(_array_literal(keywords), code)


def _array_literal(keywords: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(keywords)), " ")
