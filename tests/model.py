"""Pure-Python reference implementation of the import, processing one file and line at a time."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter, namedtuple
from dataclasses import dataclass, field
from datetime import datetime, timedelta

EXCLUDED = ("lab-probe", "clockd")
SEVERITIES = "emerg alert crit err warning notice info debug".split()
FACILITIES = [
    *"kern user mail daemon auth syslog lpr news uucp cron authpriv ftp ntp audit alert".split(),
    "clock",
    *(f"local{n}" for n in range(8)),
]

Record = namedtuple(
    "Record", "pri local_ts offset_minutes host app proc_id msg_id msg payload_type"
)
Staged = namedtuple(
    "Staged",
    "file_path line_no file_hash facility severity created_on host payload_type app pid msg_id msg",
)
UNKNOWN = Record(*[None] * 8, "unknown")

RFC5424 = re.compile(
    r"<(\d{1,3})>1 (-|\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:[0-5]\d)) "
    r"([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) (?:-|(?:\[(?:[^\]\\]|\\.)*\])+)(?: (.*))?",
    re.ASCII | re.DOTALL,
)
RFC3164 = re.compile(
    r"<(\d{1,3})>([A-Z][a-z]{2} [ \d]\d \d\d:\d\d:[0-5]\d) ([^ ]+) "
    r"([^ \[\]:]+)(?:\[([^ \[\]:]+)\])?:(?: (.*))?",
    re.ASCII | re.DOTALL,
)


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def is_log_name(path: str) -> bool:
    name = ascii_lower(path.rpartition("/")[2])
    return name.startswith("syslog_") and not name.endswith(".gz")


def select_log_files(files: dict[str, bytes]) -> dict[str, bytes]:
    return {
        path: files[path] for path in sorted(files) if is_log_name(path) and files[path]
    }


def fingerprint(content: bytes) -> str:
    return hashlib.sha1(content[:32768]).hexdigest()


def split_lines(content: bytes) -> list[str]:
    lines = re.split(
        "\r\n|\r|\n", content.decode("utf-8", "replace").removeprefix(chr(0xFEFF))
    )
    return lines if lines[-1] else lines[:-1]


def parse(line: str) -> Record:
    def nil_to_none(*fields):
        return [None if value == "-" else value for value in fields]

    try:
        if match := RFC5424.fullmatch(line):
            pri, raw_ts, *header_fields, msg = match.groups()
            local_ts = offset = None
            if raw_ts != "-":
                aware_ts = datetime.fromisoformat(raw_ts)
                local_ts = aware_ts.replace(tzinfo=None)
                offset = aware_ts.utcoffset() // timedelta(minutes=1)
            record = Record(
                int(pri),
                local_ts,
                offset,
                *nil_to_none(*header_fields),
                msg or "",
                "rfc5424",
            )
        elif match := RFC3164.fullmatch(line):
            pri, raw_ts, *header_fields, msg = match.groups()
            local_ts = datetime.strptime(f"2024 {raw_ts}", "%Y %b %d %H:%M:%S")
            record = Record(
                int(pri),
                local_ts,
                0,
                *nil_to_none(*header_fields),
                None,
                msg or "",
                "rfc3164",
            )
        else:
            return UNKNOWN
    except ValueError:
        return UNKNOWN
    return (
        record
        if record.pri <= 191 and abs(record.offset_minutes or 0) <= 840
        else UNKNOWN
    )


def repair(timestamps: list[datetime]) -> list[tuple[str, datetime | None]]:
    """Return the year repair type and corrected value for each timestamp in a file."""
    results, anchor = [], None
    for ts in timestamps:
        if anchor and ts.month == anchor.month and ts.year > anchor.year:
            results.append(("ahead", replace_year(ts, anchor.year)))
        elif anchor and (anchor.month, ts.month, ts.year) == (12, 1, anchor.year):
            results.append(("behind", replace_year(ts, anchor.year + 1)))
        else:
            results.append(("none", anchor := ts))
    return results


def replace_year(ts: datetime, year: int) -> datetime | None:
    try:
        return ts.replace(year=year, microsecond=0)
    except ValueError:
        return None


def parse_int32(text: str | None) -> int | None:
    if (
        text
        and re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    return None


def stage_file(path: str, content: bytes) -> list[Staged] | None:
    """Return the staging rows for a file, or None if the file is rejected."""
    records = [
        (line_no, record)
        for line_no, record in enumerate(map(parse, split_lines(content)), 1)
        if record.local_ts
        and not {ascii_lower(record.host or ""), ascii_lower(record.app or "")}
        & set(EXCLUDED)
    ]
    rows, file_hash = [], fingerprint(content)
    for (line_no, r), (_, repaired_ts) in zip(
        records, repair([r.local_ts for _, r in records])
    ):
        if repaired_ts is None:
            continue
        if (
            r.host is None
            or len(r.host) > 255
            or len(r.app or "") > 255
            or len(r.msg) > 8096
        ):
            return None
        priority_names = FACILITIES[r.pri // 8], SEVERITIES[r.pri % 8]
        created_on = repaired_ts - timedelta(minutes=r.offset_minutes)
        source_fields = (
            r.host,
            r.payload_type,
            r.app,
            parse_int32(r.proc_id),
            parse_int32(r.msg_id),
        )
        rows.append(
            Staged(
                path,
                line_no,
                file_hash,
                *priority_names,
                created_on,
                *source_fields,
                r.msg,
            )
        )
    return rows


@dataclass
class ModelStore:
    """In-memory model of the store: the ledger, newly loaded messages and their counts.

    The ledger holds completed entries as (fingerprint, path), ordered by id.
    """

    ledger: list[tuple[str, str]] = field(default_factory=list)
    days: set = field(default_factory=set)
    messages: list[Staged] = field(default_factory=list)
    counts: Counter = field(default_factory=Counter)
    days_to_keep: int = 90

    def load(self, files: dict[str, bytes]) -> list[tuple[str, str, int, int]]:
        """Import one batch and return its report."""
        recent_paths = {ascii_lower(path) for _, path in self.ledger[-100:]}
        seen_hashes = {file_hash for file_hash, _ in self.ledger}
        report, staged = [], {}
        for path in sorted(filter(is_log_name, files)):
            if not files[path]:
                report.append((path, "empty", 0, 0))
            elif ascii_lower(path) in recent_paths:
                report.append((path, "known_path", 0, 0))
            elif fingerprint(files[path]) in seen_hashes:
                report.append((path, "duplicate", 0, 0))
            else:
                seen_hashes.add(fingerprint(files[path]))
                if rows := stage_file(path, files[path]):
                    staged[path] = rows
                else:
                    report.append(
                        (path, "rejected" if rows is None else "no_rows", 0, 0)
                    )

        self.days |= {row.created_on.date() for rows in staged.values() for row in rows}
        self.days = set(sorted(self.days)[-self.days_to_keep :])
        for path, rows in staged.items():
            retained = [row for row in rows if row.created_on.date() in self.days]
            report.append(
                (path, "loaded" if retained else "expired", len(rows), len(retained))
            )
            self.ledger += [(retained[0].file_hash, path)] if retained else []
            self.messages += retained
            self.counts.update(map(group_of, retained))
        self.messages = [
            row for row in self.messages if row.created_on.date() in self.days
        ]
        return report

    def with_source(self) -> list[tuple]:
        columns = "file_path created_on facility severity host app pid msg_id msg payload_type"
        return [
            tuple(getattr(row, name) for name in columns.split())
            for row in self.messages
        ]

    def volume(self) -> list[tuple]:
        stored_counts = Counter(map(group_of, self.messages))
        return [
            (*group, count, stored_counts[group])
            for group, count in self.counts.items()
        ]


def group_of(row: Staged) -> tuple:
    return row.created_on.date(), row.host, row.app
