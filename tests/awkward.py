"""Generate a small synthetic snapshot that is dense in edge cases.

The data is skewed towards one host and one file. Timestamps tie and fall on window boundaries,
before 1970 and in a DST gap. There are also orphaned foreign keys, names that differ only in case,
and corrupted lines.
"""

from __future__ import annotations

import codecs
import gzip
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from logloom import schemas
from tests import model
from tests.helpers import make_arrow_table

KELVIN_CLOCKD = "cloc\N{KELVIN SIGN}d"
EMOJI = "\N{ELECTRIC PLUG}"
SEPARATORS = "\N{LINE SEPARATOR}\x85\x0b\x0c"
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

HOSTS = [
    "core-gw",
    "Core-GW",
    "Lab-Probe",
    "vpn",
    f"caf\xe9{EMOJI}",
    *(f"n{n}" for n in range(7)),
]
APPS = ["vpn", "VPN", "", "ClockD", KELVIN_CLOCKD, "sshd"]
TEXTS = [
    *[
        "",
        " ",
        "same",
        "same",
        "same",
        "Same",
        "same ",
        f"TimeOut {EMOJI}",
        f"a=1{SEPARATORS}b=2",
    ],
    *[
        "  a=1  a=2 =c 9x=1 _q=x=y b= t\tu=1",
        "port eth0 at 10.2.3.4",
        "\xe9t\xe9=1 x\N{ARABIC-INDIC DIGIT ONE}",
    ],
    *["login failed user=u from=198.18.0.1"] * 8,
    *[
        "login failed from= from=198.18.0.1",
        "login failed xfrom=1",
        "Login failed from=198.18.0.1",
    ],
    *["session opened user=u1 user=u2", "session opened user=", "session opened "] * 2,
    *["session closed user=u1", "session closed "] * 2,
    *["lease granted addr=10.0.0.1 device=d1", "lease granted addr=10.0.0.1 device=d2"],
    *["lease granted addr=10.0.0.1 device=", "lease granted device=d3"],
    *["action=deny src=10.0.0.1", "action=deny src=10.0.0.2", "action=deny src= src=1"]
    * 2,
]
LINES = [
    "<165>1 2023-12-31T08:00:00.5-05:30 gw1 vpn 12 7 "
    + '[m@1 k="a\\]b" k=""][n][o q="\\"\\x\\\\"] up [a b="c"]',
    f'<0>1 2024-12-31T23:59:57.123456+14:00 caf\xe9{EMOJI} - - ID47 [bad  x="1"][ok x=" y=z"]',
    f"<191>1 2023-01-01T00:00:00+01:00 gw1 a +7 2147483648 -  two{SEPARATORS}lines ",
    "<30>1 2024-03-10T02:30:00Z gw1 a - - - in the gap",
    "<30>1 2024-02-29T00:00:00-00:30 LAB-probe a - - - x",
    '<30>1 - gw1 a - - [t k="v"]',
    "<38>Mar  1 08:00:00 gw1 sshd[9]: login",
    "<038>Feb 29 23:59:59 gw1 clockd:",
]


def generate_corrupted_lines(rng: random.Random, count: int) -> list[str]:
    """Sample valid lines and replace, insert or delete up to two characters in each."""
    lines = []
    for _ in range(count):
        text = rng.choice(LINES)
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.randrange(len(text))
            inserted = rng.choice(["", *' \t\0-:[]\\"=<>.+Z012469'])
            text = text[:pos] + inserted + text[pos + rng.randrange(2) :]
        lines.append(text)
    return lines


def write_snapshot(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    files = _generate_log_files(rng)
    tables = {
        schemas.LOG_FILES: [
            (p, datetime(2023, rng.randint(11, 12), 1), c) for p, c in files.items()
        ],
        schemas.LOG_LINES: _generate_log_lines(rng),
        schemas.LOG_RECORDS: _generate_log_records(rng),
        schemas.STAGING: _generate_staged_rows(rng),
        schemas.LEDGER: _generate_ledger(rng, files),
        schemas.MESSAGES: _generate_messages(rng),
        schemas.COUNTS: _generate_counts(rng),
    }
    dimensions = {
        "host": HOSTS,
        "app": APPS,
        "facility": model.FACILITIES[:3],
        "severity": [*model.SEVERITIES, "ERR"],
        "payload_type": ["rfc5424"],
    }
    for dimension, names in dimensions.items():
        tables[schemas.Table(f"syslog_{dimension}", "id bigint, name string")] = (
            enumerate(names)
        )
    for table, rows in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        data = make_arrow_table(table.schema, rows)
        data = data.drop_columns(["msg_date"]) if table is schemas.MESSAGES else data
        pq.write_table(data, folder / f"{table.name}.parquet")
    return str(folder)


def _random_skewed_key(rng: random.Random, count: int) -> int:
    """Return 0 about half the time, otherwise any key up to ``count``, which is an orphan key."""
    return rng.choice([0, rng.randint(0, count)])


def _random_time(rng: random.Random) -> datetime:
    peak_times = [
        datetime(2023, 12, 1, 6),
        datetime(2023, 12, 15, 18),
        datetime(2023, 12, 25),
    ]
    random_day = datetime(2023, 9, 20) + timedelta(days=rng.randrange(110))
    base = rng.choice(
        [*peak_times, random_day, random_day, DST_GAP_TIME, datetime(1970, 1, 1)]
    )
    minutes = rng.choice([-10, -5, -1, 0, 0, 5])
    microseconds = rng.choice([0, 0, 1, -1])
    return base + timedelta(minutes=minutes, microseconds=microseconds)


def _random_local_time(rng: random.Random) -> datetime:
    year = rng.choice([2023, 2023, 2024, 2025])
    month = rng.choice([12, 12, 1, 1, 2])
    day = 29 if (year, month) == (2024, 2) else rng.randint(1, 28)
    return datetime(
        year, month, day, rng.choice([0, 23]), 30, 1, rng.choice([0, 250_000])
    )


def _generate_log_files(rng: random.Random) -> dict[str, bytes]:
    def make_content(count: int, line_ending: str = "\n") -> bytes:
        lines = [
            f"<{rng.randrange(192)}>1 {_random_local_time(rng).isoformat()}{rng.choice(['Z', '+01:00'])} "
            f"{rng.choice(HOSTS)} {rng.choice(APPS) or '-'} 7 - - {rng.choice(TEXTS)}"
            for _ in range(count)
        ]
        return line_ending.join([*lines, "", "junk", lines[0], ""]).encode()

    large = make_content(700)
    valid_prefix = make_content(500)
    return {
        "a/syslog_1": large,
        "b/syslog_1": large,
        "b/syslog_1 longer": large + make_content(3),
        "b/syslog_1 shorter": large[:32768],
        "b/syslog_1.diverged": large[:40_000] + b"!" + large[40_001:],
        "a/syslog_invalid": valid_prefix
        + b"<30>1 2023-12-31T10:00:00Z - a - - - no host\n",
        "z/syslog_mended": valid_prefix,
        "a/SYSLOG_crlf": codecs.BOM_UTF8 + make_content(20, "\r\n"),
        f"deep/er/[still]/syslog_50% {EMOJI}+#": make_content(20, "\r").replace(
            b"same", b"\xff\xe2\x82"
        ),
        "syslog_no_ending": make_content(5)[:-1],
        "a/syslog_known": make_content(5),
        "a/syslog_renamed": make_content(5),
        "a/syslog_pending": make_content(5),
        "a/syslog_expired": b"<30>1 1960-01-01T10:00:00Z gw1 a - - - long ago\n",
        "a/syslog_junk": b"junk\n\n",
        "a/syslog_mark_only": codecs.BOM_UTF8,
        "a/syslog_empty": b"",
        "a/syslog_1.gz": gzip.compress(make_content(30, "\r\n"))
        + gzip.compress(make_content(3, "\r")),
        "a/syslog_cut.GZ": gzip.compress(make_content(30))[:-5],
        "a/syslog_plain.gz": make_content(3),
        "a/syslog_nothing.gz": b"",
        "syslog_folder/other": make_content(3),
    }


def _generate_log_lines(rng: random.Random) -> Iterator[tuple]:
    long_lines = [
        f"<30>1 2024-01-01T00:00:00Z {h} a - - - {EMOJI * n}"
        for h in "h-"
        for n in (8096, 8097)
    ]
    for line_no, text in enumerate(
        [*generate_corrupted_lines(rng, 3000), *long_lines, "", " \t", "\x0c"]
    ):
        yield f"f{_random_skewed_key(rng, 9)}", line_no, text


def _generate_log_records(rng: random.Random) -> Iterator[tuple]:
    ids = [
        "7",
        " +007\t",
        "-2147483648",
        "2147483648",
        "1.5",
        "1e3",
        "",
        "\0" + "1",
        None,
    ]
    invalid_values = [
        (3, 192),
        (3, -1),
        (3, None),
        (6, None),
        (6, "h" * 256),
        (7, "a" * 256),
        (10, None),
    ]
    invalid_values += [(10, "m" * 8097), (11, "p" * 17)]
    for line_no in range(2500):
        file_id = _random_skewed_key(rng, 40)
        row = [
            f"f{file_id}",
            line_no,
            bytes([file_id]) * 20,
            rng.randrange(192),
            _random_local_time(rng),
        ]
        row += [
            rng.choice([0, 60, -330]),
            rng.choice([*HOSTS, "", EMOJI * 255]),
            rng.choice([*APPS, None]),
        ]
        row += [rng.choice(ids), rng.choice(ids), rng.choice(TEXTS), "rfc5424"]
        if rng.random() < 0.1:
            row[rng.choice([4, 5])] = None
        if file_id > 25 and rng.random() < 0.2:
            column, row[column] = rng.choice(invalid_values)
        yield tuple(row)


def _generate_staged_rows(rng: random.Random) -> Iterator[tuple]:
    for _ in range(400):
        priority_names = rng.choice(model.FACILITIES[:4]), rng.choice(
            [*model.SEVERITIES, "ERR"]
        )
        source = (
            rng.choice([*HOSTS, "new", ""]),
            "rfc5424",
            rng.choice([*APPS, "new ", None]),
        )
        row = (
            bytes([_random_skewed_key(rng, 12)]) * 20,
            *priority_names,
            _random_time(rng),
            *source,
            1,
            None,
            rng.choice(TEXTS),
        )
        yield from [row] * rng.choice([1, 1, 3])
    for file_id, length in ((3, 8096), (6, 8097)):
        header = "kern", "err", DST_GAP_TIME, EMOJI * 255, "other", None, None, 1
        yield bytes([file_id]) * 20, *header, EMOJI * length


def _generate_ledger(rng: random.Random, files: dict[str, bytes]) -> Iterator[tuple]:
    for file_id in range(150):
        suffix = rng.choice(
            ["", f".{rng.randrange(90)}", ".007", ".999999999", ".1234567890", ".x"]
        )
        path = f"{rng.choice(['', '/', 'a/', 'a/', 'a/b/'])}syslog_2024_13_0{_random_skewed_key(rng, 1)}{suffix}"
        is_complete = file_id % 3 > 0
        timestamps = _random_time(rng), (
            _random_time(rng) if is_complete and file_id != 4 else None
        )
        yield file_id, bytes([file_id]) * 20, is_complete, *timestamps, path
    now = datetime(2024, 1, 1)
    yield 200, b"known", True, now, now, "A/SYSLOG_KNOWN"
    yield 201, bytes.fromhex(
        model.fingerprint(files["a/syslog_renamed"])
    ), True, now, now, "old"
    pending_hash = bytes.fromhex(model.fingerprint(files["a/syslog_pending"]))
    yield 202, pending_hash, False, now, None, "a/syslog_pending"


def _generate_messages(rng: random.Random) -> Iterator[tuple]:
    rows = []
    for _ in range(3000):
        host_id = _random_skewed_key(rng, len(HOSTS))
        upstream_host = HOSTS[(host_id - rng.choice([0, 1, 2])) % len(HOSTS)]
        upstream_msg = f"x upstream={upstream_host} upstream=nobody"
        source = (
            host_id,
            rng.choice([0] * 30 + [1]),
            rng.choice([_random_skewed_key(rng, len(APPS)), 0, None]),
        )
        text = rng.choice([rng.choice(TEXTS)] * 9 + [upstream_msg])
        ids = rng.choice([1, 1, 2, None]), rng.choice([1, None])
        row = (
            _random_skewed_key(rng, 30),
            rng.randint(0, 3),
            rng.randint(0, 9),
            _random_time(rng),
            *source,
            *ids,
            text,
        )
        rows += [row] * rng.choice([1] * 9 + [2])
    rows += [rows[0]] * 500 + [(300 + n, *rows[0][1:]) for n in range(40)]
    for n in range(30):
        rows += [(400 + n + step, *rows[1][1:-1], f"link {n}") for step in (0, 1)]
    return ((row_id, *row) for row_id, row in enumerate(rows))


def _generate_counts(rng: random.Random) -> Iterator[tuple]:
    for row_id in range(1200):
        day = date(2023, 9, 1) + timedelta(days=rng.randrange(130))
        count = rng.choice([0, 1, 1, 2, 3, 3, 5] * 5 + [40, 10**11])
        host_id = _random_skewed_key(rng, len(HOSTS)) // 2 * 2
        app_id = rng.choice([_random_skewed_key(rng, len(APPS)), None])
        yield row_id, host_id, app_id, day, count
