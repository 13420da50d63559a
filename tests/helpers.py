"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.schemas import MESSAGES

START = datetime(2024, 1, 1)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def dictionary(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Build an (id, name) lookup table with ids starting at 0."""
    return make_df(spark, "id bigint, name string", enumerate(names))


def make_messages_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a messages table with sequential ids. ``at`` is an offset in seconds from `START`."""
    defaults = dict.fromkeys(
        ["id_file", "id_facility", "id_host", "id_payload_type"], 0
    )
    defaults |= {"id_severity": 6, "msg": ""}
    records = []
    for row_id, row in enumerate(rows):
        created_on = START + timedelta(seconds=row.get("at", row_id))
        generated = {
            "id": row_id,
            "created_on": created_on,
            "msg_date": created_on.date(),
        }
        records.append(defaults | generated | row)
    return make_df(spark, MESSAGES.schema, records)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""

    def count_rows(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(f"{v:.9g}" if isinstance(v, float) else v for v in r) for r in rows
        )

    actual_counts = count_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_counts = count_rows(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a snapshot directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def read_log_files(data_dir: str) -> dict[str, bytes]:
    return dict(
        connect_duckdb(data_dir)
        .execute("SELECT file_path, content FROM log_files")
        .fetchall()
    )


def write_files(root: Path, files: Mapping[str, bytes]) -> str:
    root.mkdir(exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def line(
    timestamp: str, host: str = "gw1", app: str = "vpn", msg: str = "up", pri: int = 30
) -> bytes:
    """Build a newline-terminated RFC 5424 line. A date without a time defaults to noon UTC."""
    timestamp = f"{timestamp}T12:00:00Z" if len(timestamp) == 10 else timestamp
    return f"<{pri}>1 {timestamp} {host} {app} 7 - - {msg}\n".encode()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
