"""Check that each predefined job with a reference SQL query returns exactly the same result."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from logloom.queries import records, texts, traffic, troubleshooting, upkeep
from tests.awkward import HOSTS
from tests.helpers import make_arrow_table, assert_same_rows, connect_duckdb

STATED_IN_SQL = [
    pytest.param(job, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (records, upkeep, troubleshooting, traffic, texts)
    for name, job in vars(module).items()
    if callable(job) and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize("job, statement", STATED_IN_SQL)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    result_df = job(spark, data_dir)
    cursor = connect_duckdb(data_dir).execute(statement)
    assert result_df.columns == [column for column, *_ in cursor.description]
    expected = cursor.fetchall()
    assert expected, "the data should give every job something to find"
    assert_same_rows(result_df, expected)


@pytest.fixture(scope="module")
def merged_hosts_dir(awkward_dir, tmp_path_factory) -> str:
    """Copy the edge-case tables and give each host name two ids, as after a database merge."""
    tables_dir = shutil.copytree(
        awkward_dir, tmp_path_factory.mktemp("merged") / "tables"
    )
    hosts = [(host_id, HOSTS[host_id // 2 * 2]) for host_id in range(len(HOSTS))]
    pq.write_table(
        make_arrow_table("id bigint, name string", hosts),
        tables_dir / "syslog_host.parquet",
    )
    return str(tables_dir)


JOBS_BY_HOST_NAME = """
    latest_messages hourly_error_rate error_incidents process_restarts logging_gaps dependent_hosts
    lagging_host_clocks silent_and_new_hosts volume_spikes new_templates_by_host
""".split()


@pytest.mark.parametrize(
    "job, statement", [c for c in STATED_IN_SQL if c.id in JOBS_BY_HOST_NAME]
)
def test_host_with_two_ids_is_grouped_by_name(spark, merged_hosts_dir, job, statement):
    expected = connect_duckdb(merged_hosts_dir).execute(statement).fetchall()
    assert_same_rows(job(spark, merged_hosts_dir), expected)
