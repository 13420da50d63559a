"""CLI tests, from the initial import through store maintenance."""

from __future__ import annotations

import shutil

import pytest

from logloom.cli import main
from tests.helpers import line, write_files


def test_import_query_and_maintenance_end_to_end(spark, tmp_path, capsys):
    def run_cli(command: str, *args: str, store: str = "store") -> str:
        main([command, str(tmp_path / store), *args])
        return capsys.readouterr().out.replace(" ", "")

    content = line("2024-01-01") + b"".join(
        line("2024-01-02", h) for h in ("gw1", "gw2", "nas")
    )
    log_dir = write_files(tmp_path / "logs", {"messages.1": content})
    assert "|loaded|1|3|" in run_cli(
        "import", log_dir, "--pattern", "messages.*", "--exclude", "NAS"
    )
    write_files(tmp_path / "logs", {"syslog_2": line("2024-01-02", "gw3")})
    assert "|loaded|1|1|" in run_cli("import", log_dir, "--by-month")
    assert run_cli("compact").count(":1partitions") == 4

    # Copy the store to simulate one written by another process.
    shutil.copytree(tmp_path / "store", tmp_path / "inherited")
    assert "Stillondiskbutunused:" in run_cli("expire", "1", store="inherited")
    [expired_partition] = (tmp_path / "inherited" / "syslog_msg").rglob(
        "msg_date=2024-01-01"
    )
    assert f"{expired_partition.parent}\n" in run_cli("obsolete", store="inherited")

    assert run_cli("expire", "1") == "2024-01-01\n"
    assert "|2|" in run_cli("purge", "gw2", "gw3")
    assert "|gw1|\n+" in run_cli("sql", "SELECT host FROM v_syslog_msg")
    assert "|4|" in run_cli("sql", "SELECT sum(msg_count) FROM v_syslog_msg_stat")
    min_date_output = run_cli(
        "sql", "SELECT min(date) FROM v_syslog_msg_stat", "--day-column", "date"
    )
    assert "|2024-01-01|" in min_date_output
    assert run_cli("obsolete") == ""
    run_cli("export", write_files(tmp_path / "export", {}))
    assert [path.name for path in (tmp_path / "export").iterdir()] == [
        "syslog_2024_01_02"
    ]
    assert "|1|" in run_cli("undo", "2000-01-01", "9999-01-01")


@pytest.mark.parametrize("arguments", [["missing"], [".", "--days-to-keep", "0"]])
def test_invalid_arguments_report_error_without_creating_store(
    spark, tmp_path, capsys, arguments
):
    with pytest.raises(SystemExit):
        main(["import", str(tmp_path / "store"), *arguments])
    assert "error:" in capsys.readouterr().err and not (tmp_path / "store").exists()
