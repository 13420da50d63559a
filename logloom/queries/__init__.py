"""Predefined jobs that run on a folder of exported tables (a `Snapshot`).

Each job is a function ``(spark, data_dir) -> DataFrame`` with preset parameters. Jobs that write
use a copy in the shared scratch folder and read their result back, so the snapshot is never
modified. Where a job can be expressed in plain SQL, the equivalent DuckDB query follows it as
``<JOB>_SQL``; the tests compare the two results.
"""
