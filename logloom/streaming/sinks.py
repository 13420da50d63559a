"""Helpers for starting streaming queries and applying micro-batches to tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logloom.schemas import Table
from logloom.sources.releases import TableSet, rebalance_for_write
from logloom.sources.scratch import materialize, scratch_scope


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: timedelta | None
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval``; if None, process available data once."""
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.option("checkpointLocation", checkpoint).start()


def create_idempotent_writer(
    stream_df: DataFrame, tables: TableSet, process_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` on each micro-batch and publishes the changes.

    The batch id is committed along with the tables, so batches that Spark replays are skipped.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last_batch_of_{query_id}"
        with scratch_scope(), tables.changes():
            if batch_id > tables.progress.get(last_batch_key, -1):
                process_batch(batch_df)
                tables.progress[last_batch_key] = batch_id
            else:
                # A replayed batch must still be evaluated so that stateful queries commit state.
                batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(write_batch)


def merge_partitions(
    tables: TableSet,
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> set[str]:
    """Overwrite only the affected partitions, applying ``merge_fn`` to their old and new rows.

    Return the values of the affected partitions.
    """
    updates_df = materialize(table.conform(updates_df), table.name)
    partitions_df = updates_df.select(F.col(table.partition).cast("string")).distinct()
    affected_partitions = {value for (value,) in partitions_df.collect()}
    merged_df = merge_fn(tables.read(table, affected_partitions).union(updates_df))
    tables.replace(table, rebalance_for_write(table, merged_df), affected_partitions)
    return affected_partitions
