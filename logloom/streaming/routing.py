"""Route a stream of shipped log lines according to how an import would classify each line."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.cleaning import field_validation_error, is_excluded
from logloom.operators.parsing import parse_messages
from logloom.operators.years import has_time
from logloom.settings import ImportSettings
from logloom.streaming.sinks import start


def with_routes(lines_df: DataFrame, settings: ImportSettings) -> DataFrame:
    """Parse lines and add ``route``: unparsed, excluded, untimed, invalid or accepted.

    Classification is stateless and per line, so there is no year repair or file-level rejection.
    """
    route = (
        F.when(F.col("payload_type") == "unknown", "unparsed")
        .when(is_excluded(settings.excluded), "excluded")
        .when(~has_time(), "untimed")
        .when(field_validation_error().isNotNull(), "invalid")
        .otherwise("accepted")
    )
    parsed_df = parse_messages(
        lines_df, settings.assumed_year, settings.assumed_offset_minutes
    )
    return parsed_df.withColumn("route", route)


def route_lines(
    lines_df: DataFrame,
    destination: str,
    checkpoint: str,
    settings: ImportSettings,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Write each line, raw and parsed, to ``<destination>/route=<route>``, exactly once."""
    writer = (
        with_routes(lines_df, settings)
        .writeStream.format("parquet")
        .partitionBy("route")
    )
    return start(writer.option("path", destination), checkpoint, trigger_interval)
