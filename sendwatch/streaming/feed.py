"""Streaming sources and the bounded-replay runner shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sendwatch.runtime import use_utc
from sendwatch.sources.tables import SCHEMAS


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The invoice change feed as a stream of Parquet files at ``path`` (a folder, a file or a
    glob), read with its declared schema. New files are picked up as they land."""
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS["invoice_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream_path(data_dir: str, name: str) -> str:
    """A stream path for a landed table: its folder or file, matched by a glob so that a single
    Parquet file and a folder of part files are both accepted."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def run_to_end(start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query built to trigger ``availableNow`` and wait until it has read everything
    available; a failure inside the stream is raised here."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def final_watermark(query: StreamingQuery) -> str | None:
    """The event-time watermark the query reached (ISO text, UTC), if it has one."""
    for progress in reversed(query.recentProgress):
        mark = (progress.get("eventTime") or {}).get("watermark")
        if mark:
            return mark
    return None
