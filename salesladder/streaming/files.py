"""Streams over tables: files arriving in a folder, and queries that run until all have been taken in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

FILES_PER_BATCH = 1000


def arriving(spark: SparkSession, source_dir: str, schema: T.StructType, files: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files arriving in ``source_dir``; a backlog is worked off in batches of ``files`` files."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(source_dir)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query that stops when all that has arrived is taken in, or one that goes on."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def table_as_stream(base: str, table: str) -> str:
    """As a pattern the path may name a single file, which a stream can't take directly, or a folder of part files."""
    return os.path.join(base, f"{{{table}}}.parquet")
