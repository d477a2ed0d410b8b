"""Writers: staged tables and the snapshot/history outputs.

Outputs always go to a new folder (``errorifexists``), never over an input
being read. Staging writes a result once and reads it back, which cuts the
lineage and keeps a chained job from recomputing earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesladder.sources.schemas import KPI_HISTORY, KPI_SNAPSHOT


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stage(spark: SparkSession, df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return it read back with its schema."""
    write_new(df, path)
    return spark.read.schema(schema or df.schema).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written partitioned, with partition columns back at their declared place and type."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def write_snapshot(spark: SparkSession, snapshot: DataFrame, path: str) -> DataFrame:
    """Write a KPI snapshot partitioned by market and return it as read back.

    No extra shuffle: each task writes at most one file per market.
    """
    write_new(snapshot, path, ["dataset"])
    return read_partitioned(spark, path, KPI_SNAPSHOT)


def write_history(spark: SparkSession, untouched: DataFrame, changed: DataFrame, path: str) -> DataFrame:
    """Write a KPI history partitioned by market and campaign and return it as read back.

    Untouched rows go from scan to file without a shuffle. Changed rows are
    clustered by (market, campaign), and adaptive execution splits large
    partitions and merges small ones by size.
    """
    clustered = changed.hint("rebalance", "dataset", "campaign")
    write_new(untouched.unionByName(clustered), path, ["dataset", "campaign"])
    return read_partitioned(spark, path, KPI_HISTORY)
