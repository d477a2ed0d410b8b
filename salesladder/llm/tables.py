"""Reading corpus tables, staging intermediate results and choosing bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesladder.session import scratch_folder


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``: one file or a folder of part files, on any store Spark reads."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and return it as read back.

    This cuts the lineage: after the loss of an executor, later steps read the
    files again instead of repeating the work that made them.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_checksum(doc_id: Column) -> Column:
    """CRC-32 of the id written as text; it deals documents into training and held-out folds."""
    return F.crc32(doc_id.cast("string").cast("binary"))


def sample_ids(rows: DataFrame, doc_id: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by the lowest hash of the id, so that reruns choose the same ones."""
    order = F.xxhash64(F.col(doc_id), F.lit("training sample"))
    return rows.orderBy(order, F.col(doc_id)).limit(limit)


def sample_ids_by_group(rows: DataFrame, doc_id: str, group: str, limit: int) -> DataFrame:
    """The lowest id hashes of each group, at most ``limit`` distinct pairs of id and group, or one of each if there are more groups.

    Groups get equal shares; what small ones leave goes to the others. Each group is
    first thinned out by hash to little more than its share, so no task ranks a whole group.
    """
    sizes = sorted((r["count"], r[group]) for r in rows.select(doc_id, group).distinct().groupBy(group).count().collect())
    shares, left = [], limit
    for i, (size, name) in enumerate(sizes):
        share = min(size, max(1, left // (len(sizes) - i)))
        left -= share
        shares.append((name, share, (share + 6 * share ** 0.5 + 20) / size))
    kind = rows.schema[group].dataType.simpleString()
    wanted = rows.sparkSession.createDataFrame(shares, f"`{group}` {kind}, share long, part double")
    order = F.xxhash64(F.col(doc_id), F.lit("training sample"))
    near = (rows.select(doc_id, group).join(F.broadcast(wanted), group)
            .where(order / F.lit(2.0 ** 64) + 0.5 <= F.col("part")).distinct())
    rank = F.row_number().over(Window.partitionBy(group).orderBy(order, doc_id))
    return near.withColumn("rank", rank).where("rank <= share").select(doc_id, group)
