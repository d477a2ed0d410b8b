"""Orders from arriving deliveries: a stream of target documents, and a store with one current row per order.

Deliveries are read as a stream with the declared schema and parsed once. One
query appends them to a table whose ``folder`` partitions keep target documents
and quarantined deliveries apart. It uses Spark's file sink, whose commit log
makes every micro-batch visible exactly once: a query stopped at any point resumes
from its checkpoint without losing or repeating a delivery.

The store follows that table with a second query. Its state holds, for each order,
only which delivery is the latest, when the first one came and how many there were;
documents stay in the table and are joined when the store is read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesladder.operators import orders as mapping
from salesladder.plans.orders import DOCUMENT_INDEX, documents_and_rejects
from salesladder.session import scratch_folder
from salesladder.sources import orders as parsing
from salesladder.sources.schemas import MONEY, SHOP_ORDERS
from salesladder.streaming.files import FILES_PER_BATCH, arriving, start, table_as_stream

DOCUMENTS, QUARANTINE = "documents", "quarantine"

ORDER_VERSIONS = T.StructType([
    T.StructField("sourceOrderId", T.StringType()), T.StructField("msg_seq", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("marketCode", T.StringType()),
    T.StructField("targetOrderId", T.StringType()), T.StructField("paymentStatus", T.StringType()),
    T.StructField("orderGrandTotal", MONEY), T.StructField("doc", T.StringType()),
])
ORDER_STATE = "sourceOrderId string, msg_seq long, first_received_at timestamp_ntz, deliveries long, batch long"


def _append(rows: DataFrame, folder: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy("folder").option("path", folder)
    return start(writer, checkpoint, available_now)


def _read(spark: SparkSession, folder: str, part: str, schema: T.StructType) -> DataFrame:
    whole = T.StructType([*schema.fields, T.StructField("folder", T.StringType())])
    return spark.read.schema(whole).parquet(folder).where(F.col("folder") == F.lit(part)).select(*schema.fieldNames())


# ---- target documents ----------------------------------------------------------------------

def start_order_stream(spark: SparkSession, source_dir: str, out: str, checkpoint: str,
                       max_files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Start the streaming order job over Parquet delivery files arriving in the folder ``source_dir``.

    Documents go to ``out/folder=documents``, invalid deliveries, unchanged, to
    ``out/folder=quarantine``. No state is kept; redeliveries and late rows are
    handled like any other row.
    """
    both = documents_and_rejects(arriving(spark, source_dir, SHOP_ORDERS, max_files_per_trigger))
    return _append(both.withColumn("folder", F.when(F.col("valid"), F.lit(DOCUMENTS)).otherwise(F.lit(QUARANTINE))).drop("valid"),
                   out, checkpoint, available_now)


def read_documents(spark: SparkSession, out: str) -> DataFrame:
    """``msg_seq, targetOrderId, doc`` of every document the stream has committed."""
    return _read(spark, out, DOCUMENTS, DOCUMENT_INDEX)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined deliveries as they arrived."""
    return _read(spark, out, QUARANTINE, SHOP_ORDERS)


def normalize_orders_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the stream over the deliveries under ``base`` until all have arrived; return the documents."""
    out = out or scratch_folder(spark, "order_stream")
    start_order_stream(spark, table_as_stream(base, "shop_orders"), os.path.join(out, "output"), os.path.join(out, "checkpoint")).awaitTermination()
    return read_documents(spark, os.path.join(out, "output"))


# ---- one current row per order --------------------------------------------------------------

def order_versions(deliveries: DataFrame) -> DataFrame:
    """One row per delivery: what the order store keeps of it, or the delivery itself where it has no valid document or order id."""
    carried = ["valid", "received_at", "market_code", "target_order_id", "payload"]
    norm = mapping.normalize_orders(parsing.with_parsed(deliveries), keep=carried)
    body = [c for c in norm.columns if c not in ["msg_seq", *carried]]
    known = F.col("sourceOrderId").isNotNull()
    return norm.select(
        "sourceOrderId", "msg_seq", "received_at", F.col("orderChannel.marketCode").alias("marketCode"), "targetOrderId", "paymentStatus",
        "orderGrandTotal", F.when(known, F.to_json(F.struct(*body))).alias("doc"),
        *[F.when(~known, F.col(c)).alias(c) for c in ("market_code", "target_order_id", "payload")],
        F.when(known, F.lit(DOCUMENTS)).otherwise(F.lit(QUARANTINE)).alias("folder"),
    )


class OrderStore:
    """One current row per web-shop order, kept up to date as deliveries arrive.

    ``folder`` gets the parsed deliveries and the store's log, ``checkpoint`` the
    progress of both queries. :meth:`update` takes in what has arrived and returns;
    it may be stopped or fail at any point and be called again.
    """

    def __init__(self, spark: SparkSession, folder: str, checkpoint: str):
        self.spark, self.checkpoint = spark, checkpoint
        self.versions, self.log = os.path.join(folder, "deliveries"), os.path.join(folder, "orders")

    def update(self, source_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
        """Take in the delivery files that are new in ``source_dir``."""
        rows = order_versions(arriving(self.spark, source_dir, SHOP_ORDERS, max_files_per_trigger))
        _append(rows, self.versions, os.path.join(self.checkpoint, "deliveries"), True).awaitTermination()
        self.follow(max_files_per_trigger).awaitTermination()

    def follow(self, max_files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
        """Bring the orders up to date with the parsed deliveries."""
        schema = T.StructType([*ORDER_VERSIONS.fields, T.StructField("folder", T.StringType())])
        arrived = arriving(self.spark, self.versions, schema, max_files_per_trigger).where(F.col("folder") == F.lit(DOCUMENTS))
        state = arrived.groupBy("sourceOrderId").agg(
            F.max(F.struct("received_at", "msg_seq")).alias("latest"), F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).alias("deliveries"))

        def write(changed: DataFrame, batch: int) -> None:
            # A batch that is repeated after a failure writes equal rows once more, to a folder of its own.
            changed.select("sourceOrderId", F.col("latest.msg_seq").alias("msg_seq"), "first_received_at", "deliveries",
                           F.lit(batch).cast("long").alias("batch")).write.parquet(os.path.join(self.log, f"{batch}-{uuid.uuid4().hex[:12]}"))

        return start(state.writeStream.outputMode("update").foreachBatch(write), os.path.join(self.checkpoint, "orders"), available_now)

    def orders(self) -> DataFrame:
        """One row per order: its latest delivery (by ``received_at``, then ``msg_seq``), the first arrival and the number of deliveries."""
        log = self.spark.read.schema(ORDER_STATE).option("recursiveFileLookup", "true").parquet(self.log)
        now = log.groupBy("sourceOrderId").agg(F.max_by(F.struct("msg_seq", "first_received_at", "deliveries"), "batch").alias("now"))
        latest = now.select("sourceOrderId", "now.*")
        # A delivery that was sent twice under one number is one version.
        found = _read(self.spark, self.versions, DOCUMENTS, ORDER_VERSIONS).join(latest, ["sourceOrderId", "msg_seq"])
        return found.dropDuplicates(["sourceOrderId", "msg_seq"]).select(
            "sourceOrderId", "msg_seq", "received_at", "first_received_at", "deliveries", "marketCode", "targetOrderId", "paymentStatus",
            "orderGrandTotal", "doc")

    def quarantine(self) -> DataFrame:
        """Deliveries without a valid document or without an order id, as they arrived."""
        return _read(self.spark, self.versions, QUARANTINE, SHOP_ORDERS)


def current_orders(spark: SparkSession, base: str, out: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Take in all deliveries under ``base`` as a stream and return the store's orders."""
    out = out or scratch_folder(spark, "order_store")
    store = OrderStore(spark, os.path.join(out, "store"), os.path.join(out, "checkpoint"))
    store.update(table_as_stream(base, "shop_orders"), max_files_per_trigger)
    return store.orders()
