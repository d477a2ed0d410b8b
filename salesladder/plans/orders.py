"""Order jobs over a folder holding ``shop_orders.parquet``.

Deliveries are read with their declared schema. Every report keeps one row per
valid delivery (redeliveries are not merged); invalid payloads go to the
quarantine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesladder.operators import orders as mapping
from salesladder.session import scratch_folder
from salesladder.sources import orders as parsing
from salesladder.sources.schemas import SHOP_ORDERS
from salesladder.sources.sinks import stage, write_new
from salesladder.sources.tables import read_table

DOCUMENT_INDEX = T.StructType([
    T.StructField("msg_seq", T.LongType()), T.StructField("targetOrderId", T.StringType()),
    T.StructField("doc", T.StringType()),
])


def deliveries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_orders")


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return parsing.valid_documents(deliveries(spark, base))


def parse_orders(spark: SparkSession, base: str) -> DataFrame:
    return parsing.parse_orders(deliveries(spark, base))


def order_header(spark: SparkSession, base: str) -> DataFrame:
    return mapping.order_header(_docs(spark, base))


def order_lines(spark: SparkSession, base: str) -> DataFrame:
    return mapping.order_lines(_docs(spark, base))


def order_line_taxes(spark: SparkSession, base: str) -> DataFrame:
    return mapping.order_line_taxes(_docs(spark, base))


def order_charges(spark: SparkSession, base: str) -> DataFrame:
    return mapping.order_charges(_docs(spark, base))


def order_charge_taxes(spark: SparkSession, base: str) -> DataFrame:
    return mapping.order_charge_taxes(_docs(spark, base))


def number_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return mapping.number_order_lines(_docs(spark, base))


def order_line_discounts(spark: SparkSession, base: str) -> DataFrame:
    return mapping.order_line_discounts(_docs(spark, base))


def order_grand_total(spark: SparkSession, base: str) -> DataFrame:
    return mapping.order_grand_total(_docs(spark, base))


def order_priority(spark: SparkSession, base: str) -> DataFrame:
    return mapping.order_priority(_docs(spark, base))


def order_channel_data(spark: SparkSession, base: str) -> DataFrame:
    return mapping.order_channel_data(_docs(spark, base))


def order_context(spark: SparkSession, base: str) -> DataFrame:
    return mapping.order_context(_docs(spark, base))


def order_defaults(spark: SparkSession, base: str) -> DataFrame:
    return mapping.order_defaults(_docs(spark, base))


def normalize_orders(spark: SparkSession, base: str) -> DataFrame:
    return mapping.normalize_orders(_docs(spark, base))


def serialize_orders(spark: SparkSession, base: str) -> DataFrame:
    """``msg_seq, doc`` for every valid delivery."""
    return mapping.serialize_orders(mapping.normalize_orders(_docs(spark, base))).select("msg_seq", "doc")


def documents_and_rejects(batch: DataFrame) -> DataFrame:
    """One row per delivery: ``msg_seq, valid, targetOrderId, doc`` plus the delivery columns of invalid rows.

    A single projection over all deliveries (no filter), so each payload is
    parsed once; ``doc`` is NULL for invalid rows and the delivery columns are
    NULL for valid ones.
    """
    carried = ["valid", "received_at", "market_code", "target_order_id", "payload"]
    norm = mapping.normalize_orders(parsing.with_parsed(batch), keep=carried)
    body = [c for c in norm.columns if c not in ["msg_seq", *carried]]
    valid = F.col("valid")
    return norm.select(
        "msg_seq", "valid",
        F.when(valid, F.col("targetOrderId")).alias("targetOrderId"),
        F.when(valid, F.to_json(F.struct(*body))).alias("doc"),
        *[F.when(~valid, F.col(c)).alias(c) for c in carried[1:]],
    )


def normalize_orders_batch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Normalise every delivery: documents to ``out/documents`` (JSON lines), invalid rows to ``out/quarantine`` (Parquet).

    Returns ``msg_seq, targetOrderId, doc`` of the documents. Every payload is
    parsed once, into a staged table from which both outputs and the result are read.
    """
    out = out or scratch_folder(spark, "normalize_orders")
    staged = stage(spark, documents_and_rejects(deliveries(spark, base)), os.path.join(out, "_staged"))
    valid = staged.where(F.col("valid"))
    write_new(valid.select("doc"), os.path.join(out, "documents"), fmt="text")
    write_new(staged.where(~F.col("valid")).select(*SHOP_ORDERS.fieldNames()), os.path.join(out, "quarantine"))
    return valid.select(*DOCUMENT_INDEX.fieldNames())


def order_quarantine(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the invalid deliveries, unchanged, to ``out/quarantine`` and return them."""
    out = out or scratch_folder(spark, "order_quarantine")
    folder = os.path.join(out, "quarantine")
    write_new(parsing.invalid_deliveries(deliveries(spark, base)), folder)
    return spark.read.schema(SHOP_ORDERS).parquet(folder)
