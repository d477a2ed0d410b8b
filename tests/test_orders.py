"""Order map reports against expected-result SQL, plus document round trips and the quarantine law."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesladder.operators import orders as mapping
from salesladder.plans import orders
from salesladder.sources import orders as parsing
from salesladder.sources.schemas import SHOP_ORDERS

REPORTS = [
    "parse_orders", "order_quarantine", "order_header", "order_lines", "order_line_taxes", "order_charges",
    "order_charge_taxes", "number_order_lines", "order_line_discounts", "order_grand_total", "order_priority",
    "order_channel_data", "order_context", "order_defaults",
]


def _fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="orders-"), "out")


def test_documents_round_trip(spark, small_dir):
    """Parsing each serialized document with the document schema gives back its normalized row."""
    docs = parsing.valid_documents(orders.deliveries(spark, small_dir))
    normalized = mapping.normalize_orders(docs)
    body_schema = normalized.drop("msg_seq").schema
    serialized = mapping.serialize_orders(normalized)
    back = serialized.select("msg_seq", F.from_json("doc", body_schema).alias("b")).select("msg_seq", "b.*")
    assert back.exceptAll(normalized).count() == 0
    assert normalized.exceptAll(back).count() == 0


def test_empty_arrays_written_as_lists(spark, small_dir):
    rows = orders.serialize_orders(spark, small_dir).collect()
    for r in rows:
        d = json.loads(r.doc)
        assert isinstance(d["orderLines"], list) and isinstance(d["chargeLines"], list)
        assert d["channelSpecificData"][0]["propertyKey"] == "orderPriority"


def test_batch_writes_documents_and_quarantine(spark, small_dir):
    out = _fresh()
    result = orders.normalize_orders_batch(spark, small_dir, out)
    written = spark.read.text(os.path.join(out, "documents"))
    quarantined = spark.read.schema(SHOP_ORDERS).parquet(os.path.join(out, "quarantine"))
    total = orders.deliveries(spark, small_dir).count()
    assert written.count() + quarantined.count() == total
    assert result.count() == written.count()
    assert sorted(r.value for r in written.collect()) == sorted(r.doc for r in result.collect())
    ids = [r.msg_seq for r in result.collect()] + [r.msg_seq for r in quarantined.collect()]
    assert len(ids) == len(set(ids)) == total


def test_stream_resumes_without_loss_or_repeats(spark, small_dir):
    """Deliveries arrive as several files; the job stops after the first ones and resumes from its checkpoint."""
    from salesladder.streaming.orders import read_documents, read_quarantine, start_order_stream

    root = tempfile.mkdtemp(prefix="order-stream-")
    source, out, ckpt = os.path.join(root, "in"), os.path.join(root, "out"), os.path.join(root, "ckpt")
    deliveries = orders.deliveries(spark, small_dir)
    cuts = [0, 150, 300, 450, 10 ** 12]
    for i in range(len(cuts) - 1):
        part = deliveries.where((F.col("msg_seq") >= cuts[i]) & (F.col("msg_seq") < cuts[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(root, f"part{i}"))
    os.makedirs(source)
    import glob
    import shutil

    def arrive(i):
        for f in glob.glob(os.path.join(root, f"part{i}", "*.parquet")):
            shutil.copy(f, os.path.join(source, f"part{i}-{os.path.basename(f)}"))

    arrive(0)
    arrive(1)
    start_order_stream(spark, source, out, ckpt, max_files_per_trigger=1).awaitTermination()
    arrive(2)
    arrive(3)
    start_order_stream(spark, source, out, ckpt, max_files_per_trigger=1).awaitTermination()
    docs = read_documents(spark, out)
    bad = read_quarantine(spark, out)
    batch = orders.normalize_orders_batch(spark, small_dir, _fresh())
    ids = [r.msg_seq for r in docs.collect()] + [r.msg_seq for r in bad.collect()]
    assert len(ids) == len(set(ids)) == deliveries.count()
    assert docs.exceptAll(batch).count() == 0 and batch.exceptAll(docs).count() == 0
