"""The streaming order job over a table that is one file and over one that is a folder of part files."""

from __future__ import annotations

import os
import tempfile

import pytest

from salesladder.plans import orders
from salesladder.sources.tables import read_table
from salesladder.streaming.orders import normalize_orders_stream, read_quarantine


@pytest.mark.parametrize("parts", [0, 3])
def test_stream_equals_batch(spark, tiny_dir, parts):
    folder = tiny_dir
    if parts:
        folder = tempfile.mkdtemp(prefix="deliveries-")
        read_table(spark, tiny_dir, "shop_orders").repartition(parts).write.parquet(os.path.join(folder, "shop_orders.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="stream-"), "out")
    got = normalize_orders_stream(spark, folder, out)
    want = orders.serialize_orders(spark, tiny_dir)
    assert got.count() == want.count() > 0
    rejected = read_quarantine(spark, os.path.join(out, "output"))
    assert rejected.exceptAll(orders.order_quarantine(spark, tiny_dir)).count() == 0
    assert rejected.count() == orders.order_quarantine(spark, tiny_dir).count()
