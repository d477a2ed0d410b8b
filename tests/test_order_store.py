"""The order store: any split of the deliveries, arrival order, stop or repeated batch leads to the same orders."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from salesladder.plans import orders
from salesladder.sources.schemas import SHOP_ORDERS
from salesladder.streaming.orders import OrderStore, current_orders


def expected(spark, base):
    """Orders built from the batch reports, delivery by delivery."""
    docs = {r.msg_seq: json.loads(r.doc) for r in orders.serialize_orders(spark, base).collect()}
    total = {r.msg_seq: r.orderGrandTotal for r in orders.order_grand_total(spark, base).collect()}
    order_id = {r.msg_seq: r.order_id for r in orders.parse_orders(spark, base).collect() if r.valid}
    found, rest = {}, []
    for r in sorted(orders.deliveries(spark, base).collect(), key=lambda r: (r.received_at, r.msg_seq)):
        key = order_id.get(r.msg_seq)
        if key is None:
            rest.append(tuple(r))
            continue
        first, n = found[key][3:5] if key in found else (r.received_at, 0)
        doc = docs[r.msg_seq]
        found[key] = (key, r.msg_seq, r.received_at, first, n + 1, r.market_code, r.target_order_id, doc.get("paymentStatus"), total[r.msg_seq], doc)
    return sorted(found.values()), sorted(rest)


def stored(rows):
    return sorted((*tuple(r)[:-1], json.loads(r.doc)) for r in rows.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_orders(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = current_orders(spark, base)
    assert got.columns == ["sourceOrderId", "msg_seq", "received_at", "first_received_at", "deliveries", "marketCode", "targetOrderId",
                           "paymentStatus", "orderGrandTotal", "doc"]
    assert stored(got) == expected(spark, base)[0]


def _delivery(seq, minute, order_id, **detail):
    return seq, dt.datetime(2021, 6, 1, 12, minute), "M1", f"T{seq}", json.dumps({"detail": {"id": order_id, **detail}})


@pytest.mark.parametrize("seed", [1, 2])
def test_late_deliveries_restarts_and_repeated_batches(spark, seed):
    # Made-up deliveries: order 1 comes four times, its newest version neither first nor last; order "2" is sent as text and as a number.
    rows = [
        _delivery(1, 5, 1, subtotal_price=1), _delivery(2, 30, 1, subtotal_price=2), _delivery(3, 30, 1), _delivery(4, 1, 1, subtotal_price=4),
        _delivery(5, 7, 2, financial_status="open"), _delivery(6, 8, "2", financial_status="paid"), _delivery(7, 9, None),
        (8, dt.datetime(2021, 6, 1), "M1", None, "{broken"), _delivery(9, 9, "02"),
    ]
    root = tempfile.mkdtemp(prefix="order-store-")
    table = os.path.join(root, "shop_orders.parquet")
    spark.createDataFrame(rows, SHOP_ORDERS).write.parquet(table)
    random.Random(seed).shuffle(rows)
    arrivals, store = os.path.join(root, "arrivals"), OrderStore(spark, os.path.join(root, "store"), os.path.join(root, "checkpoint"))
    for day, some in enumerate((rows[:3], rows[3:4], rows[4:])):
        spark.createDataFrame(some, SHOP_ORDERS).repartition(2).write.mode("append").parquet(arrivals)
        store.update(arrivals, max_files_per_trigger=1)
        if day < 2:
            # The job fails after its last batch was written and before that was noted: the note goes missing.
            commits = os.path.join(root, "checkpoint", "orders", "commits")
            last = max((int(f) for f in os.listdir(commits) if f.isdigit()))
            for name in (f"{last}", f".{last}.crc"):
                if os.path.exists(os.path.join(commits, name)):
                    os.remove(os.path.join(commits, name))
    want, rest = expected(spark, root)
    assert stored(store.orders()) == want
    assert {w[0]: (w[1], w[4]) for w in want} == {"1": (3, 4), "2": (6, 2), "02": (9, 1)}
    assert sorted(map(tuple, store.quarantine().collect())) == rest
    assert sorted(r[0] for r in rest) == [7, 8]
    before = store.orders().agg(F.sum(F.xxhash64("doc", "deliveries") % 1000)).first()
    store.update(arrivals)
    assert store.orders().agg(F.sum(F.xxhash64("doc", "deliveries") % 1000)).first() == before
