"""Order reports against sums over the exploded line and tax reports."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from salesladder.plans import order_reports, orders


def by_delivery(df, column):
    found = defaultdict(list)
    for r in df.collect():
        found[r["msg_seq"]].append(r[column])
    return found


def total(values):
    return sum((v or Decimal(0) for v in values), Decimal(0))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_order_amounts(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    amounts, taxes = by_delivery(orders.order_line_discounts(spark, base), "orderedLineAmount"), by_delivery(orders.order_line_taxes(spark, base), "taxValue")
    charges, want = by_delivery(orders.order_charge_taxes(spark, base), "taxValue"), {}
    for r in orders.order_header(spark, base).collect():
        lines, tax, charge = total(amounts[r.msg_seq]), total(taxes[r.msg_seq]), total(charges[r.msg_seq])
        unpriced, header = sum(a is None for a in amounts[r.msg_seq]), r.orderSubtotalAmount
        want[r.msg_seq] = (lines, tax, charge, unpriced, None if header is None else header - lines,
                           None if header is None else header == lines and not unpriced,
                           None if r.orderTaxAmount is None else r.orderTaxAmount in (tax, tax + charge))
    got = {r.msg_seq: tuple(r)[1:] for r in order_reports.audit_order_amounts_job(spark, base).collect()}
    assert got == want and len(got) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_item_sales(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    market = {r.msg_seq: (r.received_at, r.market_code) for r in orders.deliveries(spark, base).collect()}
    latest = {}
    for r in orders.order_header(spark, base).collect():
        if r.sourceOrderId is not None:
            latest[r.sourceOrderId] = max(latest.get(r.sourceOrderId, ()), (market[r.msg_seq][0], r.msg_seq, r.createdDateTime, r.orderCurrency))
    amount = {(r.msg_seq, r.line_pos): r.orderedLineAmount for r in orders.order_line_discounts(spark, base).collect()}
    current, want = {v[1]: (k, *v[2:]) for k, v in latest.items()}, {}
    for r in orders.order_lines(spark, base).collect():
        if r.msg_seq in current:
            order, created, currency = current[r.msg_seq]
            sums = want.setdefault((market[r.msg_seq][1], created and created[:10], currency, r.itemId), [set(), 0, Decimal(0)])
            sums[0].add(order)
            sums[1] += r.orderedQuantity or 0
            sums[2] += amount[r.msg_seq, r.line_pos] or 0
    got = {(r.marketCode, r.order_day and str(r.order_day), r.currency, r.itemId): (r.orders, r.units, r.revenue)
           for r in order_reports.item_sales_job(spark, base).collect()}
    assert got == {k: (len(o), u, a) for k, (o, u, a) in want.items()} and len(got) > 0
