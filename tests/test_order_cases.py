"""Hand-computed order map cases on delivery rows built here (payloads made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from salesladder.operators import orders as mapping
from salesladder.sources import orders as parsing
from salesladder.sources.schemas import SHOP_ORDERS
from salesladder.operators.upsert import upsert_history, upsert_snapshot
from salesladder.sources.schemas import KPI_HISTORY, KPI_SNAPSHOT


def deliveries(spark, payloads):
    t = dt.datetime(2021, 6, 1, 12, 0, 0)
    rows = [(i, t, "M1", f"OM{i}", p if isinstance(p, str) else json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SHOP_ORDERS)


def line(q, unit, disc, taxes=None, **extra):
    d = {"id": 1, "sku": "S", "quantity": q, "price_set": {"presentment_money": {"amount": unit}},
         "total_discount_set": {"shop_money": {"amount": disc}}, "tax_lines": taxes or []}
    d.update(extra)
    return d


def ship(title, amount=4.99):
    return {"title": title, "price_set": {"presentment_money": {"amount": amount}},
            "tax_lines": [{"title": "VAT", "price": 1.0, "rate": 0.2}]}


def test_line_amount_and_offer_price(spark):
    docs = parsing.valid_documents(deliveries(spark, [
        {"detail": {"id": 1, "line_items": [line(2, 25.00, 5.00), line(3, 10, None), line(0, 5, 0), line("4", "2.50", 0)]}},
    ]))
    got = [(r.orderedLineAmount, r.offerNetPrice) for r in mapping.order_line_discounts(docs).orderBy("line_pos").collect()]
    assert got == [(Decimal("45.00"), Decimal("22.50")), (Decimal("30.00"), Decimal("10.00")), (Decimal("0.00"), None),
                   (Decimal("10.00"), Decimal("2.50"))]


def test_offer_price_rounds_half_away_from_zero(spark):
    docs = parsing.valid_documents(deliveries(spark, [
        {"detail": {"line_items": [line(2, 0.05, 0.0), line(2, 0.05, 0.2)]}},
    ]))
    got = [r.offerNetPrice for r in mapping.order_line_discounts(docs).orderBy("line_pos").collect()]
    assert got == [Decimal("0.05"), Decimal("-0.05")]


def test_grand_total_adds_shipping_not_tax(spark):
    docs = parsing.valid_documents(deliveries(spark, [
        {"detail": {"subtotal_price": 45.00, "total_tax": 9.00, "shipping_lines": [ship("Standard")]}},
        {"detail": {"subtotal_price": 45.00, "shipping_lines": [ship("a"), ship("b")]}},
        {"detail": {"subtotal_price": 45.00}},
        {"detail": {"subtotal_price": None, "shipping_lines": [ship("a")]}},
    ]))
    got = [r.orderGrandTotal for r in mapping.order_grand_total(docs).orderBy("msg_seq").collect()]
    assert got == [Decimal("49.99"), Decimal("54.98"), Decimal("45.00"), None]


def test_priority_from_any_shipping_title(spark):
    docs = parsing.valid_documents(deliveries(spark, [
        {"detail": {"shipping_lines": [ship("Next Day Air")]}},
        {"detail": {"shipping_lines": [ship("Standard"), ship("EXPRESS")]}},
        {"detail": {"shipping_lines": [ship("next-day")]}},
        {"detail": {"shipping_lines": [ship("Next  Day")]}},
        {"detail": {}},
        {"detail": {"shipping_lines": [{"title": None}]}},
    ]))
    got = [r.priority for r in mapping.order_priority(docs).orderBy("msg_seq").collect()]
    assert got == ["HIGH", "HIGH", "NORMAL", "NORMAL", "NORMAL", "NORMAL"]


def test_validity_and_odd_fields(spark):
    d = deliveries(spark, [
        '{"detail": {"id": 4000000054280, "customer": null, "line_items": [{"quantity": "7"}]}',  # truncated
        '{"detail": {"id": 4000000054280, "customer": null, "line_items": [{"quantity": "7"}]}}',
        '{"detail": [1, 2]}',
        '[1, 2]',
        '{"other": {}}',
        '{"detail": {}} trailing text',
        '{"detail": {}}{"detail": {}}',
        '  {"detail": {}}  ',
        '{"detail": {}}, null',
    ])
    parsed = {r.msg_seq: r for r in parsing.parse_orders(d).collect()}
    assert [parsed[i].valid for i in range(9)] == [False, True, False, False, False, False, False, True, False]
    assert parsed[1].order_id == "4000000054280" and parsed[1].customer_id is None and parsed[1].line_count == 1
    assert parsed[1].shipping_count == 0 and parsed[0].line_count is None
    lines = mapping.order_lines(parsing.valid_documents(d)).collect()
    assert [r.orderedQuantity for r in lines] == [7]
    assert sorted(r.msg_seq for r in parsing.invalid_deliveries(d).collect()) == [0, 2, 3, 4, 5, 6, 8]


def test_values_are_read_as_they_were_sent(spark):
    cases = [  # id, subtotal_price, quantity and what they must give
        ('10.50', '10.50', '7', ("10.50", Decimal("10.50"), 7)),
        ('1e5', '1e2', '"7.0"', ("1e5", Decimal("100.00"), 7)),
        ('123456789012345678901234567890123456789012', '"0.10"', '7.5', ("123456789012345678901234567890123456789012", Decimal("0.10"), None)),
        ('true', 'true', 'true', (None, None, None)),
        ('{"a": 1}', '{"a": 1}', '{}', (None, None, None)),
        ('[1]', '[1]', '[1]', (None, None, None)),
        ('"{\\"a\\": 1}"', '"x"', '"x"', ('{"a": 1}', None, None)),
        ('"-5 \\\\"', '-5', '-5', ("-5 \\", Decimal("-5.00"), -5)),
        ('1, "id": "last"', 'null', '1, "quantity": 9', ("last", None, 9)),
    ]
    payloads = [f'{{"detail": {{"id": {i}, "subtotal_price": {s}, "line_items": [{{"quantity": {q}}}]}}}}' for i, s, q, _ in cases]
    docs = parsing.valid_documents(deliveries(spark, payloads)).orderBy("msg_seq").collect()
    assert [(r.doc.id, r.doc.subtotal_price, r.doc.line_items[0].quantity) for r in docs] == [want for *_, want in cases]


def test_malformed_numbers_stay_invalid(spark):
    numbers = ["01", "1.", ".5", "+1", "--1", "1e", "1 2", "0x1", "1.5.2", "NaN"]
    d = deliveries(spark, [f'{{"detail": {{"id": {n}}}}}' for n in numbers])
    assert [r.payload for r in parsing.invalid_deliveries(d).orderBy("msg_seq").collect()] == [r.payload for r in d.collect()]


def test_long_payload(spark):
    lines = [line(1, 2.5, 0, note='"' * 50 + "12 " * 300) for _ in range(2000)]
    parsed = parsing.parse_orders(deliveries(spark, [{"detail": {"line_items": lines, "id": 5}}])).first()
    assert (parsed.valid, parsed.order_id, parsed.line_count) == (True, "5", 2000)


def test_channel_data_and_numbering(spark):
    docs = parsing.valid_documents(deliveries(spark, [
        {"detail": {"discount_codes": [{"code": "A"}, {"code": "A"}, {}],
                    "shipping_lines": [ship("express"), ship("x")],
                    "line_items": [line(1, 1, 0, taxes=[{"title": "VAT"}, {"title": "ECO"}])]}},
    ]))
    data = mapping.order_channel_data(docs).first().channelSpecificData
    assert [(e.propertyKey, e.propertyValue) for e in data] == [
        ("orderPriority", "HIGH"), ("discountCode", "A"), ("discountCode", "A"), ("discountCode", None)]
    ids = sorted((r.kind, r.parent_pos, r.pos, r.line_id) for r in mapping.number_order_lines(docs).collect()
                 if r.kind != "charge")
    assert ids == [("charge_tax", 1, 1, 1), ("charge_tax", 2, 1, 1), ("line_tax", 1, 1, 1), ("line_tax", 1, 2, 2)]


def test_upserts_replace_with_nulls_and_are_idempotent(spark):
    old = spark.createDataFrame([("M1", "1", "SEGMENT", Decimal("2.00"), None, "2021-05"),
                                 ("M1", "1", "PRV_CYCL_ID_NR", Decimal("3.00"), None, "2021-05"),
                                 ("M2", "1", "SEGMENT", Decimal("1.00"), None, "2021-05")], KPI_SNAPSHOT)
    res = spark.createDataFrame([("M1", "1", "SEGMENT", None, None, "2021-06"),
                                 ("M1", "9", "SEGMENT", Decimal("1.00"), None, "2021-06")], KPI_SNAPSHOT)
    once = upsert_snapshot(old, res)
    twice = upsert_snapshot(once, res)
    rows = sorted(map(tuple, once.collect()), key=str)
    assert rows == sorted(map(tuple, twice.collect()), key=str)
    assert len(rows) == 3 + 1
    assert ("M1", "1", "SEGMENT", None, None, "2021-06") in rows

    hist = spark.createDataFrame([("M1", "1", "SEGMENT", "2021-05", Decimal("2.00"), "AWS: 5"),
                                  ("M1", "1", "SEGMENT", "2021-06", Decimal("2.00"), "AWS: 5"),
                                  ("M1", "1", "SEGMENT", None, Decimal("1.00"), None)], KPI_HISTORY)
    hres = spark.createDataFrame([("M1", "1", "SEGMENT", "2021-06", None, None),
                                  ("M1", "1", "SEGMENT", None, Decimal("4.00"), None)], KPI_HISTORY)
    h1 = upsert_history(hist, hres)
    h2 = upsert_history(h1, hres)
    assert sorted(map(str, h1.collect())) == sorted(map(str, h2.collect()))
    assert sorted(((r.campaign, r.kpi_value) for r in h1.collect()), key=str) == sorted(
        [("2021-05", Decimal("2.00")), ("2021-06", None), (None, Decimal("4.00"))], key=str)


money = st.decimals(min_value=Decimal("-500.00"), max_value=Decimal("5000.00"), places=2, allow_nan=False)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(-3, 50), money, st.one_of(st.none(), money)), min_size=1, max_size=60))
def test_line_amounts_match_decimal_arithmetic(spark, lines):
    payload = {"detail": {"line_items": [line(q, float(u), None if d is None else float(d)) for q, u, d in lines]}}
    docs = parsing.valid_documents(deliveries(spark, [payload]))
    got = [(r.orderedLineAmount, r.offerNetPrice) for r in mapping.order_line_discounts(docs).orderBy("line_pos").collect()]
    want = []
    for q, u, d in lines:
        amount = (u * q - (d or Decimal(0))).quantize(Decimal("0.01"))
        offer = None if q == 0 else (amount / q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want.append((amount, offer))
    assert got == want
