"""The order map: a nested web-shop order becomes a nested order-management document.

Every operator takes the valid documents (``msg_seq``, the delivery columns
and the typed ``doc`` struct from :mod:`salesladder.sources.orders`) and is a
pure projection: one row in, one row out, no shuffle. Arrays are rebuilt with
``transform`` so they keep source order; absent or null arrays become empty.

Decisions where the map leaves behaviour open:

* line amount = unit price x quantity - discount (0 when missing); offer price
  = line amount / quantity rounded half away from zero to cents, NULL at
  quantity 0. The unit price is presentment money and the discount shop money;
  they are not converted.
* charge lines and tax lines are numbered from 1 within each array.
* grand total = subtotal + all shipping amounts (tax is not added).
* an amount that does not fit ``decimal(18,2)`` becomes NULL instead of failing the whole batch.
* priority is HIGH when any shipping title contains ``next day`` or
  ``express`` (case-insensitive), else NORMAL.
* channel data: the priority entry first, then one entry per discount code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Fixed values of the target document (overridable per call).
ORDER_DEFAULTS = {
    "orderStatus": "new",
    "orderVersion": "1",
    "channelName": "Shopify",
    "channelCode": "SHP",
    "unitOfMeasure": "EA",
    "taxCategory": "standard",
    "priority": "NORMAL",
}

# Shipping titles that mark an express order, matched in lower case.
EXPRESS_MARKERS = ("next day", "express")


def _arr(c: Column) -> Column:
    return F.coalesce(c, F.array())


def _doc(field: str) -> Column:
    return F.col("doc")[field]


def _defaults(overrides: Mapping[str, str] | None) -> dict[str, str]:
    d = dict(ORDER_DEFAULTS)
    d.update(overrides or {})
    return d


# ---- M1: header ---------------------------------------------------------------------------

def header_columns() -> list[Column]:
    return [
        _doc("id").alias("sourceOrderId"),
        _doc("name").alias("orderNumber"),
        _doc("currency").alias("orderCurrency"),
        _doc("created_at").alias("createdDateTime"),
        _doc("customer")["id"].alias("customerAccount"),
        _doc("financial_status").alias("paymentStatus"),
        _doc("gateway").alias("paymentMethod"),
        _doc("subtotal_price").alias("orderSubtotalAmount"),
        _doc("total_tax").alias("orderTaxAmount"),
    ]


def order_header(docs: DataFrame) -> DataFrame:
    """The nine header fields under their target names; text copied as is."""
    return docs.select("msg_seq", *header_columns())


# ---- M7: line amounts ------------------------------------------------------------------------

def line_amount(line: Column) -> Column:
    unit = line["price_set"]["presentment_money"]["amount"]
    discount = F.coalesce(line["total_discount_set"]["shop_money"]["amount"], F.lit(0).cast(MONEY))
    return (unit * line["quantity"] - discount).try_cast(MONEY)


def offer_price(amount: Column, quantity: Column) -> Column:
    return F.round(F.try_divide(amount, quantity), 2).try_cast(MONEY)


# ---- M2, M3, M6: lines and their taxes ---------------------------------------------------------

def _tax_lines(taxes: Column, category: str | None) -> Column:
    def one(t: Column, j: Column) -> Column:
        fields = [
            (j + 1).alias("taxLineId"), t["title"].alias("taxType"), t["price"].alias("taxValue"), t["rate"].alias("taxRate"),
        ]
        if category is not None:
            fields.append(F.lit(category).alias("taxCategory"))
        return F.struct(*fields)
    return F.transform(_arr(taxes), one)


def order_lines_array(defaults: Mapping[str, str] | None = None) -> Column:
    d = _defaults(defaults)

    def one(x: Column) -> Column:
        amount = line_amount(x)
        return F.struct(
            x["id"].alias("sourceOrderLineId"),
            x["sku"].alias("itemId"),
            x["quantity"].alias("orderedQuantity"),
            x["fulfillment_status"].alias("orderLineStatus"),
            F.lit(d["unitOfMeasure"]).alias("unitOfMeasure"),
            F.struct(
                x["price_set"]["presentment_money"]["amount"].alias("regularNetPrice"),
                offer_price(amount, x["quantity"]).alias("offerNetPrice"),
            ).alias("linePricing"),
            amount.alias("orderedLineAmount"),
            amount.alias("deliveredLineAmount"),
            _tax_lines(x["tax_lines"], d["taxCategory"]).alias("taxLines"),
        )
    return F.transform(_arr(_doc("line_items")), one)


def order_lines(docs: DataFrame) -> DataFrame:
    """One row per line item with its 1-based position."""
    return docs.select("msg_seq", F.posexplode(_doc("line_items")).alias("p", "x")).select(
        "msg_seq", (F.col("p") + 1).cast("int").alias("line_pos"),
        F.col("x.id").alias("sourceOrderLineId"), F.col("x.sku").alias("itemId"),
        F.col("x.quantity").alias("orderedQuantity"), F.col("x.fulfillment_status").alias("orderLineStatus"),
        F.col("x.price_set.presentment_money.amount").alias("regularNetPrice"),
    )


def order_line_taxes(docs: DataFrame) -> DataFrame:
    """One row per tax line of each order line (line and tax positions 1-based)."""
    lines = docs.select("msg_seq", F.posexplode(_doc("line_items")).alias("lp", "x"))
    return lines.select("msg_seq", "lp", F.posexplode(F.col("x.tax_lines")).alias("tp", "t")).select(
        "msg_seq", (F.col("lp") + 1).cast("int").alias("line_pos"), (F.col("tp") + 1).cast("int").alias("tax_pos"),
        F.col("t.title").alias("taxType"), F.col("t.price").alias("taxValue"), F.col("t.rate").alias("taxRate"),
    )


def order_line_discounts(docs: DataFrame) -> DataFrame:
    """Line amount after discount and offer unit price per line."""
    lines = docs.select("msg_seq", F.posexplode(_doc("line_items")).alias("p", "x"))
    amount = line_amount(F.col("x"))
    return lines.select(
        "msg_seq", (F.col("p") + 1).cast("int").alias("line_pos"),
        amount.alias("orderedLineAmount"), amount.alias("deliveredLineAmount"),
        offer_price(amount, F.col("x.quantity")).alias("offerNetPrice"),
    )


# ---- M4, M5, M6: charges and their taxes ---------------------------------------------------------

def charge_lines_array() -> Column:
    def one(s: Column, i: Column) -> Column:
        return F.struct(
            (i + 1).alias("chargeLineId"),
            s["title"].alias("chargeType"),
            s["price_set"]["presentment_money"]["amount"].alias("chargeNetValue"),
            _tax_lines(s["tax_lines"], None).alias("taxLines"),
        )
    return F.transform(_arr(_doc("shipping_lines")), one)


def order_charges(docs: DataFrame) -> DataFrame:
    """One row per shipping line with its 1-based position."""
    return docs.select("msg_seq", F.posexplode(_doc("shipping_lines")).alias("p", "s")).select(
        "msg_seq", (F.col("p") + 1).cast("int").alias("charge_pos"),
        F.col("s.title").alias("chargeType"), F.col("s.price_set.presentment_money.amount").alias("chargeNetValue"),
    )


def order_charge_taxes(docs: DataFrame) -> DataFrame:
    """One row per tax line of each shipping charge."""
    charges = docs.select("msg_seq", F.posexplode(_doc("shipping_lines")).alias("cp", "s"))
    return charges.select("msg_seq", "cp", F.posexplode(F.col("s.tax_lines")).alias("tp", "t")).select(
        "msg_seq", (F.col("cp") + 1).cast("int").alias("charge_pos"), (F.col("tp") + 1).cast("int").alias("tax_pos"),
        F.col("t.title").alias("taxType"), F.col("t.price").alias("taxValue"), F.col("t.rate").alias("taxRate"),
    )


def number_order_lines(docs: DataFrame) -> DataFrame:
    """Sequential ids of charge lines, order-line tax lines and charge tax lines, from 1 in each array."""
    n = normalize_orders(docs)
    charges = n.select("msg_seq", F.posexplode("chargeLines").alias("p", "c")).select(
        "msg_seq", F.lit("charge").alias("kind"), F.lit(None).cast("int").alias("parent_pos"),
        (F.col("p") + 1).cast("int").alias("pos"), F.col("c.chargeLineId").cast("int").alias("line_id"))
    line_taxes = (
        n.select("msg_seq", F.posexplode("orderLines").alias("lp", "l"))
        .select("msg_seq", "lp", F.posexplode("l.taxLines").alias("tp", "t"))
        .select("msg_seq", F.lit("line_tax").alias("kind"), (F.col("lp") + 1).cast("int").alias("parent_pos"),
                (F.col("tp") + 1).cast("int").alias("pos"), F.col("t.taxLineId").cast("int").alias("line_id"))
    )
    charge_taxes = (
        n.select("msg_seq", F.posexplode("chargeLines").alias("cp", "c"))
        .select("msg_seq", "cp", F.posexplode("c.taxLines").alias("tp", "t"))
        .select("msg_seq", F.lit("charge_tax").alias("kind"), (F.col("cp") + 1).cast("int").alias("parent_pos"),
                (F.col("tp") + 1).cast("int").alias("pos"), F.col("t.taxLineId").cast("int").alias("line_id"))
    )
    return charges.unionByName(line_taxes).unionByName(charge_taxes)


# ---- M8, M9, M10: totals, priority, channel data ----------------------------------------------

def grand_total() -> Column:
    shipping = F.aggregate(
        _arr(_doc("shipping_lines")), F.lit(0).cast("decimal(38,2)"),
        lambda acc, s: (acc + F.coalesce(s["price_set"]["presentment_money"]["amount"], F.lit(0))).try_cast("decimal(38,2)"),
    )
    return (_doc("subtotal_price") + shipping).try_cast(MONEY)


def order_grand_total(docs: DataFrame) -> DataFrame:
    """Subtotal plus every shipping amount; tax is not added; NULL subtotal gives NULL."""
    return docs.select("msg_seq", grand_total().alias("orderGrandTotal"))


def priority(defaults: Mapping[str, str] | None = None) -> Column:
    d = _defaults(defaults)

    def express(s: Column) -> Column:
        title = F.lower(s["title"])
        cond = None
        for marker in EXPRESS_MARKERS:
            c = title.contains(marker)
            cond = c if cond is None else cond | c
        return cond

    hit = F.coalesce(F.exists(_arr(_doc("shipping_lines")), express), F.lit(False))
    return F.when(hit, F.lit("HIGH")).otherwise(F.lit(d["priority"]))


def order_priority(docs: DataFrame) -> DataFrame:
    return docs.select("msg_seq", priority().alias("priority"))


def channel_data(defaults: Mapping[str, str] | None = None) -> Column:
    first = F.array(F.struct(F.lit("orderPriority").alias("propertyKey"), priority(defaults).alias("propertyValue")))
    codes = F.transform(
        _arr(_doc("discount_codes")),
        lambda c: F.struct(F.lit("discountCode").alias("propertyKey"), c["code"].alias("propertyValue")),
    )
    return F.concat(first, codes)


def order_channel_data(docs: DataFrame) -> DataFrame:
    return docs.select("msg_seq", channel_data().alias("channelSpecificData"))


# ---- M11, M12: delivery context and defaults -------------------------------------------------

def order_context(docs: DataFrame) -> DataFrame:
    """Market code and target order id of the delivery row (never from the payload)."""
    return docs.select("msg_seq", F.col("market_code").alias("marketCode"), F.col("target_order_id").alias("targetOrderId"))


def order_defaults(docs: DataFrame, defaults: Mapping[str, str] | None = None) -> DataFrame:
    d = _defaults(defaults)
    return docs.select(
        "msg_seq", F.lit(d["orderStatus"]).alias("orderStatus"), F.lit(d["orderVersion"]).alias("orderVersion"),
        F.lit(d["channelName"]).alias("channelName"), F.lit(d["channelCode"]).alias("channelCode"),
    )


# ---- M13: the whole map ---------------------------------------------------------------------------

def normalize_orders(docs: DataFrame, defaults: Mapping[str, str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The target document of every delivery row, one row in, one row out.

    ``keep`` names input columns carried through unchanged after ``msg_seq``.
    """
    d = _defaults(defaults)
    return docs.select(
        "msg_seq",
        *keep,
        *header_columns()[:1],
        F.col("target_order_id").alias("targetOrderId"),
        *header_columns()[1:],
        grand_total().alias("orderGrandTotal"),
        F.lit(d["orderStatus"]).alias("orderStatus"),
        F.lit(d["orderVersion"]).alias("orderVersion"),
        F.struct(
            F.col("market_code").alias("marketCode"),
            F.lit(d["channelName"]).alias("channelName"),
            F.lit(d["channelCode"]).alias("channelCode"),
        ).alias("orderChannel"),
        order_lines_array(d).alias("orderLines"),
        charge_lines_array().alias("chargeLines"),
        channel_data(d).alias("channelSpecificData"),
    )


def serialize_orders(normalized: DataFrame) -> DataFrame:
    """``msg_seq, targetOrderId, doc``: each target document as JSON text (without ``msg_seq``)."""
    body = [c for c in normalized.columns if c != "msg_seq"]
    return normalized.select("msg_seq", "targetOrderId", F.to_json(F.struct(*body)).alias("doc"))
