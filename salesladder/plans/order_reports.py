"""Reports over mapped web-shop orders: do their amounts add up, and what was sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesladder.operators.orders import line_amount
from salesladder.plans.orders import deliveries
from salesladder.sources.orders import valid_documents

TOTAL = "decimal(28,2)"


def _sum(amounts: Column) -> Column:
    """Sum of an array of amounts; NULL ones, and an array without any, count as 0."""
    nothing = F.lit(0).cast("decimal(38,2)")
    total = F.aggregate(amounts, nothing, lambda acc, a: (acc + F.coalesce(a, nothing)).cast("decimal(38,2)"))
    return F.coalesce(total, nothing).cast(TOTAL)


def _tax(lines: Column) -> Column:
    taxes = F.flatten(F.transform(lines, lambda x: F.coalesce(x["tax_lines"], F.array())))
    return _sum(F.transform(taxes, lambda t: t["price"]))


def audit_order_amounts(docs: DataFrame) -> DataFrame:
    """Whether the lines and taxes of each delivered order add up to the totals in its header.

    Shops may or may not include the tax on shipping in an order's tax. A missing header amount can't be
    compared and gives NULL. All sums are taken inside the document, so nothing is shuffled.
    """
    lines, header, tax = F.col("doc.line_items"), F.col("doc.subtotal_price"), F.col("doc.total_tax")
    sums = docs.select(
        "msg_seq", F.transform(lines, line_amount).alias("amounts"), _tax(lines).alias("line_taxes"),
        _tax(F.col("doc.shipping_lines")).alias("charge_taxes"), header.alias("subtotal"), tax.alias("tax")
    ).withColumns({"lines_total": _sum(F.col("amounts")), "unpriced_lines": F.size(F.filter(F.coalesce("amounts", F.array()), lambda a: a.isNull())).cast("long")})
    difference = (F.col("subtotal") - F.col("lines_total")).cast(TOTAL)
    return sums.select(
        "msg_seq", "lines_total", "line_taxes", "charge_taxes", "unpriced_lines", difference.alias("subtotal_difference"),
        F.when(difference.isNotNull(), (difference == 0) & (F.col("unpriced_lines") == 0)).alias("subtotal_agrees"),
        ((F.col("tax") == F.col("line_taxes")) | (F.col("tax") == F.col("line_taxes") + F.col("charge_taxes"))).alias("tax_agrees"))


def item_sales(docs: DataFrame) -> DataFrame:
    """Orders, units and revenue per market, day, currency and item; of an order only the latest delivery counts.

    The day is the shop's local one, as written in the order. Documents are cut down to their lines before the
    latest delivery of each order is chosen.
    """
    written = F.substring("doc.created_at", 1, 10)
    day = F.when(written.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), written.try_cast("date"))
    lines = F.transform("doc.line_items", lambda x: F.struct(x["sku"].alias("itemId"), x["quantity"].alias("units"), line_amount(x).alias("amount")))
    version = F.struct(F.col("market_code").alias("marketCode"), day.alias("order_day"), F.col("doc.currency").alias("currency"), lines.alias("lines"))
    latest = docs.where("doc.id is not null").groupBy(F.col("doc.id").alias("order")).agg(
        F.max_by(version, F.struct("received_at", "msg_seq")).alias("v"))
    sold = latest.select("order", "v.marketCode", "v.order_day", "v.currency", F.inline("v.lines"))
    return sold.groupBy("marketCode", "order_day", "currency", "itemId").agg(
        F.count_distinct("order").alias("orders"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("revenue"))


def audit_order_amounts_job(spark: SparkSession, base: str) -> DataFrame:
    return audit_order_amounts(valid_documents(deliveries(spark, base)))


def item_sales_job(spark: SparkSession, base: str) -> DataFrame:
    return item_sales(valid_documents(deliveries(spark, base)))
