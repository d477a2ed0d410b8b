"""Fact lookups: inactivity boundary, recent invoices and award-sales sums.

The journal and campaign sales are the largest tables, and one house account
holds a large share of the lines. Every lookup therefore aggregates the fact
table first (partial aggregation runs before the shuffle, so a hot key is
collapsed inside each task) into one summary row per market and account, and
only then joins it to the accounts with a single equi-join on that key. A
summary carries small arrays (one entry per campaign of the time span), from
which each row picks its own range or campaign with array expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesladder.context import INACTIVITY_PARAMETER
from salesladder.operators.dimensions import bounded_broadcast


def value_span(df: DataFrame, first: str | Column, last: str | Column) -> tuple:
    """The smallest ``first`` and the largest ``last`` of all rows: one row, read when the plan is built.

    Used as literal bounds, they let the scan of a fact table skip what no row asks for.
    """
    return tuple(df.agg(F.min(first), F.max(last)).first())


def asked_campaigns(df: DataFrame, *campaigns: str | Column) -> list[list[str]]:
    """The different campaigns of each column: one row, read when the plan is built.

    There are a dozen campaigns a year. A single row that lags years behind adds its own to the scan and none between.
    """
    return [sorted(found) for found in df.agg(*[F.collect_set(c) for c in campaigns]).first()]


def in_span(campaign: str, span: tuple | list) -> Column:
    """Whether ``campaign`` lies in a span of two bounds, or is one of a list; an empty span or list admits nothing."""
    if isinstance(span, list):
        return F.col(campaign).isin(span)
    first, last = (F.lit(bound).cast("string") for bound in span)
    return F.col(campaign).between(first, last)


def after_earliest(boundaries: DataFrame) -> Column:
    """Whether a journal line is later than the earliest boundary of all markets."""
    earliest = boundaries.agg(F.min("boundary").cast("string")).first()[0]
    return F.col("invoicedate") > F.lit(earliest).cast("timestamp_ntz")


def market_boundaries(params: DataFrame, as_of: dt.date, parmcode: str = INACTIVITY_PARAMETER) -> DataFrame:
    """Per market: ``boundary`` = ``as_of`` 00:00:00 minus ``pint`` days plus one second.

    From the parameter row with exactly ``parmcode``; NULL ``pint`` gives a NULL boundary.
    """
    midnight_minus = F.date_sub(F.lit(as_of), F.col("pint")).cast("timestamp_ntz")
    b = params.where(F.col("parmcode") == F.lit(parmcode)).select(
        "dataset", (midnight_minus + F.expr("INTERVAL 1 SECOND")).alias("boundary")
    )
    return bounded_broadcast(b, source=params)


def attach_inactivity_boundary(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add the market's boundary to every row; a market without the parameter gets NULL."""
    return df.join(boundaries, "dataset", "left")


def recent_invoice_accounts(invoices: DataFrame, boundaries: DataFrame) -> DataFrame:
    """``dataset, invoiceaccount`` having a positive type-1 invoice after the market's boundary."""
    return (
        invoices.where((F.col("invoicetype") == 1) & (F.col("invoiceamount") > 0) & after_earliest(boundaries))
        .join(boundaries, "dataset", "inner")
        .where(F.col("invoicedate") > F.col("boundary"))
        .select("dataset", "invoiceaccount")
        .distinct()
    )


def flag_recent_invoice(df: DataFrame, invoices: DataFrame, boundaries: DataFrame, out: str = "recent_invoice",
                        key: str = "accountnumber") -> DataFrame:
    """Flag rows whose raw key has a positive type-1 invoice after the boundary (false otherwise).

    The journal is reduced to distinct accounts before the join, so repeated
    lines change nothing and the hot account costs one row per task.
    """
    recent = recent_invoice_accounts(invoices, boundaries).select(
        F.col("dataset").alias("_ri_ds"), F.col("invoiceaccount").alias("_ri_acc"), F.lit(True).alias(out)
    )
    joined = df.join(recent, (F.col("dataset") == F.col("_ri_ds")) & (F.col(key) == F.col("_ri_acc")), "left")
    return joined.drop("_ri_ds", "_ri_acc").fillna(False, subset=[out])


def trailing_sales(sales: DataFrame, first: str | None, last: str | None) -> DataFrame:
    """``dataset, accountnumber, total, rows`` over campaigns ``first..last`` (text order), by trimmed key.

    ``rows`` counts every sales row in range, even one with a NULL amount.
    """
    return (
        sales.where(F.col("campaign").between(F.lit(first), F.lit(last)))
        .groupBy("dataset", F.ltrim("accountnumber").alias("accountnumber"))
        .agg(F.sum("awardsales").cast("decimal(18,2)").alias("total"), F.count(F.lit(1)).alias("rows"))
    )


def trailing_sales_by_market(sales: DataFrame, bounds: DataFrame) -> DataFrame:
    """Like :func:`trailing_sales` with a per-market range: ``bounds`` holds ``dataset, first_c, last_c``.

    The span of all markets' ranges is pushed into the scan.
    """
    return (
        sales.where(in_span("campaign", value_span(bounds, "first_c", "last_c")))
        .join(bounds, "dataset", "inner")
        .where(F.col("campaign").between(F.col("first_c"), F.col("last_c")))
        .groupBy("dataset", F.ltrim("accountnumber").alias("accountnumber"))
        .agg(F.sum("awardsales").cast("decimal(18,2)").alias("total"), F.count(F.lit(1)).alias("rows"))
    )


def campaign_sales_summary(sales: DataFrame) -> DataFrame:
    """Per (market, raw account): ``by_campaign``, an array of ``(campaign, amount)`` sums.

    Sales are summed per campaign first (partial aggregation before the
    shuffle collapses a hot account), so each array holds at most one entry per
    campaign of the table's time span, whatever the number of sales rows.
    """
    per_campaign = sales.groupBy("dataset", "accountnumber", "campaign").agg(F.sum("awardsales").alias("amount"))
    return per_campaign.groupBy("dataset", "accountnumber").agg(
        F.collect_list(F.struct("campaign", "amount")).alias("by_campaign")
    )


def sum_in_range(entries: Column, first: Column, last: Column) -> Column:
    """Sum of ``amount`` over entries whose ``campaign`` lies in ``first..last`` (text order); 0 when none."""
    inside = F.filter(entries, lambda e: e["campaign"].between(first, last) & e["amount"].isNotNull())
    total = F.aggregate(inside, F.lit(0).cast("decimal(38,2)"), lambda acc, e: (acc + e["amount"]).cast("decimal(38,2)"))
    return F.coalesce(total, F.lit(0).cast("decimal(38,2)")).cast("decimal(18,2)")


def attach_campaign_sales(df: DataFrame, sales: DataFrame, span: tuple | list, out: str = "sales_by_campaign",
                          key: str = "accountnumber") -> DataFrame:
    """Left-join each row's per-campaign sales array (raw key match) of the campaigns in ``span`` as column ``out``."""
    summary = campaign_sales_summary(sales.where(in_span("campaign", span))).select(
        F.col("dataset").alias("_s_ds"), F.col("accountnumber").alias("_s_acc"), F.col("by_campaign").alias(out))
    joined = df.join(summary, (F.col("dataset") == F.col("_s_ds")) & (F.col(key) == F.col("_s_acc")), "left")
    return joined.drop("_s_ds", "_s_acc")


def sales_in_account_range(df: DataFrame, sales: DataFrame, start: str, end: str, out: str = "sales",
                           key: str = "accountnumber") -> DataFrame:
    """Sum of award sales of each row's own campaign range ``start..end``, on the raw key; 0 when none.

    One equi-join with the per-account campaign summary, then an array sum on
    the row itself: no range join and no aggregation after the join.
    """
    w = attach_campaign_sales(df, sales, value_span(df, start, end), out="_by_campaign", key=key)
    return w.withColumn(out, sum_in_range(F.col("_by_campaign"), F.col(start), F.col(end))).drop("_by_campaign")


def invoice_summary(invoices: DataFrame, span: tuple | list, boundaries: DataFrame | None = None) -> DataFrame:
    """Per (market, raw account): ``by_purpose`` sums of award sales per booking campaign and ``recent_invoice``.

    Only sums of campaigns in ``span`` are complete; other lines are read only
    where they are late enough to count as recent.

    ``recent_invoice`` is true when a positive type-1 invoice lies after the
    market's boundary (false without a boundary). Lines are summed per booking
    campaign first, so each array is bounded by the campaigns of the time span.
    """
    needed = in_span("purpose", span)
    recent = F.lit(False)
    if boundaries is None:
        lines = invoices.where(needed)
    else:
        lines = invoices.where(needed | after_earliest(boundaries)).join(boundaries, "dataset", "left")
        recent = F.coalesce(
            (F.col("invoicetype") == 1) & (F.col("invoiceamount") > 0) & (F.col("invoicedate") > F.col("boundary")),
            F.lit(False),
        )
    per_purpose = lines.groupBy("dataset", "invoiceaccount", "purpose").agg(
        F.sum("awardsales").alias("amount"), F.max(recent).alias("recent")
    )
    return per_purpose.groupBy("dataset", "invoiceaccount").agg(
        F.collect_list(F.struct(F.col("purpose").alias("campaign"), "amount")).alias("by_purpose"),
        F.max("recent").alias("recent_invoice"),
    )


def amount_for(entries: Column, campaign: Column) -> Column:
    """Amount of the entry for exactly ``campaign``; 0 when there is none or it is NULL."""
    hit = F.filter(entries, lambda e: e["campaign"] == campaign)
    return F.coalesce(F.get(hit, 0)["amount"], F.lit(0)).cast("decimal(18,2)")


def attach_invoice_summary(df: DataFrame, invoices: DataFrame, span: tuple | list, boundaries: DataFrame | None = None,
                           key: str = "accountnumber") -> DataFrame:
    """Left-join ``by_purpose`` and ``recent_invoice`` (false when the account has no lines)."""
    summary = invoice_summary(invoices, span, boundaries).select(
        F.col("dataset").alias("_i_ds"), F.col("invoiceaccount").alias("_i_acc"), "by_purpose", "recent_invoice")
    joined = df.join(summary, (F.col("dataset") == F.col("_i_ds")) & (F.col(key) == F.col("_i_acc")), "left")
    return joined.drop("_i_ds", "_i_acc").fillna(False, subset=["recent_invoice"])


def open_campaign_sales(df: DataFrame, invoices: DataFrame, campaign: str = "currcamp", out: str = "open_sales",
                        key: str = "accountnumber") -> DataFrame:
    """Sum of journal award sales booked to the row's open campaign, on the raw key; 0 when none.

    Every invoice type and sign counts; NULL amounts are skipped.
    """
    w = attach_invoice_summary(df, invoices, asked_campaigns(df, campaign)[0], key=key)
    return w.withColumn(out, amount_for(F.col("by_purpose"), F.col(campaign))).drop("by_purpose", "recent_invoice")


def history_summary(history: DataFrame, kpi_cd: str, before: str | None, since: str) -> DataFrame:
    """Per (market, account): ``entries``, the ``(campaign, value)`` history of ``kpi_cd`` from ``since`` on.

    The literal bounds ``since <= campaign < before`` are pushed into the scan.
    History holds at most one row per code and campaign, so each array is
    bounded by the campaigns of the time span.
    """
    h = history.where((F.col("kpi_cd") == F.lit(kpi_cd)) & (F.col("campaign") >= F.lit(since)))
    if before is not None:
        h = h.where(F.col("campaign") < F.lit(before))
    return h.groupBy("dataset", "accountnumber").agg(
        F.collect_list(F.struct("campaign", F.col("kpi_value").alias("value"))).alias("entries")
    )


def best_value(entries: Column, floor: Column, before: Column | None = None) -> Column:
    """Largest value of the entries with campaign ``>= floor`` and (optionally) ``< before``.

    A NULL floor admits no entry; chr(2) sorts first and admits all.
    """
    def keep(e: Column) -> Column:
        cond = e["campaign"] >= floor
        if before is not None:
            cond = cond & (e["campaign"] < before)
        return F.coalesce(cond, F.lit(False))
    return F.array_max(F.transform(F.filter(entries, keep), lambda e: e["value"]))


def max_history_value(df: DataFrame, history: DataFrame, kpi_cd: str, before: Column | str, since: str,
                      floor: str = "reappcamp", out: str = "best_before", key: str = "accountnumber") -> DataFrame:
    """Add the largest stored history value of ``kpi_cd`` in campaigns ``[since, before)`` and ``>= floor``.

    ``before`` is a literal campaign or a column of ``df``; ``floor`` is a
    column of ``df`` (a NULL floor admits no row; chr(2) sorts first and admits
    all). One equi-join with the per-account history summary.
    """
    literal = isinstance(before, str)
    summary = history_summary(history, kpi_cd, before if literal else None, since).select(
        F.col("dataset").alias("_h_ds"), F.col("accountnumber").alias("_h_acc"), F.col("entries").alias("_hist"))
    w = df.join(summary, (F.col("dataset") == F.col("_h_ds")) & (F.col(key) == F.col("_h_acc")), "left")
    best = best_value(F.col("_hist"), F.col(floor), None if literal else before)
    return w.withColumn(out, best).drop("_h_ds", "_h_acc", "_hist")


def flag_first_achievement(df: DataFrame, history: DataFrame, tier: str, before: Column | str, since: str,
                           floor: str = "reappcamp", out: str = "first_time", key: str = "accountnumber") -> DataFrame:
    """Flag rows whose tier ``tier`` was never reached or passed in an earlier stored tier.

    Earlier means a SEGMENT history row with campaign ``< before``, ``>= since``
    and ``>= floor``; a NULL tier or floor matches no row, so the flag is true.
    """
    from salesladder.context import SEGMENT

    w = max_history_value(df, history, SEGMENT, before, since, floor=floor, out="_best_before", key=key)
    return w.withColumn(out, ~F.coalesce(F.col("_best_before") >= F.col(tier), F.lit(False))).drop("_best_before")
