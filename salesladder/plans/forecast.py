"""Forecast of reps who will stop ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesladder.sources.tables import read_table

MOST_INVOICES = 6  # more than these in the look-back period make no difference
GAP_DAYS = 15
PRIOR_WEIGHT = 10  # accounts; a group's own rate counts for more once it has this many


def _groups(last: str, invoices: str, day: dt.date, lookback: int) -> list[Column]:
    """How often and how long ago an account ordered, seen from ``day``."""
    gap = F.floor(F.datediff(F.lit(day), F.col(last)) / GAP_DAYS)
    return [F.least(F.col(invoices), F.lit(MOST_INVOICES)).cast("int").alias("often"),
            F.least(gap, F.lit(lookback // GAP_DAYS)).cast("int").alias("gap")]


def lapse_rates(then: DataFrame, lookback: int) -> DataFrame:
    """``often, gap, lapse_probability`` for every group, from accounts with their groups and whether they ``lapsed``.

    A group's rate leans on that of all accounts that ordered as often, and this on the overall rate, the
    more so the fewer accounts it has. So groups that nobody was in have a rate as well.
    """
    gaps = lookback // GAP_DAYS + 1
    every = then.sparkSession.range((MOST_INVOICES + 1) * gaps).select(
        F.floor(F.col("id") / gaps).cast("int").alias("often"), (F.col("id") % gaps).cast("int").alias("gap"))
    seen = then.groupBy("often", "gap").agg(F.count("*").alias("n"), F.count_if("lapsed").alias("k"))
    cells = every.join(seen, ["often", "gap"], "left").fillna(0, ["n", "k"])

    def within(column: str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*(keys or [F.lit(0)])))

    overall = (within("k") + 1) / (within("n") + 2)
    as_often = (within("k", "often") + PRIOR_WEIGHT * overall) / (within("n", "often") + PRIOR_WEIGHT)
    return cells.select("often", "gap", ((F.col("k") + PRIOR_WEIGHT * as_often) / (F.col("n") + PRIOR_WEIGHT)).alias("lapse_probability"))


def lapse_forecast(invoices: DataFrame, as_of: dt.date = dt.date(2021, 9, 15), horizon: int = 60, lookback: int = 120) -> DataFrame:
    """The chance that an account has no regular invoice (type 1, positive amount) in the ``horizon`` days after ``as_of``.

    Learned from the last ``horizon`` days up to ``as_of``: of the accounts that had ordered as often and as long
    ago before them, how many didn't order in them? One row per account with a regular invoice up to ``as_of``; later lines
    are never read. The journal is summed up once per account, which also collapses the house account in each task.
    """
    then = as_of - dt.timedelta(days=horizon)

    def until(day: dt.date) -> Column:
        return F.col("invoicedate") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")

    def invoices_before(day: dt.date) -> Column:
        return F.count_if(until(day) & ~until(day - dt.timedelta(days=lookback)))

    regular = invoices.where((F.col("invoicetype") == 1) & (F.col("invoiceamount") > 0) & until(as_of))
    accounts = regular.groupBy("dataset", F.col("invoiceaccount").alias("accountnumber")).agg(
        F.max("invoicedate").alias("last_invoice"), invoices_before(as_of).alias("invoices"),
        F.max(F.when(until(then), F.col("invoicedate"))).alias("last_then"), invoices_before(then).alias("invoices_then"))
    past = accounts.where("last_then is not null").select(
        *_groups("last_then", "invoices_then", then, lookback), (F.col("last_invoice") == F.col("last_then")).alias("lapsed"))
    now = accounts.select("dataset", "accountnumber", "last_invoice", *_groups("last_invoice", "invoices", as_of, lookback))
    # One row per group, whatever the number of accounts.
    return now.join(F.broadcast(lapse_rates(past, lookback)), ["often", "gap"]).drop("often", "gap")


def lapse_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Chance of no regular invoice in the 60 days after 2021-09-15, for every account that had one."""
    return lapse_forecast(read_table(spark, base, "invoice_journal"))
