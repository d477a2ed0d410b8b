"""The lapse forecast: better than the overall share, blind to later lines, and defined for every account."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from salesladder.plans.forecast import lapse_forecast, lapse_forecast_job
from salesladder.sources.schemas import INVOICE_JOURNAL
from salesladder.sources.tables import read_table
from tests.builders import D, ts

AS_OF = dt.date(2021, 9, 15)


def test_forecast_beats_the_overall_share(spark, small_dir):
    journal = read_table(spark, small_dir, "invoice_journal").where("invoicetype = 1 and invoiceamount > 0").collect()
    got = {(r.dataset, r.accountnumber): r for r in lapse_forecast_job(spark, small_dir).collect()}
    latest, returned = {}, set()
    for r in journal:
        key, days = (r.dataset, r.invoiceaccount), (r.invoicedate.date() - AS_OF).days
        if days <= 0:
            latest[key] = max(latest.get(key, r.invoicedate), r.invoicedate)
        elif days <= 60:
            returned.add(key)
    assert {k: r.last_invoice for k, r in got.items()} == latest
    share = sum(k not in returned for k in latest) / len(latest)

    def loss(chance):
        return -sum(math.log(1 - chance(k) if k in returned else chance(k)) for k in latest) / len(latest)

    assert len(latest) > 1000
    assert loss(lambda k: got[k].lapse_probability) < 0.8 * loss(lambda k: share)


def test_later_lines_are_never_read(spark, tiny_dir):
    journal = read_table(spark, tiny_dir, "invoice_journal")
    past = journal.where(F.col("invoicedate") < F.lit("2021-09-16").cast("timestamp_ntz"))
    assert sorted(map(tuple, lapse_forecast(journal).collect())) == sorted(map(tuple, lapse_forecast(past).collect()))


def _rows(spark, *lines):
    return spark.createDataFrame([("M1", a, ts(day), D(amount), kind, None, None) for a, day, amount, kind in lines], INVOICE_JOURNAL)


def test_new_accounts_fees_and_empty_journals(spark):
    # Made-up lines: nobody had ordered 60 days before, so nothing can be learned and the chance is even.
    rows = _rows(spark, ("a", "2021-09-15 23:59", 5, 1), ("a", "2021-09-16 00:00", 5, 1), ("b", "2021-09-01", -5, 1), ("c", "2021-09-01", 5, 4))
    assert [tuple(r) for r in lapse_forecast(rows).collect()] == [("M1", "a", ts("2021-09-15 23:59"), 0.5)]
    assert lapse_forecast(rows.limit(0)).collect() == []


def test_rates_lean_on_similar_accounts(spark):
    # Made-up lines: of two accounts with one invoice before the last 60 days, one came back; both are graded by how they stand now.
    got = lapse_forecast(_rows(spark, ("a", "2021-07-01", 5, 1), ("b", "2021-07-01", 5, 1), ("b", "2021-09-10", 5, 1)))
    chance = {r.accountnumber: r.lapse_probability for r in got.collect()}
    assert chance == {"a": 0.5, "b": 0.5}
