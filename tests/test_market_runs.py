"""The daily run of one market and a close inside a quarter: laws on generated tables, values by hand."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesladder.context import RunContext
from salesladder.operators.upsert import history_to_snapshot
from salesladder.plans import in_campaign, reappoint, runs
from salesladder.sources.schemas import KPI_HISTORY, KPI_SNAPSHOT
from salesladder.sources.tables import load_tables
from tests.builders import D, ladder, month_calendar, snap, tables

WRITTEN = {"kpi_snapshot": KPI_SNAPSHOT, "kpi_history": KPI_HISTORY}


def apply(spark, job, t, ctx):
    """The rows a job returns, and its input tables with what it wrote."""
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    rows = job(spark, t, ctx, out)
    return rows, t.replace(**{n: spark.read.schema(s).parquet(os.path.join(out, n)).select(*s.fieldNames()) for n, s in WRITTEN.items()})


def content(df, condition="true"):
    return sorted(map(str, df.where(condition).collect()))


@pytest.fixture(scope="module")
def m2_run(spark, small_dir):
    return apply(spark, runs.run_market, load_tables(spark, small_dir), RunContext(dataset="M2"))


def test_market_run_resets_reps_by_refreshed_cycles(spark, small_dir, m2_run):
    rows, written = m2_run
    assert rows.columns == ["dataset", "accountnumber", "kpi_cd", "kpi_val_nr", "kpi_val_txt", "campaign"]
    market = load_tables(spark, small_dir).for_market("M2")
    refreshed = in_campaign.in_campaign_kpis(market, RunContext())
    cycle = refreshed.where("kpi_cd = 'CURR_CYCL_ID_NR' and kpi_val_nr >= 5").select("accountnumber")
    resets = rows.where("kpi_cd in ('QLFD_SLS_AMT', 'SEGMENT')")
    assert content(rows.where(~F.col("kpi_cd").isin("QLFD_SLS_AMT", "SEGMENT", "FT_SGMT_LVL_CD"))) == content(refreshed)
    assert sorted(r[0] for r in resets.select("accountnumber").distinct().collect()) == sorted(r[0] for r in cycle.collect())
    stored = history_to_snapshot(reappoint.reappointment_rows(market))
    assert content(resets) != content(stored.where("kpi_cd in ('QLFD_SLS_AMT', 'SEGMENT')")), "the refresh must change who is reset"


def test_market_run_keeps_other_markets_and_repeats(spark, small_dir, m2_run):
    rows, written = m2_run
    t = load_tables(spark, small_dir)
    again, twice = apply(spark, runs.run_market, written, RunContext(dataset="M2"))
    for name in WRITTEN:
        assert content(getattr(written, name), "dataset <> 'M2'") == content(getattr(t, name), "dataset <> 'M2'"), name
        assert content(getattr(twice, name)) == content(getattr(written, name)), name
        assert content(getattr(written, name)) != content(getattr(t, name)), name


def test_order_of_markets_does_not_matter(spark, small_dir, m2_run):
    _, m2_first = m2_run
    _, one = apply(spark, runs.run_market, m2_first, RunContext(dataset="M3"))
    _, m3_first = apply(spark, runs.run_market, load_tables(spark, small_dir), RunContext(dataset="M3"))
    _, other = apply(spark, runs.run_market, m3_first, RunContext(dataset="M2"))
    for name in WRITTEN:
        assert content(getattr(one, name)) == content(getattr(other, name)), name


def test_unknown_market_changes_nothing(spark, tiny_dir):
    t = load_tables(spark, tiny_dir)
    rows, written = apply(spark, runs.run_market, t, RunContext(dataset="m2"))
    assert rows.count() == 0
    for name in WRITTEN:
        assert content(getattr(written, name)) == content(getattr(t, name)), name


def test_close_inside_a_quarter(spark):
    # Made-up reps of one group; 2021-10 doesn't end a quarter.
    def rep(acc, loa, removal=0):
        return "M1", acc.rjust(10), loa, removal, 1, "G", "\x02"

    def cycles(acc, curr, prev):
        return [snap(acc, "CURR_CYCL_ID_NR", curr), snap(acc, "PRV_CYCL_ID_NR", prev)]

    t = tables(
        spark, campaign_calendar=month_calendar(), segment_ladder=ladder(), sales_groups=[("M1", 1, "G", "MP3", 0)],
        rep_master=[rep("1", 20), rep("2", 3), rep("3", 1), rep("4", 20), rep("5", 20, removal=2)],
        kpi_snapshot=[
            *cycles("1", 4, 3), snap("1", "QLFD_SLS_AMT", 120.5), snap("1", "SEGMENT", 2), snap("1", "FT_SGMT_LVL_CD", 2),
            *cycles("2", 4, 12), snap("2", "SEGMENT", 1),
            *cycles("3", 14, None), snap("3", "QLFD_SLS_AMT", 9), snap("3", "FT_SGMT_LVL_CD", 3),
            *cycles("4", 4, 3), snap("4", "SEGMENT", None),
            *cycles("5", 4, 3), snap("5", "QLFD_SLS_AMT", 7), snap("5", "SEGMENT", 2),
        ],
        campaign_sales=[("M1", "2", "2021-08", D(400)), ("M1", " 2", "2021-10", D(100.5)), ("M1", "2", "2021-07", D(999)), ("M1", "1", "2021-10", D(50))],
        kpi_history=[
            ("M1", "1", "QLFD_SLS_AMT", "2021-09", D(120.5), "AWS: 120.5"), ("M1", "1", "SEGMENT", "2021-08", D(2), "AWS: 1"),
            ("M1", "4", "SEGMENT", "2021-09", None, "kept by hand"),
        ])
    rows, written = apply(spark, runs.close_campaign, t, RunContext(mailplan="MP3", campaign="2021-10"))
    got = {(r.accountnumber, r.kpi_cd): (r.kpi_value, r.kpi_log) for r in rows.collect()}
    assert got == {
        ("1", "QLFD_SLS_AMT"): (D(120.5), "AWS: 120.5"), ("1", "SEGMENT"): (D(2), None),  # the log of 2021-08 isn't carried on
        ("2", "QLFD_SLS_AMT"): (D(500.5), "AWS: 500.5"), ("2", "SEGMENT"): (D(3), "AWS: 500.5"), ("2", "FT_SGMT_LVL_CD"): (D(3), None),
        ("3", "QLFD_SLS_AMT"): (D(0), None), ("3", "SEGMENT"): (D(1), None), ("3", "FT_SGMT_LVL_CD"): (None, None),
        ("4", "QLFD_SLS_AMT"): (D(0), None), ("4", "SEGMENT"): (None, "kept by hand"),
    }
    _, twice = apply(spark, runs.close_campaign, written, RunContext(mailplan="MP3", campaign="2021-10"))
    for name in WRITTEN:
        assert content(getattr(twice, name)) == content(getattr(written, name)), name


def test_close_inside_a_quarter_on_tables(spark, small_dir):
    assert runs.close_campaign_mid_quarter_job(spark, small_dir).where("campaign = '2021-10' and kpi_log is not null").count() > 0
