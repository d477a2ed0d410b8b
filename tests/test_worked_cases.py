"""Hand-computed cases of the KPI rules on small tables built here (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from salesladder.context import RunContext
from salesladder.plans import close, in_campaign, reappoint
from tests.builders import D, EMPTY, account, ladder, month_calendar, snap, tables, ts

PARAMS = [("M1", "REPMR0030", 180)]


def values(df, col="kpi_val_nr"):
    return {r["accountnumber"]: r[col] for r in df.collect()}


def test_current_cycle_new_rep_wraps_the_year(spark):
    t = tables(spark, kpi_accounts=[account("1", 0, "2021-01"), account("2", 1, "2021-01"), account("3", 2, "2021-01")],
               system_params=PARAMS)
    assert values(in_campaign.current_cycle(t, RunContext())) == {"1": D(5), "2": D(16), "3": D(15)}


def test_current_cycle_boundary_is_one_second_after_midnight(spark):
    at = ts("2021-05-19 00:00:01")
    t = tables(spark, kpi_accounts=[
        account("1", 7, "2021-05", lastinvoice=at),
        account("2", 7, "2021-05", lastinvoice=at + dt.timedelta(seconds=1)),
    ], system_params=PARAMS)
    assert values(in_campaign.current_cycle(t, RunContext())) == {"1": D(9), "2": D(2)}


def test_current_cycle_removed_rep_needs_a_positive_regular_invoice(spark):
    recent = ts("2021-11-01 10:00:00")
    accounts = [account("1", 7, "2021-05", lastinvoice=recent, removal=3),
                account("2", 7, "2021-05", lastinvoice=recent, removal=3)]
    journal = [
        ("M1", "         1", recent, D(-50), 1, "2021-11", D(-50)),
        ("M1", "         2", recent, D(-50), 1, "2021-11", D(-50)),
        ("M1", "         2", recent, D(80), 1, "2021-11", D(80)),
        ("M1", "         2", recent, D(80), 1, "2021-11", D(80)),  # a line posted twice
    ]
    t = tables(spark, kpi_accounts=accounts, invoice_journal=journal, system_params=PARAMS)
    assert values(in_campaign.current_cycle(t, RunContext())) == {"1": D(9), "2": D(2)}


def test_current_cycle_without_parameter_row(spark):
    t = tables(spark, kpi_accounts=[account("1", 7, "2021-05", lastinvoice=ts("2020-01-01 00:00:00")),
                                    account("2", 7, "2021-05", removal=1)])
    assert values(in_campaign.current_cycle(t, RunContext())) == {"1": D(2), "2": D(9)}


def test_previous_cycle_rules(spark):
    accounts = [account("1", 4, "2021-06", purpose="2021-01"), account("2", 9, "2021-06"), account("3", 9, "2021-06"),
                account("4", 9, "2021-06"), account("5", 9, "2021-06"), account("6", 4, "2021-06", purpose=EMPTY)]
    snapshot = [snap("1", "CURR_CYCL_ID_NR", 2), snap("2", "CURR_CYCL_ID_NR", 1), snap("3", "CURR_CYCL_ID_NR", 3),
                snap("4", "CURR_CYCL_ID_NR", 9), snap("6", "CURR_CYCL_ID_NR", 2)]
    t = tables(spark, kpi_accounts=accounts, kpi_snapshot=snapshot)
    assert values(in_campaign.previous_cycle(t, RunContext())) == {"1": D(5), "2": D(4), "3": D(2), "4": None,
                                                                   "5": None, "6": D(1)}


def test_achieved_sales_range_and_open_invoices(spark):
    accounts = [account("1", 7, "2021-06", lastcampend="2021-05"), account("2", 7, "2021-06", lastcampend="2021-05")]
    snapshot = [snap("1", "CURR_CYCL_ID_NR", 2), snap("2", "CURR_CYCL_ID_NR", 2)]
    sales = [("M1", "         1", c, D(v)) for c, v in (("2021-03", 10), ("2021-04", 20), ("2021-05", 30))]
    sales += [("M1", "2", c, D(v)) for c, v in (("2021-03", 10), ("2021-04", 20), ("2021-05", 30))]  # unpadded key
    sales += [("M1", "         1", "2021-05", None)]
    journal = [("M1", a.rjust(10), ts("2021-06-02 00:00:00"), D(v), 3, "2021-06", D(v)) for a in ("1", "2") for v in (8, -3)]
    t = tables(spark, kpi_accounts=accounts, kpi_snapshot=snapshot, campaign_sales=sales, invoice_journal=journal,
               campaign_calendar=month_calendar())
    assert values(in_campaign.achieved_sales(t, RunContext())) == {"1": D(55), "2": D(5)}


@pytest.mark.parametrize("job,expected", [
    ("achieved_segment", {"a": D(1), "b": D(1), "c": D(2), "d": D(3), "e": None}),
    ("next_level_gap", {"a": D(120), "b": D("0.01"), "c": D(400), "d": None, "e": None}),
])
def test_tier_and_gap(spark, job, expected):
    accounts = [account(a, 7, "2021-06") for a in "abcde"]
    snapshot = [snap(a, "CURR_CYCL_ID_NR", 2) for a in "abcde"]
    snapshot += [snap(a, "ACHVD_SLS_AMT", v) for a, v in zip("abcd", (-20, "99.99", 100, 500))]
    t = tables(spark, kpi_accounts=accounts, kpi_snapshot=snapshot, segment_ladder=ladder())
    assert values(getattr(in_campaign, job)(t, RunContext())) == expected


def test_null_amount_is_not_tier_one(spark):
    """Spark's greatest(NULL, 0) is 0; a missing amount must still give no tier."""
    t = tables(spark, kpi_accounts=[account("a", 7, "2021-06")],
               kpi_snapshot=[snap("a", "CURR_CYCL_ID_NR", 2), snap("a", "ACHVD_SLS_AMT", None)], segment_ladder=ladder())
    assert values(in_campaign.achieved_segment(t, RunContext())) == {"a": None}


def test_new_segment_date(spark):
    t = tables(spark, kpi_accounts=[account("1", 7, "2021-04"), account("2", 1, "2021-12")],
               kpi_snapshot=[snap("1", "CURR_CYCL_ID_NR", 2)], campaign_calendar=month_calendar())
    assert values(in_campaign.new_segment_date(t, RunContext()), "kpi_val_txt") == {"1": "20210701", "2": "20220201"}


def _close_tables(spark, reps, snapshot, sales=(), history=(), groups=None):
    groups = groups or [("M1", 1, "G1", "MP1", 0)]
    rep_rows = [("M1", a.rjust(10), loa, rr, 1, "G1", reapp) for a, loa, rr, reapp in reps]
    return tables(spark, rep_master=rep_rows, sales_groups=groups, kpi_snapshot=list(snapshot),
                  campaign_sales=list(sales), kpi_history=list(history), segment_ladder=ladder(),
                  campaign_calendar=month_calendar())


def test_qualified_sales_logs_print_like_the_database(spark):
    reps = [("1", 7, 0, EMPTY), ("2", 7, 0, EMPTY)]
    snapshot = [snap("1", "CURR_CYCL_ID_NR", 3), snap("2", "CURR_CYCL_ID_NR", 3)]
    sales = [("M1", "         1", "2021-04", D("100.25")), ("M1", "1", "2021-06", D("20.25")),
             ("M1", "         2", "2021-05", D("0.50")), ("M1", "         2", "2021-03", D(99))]
    t = _close_tables(spark, reps, snapshot, sales)
    rows = {r["accountnumber"]: r for r in close.qualified_sales_close(t, RunContext(mailplan="MP1", campaign="2021-06")).collect()}
    assert rows["1"]["kpi_log"] == "AWS: 120.5" and rows["1"]["kpi_value"] == D("120.50")
    assert rows["2"]["kpi_log"] == "AWS: .5"


def test_qualified_sales_change_filter(spark):
    reps = [("1", 7, 1, EMPTY), ("2", 7, 1, EMPTY)]
    snapshot = [snap("1", "CURR_CYCL_ID_NR", 2), snap("1", "QLFD_SLS_AMT", 40), snap("2", "CURR_CYCL_ID_NR", 2)]
    t = _close_tables(spark, reps, snapshot)
    rows = {r["accountnumber"]: r["kpi_value"] for r in close.qualified_sales_close(t, RunContext(mailplan="MP1", campaign="2021-05")).collect()}
    assert rows == {"2": D(0)}


def test_segment_close_active_and_removed(spark):
    reps = [("1", 7, 0, EMPTY), ("2", 7, 4, EMPTY), ("3", 7, 4, EMPTY)]
    snapshot = [snap("1", "CURR_CYCL_ID_NR", 3), snap("1", "SEGMENT", 2), snap("2", "CURR_CYCL_ID_NR", 3),
                snap("2", "SEGMENT", 2), snap("3", "CURR_CYCL_ID_NR", 3), snap("3", "QLFD_SLS_AMT", 100)]
    t = _close_tables(spark, reps, snapshot)
    rows = {r["accountnumber"]: (r["kpi_value"], r["kpi_log"]) for r in close.segment_close(t, RunContext(mailplan="MP1", campaign="2021-06")).collect()}
    assert rows == {"1": (None, "AWS: 0")}


@pytest.mark.parametrize("reapp,tier_campaign,expected", [
    (EMPTY, "2021-02", {"1": D(2)}),
    (EMPTY, "2021-03", {}),
    (None, "2021-03", {"1": D(2)}),
    ("2021-04", "2021-03", {"1": D(2)}),
])
def test_first_time_segment_close(spark, reapp, tier_campaign, expected):
    reps = [("1", 7, 0, reapp)]
    snapshot = [snap("1", "CURR_CYCL_ID_NR", 3), snap("1", "PRV_CYCL_ID_NR", 2), snap("1", "SEGMENT", 2)]
    history = [("M1", "1", "SEGMENT", tier_campaign, D(3), None)]
    t = _close_tables(spark, reps, snapshot, history=history)
    got = {r["accountnumber"]: r["kpi_value"] for r in close.first_time_segment_close(t, RunContext(mailplan="MP1", campaign="2021-06")).collect()}
    assert got == expected


def test_first_time_segment_needs_previous_cycle_row(spark):
    t = _close_tables(spark, [("1", 7, 0, EMPTY)], [snap("1", "CURR_CYCL_ID_NR", 3), snap("1", "SEGMENT", 2)])
    assert close.first_time_segment_close(t, RunContext(mailplan="MP1", campaign="2021-06")).count() == 0


def test_reappointment_resets(spark):
    accounts = [account("1", 0, "2021-06"), account("2", 5, "2021-06")]
    snapshot = [snap("1", "CURR_CYCL_ID_NR", 9), snap("1", "FT_SGMT_LVL_CD", 2), snap("2", "CURR_CYCL_ID_NR", 2),
                snap("2", "FT_SGMT_LVL_CD", 2)]
    t = tables(spark, kpi_accounts=accounts, kpi_snapshot=snapshot)
    got = sorted((r["accountnumber"], r["kpi_cd"], r["kpi_value"]) for r in reappoint.reappointment_rows(t).collect())
    assert got == [("1", "FT_SGMT_LVL_CD", None), ("1", "QLFD_SLS_AMT", D(0)), ("1", "SEGMENT", D(1))]


def test_chained_close_sees_earlier_steps(spark):
    """Qualified sales recomputed at the close feed the tier in the same run."""
    reps = [("1", 7, 0, EMPTY)]
    snapshot = [snap("1", "CURR_CYCL_ID_NR", 3), snap("1", "PRV_CYCL_ID_NR", 3), snap("1", "QLFD_SLS_AMT", 10),
                snap("1", "SEGMENT", 1)]
    sales = [("M1", "         1", "2021-06", D(600))]
    t = _close_tables(spark, reps, snapshot, sales)
    got = {r["kpi_cd"]: r["kpi_value"] for r in close.chained_close(t, RunContext(mailplan="MP1", campaign="2021-06")).collect()}
    assert got["QLFD_SLS_AMT"] == D(600) and got["SEGMENT"] == D(3) and got["FT_SGMT_LVL_CD"] == D(3)


def test_repeated_snapshot_key_fails_a_lookup(spark):
    row = snap("1", "CURR_CYCL_ID_NR", 2)
    t = tables(spark, kpi_accounts=[account("1", 4, "2021-06")], kpi_snapshot=[row, row])
    with pytest.raises(Exception):
        in_campaign.previous_cycle(t, RunContext()).collect()


def test_repeated_key_fails_the_close_but_not_the_tier_step(spark):
    reps = [("1", 7, 0, EMPTY)]
    row = snap("1", "CURR_CYCL_ID_NR", 3)
    t = _close_tables(spark, reps, [snap("1", "SEGMENT", 2), row, row])
    ctx = RunContext(mailplan="MP1", campaign="2021-06")
    with pytest.raises(Exception):
        close.qualified_sales_close(t, ctx).collect()
    assert close.segment_close(t, ctx).count() == 1
