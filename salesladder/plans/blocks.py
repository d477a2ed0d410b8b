"""Reports of the individual building blocks, each over a whole folder of tables.

These expose one operator at a time (a lookup, a join, a filter) on real
tables, so that each rule of the KPI jobs can be inspected and checked on its
own. Defaults: run date 2021-11-15, mail plan MP1, close campaign 2021-09.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesladder.context import (
    ACHIEVED_SALES, ACHIEVED_SEGMENT, ALL_KPI_CODES, CURR_CYCLE, MODEL_START, NEW_SEGMENT_DATE, PREV_CYCLE,
    QUALIFIED_SALES, SEGMENT,
)
from salesladder.operators.accounts import campaign_parts as add_campaign_parts
from salesladder.operators.accounts import normalize_accounts as clean_accounts
from salesladder.operators.calendar import attach_campaign_end, day_after_text, market_calendars, previous_campaigns
from salesladder.operators.calendar import shift_campaign as shift_along_calendar
from salesladder.operators.ladder import attach_bands, ladder_bands
from salesladder.operators.ladder import next_threshold as next_threshold_of
from salesladder.operators.ladder import tier_for_amount as tier_of
from salesladder.operators.roster import mailplan_roster as roster_of
from salesladder.operators.roster import requalification_label
from salesladder.operators.sales import attach_inactivity_boundary, market_boundaries
from salesladder.operators.sales import flag_first_achievement as first_achievement
from salesladder.operators.sales import flag_recent_invoice as flag_recent
from salesladder.operators.sales import open_campaign_sales as open_sales_of
from salesladder.operators.sales import sales_in_account_range as range_sales_of
from salesladder.operators.sales import trailing_sales as trailing_sales_of
from salesladder.operators.snapshot import attach_history as history_of
from salesladder.operators.snapshot import attach_kpis as kpis_of
from salesladder.operators.snapshot import carry_forward as carried
from salesladder.operators.snapshot import changed, pivot_kpis as pivot_of
from salesladder.operators.snapshot import require_kpis as required_of
from salesladder.sources.tables import read_table, scan_market as scan_one_market

RUN_DATE = dt.date(2021, 11, 15)
MAILPLAN = "MP1"
CLOSE_CAMPAIGN = "2021-09"


def scan_market(spark: SparkSession, base: str, table: str = "invoice_journal", market: str = "M2") -> DataFrame:
    """Every row of one market of a table, with its declared schema."""
    return scan_one_market(spark, base, market, table)


def normalize_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The work list with the trimmed key beside the raw one and empty markers as NULL."""
    return clean_accounts(read_table(spark, base, "kpi_accounts"))


def campaign_parts(spark: SparkSession, base: str) -> DataFrame:
    """Campaign number, quarter, position and quarter-end flag of each rep's open campaign."""
    acc = read_table(spark, base, "kpi_accounts").select("dataset", "accountnumber", "currcamp")
    return add_campaign_parts(acc, "currcamp")


def mailplan_roster(spark: SparkSession, base: str, mailplan: str = MAILPLAN) -> DataFrame:
    """Reps of the mail plan's sales groups in use."""
    return roster_of(read_table(spark, base, "rep_master"), read_table(spark, base, "sales_groups"), mailplan)


def classify_requalification(spark: SparkSession, base: str, mailplan: str = MAILPLAN,
                             campaign: str = CLOSE_CAMPAIGN) -> DataFrame:
    """new / requalify / carry for each roster rep at the close of ``campaign``."""
    w = kpis_of(mailplan_roster(spark, base, mailplan), read_table(spark, base, "kpi_snapshot"), [CURR_CYCLE], key="accountnumber")
    return w.select("dataset", "accountnumber",
                    requalification_label(F.col("curr_cycl_id_nr"), F.col("loatoassign"), campaign).alias("label"))


def carry_forward(spark: SparkSession, base: str, mailplan: str = MAILPLAN, campaign: str = CLOSE_CAMPAIGN,
                  kpi_cd: str = SEGMENT) -> DataFrame:
    """Stored value of ``kpi_cd`` and its log stored for exactly the campaign before the close."""
    prevs = previous_campaigns(read_table(spark, base, "campaign_calendar"), campaign, 1)
    w = mailplan_roster(spark, base, mailplan).join(prevs, "dataset", "left")
    w = carried(w, read_table(spark, base, "kpi_snapshot"), read_table(spark, base, "kpi_history"), kpi_cd, F.col("pc1"))
    return w.select("dataset", "accountnumber", "stored_value", "prev_log")


def changed_rows(spark: SparkSession, base: str, rule: str = "nvl") -> DataFrame:
    """One change rule on stored tiers: old = SEGMENT, new = ACHVD_SGMT_LVL_CD, forced when the rep is active."""
    wide = pivot_of(read_table(spark, base, "kpi_snapshot"), [SEGMENT, ACHIEVED_SEGMENT])
    active = (
        read_table(spark, base, "rep_master")
        .groupBy("dataset", F.ltrim("accountnumber").alias("_a_acc"))
        .agg(F.max(F.coalesce(F.col("removalreason") == 0, F.lit(False))).alias("active"))
        .withColumnRenamed("dataset", "_a_ds")
    )
    w = wide.join(active, (F.col("dataset") == F.col("_a_ds")) & (F.col("accountnumber") == F.col("_a_acc")), "left")
    w = w.select("dataset", "accountnumber", F.col("segment").alias("old_value"),
                 F.col("achvd_sgmt_lvl_cd").alias("new_value"), F.coalesce("active", F.lit(False)).alias("active"))
    return w.where(changed(F.col("old_value"), F.col("new_value"), rule, F.col("active")))


def attach_kpis(spark: SparkSession, base: str, codes=(CURR_CYCLE, ACHIEVED_SALES)) -> DataFrame:
    """Stored values of ``codes`` for every work-list rep (raw key kept)."""
    acc = clean_accounts(read_table(spark, base, "kpi_accounts"))
    w = kpis_of(acc, read_table(spark, base, "kpi_snapshot"), list(codes), key="account_key")
    return w.select("dataset", "accountnumber", *[c.lower() for c in codes])


def require_kpis(spark: SparkSession, base: str, mailplan: str = MAILPLAN, codes=(CURR_CYCLE, PREV_CYCLE)) -> DataFrame:
    """Roster reps having a snapshot row for every code, with the stored values."""
    w = required_of(mailplan_roster(spark, base, mailplan), read_table(spark, base, "kpi_snapshot"), list(codes))
    return w.select("dataset", "accountnumber", *[c.lower() for c in codes])


def attach_history(spark: SparkSession, base: str, mailplan: str = MAILPLAN, kpi_cd: str = QUALIFIED_SALES,
                   campaign: str = "2021-10") -> DataFrame:
    """Each roster rep's stored history row of one code and one campaign, NULLs when missing."""
    w = history_of(mailplan_roster(spark, base, mailplan), read_table(spark, base, "kpi_history"), kpi_cd, campaign)
    return w.select("dataset", "accountnumber", "hist_value", "hist_log")


def inactivity_boundary(spark: SparkSession, base: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Each work-list rep with its market's inactivity boundary."""
    acc = read_table(spark, base, "kpi_accounts").select("dataset", "accountnumber")
    return attach_inactivity_boundary(acc, market_boundaries(read_table(spark, base, "system_params"), as_of)).select(
        "dataset", "accountnumber", "boundary")


def flag_recent_invoice(spark: SparkSession, base: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Whether each work-list rep has a positive type-1 invoice after its market's boundary."""
    acc = read_table(spark, base, "kpi_accounts").select("dataset", "accountnumber")
    b = market_boundaries(read_table(spark, base, "system_params"), as_of)
    return flag_recent(acc, read_table(spark, base, "invoice_journal"), b).select("dataset", "accountnumber", "recent_invoice")


def flag_first_achievement(spark: SparkSession, base: str, mailplan: str = MAILPLAN, campaign: str = CLOSE_CAMPAIGN,
                           since: str = MODEL_START) -> DataFrame:
    """Whether each roster rep's stored tier was never reached or passed in an earlier campaign."""
    w = kpis_of(mailplan_roster(spark, base, mailplan), read_table(spark, base, "kpi_snapshot"), [SEGMENT], key="accountnumber")
    w = first_achievement(w, read_table(spark, base, "kpi_history"), "segment", before=campaign, since=since)
    return w.select("dataset", "accountnumber", F.col("segment").alias("seg"), "first_time")


def _cycle_and_amount(spark: SparkSession, base: str) -> DataFrame:
    wide = pivot_of(read_table(spark, base, "kpi_snapshot"), [CURR_CYCLE, QUALIFIED_SALES], presence=True)
    wide = wide.where(F.col("has_curr_cycl_id_nr")).select(
        "dataset", "accountnumber", F.col("curr_cycl_id_nr").alias("cycle"), F.col("qlfd_sls_amt").alias("amount"))
    return attach_bands(wide, ladder_bands(read_table(spark, base, "segment_ladder")), F.col("cycle"))


def tier_for_amount(spark: SparkSession, base: str) -> DataFrame:
    """Tier reached by each rep's stored qualified sales on the ladder of its stored cycle."""
    w = _cycle_and_amount(spark, base)
    return w.select("dataset", "accountnumber", "cycle", "amount", tier_of(F.col("bands"), F.col("amount")).alias("tier"))


def next_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Smallest positive ladder threshold above each rep's stored qualified sales."""
    w = _cycle_and_amount(spark, base)
    return w.select("dataset", "accountnumber", "cycle", "amount",
                    next_threshold_of(F.col("bands"), F.col("amount")).alias("next_threshold"))


def campaign_end_lookup(spark: SparkSession, base: str) -> DataFrame:
    """End date of each rep's open campaign in its market's calendar and the day after as text."""
    acc = read_table(spark, base, "kpi_accounts").select("dataset", "accountnumber", "currcamp")
    w = attach_campaign_end(acc, market_calendars(read_table(spark, base, "campaign_calendar")), "currcamp")
    return w.select("dataset", "accountnumber", "currcamp", "enddate", day_after_text(F.col("enddate")).alias("next_day_txt"))


def shift_campaign(spark: SparkSession, base: str, by: int = -1) -> DataFrame:
    """Each rep's open campaign moved ``by`` campaigns along its market's calendar."""
    acc = read_table(spark, base, "kpi_accounts").select("dataset", "accountnumber", "currcamp")
    w = shift_along_calendar(acc, market_calendars(read_table(spark, base, "campaign_calendar")), "currcamp", by, out="shifted")
    return w.select("dataset", "accountnumber", "currcamp", "shifted")


def trailing_sales(spark: SparkSession, base: str, first: str = "2021-08", last: str = "2021-10") -> DataFrame:
    """Award sales per market and trimmed account over ``first..last``."""
    return trailing_sales_of(read_table(spark, base, "campaign_sales"), first, last).select("dataset", "accountnumber", "total")


def sales_in_account_range(spark: SparkSession, base: str) -> DataFrame:
    """Award sales of each rep from its appointment campaign to its last closed campaign, raw key."""
    acc = clean_accounts(read_table(spark, base, "kpi_accounts"))
    w = range_sales_of(acc, read_table(spark, base, "campaign_sales"), "purpose", "lastcampend", out="sales")
    return w.select("dataset", "accountnumber", "sales")


def open_campaign_sales(spark: SparkSession, base: str) -> DataFrame:
    """Award sales of journal lines booked to each rep's open campaign, raw key."""
    acc = read_table(spark, base, "kpi_accounts").select("dataset", "accountnumber", "currcamp")
    w = open_sales_of(acc, read_table(spark, base, "invoice_journal"), "currcamp", out="open_sales")
    return w.select("dataset", "accountnumber", "open_sales")


def pivot_kpis(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot as one wide row per market and account, one column per KPI code."""
    wide = pivot_of(read_table(spark, base, "kpi_snapshot"), ALL_KPI_CODES, text_codes=[NEW_SEGMENT_DATE])
    cols = []
    for c in ALL_KPI_CODES:
        cols.append(c.lower())
        if c == NEW_SEGMENT_DATE:
            cols.append(f"{c.lower()}_txt")
    return wide.select("dataset", "accountnumber", *cols)
