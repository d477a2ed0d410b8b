"""In-campaign KPIs: cycle, previous cycle, achieved sales, tier, gap and next tier date.

Each KPI is a column of one wide row per work-list rep; the snapshot-shaped
result (``dataset, accountnumber, kpi_val_nr, kpi_val_txt, campaign``) is a
projection of it. Every job keeps the work list's row count. Accounts are
returned trimmed and ``campaign`` is the open campaign (an empty campaign is
NULL, as the source system treats it).

Lookups of stored values fail on a key stored twice, since a scalar lookup of
a repeated key has no single answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesladder.context import (
    ACHIEVED_SALES, ACHIEVED_SEGMENT, CURR_CYCLE, NEW_SEGMENT_DATE, NEXT_LEVEL_GAP, PREV_CYCLE, REFRESH_KPI_CODES,
    RunContext,
)
from salesladder.functions.campaigns import campaign_month, quarter_pos, two_digits
from salesladder.operators.accounts import normalize_accounts
from salesladder.operators.calendar import CALENDAR, attach_calendar, day_after_text, entry_at, market_calendars
from salesladder.operators.ladder import attach_bands, ladder_bands, next_threshold, tier_for_amount
from salesladder.operators.sales import (
    amount_for, asked_campaigns, attach_campaign_sales, attach_inactivity_boundary, attach_invoice_summary, flag_recent_invoice,
    market_boundaries, sum_in_range,
)
from salesladder.operators.snapshot import attach_kpis
from salesladder.sources.tables import Tables, run_inputs

MONEY = "decimal(18,2)"


def null_money() -> Column:
    return F.lit(None).cast(MONEY)


def null_text() -> Column:
    return F.lit(None).cast("string")


def work_list(t: Tables) -> DataFrame:
    """The normalized work list (raw key, trimmed ``account_key``, empty markers as NULL).

    ``stored_campaign`` keeps the open campaign as stored, empty text included;
    results carry it, while the rules read the cleaned ``currcamp``.
    """
    return normalize_accounts(t.kpi_accounts.withColumn("stored_campaign", F.col("currcamp")))


def snapshot_shape(df: DataFrame, value: Column, text: Column | None = None) -> DataFrame:
    return df.select(
        "dataset",
        F.col("account_key").alias("accountnumber"),
        value.cast(MONEY).alias("kpi_val_nr"),
        (text if text is not None else null_text()).cast("string").alias("kpi_val_txt"),
        F.col("stored_campaign").alias("campaign"),
    )


# ---- K1: current cycle ---------------------------------------------------------------

def current_cycle_value() -> Column:
    """The qualification cycle of a row.

    First true rule (a comparison with NULL is not true), ``n`` the number of the
    open campaign ``currcamp`` and ``loa`` the tenure:

    1. ``loa`` 0..2: new-rep cycle ``((n - loa - 1) mod 12) + 5``
    2. last invoice at or before the inactivity boundary: ``n + 4``
    3. active (``removalreason = 0``): quarter ``ceil(n / 3)``
    4. a positive type-1 invoice after the boundary (``recent_invoice``): ``ceil(n / 3)``
    5. otherwise ``n + 4``

    Rule 2 sends even an active rep with an old last invoice to ``n + 4``.
    Without a parameter row the boundary is NULL, so rules 2 and 4 never fire.
    """
    n = two_digits("currcamp")
    loa = F.col("loatoassign")
    quarter_of_n = F.ceil(n / F.lit(3))
    return (
        F.when(loa.between(0, 2), F.pmod(n - loa - F.lit(1), F.lit(12)) + F.lit(5))
        .when(F.col("lastinvoice") <= F.col("boundary"), n + F.lit(4))
        .when(F.col("removalreason") == 0, quarter_of_n)
        .when(F.col("recent_invoice"), quarter_of_n)
        .otherwise(n + F.lit(4))
        .cast(MONEY)
    )


def with_current_cycle(acc: DataFrame, t: Tables, ctx: RunContext, out: str = "cycle_now",
                       summarise: list[str] | None = None) -> DataFrame:
    """Add the current qualification cycle on the run date, by the rules of :func:`current_cycle_value`.

    With campaigns to ``summarise`` the per-account journal sums of these
    (``by_purpose``) are kept for the achieved-sales step, so the journal is
    read once per run.
    """
    boundaries = market_boundaries(t.system_params, ctx.as_of, ctx.inactivity_parameter)
    w = attach_inactivity_boundary(acc, boundaries)
    if summarise is not None:
        w = attach_invoice_summary(w, t.invoice_journal, summarise, boundaries)
    else:
        w = flag_recent_invoice(w, t.invoice_journal, boundaries)
    return w.withColumn(out, current_cycle_value()).drop("boundary", "recent_invoice")


# ---- K2: previous cycle --------------------------------------------------------------

def previous_cycle_value(curr: Column) -> Column:
    """The cycle before ``curr``.

    ``app`` is the appointment campaign's number (NULL for chr(2), empty or
    malformed) and ``pos`` its place in the quarter. First true rule:
    ``curr >= 5`` gives NULL; ``app`` in 1..12 with ``3 <= loa <= 5 - pos``
    gives ``app + 4`` (the step out of a new-rep cycle, even when ``curr`` is
    NULL); ``curr = 1`` gives 4; otherwise ``curr - 1``.
    """
    app = campaign_month("purpose")
    loa = F.col("loatoassign")
    return (
        F.when(curr >= 5, null_money())
        .when(app.isNotNull() & (loa >= 3) & (loa <= F.lit(5) - quarter_pos(app)), app + F.lit(4))
        .when(curr == 1, F.lit(4))
        .otherwise(curr - F.lit(1))
        .cast(MONEY)
    )


# ---- K3: achieved sales --------------------------------------------------------------

def sales_campaigns(t: Tables, calendars: DataFrame) -> tuple[list[str], list[str]]:
    """The open campaigns of the work list, and the closed ones whose sales can count towards a cycle."""
    reps = attach_calendar(work_list(t), calendars)
    before_last = entry_at(F.col(CALENDAR), F.col("lastcampend"), -1)["campnumber"]
    opened, last, before = asked_campaigns(reps, "currcamp", "lastcampend", before_last)
    return opened, sorted({*last, *before})


def with_closed_sales(acc: DataFrame, t: Tables, calendars: DataFrame, curr: Column, closed_campaigns: list[str],
                      out: str = "closed_sales") -> DataFrame:
    """Add the award sales of the cycle's closed campaigns; 0 when there are none.

    Sums campaign sales (raw key) from ``start`` to the last closed campaign;
    ``start`` by first true rule: tenure 0 gives none, 1 the last closed campaign,
    2 the one before it; a new-rep cycle gives none; position 0 in the quarter
    gives the last closed campaign, position 1 the one before it; otherwise none.
    """
    w = attach_calendar(acc, calendars)
    w = w.withColumn("_lce_prev", entry_at(F.col(CALENDAR), F.col("lastcampend"), -1)["campnumber"])
    loa = F.col("loatoassign")
    p = quarter_pos(campaign_month("lastcampend"))
    lce = F.col("lastcampend")
    start = (
        F.when(loa == 0, null_text())
        .when(loa == 1, lce)
        .when(loa == 2, F.col("_lce_prev"))
        .when(curr >= 5, null_text())
        .when(p == 0, lce)
        .when(p == 1, F.col("_lce_prev"))
        .otherwise(null_text())
    )
    w = w.withColumn("_range_start", start)
    w = attach_campaign_sales(w, t.campaign_sales, closed_campaigns, out="_by_campaign")
    closed = sum_in_range(F.col("_by_campaign"), F.col("_range_start"), F.col("lastcampend"))
    return w.withColumn(out, closed).drop("_lce_prev", "_range_start", "_by_campaign")


def with_achieved_sales(acc: DataFrame, t: Tables, calendars: DataFrame, curr: Column, campaigns: tuple[list[str], list[str]],
                        out: str = "achieved_now") -> DataFrame:
    """Add cycle-to-date award sales: closed campaigns of the cycle plus the open campaign's invoices.

    The open part sums journal lines booked to the open campaign, any type or
    sign; 0 when there are none. Both parts come from per-account summaries joined
    on the raw key (the journal summary is reused when the row already carries it).
    """
    opened_now, closed_before = campaigns
    w = with_closed_sales(acc, t, calendars, curr, closed_before, out="_closed")
    reused = "by_purpose" in w.columns
    if not reused:
        w = attach_invoice_summary(w, t.invoice_journal, opened_now)
    w = w.withColumn(out, (F.col("_closed") + amount_for(F.col("by_purpose"), F.col("currcamp"))).cast(MONEY)).drop("_closed")
    return w if reused else w.drop("by_purpose", "recent_invoice")


# ---- K4, K5: tier and gap --------------------------------------------------------------

def with_tier_and_gap(acc: DataFrame, t: Tables, curr: Column, ach: Column, tier_out: str = "tier_now",
                      gap_out: str = "gap_now") -> DataFrame:
    """Add the tier reached by ``ach`` on the ladder of cycle ``curr`` and the sales gap to the next tier.

    Tier: 1 + the largest segment with threshold <= ``max(ach, 0)``. Gap: the
    smallest positive threshold above ``ach`` minus ``ach`` (not clamped);
    NULL at the top tier. Both NULL when ``curr`` or ``ach`` is NULL.
    """
    w = attach_bands(acc, ladder_bands(t.segment_ladder), curr, out="_bands")
    return w.withColumns({
        tier_out: tier_for_amount(F.col("_bands"), ach).cast(MONEY),
        gap_out: (next_threshold(F.col("_bands"), ach) - ach).cast(MONEY),
    }).drop("_bands")


# ---- K6: new segment date --------------------------------------------------------------

def with_new_segment_date(acc: DataFrame, calendars: DataFrame, curr: Column, out: str = "segment_date_now") -> DataFrame:
    """Add the day after the end of the campaign that closes the qualification period, as ``yyyyMMdd``.

    The target is the open campaign moved ``ahead`` campaigns along the
    market's calendar; ``ahead`` by first true rule: tenure 0 gives 2, 1 gives
    1, 2 gives 0; a new-rep cycle gives 2; position 0 in the quarter gives 2,
    position 1 gives 1; otherwise 0. NULL when the calendar lacks the target.
    """
    loa = F.col("loatoassign")
    q = quarter_pos(campaign_month("currcamp"))
    ahead = (
        F.when(loa == 0, 2).when(loa == 1, 1).when(loa == 2, 0)
        .when(curr >= 5, 2).when(q == 0, 2).when(q == 1, 1).otherwise(0)
    )
    w = attach_calendar(acc, calendars)
    target = entry_at(F.col(CALENDAR), F.col("currcamp"), ahead)
    return w.withColumn(out, day_after_text(target["enddate"]))


# ---- standalone KPI jobs (stored inputs) -----------------------------------------------

def with_stored(t: Tables, codes: list[str]) -> DataFrame:
    return attach_kpis(work_list(t), t.kpi_snapshot, codes, key="account_key", fail_on_repeats=True)


def current_cycle(t: Tables, ctx: RunContext) -> DataFrame:
    """K1 as snapshot rows for every work-list rep."""
    w = with_current_cycle(work_list(t), t, ctx)
    return snapshot_shape(w, F.col("cycle_now"))


def previous_cycle(t: Tables, ctx: RunContext) -> DataFrame:
    """K2 from the stored current cycle."""
    w = with_stored(t, [CURR_CYCLE])
    return snapshot_shape(w, previous_cycle_value(F.col("curr_cycl_id_nr")))


def achieved_sales(t: Tables, ctx: RunContext) -> DataFrame:
    """K3 from the stored current cycle."""
    calendars = market_calendars(t.campaign_calendar)
    w = with_achieved_sales(with_stored(t, [CURR_CYCLE]), t, calendars, F.col("curr_cycl_id_nr"), sales_campaigns(t, calendars))
    return snapshot_shape(w, F.col("achieved_now"))


def achieved_segment(t: Tables, ctx: RunContext) -> DataFrame:
    """K4 from the stored cycle and stored achieved sales."""
    w = with_tier_and_gap(with_stored(t, [CURR_CYCLE, ACHIEVED_SALES]), t, F.col("curr_cycl_id_nr"), F.col("achvd_sls_amt"))
    return snapshot_shape(w, F.col("tier_now"))


def next_level_gap(t: Tables, ctx: RunContext) -> DataFrame:
    """K5 from the stored cycle and stored achieved sales."""
    w = with_tier_and_gap(with_stored(t, [CURR_CYCLE, ACHIEVED_SALES]), t, F.col("curr_cycl_id_nr"), F.col("achvd_sls_amt"))
    return snapshot_shape(w, F.col("gap_now"))


def new_segment_date(t: Tables, ctx: RunContext) -> DataFrame:
    """K6 from the stored current cycle; ``kpi_val_nr`` is NULL."""
    w = with_new_segment_date(with_stored(t, [CURR_CYCLE]), market_calendars(t.campaign_calendar), F.col("curr_cycl_id_nr"))
    return snapshot_shape(w, null_money(), F.col("segment_date_now"))


def rep_tier_status(t: Tables, ctx: RunContext) -> DataFrame:
    """Tier reached and gap to the next tier per work-list rep, from the stored cycle and achieved sales."""
    w = with_tier_and_gap(with_stored(t, [CURR_CYCLE, ACHIEVED_SALES]), t, F.col("curr_cycl_id_nr"), F.col("achvd_sls_amt"))
    return w.select(
        "dataset", F.col("account_key").alias("accountnumber"), F.col("stored_campaign").alias("campaign"),
        F.col("tier_now").cast("int").alias("achieved_segment"), F.col("gap_now").alias("next_level_gap"),
    )


# ---- R3: all six in one pass -------------------------------------------------------------

def in_campaign_kpis(t: Tables, ctx: RunContext) -> DataFrame:
    """The six in-campaign KPIs of every work-list rep, in long form (six rows per rep).

    Later KPIs read this run's values for the same rep: all use this run's
    cycle, and tier and gap use this run's achieved sales. Rows are returned
    even when the value is NULL.
    """
    calendars = market_calendars(t.campaign_calendar)
    campaigns = sales_campaigns(t, calendars)
    w = with_current_cycle(work_list(t), t, ctx, summarise=campaigns[0])
    curr = F.col("cycle_now")
    w = w.withColumn("prev_now", previous_cycle_value(curr))
    w = with_achieved_sales(w, t, calendars, curr, campaigns)
    w = with_tier_and_gap(w, t, curr, F.col("achieved_now"))
    w = with_new_segment_date(w, calendars, curr)
    values = {
        CURR_CYCLE: ("cycle_now", None),
        PREV_CYCLE: ("prev_now", None),
        ACHIEVED_SALES: ("achieved_now", None),
        ACHIEVED_SEGMENT: ("tier_now", None),
        NEXT_LEVEL_GAP: ("gap_now", None),
        NEW_SEGMENT_DATE: (None, "segment_date_now"),
    }
    rows = F.array(*[
        F.struct(
            F.lit(code).alias("kpi_cd"),
            (F.col(nr) if nr else null_money()).cast(MONEY).alias("kpi_val_nr"),
            (F.col(txt) if txt else null_text()).alias("kpi_val_txt"),
        )
        for code in REFRESH_KPI_CODES
        for nr, txt in [values[code]]
    ])
    return w.select(
        "dataset", F.col("account_key").alias("accountnumber"), F.col("stored_campaign").alias("campaign"),
        F.inline(rows),
    ).select("dataset", "accountnumber", "kpi_cd", "kpi_val_nr", "kpi_val_txt", "campaign")


# ---- jobs over a folder of tables -----------------------------------------------------------

def current_cycle_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    """Current cycle of every work-list rep, tables read from ``base`` (run date 2021-11-15 unless given)."""
    return current_cycle(*run_inputs(spark, base, ctx or RunContext()))


def previous_cycle_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    """Previous cycle of every work-list rep from the stored current cycle."""
    return previous_cycle(*run_inputs(spark, base, ctx or RunContext()))


def achieved_sales_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    """Cycle-to-date award sales of every work-list rep from the stored current cycle."""
    return achieved_sales(*run_inputs(spark, base, ctx or RunContext()))


def achieved_segment_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    """Tier reached by every work-list rep from stored cycle and achieved sales."""
    return achieved_segment(*run_inputs(spark, base, ctx or RunContext()))


def next_level_gap_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    """Sales gap to the next tier of every work-list rep from stored cycle and achieved sales."""
    return next_level_gap(*run_inputs(spark, base, ctx or RunContext()))


def new_segment_date_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    """Date the next tier takes effect for every work-list rep, from the stored cycle."""
    return new_segment_date(*run_inputs(spark, base, ctx or RunContext()))


def rep_tier_status_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    """Tier and gap side by side for every work-list rep (the entry report)."""
    return rep_tier_status(*run_inputs(spark, base, ctx or RunContext()))
