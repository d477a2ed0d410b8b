"""Campaign close of one mail plan: qualified sales, tier and first-time tier.

The roster (reps of the mail plan's groups in use) is enriched once into one
wide row per rep: the stored KPI values with presence flags, the logs stored
for the campaign just before the close, the trailing three-campaign sales and
the best tier reached in earlier campaigns. Each close step then adds three
columns (value, log, emit flag); applying a step's rows before the next step
is an overlay of those columns on the stored values of the same row, so the
chained close needs no extra shuffle. Every join is on (market, account).

Change filters differ per step and are kept apart:

* qualified sales: ``coalesce(old, -1) <> new``, or a sales row in range, or active
* tier: both non-NULL and different, or active
* first-time tier: different with two NULLs equal
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesladder.context import (
    CURR_CYCLE, FIRST_TIME_SEGMENT, PREV_CYCLE, QUALIFIED_SALES, SEGMENT, RunContext,
)
from salesladder.functions.campaigns import literal_quarter_end
from salesladder.functions.text import sales_log
from salesladder.operators.calendar import previous_campaigns
from salesladder.operators.ladder import attach_bands, ladder_bands, tier_for_amount
from salesladder.operators.roster import mailplan_roster, requalifies
from salesladder.operators.sales import in_span, max_history_value, trailing_sales_by_market, value_span
from salesladder.operators.snapshot import attach_kpis, changed
from salesladder.sources.tables import Tables, run_inputs

MONEY = "decimal(18,2)"
CLOSE_CODES = [PREV_CYCLE, CURR_CYCLE, QUALIFIED_SALES, SEGMENT, FIRST_TIME_SEGMENT]
HISTORY_COLUMNS = ["dataset", "accountnumber", "campaign", "kpi_value", "kpi_log"]


def _require_close(ctx: RunContext) -> None:
    if not ctx.mailplan or not ctx.campaign:
        raise ValueError("a campaign close needs a mail plan and the campaign being closed")


def attach_previous_logs(w: DataFrame, history: DataFrame, previous: DataFrame) -> DataFrame:
    """Add ``q_prev_log`` and ``seg_prev_log``, the logs stored for exactly the campaign before the close.

    ``previous`` holds that campaign per market (``dataset, pc1``); only its history rows are read.
    """
    logs = (
        history.where(F.col("kpi_cd").isin(QUALIFIED_SALES, SEGMENT) & in_span("campaign", value_span(previous, "pc1", "pc1")))
        .join(previous.select(F.col("dataset").alias("_p_ds"), F.col("pc1").alias("_p_c")),
              (F.col("dataset") == F.col("_p_ds")) & (F.col("campaign") == F.col("_p_c")))
        .groupBy(F.col("dataset").alias("_h_ds"), F.col("accountnumber").alias("_h_acc"))
        .agg(F.max(F.when(F.col("kpi_cd") == QUALIFIED_SALES, F.col("kpi_log"))).alias("q_prev_log"),
             F.max(F.when(F.col("kpi_cd") == SEGMENT, F.col("kpi_log"))).alias("seg_prev_log"))
    )
    return w.join(logs, (F.col("dataset") == F.col("_h_ds")) & (F.col("accountnumber") == F.col("_h_acc")), "left").drop("_h_ds", "_h_acc")


def close_state(t: Tables, ctx: RunContext, sales: bool = True, logs: bool = True, best: bool = True,
                ladder: bool = True, fail_on_repeats: bool = True) -> DataFrame:
    """One wide row per roster rep with everything the three close steps read.

    ``seg_best_before`` is the largest stored tier in campaigns before the
    close, from the model start on and not before the rep's reappointment.

    A snapshot key stored twice fails the job, since the value looked up would
    be ambiguous; the tier step on its own takes the largest value instead
    (``fail_on_repeats=False``), as its pivot always did.
    """
    _require_close(ctx)
    prevs = previous_campaigns(t.campaign_calendar, ctx.campaign, 2)
    w = mailplan_roster(t.rep_master, t.sales_groups, ctx.mailplan).join(prevs, "dataset", "left")
    w = attach_kpis(w, t.kpi_snapshot, CLOSE_CODES, key="accountnumber", presence=True, fail_on_repeats=fail_on_repeats)
    if logs:
        w = attach_previous_logs(w, t.kpi_history, prevs)
    if best:
        w = max_history_value(w, t.kpi_history, SEGMENT, ctx.campaign, ctx.model_start, out="seg_best_before")
    if sales:
        bounds = prevs.select("dataset", F.col("pc2").alias("first_c"), F.lit(ctx.campaign).alias("last_c"))
        s = trailing_sales_by_market(t.campaign_sales, bounds).select(
            F.col("dataset").alias("_s_ds"), F.col("accountnumber").alias("_s_acc"),
            F.col("total").alias("sales_total"), F.col("rows").alias("sales_rows"),
        )
        w = w.join(s, (F.col("dataset") == F.col("_s_ds")) & (F.col("accountnumber") == F.col("_s_acc")), "left").drop("_s_ds", "_s_acc")
    if ladder:
        w = attach_bands(w, ladder_bands(t.segment_ladder), F.coalesce(F.col("prv_cycl_id_nr"), F.col("curr_cycl_id_nr")), out="bands")
    return w


def qualified_sales_step(w: DataFrame, ctx: RunContext, prefix: str = "qs") -> DataFrame:
    """Recompute or carry forward three-campaign qualified sales.

    Population: reps with a stored current-cycle row. A new-rep cycle gives 0
    with no log; a requalifying rep gets the sales of the two campaigns before
    the close and the close itself (0 when none) with log ``AWS: <amount>``;
    otherwise the stored value (0 when missing) with the log stored for the
    previous campaign.
    """
    curr, old = F.col("curr_cycl_id_nr"), F.col("qlfd_sls_amt")
    req = requalifies(F.col("loatoassign"), ctx.campaign)
    s = F.coalesce(F.col("sales_total"), F.lit(0).cast(MONEY))
    value = F.when(curr >= 5, F.lit(0)).when(req, s).otherwise(F.coalesce(old, F.lit(0))).cast(MONEY)
    log = F.when(curr >= 5, F.lit(None).cast("string")).when(req, sales_log(s.cast(MONEY))).otherwise(F.col("q_prev_log"))
    keep = (F.coalesce(F.col("sales_rows"), F.lit(0)) > 0) | (F.col("removalreason") == 0)
    return w.withColumns({f"{prefix}_value": value, f"{prefix}_log": log}).withColumn(
        f"{prefix}_emit", F.col("has_curr_cycl_id_nr") & changed(old, F.col(f"{prefix}_value"), "nvl", keep)
    )


def segment_step(w: DataFrame, ctx: RunContext, prefix: str = "sg") -> DataFrame:
    """Requalify or carry forward the tier from qualified sales.

    Population: reps with any of the previous-cycle, current-cycle, qualified
    sales or tier rows. A new-rep cycle gives 1 with no log; a requalifying rep
    gets the tier its qualified sales reach on the ladder of the previous
    cycle (the current one when there is none), NULL without qualified sales,
    with log ``AWS: <sales or 0>``; otherwise the stored tier (possibly NULL)
    with the previous campaign's log.
    """
    curr, q, old = F.col("curr_cycl_id_nr"), F.col("qlfd_sls_amt"), F.col("segment")
    req = requalifies(F.col("loatoassign"), ctx.campaign)
    value = F.when(curr >= 5, F.lit(1)).when(req, tier_for_amount(F.col("bands"), q)).otherwise(old).cast(MONEY)
    log = (
        F.when(curr >= 5, F.lit(None).cast("string"))
        .when(req, sales_log(F.coalesce(q, F.lit(0)).cast(MONEY)))
        .otherwise(F.col("seg_prev_log"))
    )
    population = (F.col("has_prv_cycl_id_nr") | F.col("has_curr_cycl_id_nr") | F.col("has_qlfd_sls_amt")
                  | F.col("has_segment"))
    return w.withColumns({f"{prefix}_value": value, f"{prefix}_log": log}).withColumn(
        f"{prefix}_emit", population & changed(old, F.col(f"{prefix}_value"), "strict", F.col("removalreason") == 0)
    )


def first_time_step(w: DataFrame, ctx: RunContext, prefix: str = "ft") -> DataFrame:
    """Mark a tier reached for the first time since the model start or the reappointment.

    Population: reps with both cycle rows. ``seg`` is the stored tier when the
    current cycle is below 5. First true rule: new-rep cycle gives NULL; a rep
    just out of a new-rep cycle gets ``seg``; at a quarter end, ``seg`` when no
    earlier campaign (model start on, not before the reappointment) holds an
    equal or higher tier, else NULL; otherwise the stored mark.
    """
    curr, prev, old = F.col("curr_cycl_id_nr"), F.col("prv_cycl_id_nr"), F.col("ft_sgmt_lvl_cd")
    seg = F.when(curr < 5, F.col("segment"))
    first = ~F.coalesce(F.col("seg_best_before") >= seg, F.lit(False))
    qend = F.lit(literal_quarter_end(ctx.campaign))
    value = (
        F.when(curr >= 5, F.lit(None))
        .when((prev >= 5) & (curr < 5), seg)
        .when(qend & first, seg)
        .when(qend, F.lit(None))
        .otherwise(old)
        .cast(MONEY)
    )
    population = F.col("has_curr_cycl_id_nr") & F.col("has_prv_cycl_id_nr")
    return w.withColumns({f"{prefix}_value": value, f"{prefix}_log": F.lit(None).cast("string")}).withColumn(
        f"{prefix}_emit", population & changed(old, F.col(f"{prefix}_value"), "null_safe")
    )


def apply_step(w: DataFrame, prefix: str, code: str) -> DataFrame:
    """Apply a step's emitted rows to the stored value of ``code`` on the same wide row."""
    col, has = code.lower(), f"has_{code.lower()}"
    emit = F.col(f"{prefix}_emit")
    return w.withColumns({
        col: F.when(emit, F.col(f"{prefix}_value")).otherwise(F.col(col)),
        has: F.col(has) | emit,
    })


def step_rows(w: DataFrame, prefix: str, ctx: RunContext) -> DataFrame:
    """The emitted rows of one step in history shape."""
    return w.where(F.col(f"{prefix}_emit")).select(
        "dataset", "accountnumber", F.lit(ctx.campaign).alias("campaign"),
        F.col(f"{prefix}_value").cast(MONEY).alias("kpi_value"), F.col(f"{prefix}_log").alias("kpi_log"),
    )


def qualified_sales_close(t: Tables, ctx: RunContext) -> DataFrame:
    """K7 on the stored snapshot."""
    w = close_state(t, ctx, best=False, ladder=False)
    return step_rows(qualified_sales_step(w, ctx), "qs", ctx)


def segment_close(t: Tables, ctx: RunContext) -> DataFrame:
    """K9 on the stored snapshot."""
    w = close_state(t, ctx, sales=False, best=False, fail_on_repeats=False)
    return step_rows(segment_step(w, ctx), "sg", ctx)


def first_time_segment_close(t: Tables, ctx: RunContext) -> DataFrame:
    """K11 on the stored snapshot."""
    w = close_state(t, ctx, sales=False, logs=False, ladder=False)
    return step_rows(first_time_step(w, ctx), "ft", ctx)


STEPS = (("qs", QUALIFIED_SALES), ("sg", SEGMENT), ("ft", FIRST_TIME_SEGMENT))


def chained_steps(w: DataFrame, ctx: RunContext) -> DataFrame:
    """The three steps on one wide row per rep, each seeing the earlier steps' rows; emitted rows as ``steps``."""
    for (prefix, code), step in zip(STEPS, (qualified_sales_step, segment_step, first_time_step)):
        w = apply_step(step(w, ctx), prefix, code)
    steps = F.array(*[
        F.struct(
            F.lit(code).alias("kpi_cd"),
            F.col(f"{p}_value").cast(MONEY).alias("kpi_value"),
            F.col(f"{p}_log").alias("kpi_log"),
            F.col(f"{p}_emit").alias("emit"),
        )
        for p, code in STEPS
    ])
    return w.withColumn("steps", F.filter(steps, lambda s: s["emit"]))


def stored_rows(closed: DataFrame, campaign: str) -> DataFrame:
    """The emitted rows of a close in history shape, with their ``kpi_cd``."""
    return closed.select("dataset", "accountnumber", F.inline("steps")).select(
        "dataset", "accountnumber", "kpi_cd", F.lit(campaign).alias("campaign"), "kpi_value", "kpi_log")


def chained_close(t: Tables, ctx: RunContext) -> DataFrame:
    """The three steps chained on the stored tables; emitted rows with ``kpi_cd``."""
    return stored_rows(chained_steps(close_state(t, ctx), ctx), ctx.campaign)


# ---- jobs over a folder of tables -----------------------------------------------------------

DEFAULT_CLOSE = RunContext(mailplan="MP1", campaign="2021-09")


def qualified_sales_close_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    """Qualified sales at the close (mail plan MP1, campaign 2021-09 unless given)."""
    return qualified_sales_close(*run_inputs(spark, base, ctx or DEFAULT_CLOSE))


def segment_close_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    """Tier at the close (mail plan MP1, campaign 2021-09 unless given)."""
    return segment_close(*run_inputs(spark, base, ctx or DEFAULT_CLOSE))


def first_time_segment_close_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    """First-time tier marks at the close (mail plan MP1, campaign 2021-09 unless given)."""
    return first_time_segment_close(*run_inputs(spark, base, ctx or DEFAULT_CLOSE))
