"""(Re)appointment resets and the three KPI scripts that combine close and reappointment.

A work-list rep whose stored current cycle is a new-rep cycle (>= 5) gets
qualified sales 0 and tier 1 for its open campaign, with no change filter,
and a stored first-time tier mark is cleared. Accounts are returned trimmed;
``campaign`` is the open campaign as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesladder.context import (
    CURR_CYCLE, FIRST_TIME_SEGMENT, QUALIFIED_SALES, SEGMENT, RunContext,
)
from salesladder.operators.snapshot import attach_kpis, changed
from salesladder.plans import close
from salesladder.plans.in_campaign import work_list
from salesladder.sources.tables import Tables, run_inputs

MONEY = "decimal(18,2)"


def _new_rep_state(t: Tables, codes: list[str]) -> DataFrame:
    w = attach_kpis(work_list(t), t.kpi_snapshot, codes, key="account_key", fail_on_repeats=True)
    return w.where(F.col("curr_cycl_id_nr") >= 5)


def _reset_rows(w: DataFrame, value) -> DataFrame:
    return w.select(
        "dataset", F.col("account_key").alias("accountnumber"), F.col("stored_campaign").alias("campaign"),
        F.lit(value).cast(MONEY).alias("kpi_value"), F.lit(None).cast("string").alias("kpi_log"),
    )


def qualified_sales_reappoint(t: Tables, ctx: RunContext | None = None) -> DataFrame:
    """Qualified sales 0 for every work-list rep in a new-rep cycle."""
    return _reset_rows(_new_rep_state(t, [CURR_CYCLE]), 0)


def segment_reappoint(t: Tables, ctx: RunContext | None = None) -> DataFrame:
    """Tier 1 for every work-list rep in a new-rep cycle."""
    return _reset_rows(_new_rep_state(t, [CURR_CYCLE]), 1)


def first_time_segment_reappoint(t: Tables, ctx: RunContext | None = None) -> DataFrame:
    """Clear the first-time tier mark of reps in a new-rep cycle that still carry one.

    As written in the source scripts the reappointment branch loads the tier
    and the stored mark only for new-rep cycles, the very case that yields
    NULL, so it can only clear marks; :func:`first_time_segment_manual` is the
    variant that re-evaluates them.
    """
    w = _new_rep_state(t, [CURR_CYCLE, FIRST_TIME_SEGMENT]).where(F.col("ft_sgmt_lvl_cd").isNotNull())
    return _reset_rows(w, None)


def first_time_segment_manual(t: Tables, ctx: RunContext) -> DataFrame:
    """Re-evaluate first-time tier marks after manual tier corrections outside a close.

    For every work-list rep, with the stored tier and mark: a new-rep cycle
    gives NULL; a tier not reached or passed in an earlier closed campaign
    (before the last closed campaign, from the model start, not before the
    reappointment) gives the tier; otherwise the stored mark is kept. Only
    changed marks (NULL-safe) are emitted.
    """
    from salesladder.operators.sales import max_history_value

    w = attach_kpis(work_list(t), t.kpi_snapshot, [CURR_CYCLE, SEGMENT, FIRST_TIME_SEGMENT], key="account_key",
                    fail_on_repeats=True)
    w = max_history_value(w, t.kpi_history, SEGMENT, before=F.col("lastcampend"), since=ctx.model_start,
                          floor="reappcamp", out="best_before", key="account_key")
    curr, seg, old = F.col("curr_cycl_id_nr"), F.col("segment"), F.col("ft_sgmt_lvl_cd")
    first = ~F.coalesce(F.col("best_before") >= seg, F.lit(False))
    value = F.when(curr >= 5, F.lit(None)).when(first, seg).otherwise(old).cast(MONEY)
    w = w.withColumn("kpi_value", value).where(changed(old, F.col("kpi_value"), "null_safe"))
    return w.select(
        "dataset", F.col("account_key").alias("accountnumber"), F.col("stored_campaign").alias("campaign"),
        "kpi_value", F.lit(None).cast("string").alias("kpi_log"),
    )


def reappointment_rows(t: Tables, ctx: RunContext | None = None) -> DataFrame:
    """The three resets together, with ``kpi_cd``, all evaluated on the same input snapshot."""
    w = _new_rep_state(t, [CURR_CYCLE, FIRST_TIME_SEGMENT])
    rows = F.array(
        F.struct(F.lit(QUALIFIED_SALES).alias("kpi_cd"), F.lit(0).cast(MONEY).alias("kpi_value"), F.lit(True).alias("emit")),
        F.struct(F.lit(SEGMENT).alias("kpi_cd"), F.lit(1).cast(MONEY).alias("kpi_value"), F.lit(True).alias("emit")),
        F.struct(F.lit(FIRST_TIME_SEGMENT).alias("kpi_cd"), F.lit(None).cast(MONEY).alias("kpi_value"),
                 F.col("ft_sgmt_lvl_cd").isNotNull().alias("emit")),
    )
    return (
        w.select("dataset", F.col("account_key").alias("accountnumber"), F.col("stored_campaign").alias("campaign"), F.inline(rows))
        .where(F.col("emit"))
        .select("dataset", "accountnumber", "kpi_cd", "campaign", "kpi_value", F.lit(None).cast("string").alias("kpi_log"))
    )


# ---- the KPI scripts: close branch with a mail plan, reappointment branch without ----------

def qualified_sales_kpi(t: Tables, ctx: RunContext) -> DataFrame:
    """Close branch when ``ctx.mailplan`` is set, else the reappointment branch; the other is never built."""
    return close.qualified_sales_close(t, ctx) if ctx.mailplan is not None else qualified_sales_reappoint(t, ctx)


def segment_kpi(t: Tables, ctx: RunContext) -> DataFrame:
    return close.segment_close(t, ctx) if ctx.mailplan is not None else segment_reappoint(t, ctx)


def first_time_segment_kpi(t: Tables, ctx: RunContext) -> DataFrame:
    return close.first_time_segment_close(t, ctx) if ctx.mailplan is not None else first_time_segment_reappoint(t, ctx)


KPI_SCRIPTS = {
    QUALIFIED_SALES: qualified_sales_kpi,
    SEGMENT: segment_kpi,
    FIRST_TIME_SEGMENT: first_time_segment_kpi,
}


def history_kpi(t: Tables, ctx: RunContext, kpi: str) -> DataFrame:
    """One history KPI script by its code: close branch with a mail plan, reappointment branch without."""
    return KPI_SCRIPTS[kpi](t, ctx)


# ---- jobs over a folder of tables -----------------------------------------------------------

def qualified_sales_reappoint_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    return qualified_sales_reappoint(*run_inputs(spark, base, ctx or RunContext()))


def segment_reappoint_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    return segment_reappoint(*run_inputs(spark, base, ctx or RunContext()))


def first_time_segment_reappoint_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    return first_time_segment_reappoint(*run_inputs(spark, base, ctx or RunContext()))


def first_time_segment_manual_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    return first_time_segment_manual(*run_inputs(spark, base, ctx or RunContext()))


def qualified_sales_kpi_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    return qualified_sales_kpi(*run_inputs(spark, base, ctx or close.DEFAULT_CLOSE))


def segment_kpi_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    return segment_kpi(*run_inputs(spark, base, ctx or close.DEFAULT_CLOSE))


def first_time_segment_kpi_job(spark, base: str, ctx: RunContext | None = None) -> DataFrame:
    return first_time_segment_kpi(*run_inputs(spark, base, ctx or close.DEFAULT_CLOSE))
