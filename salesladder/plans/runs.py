"""Jobs that apply KPI results: in-campaign refresh, campaign close and reappointment.

Each job computes its results, stages them once under the output folder
(cutting the lineage, so the writes below never recompute the KPIs), applies
them to the snapshot and the history, and writes the new tables to new
folders: the snapshot partitioned by market, the history by market and
campaign. The staged results are returned.

Output folders default to a fresh folder under the session's
``spark.checkpoint.dir``; inputs are never overwritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesladder.context import CURR_CYCLE, QUALIFIED_SALES, RunContext
from salesladder.operators.upsert import (
    history_parts, history_to_snapshot, upsert_snapshot, with_kpi_code,
)
from salesladder.plans import close, in_campaign, reappoint
from salesladder.session import scratch_folder
from salesladder.sources.schemas import KPI_SNAPSHOT
from salesladder.sources.sinks import read_partitioned, stage, write_history, write_snapshot
from salesladder.sources.tables import Tables, load_tables

CHANGE_COLUMNS = ["dataset", "accountnumber", "kpi_cd", "campaign", "kpi_value", "kpi_log"]


def _out(spark: SparkSession, out: str | None, purpose: str) -> str:
    return out or scratch_folder(spark, purpose)


def refresh_kpis(spark: SparkSession, t: Tables, ctx: RunContext, out: str) -> DataFrame:
    """All six in-campaign KPIs in one pass; writes ``out/kpi_snapshot`` and returns the long results."""
    results = stage(spark, in_campaign.in_campaign_kpis(t.for_market(ctx.dataset), ctx), os.path.join(out, "results"))
    write_snapshot(spark, upsert_snapshot(t.kpi_snapshot, results), os.path.join(out, "kpi_snapshot"))
    return results


def _apply_history_results(spark: SparkSession, t: Tables, results: DataFrame, out: str) -> None:
    """Write snapshot and history with ``results`` applied.

    A repeated key fails before anything is written.
    """
    write_snapshot(spark, upsert_snapshot(t.kpi_snapshot, history_to_snapshot(results)),
                   os.path.join(out, "kpi_snapshot"))
    write_history(spark, *history_parts(t.kpi_history, results), os.path.join(out, "kpi_history"))


def close_campaign(spark: SparkSession, t: Tables, ctx: RunContext, out: str) -> DataFrame:
    """Chained close (qualified sales -> tier -> first-time tier); writes the new snapshot and history."""
    results = stage(spark, close.chained_close(t.for_market(ctx.dataset), ctx), os.path.join(out, "results"))
    _apply_history_results(spark, t, results, out)
    return results


def reappoint_reps(spark: SparkSession, t: Tables, ctx: RunContext, out: str) -> DataFrame:
    """The three reappointment resets on one input snapshot; writes the new snapshot and history."""
    results = stage(spark, reappoint.reappointment_rows(t.for_market(ctx.dataset), ctx), os.path.join(out, "results"))
    _apply_history_results(spark, t, results, out)
    return results


def run_market(spark: SparkSession, t: Tables, ctx: RunContext, out: str) -> DataFrame:
    """Daily run of the market ``ctx.dataset``: refresh its in-campaign KPIs, then reset its reps in a new-rep cycle.

    The resets read the refreshed cycles. Both stages' rows are applied in one write of the snapshot,
    the resets also to the history; other markets' rows are kept as stored. Returns both stages' rows.
    """
    market = t.for_market(ctx.dataset)
    refreshed = stage(spark, in_campaign.in_campaign_kpis(market, ctx), os.path.join(out, "refreshed"))
    after = market.replace(kpi_snapshot=upsert_snapshot(market.kpi_snapshot, refreshed))
    resets = stage(spark, reappoint.reappointment_rows(after, ctx), os.path.join(out, "resets"))
    results = refreshed.unionByName(history_to_snapshot(resets))
    write_snapshot(spark, upsert_snapshot(t.kpi_snapshot, results), os.path.join(out, "kpi_snapshot"))
    write_history(spark, *history_parts(t.kpi_history, resets), os.path.join(out, "kpi_history"))
    return results


def refresh_and_close(spark: SparkSession, t: Tables, ctx: RunContext, out: str) -> DataFrame:
    """In-campaign refresh, then the close of ``ctx.mailplan`` on the refreshed snapshot.

    The order the KPI scripts assume: cycles are rolled by the refresh before
    the close grades sales on them. Writes ``out/refresh`` and ``out/close``;
    returns the close's emitted rows.
    """
    refresh_kpis(spark, t, ctx, os.path.join(out, "refresh"))
    refreshed = read_partitioned(spark, os.path.join(out, "refresh", "kpi_snapshot"), KPI_SNAPSHOT)
    return close_campaign(spark, t.replace(kpi_snapshot=refreshed), ctx, os.path.join(out, "close"))


# ---- jobs over a folder of tables -----------------------------------------------------------

def refresh_kpis_job(spark: SparkSession, base: str, out: str | None = None, ctx: RunContext | None = None) -> DataFrame:
    return refresh_kpis(spark, load_tables(spark, base), ctx or RunContext(), _out(spark, out, "refresh_kpis"))


def close_campaign_job(spark: SparkSession, base: str, out: str | None = None, ctx: RunContext | None = None) -> DataFrame:
    return close_campaign(spark, load_tables(spark, base), ctx or close.DEFAULT_CLOSE, _out(spark, out, "close_campaign"))


def close_campaign_mid_quarter_job(spark: SparkSession, base: str, out: str | None = None, ctx: RunContext | None = None) -> DataFrame:
    """Close inside a quarter (mail plan MP3, campaign 2021-10 unless given), where most reps keep their values and logs."""
    return close_campaign(spark, load_tables(spark, base), ctx or RunContext(mailplan="MP3", campaign="2021-10"),
                          _out(spark, out, "close_campaign_mid_quarter"))


def run_market_job(spark: SparkSession, base: str, out: str | None = None, ctx: RunContext | None = None) -> DataFrame:
    """Daily run of one market (M2 on 2021-11-15 unless given)."""
    return run_market(spark, load_tables(spark, base), ctx or RunContext(dataset="M2"), _out(spark, out, "run_market"))


def reappoint_reps_job(spark: SparkSession, base: str, out: str | None = None, ctx: RunContext | None = None) -> DataFrame:
    return reappoint_reps(spark, load_tables(spark, base), ctx or RunContext(), _out(spark, out, "reappoint_reps"))


def refresh_and_close_job(spark: SparkSession, base: str, out: str | None = None, ctx: RunContext | None = None) -> DataFrame:
    """Refresh at 2021-11-15, then close 2021-10 for mail plan MP1."""
    return refresh_and_close(spark, load_tables(spark, base), ctx or RunContext(mailplan="MP1", campaign="2021-10"),
                             _out(spark, out, "refresh_and_close"))


def upsert_snapshot_job(spark: SparkSession, base: str, out: str | None = None, results: DataFrame | None = None) -> DataFrame:
    """Apply results (default: this run's current cycles) to the snapshot; returns the written snapshot.

    Results are staged first, so the key check and the merge read them instead of recomputing them.
    """
    t = load_tables(spark, base)
    if results is None:
        results = with_kpi_code(in_campaign.current_cycle(t, RunContext()), CURR_CYCLE)
    folder = _out(spark, out, "upsert_snapshot")
    staged = stage(spark, results, os.path.join(folder, "results"))
    return write_snapshot(spark, upsert_snapshot(t.kpi_snapshot, staged), os.path.join(folder, "kpi_snapshot"))


def upsert_history_job(spark: SparkSession, base: str, out: str | None = None, results: DataFrame | None = None) -> DataFrame:
    """Apply results (default: qualified sales of the default close) to the history; returns the written history."""
    t = load_tables(spark, base)
    if results is None:
        results = with_kpi_code(close.qualified_sales_close(t, close.DEFAULT_CLOSE), QUALIFIED_SALES)
    folder = _out(spark, out, "upsert_history")
    staged = stage(spark, results, os.path.join(folder, "results"))
    return write_history(spark, *history_parts(t.kpi_history, staged), os.path.join(folder, "kpi_history"))
