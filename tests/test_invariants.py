"""Invariants of the KPI jobs on the generated tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesladder.context import (
    ACHIEVED_SALES, ACHIEVED_SEGMENT, CURR_CYCLE, NEW_SEGMENT_DATE, NEXT_LEVEL_GAP, PREV_CYCLE, RunContext,
)
from salesladder.operators.upsert import upsert_snapshot, with_kpi_code
from salesladder.plans import in_campaign
from salesladder.sources.tables import load_tables

JOBS = ["current_cycle", "previous_cycle", "achieved_sales", "achieved_segment", "next_level_gap", "new_segment_date"]


@pytest.fixture(scope="module")
def t(spark, small_dir):
    return load_tables(spark, small_dir)


@pytest.mark.parametrize("name", JOBS)
def test_row_count_equals_work_list(t, name):
    assert getattr(in_campaign, name)(t, RunContext()).count() == t.kpi_accounts.count()


def test_cycles_and_gaps_in_range(t):
    res = in_campaign.in_campaign_kpis(t, RunContext())
    cycles = res.where(F.col("kpi_cd").isin(CURR_CYCLE, PREV_CYCLE) & F.col("kpi_val_nr").isNotNull())
    assert cycles.where(~F.col("kpi_val_nr").between(1, 16)).count() == 0
    assert res.where((F.col("kpi_cd") == NEXT_LEVEL_GAP) & (F.col("kpi_val_nr") <= 0)).count() == 0
    assert res.count() == 6 * t.kpi_accounts.count()


def _only(t, market):
    return t.replace(**{name: getattr(t, name).where(F.col("dataset") == market) for name in t.__dataclass_fields__})


@pytest.mark.parametrize("name", ["current_cycle", "achieved_sales", "next_level_gap"])
def test_other_markets_never_matter(t, name):
    full = getattr(in_campaign, name)(t, RunContext()).where(F.col("dataset") == "M2")
    alone = getattr(in_campaign, name)(_only(t, "M2"), RunContext())
    assert full.exceptAll(alone).count() == 0 and alone.exceptAll(full).count() == 0


def test_refresh_equals_single_kpis_chained_through_the_snapshot(t):
    ctx = RunContext()
    s1 = upsert_snapshot(t.kpi_snapshot, with_kpi_code(in_campaign.current_cycle(t, ctx), CURR_CYCLE))
    t1 = t.replace(kpi_snapshot=s1)
    k2 = with_kpi_code(in_campaign.previous_cycle(t1, ctx), PREV_CYCLE)
    k3 = with_kpi_code(in_campaign.achieved_sales(t1, ctx), ACHIEVED_SALES)
    k6 = with_kpi_code(in_campaign.new_segment_date(t1, ctx), NEW_SEGMENT_DATE)
    t2 = t.replace(kpi_snapshot=upsert_snapshot(s1, k3))
    k4 = with_kpi_code(in_campaign.achieved_segment(t2, ctx), ACHIEVED_SEGMENT)
    k5 = with_kpi_code(in_campaign.next_level_gap(t2, ctx), NEXT_LEVEL_GAP)
    k1 = with_kpi_code(in_campaign.current_cycle(t, ctx), CURR_CYCLE)
    cols = ["dataset", "accountnumber", "kpi_cd", "kpi_val_nr", "kpi_val_txt", "campaign"]
    chained = k1.select(*cols)
    for k in (k2, k3, k4, k5, k6):
        chained = chained.unionByName(k.select(*cols))
    refresh = in_campaign.in_campaign_kpis(t, ctx)
    assert chained.exceptAll(refresh).count() == 0 and refresh.exceptAll(chained).count() == 0
