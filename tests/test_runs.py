"""Jobs that apply results: expected-result SQL, re-runs, repeated keys and the written tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from salesladder.context import RunContext
from salesladder.operators.upsert import RepeatedKeyError, upsert_snapshot
from salesladder.plans import reappoint, runs
from salesladder.plans.sql_text import sql_text
from salesladder.sources.schemas import KPI_HISTORY, KPI_SNAPSHOT
from salesladder.sources.tables import load_tables
from tests.conftest import assert_same, data_root, spark_rows


def _fresh(prefix: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=prefix), "out")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["reappoint_reps"])
def test_matches_expected_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    df = getattr(runs, f"{name}_job")(spark, base, out=_fresh(name))
    assert_same(df, base, sql_text(name))


def test_written_tables_and_rerun(spark, small_dir):
    out = _fresh("reappoint")
    first = runs.reappoint_reps_job(spark, small_dir, out=out)
    snap = spark.read.schema(KPI_SNAPSHOT).parquet(os.path.join(out, "kpi_snapshot")).select(*KPI_SNAPSHOT.fieldNames())
    hist = spark.read.schema(KPI_HISTORY).parquet(os.path.join(out, "kpi_history")).select(*KPI_HISTORY.fieldNames())
    t = load_tables(spark, small_dir).replace(kpi_snapshot=snap, kpi_history=hist)
    out2 = _fresh("reappoint-again")
    runs.reappoint_reps(spark, t, RunContext(), out2)
    snap2 = spark.read.schema(KPI_SNAPSHOT).parquet(os.path.join(out2, "kpi_snapshot")).select(*KPI_SNAPSHOT.fieldNames())
    hist2 = spark.read.schema(KPI_HISTORY).parquet(os.path.join(out2, "kpi_history")).select(*KPI_HISTORY.fieldNames())
    assert sorted(map(str, spark_rows(snap)[1])) == sorted(map(str, spark_rows(snap2)[1]))
    assert sorted(map(str, spark_rows(hist)[1])) == sorted(map(str, spark_rows(hist2)[1]))
    assert first.count() > 0


def test_repeated_result_keys_fail(spark, small_dir):
    t = load_tables(spark, small_dir)
    rows = t.kpi_snapshot.limit(3)
    with pytest.raises(RepeatedKeyError):
        upsert_snapshot(t.kpi_snapshot, rows.unionByName(rows))


def test_written_layout_is_partitioned(spark, small_dir):
    out = _fresh("layout")
    runs.close_campaign_job(spark, small_dir, out=out)
    assert os.path.isdir(os.path.join(out, "kpi_snapshot", "dataset=M1"))
    assert os.path.isdir(os.path.join(out, "kpi_history", "dataset=M1", "campaign=2021-09"))
    assert os.path.isdir(os.path.join(out, "kpi_history", "dataset=M3", "campaign=2020-01"))


def test_repeated_results_write_nothing(spark, small_dir):
    out = _fresh("repeated")
    t = load_tables(spark, small_dir)
    rows = t.kpi_snapshot.limit(5)
    with pytest.raises(RepeatedKeyError):
        runs.upsert_snapshot_job(spark, small_dir, out=out, results=rows.unionByName(rows))
    assert not os.path.exists(os.path.join(out, "kpi_snapshot"))


def test_kpi_script_branches(spark, small_dir):
    """With a mail plan the scripts return the close rows; without one, the reappointment rows."""
    from salesladder.plans import close

    t = load_tables(spark, small_dir)
    for code, closing, resetting in (
        ("QLFD_SLS_AMT", close.qualified_sales_close, reappoint.qualified_sales_reappoint),
        ("SEGMENT", close.segment_close, reappoint.segment_reappoint),
        ("FT_SGMT_LVL_CD", close.first_time_segment_close, reappoint.first_time_segment_reappoint),
    ):
        with_plan = reappoint.history_kpi(t, close.DEFAULT_CLOSE, code)
        without = reappoint.history_kpi(t, RunContext(), code)
        assert with_plan.exceptAll(closing(t, close.DEFAULT_CLOSE)).count() == 0
        assert without.exceptAll(resetting(t)).count() == 0 and resetting(t).exceptAll(without).count() == 0


def test_one_market_run(spark, small_dir):
    """A run for one market gives that market's rows of a full run and keeps the others' stored rows."""
    tables, ctx, out = load_tables(spark, small_dir), RunContext(mailplan="MP1", campaign="2021-09"), _fresh("market")
    everything = runs.close_campaign(spark, tables, ctx, _fresh("all-markets"))
    one = runs.close_campaign(spark, tables, ctx.with_(dataset="M2"), out)
    assert one.count() > 0
    assert sorted(map(str, one.collect())) == sorted(map(str, everything.where("dataset = 'M2'").collect()))
    for name, schema in (("kpi_snapshot", KPI_SNAPSHOT), ("kpi_history", KPI_HISTORY)):
        written = spark.read.schema(schema).parquet(os.path.join(out, name)).select(*schema.fieldNames())
        stored = getattr(tables, name)
        others = [sorted(map(str, df.where("dataset <> 'M2'").collect())) for df in (written, stored)]
        assert others[0] == others[1], name
