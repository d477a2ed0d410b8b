"""Physical plan checks: built-in expressions only, no cartesian or nested-loop joins, pushed-down filters."""

from __future__ import annotations

import io
import contextlib

import pytest
from pyspark.sql import functions as F

from salesladder.context import RunContext
from salesladder.operators.upsert import history_parts
from salesladder.plans import blocks, close, in_campaign, orders, reappoint
from salesladder.sources.tables import load_tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("build", [
    lambda s, b: in_campaign.in_campaign_kpis(load_tables(s, b), RunContext()),
    lambda s, b: close.chained_close(load_tables(s, b), close.DEFAULT_CLOSE),
    lambda s, b: reappoint.reappointment_rows(load_tables(s, b)),
    lambda s, b: reappoint.first_time_segment_manual(load_tables(s, b), RunContext()),
    lambda s, b: orders.normalize_orders(s, b),
    lambda s, b: blocks.sales_in_account_range(s, b),
], ids=["refresh", "close", "reappoint", "manual", "orders", "range_sales"])
def test_no_python_or_nested_loops(spark, tiny_dir, build):
    text = plan_text(build(spark, tiny_dir))
    for word in FORBIDDEN:
        assert word not in text, word


def test_order_map_does_not_shuffle(spark, tiny_dir):
    text = plan_text(orders.serialize_orders(spark, tiny_dir))
    assert "Exchange" not in text


def pushed_filters(df, table: str) -> list[str]:
    """The filters of each scan of one table."""
    scans = plan_text(df).split("Scan parquet")
    return [line for scan in scans if f"/{table}.parquet" in scan for line in scan.splitlines() if line.startswith("PushedFilters")]


def test_close_reads_only_the_campaigns_it_needs(spark, tiny_dir):
    plan = close.chained_close(load_tables(spark, tiny_dir), close.DEFAULT_CLOSE)
    assert "EqualTo(mailplan,MP1)" in plan_text(plan)
    [sales] = pushed_filters(plan, "campaign_sales")
    assert "GreaterThanOrEqual(campaign,2021-07)" in sales and "LessThanOrEqual(campaign,2021-09)" in sales
    logs, tiers = sorted(pushed_filters(plan, "kpi_history"), key=lambda f: "EqualTo(kpi_cd" in f)
    assert "GreaterThanOrEqual(campaign,2021-08)" in logs and "LessThanOrEqual(campaign,2021-08)" in logs
    assert "GreaterThanOrEqual(campaign,2021-03)" in tiers and "LessThan(campaign,2021-09)" in tiers


def test_refresh_reads_only_open_and_recent_sales(spark, tiny_dir):
    plan = in_campaign.in_campaign_kpis(load_tables(spark, tiny_dir), RunContext())
    [sales] = pushed_filters(plan, "campaign_sales")
    assert "In(campaign, [2021-0" in sales
    [journal] = pushed_filters(plan, "invoice_journal")
    assert "In(purpose, [2021-1" in journal and "GreaterThan(invoicedate," in journal


def test_a_stale_rep_does_not_open_the_scan(spark, tiny_dir):
    tables = load_tables(spark, tiny_dir)
    stale = tables.kpi_accounts.limit(1).withColumns({"currcamp": F.lit("2019-05"), "lastcampend": F.lit("2019-04")})
    plan = in_campaign.in_campaign_kpis(tables.replace(kpi_accounts=tables.kpi_accounts.unionByName(stale)), RunContext())
    [sales] = pushed_filters(plan, "campaign_sales")
    assert "2019-04" in sales and "2020-" not in sales


def test_market_filter_reaches_the_scan(spark, tiny_dir):
    plan = in_campaign.in_campaign_kpis(load_tables(spark, tiny_dir).for_market("M2"), RunContext())
    for table in ("campaign_sales", "invoice_journal", "kpi_accounts"):
        assert all("EqualTo(dataset,M2)" in filters for filters in pushed_filters(plan, table)), table


def test_untouched_history_is_not_shuffled(spark, tiny_dir):
    tables = load_tables(spark, tiny_dir)
    results = tables.kpi_history.where("campaign = '2021-05'")
    untouched, _ = history_parts(tables.kpi_history, results)
    used = plan_text(untouched).split("\n\n")[0]
    assert "Join" not in used and "Exchange" not in used


def test_scans_read_only_needed_columns(spark, tiny_dir):
    text = plan_text(blocks.open_campaign_sales(spark, tiny_dir))
    journal_scan = [line for line in text.splitlines() if "ReadSchema" in line and "invoiceaccount" in line][0]
    assert "invoicedate" not in journal_scan and "invoiceamount" not in journal_scan
