"""Shared fixtures: a local Spark session, the table folders and a DuckDB comparison helper."""

from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pytest

from salesladder.session import local_session

TABLES = (
    "rep_master", "kpi_accounts", "sales_groups", "kpi_snapshot", "kpi_history", "campaign_sales",
    "invoice_journal", "segment_ladder", "campaign_calendar", "system_params", "shop_orders",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(4, app_name="salesladder-tests", checkpoint_dir=tempfile.mkdtemp(prefix="salesladder-tests-"))
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def _norm(v):
    if isinstance(v, float):
        return decimal.Decimal(repr(v))
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def duck_rows(base: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df):
    def conv(v):
        if hasattr(v, "asDict"):
            return {k: conv(x) for k, x in v.asDict().items()}
        if isinstance(v, list):
            return [conv(x) for x in v]
        return v
    return df.columns, [tuple(conv(v) for v in r) for r in df.collect()]


def assert_same(df, base: str, sql: str):
    """The Spark DataFrame and the DuckDB SQL return the same multiset of rows and the same column names."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(base, sql)
    assert scols == dcols, (scols, dcols)
    a = sorted((tuple(_norm(v) for v in r) for r in srows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in drows), key=_sort_key)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark: {only_spark}; only in SQL: {only_duck}")
