"""Laws of the snapshot and history merges on generated small tables (values made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from salesladder.operators.upsert import HISTORY_KEY, SNAPSHOT_KEY, upsert_history, upsert_snapshot
from salesladder.sources.schemas import KPI_HISTORY, KPI_SNAPSHOT

keys = st.tuples(st.sampled_from(["M1", "M2"]), st.sampled_from(["1", "2", " 3"]), st.sampled_from(["SEGMENT", "QLFD_SLS_AMT"]))
values = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False))
campaigns = st.one_of(st.none(), st.sampled_from(["2021-05", "2021-06"]))


def snapshot_rows(draw_keys, vals, camps):
    return [(k[0], k[1], k[2], v, None, c) for k, v, c in zip(draw_keys, vals, camps)]


@settings(max_examples=4, deadline=None)
@given(st.data())
def test_snapshot_merge_laws(spark, data):
    old_keys = data.draw(st.lists(keys, max_size=8, unique=True))
    new_keys = data.draw(st.lists(keys, max_size=8, unique=True))
    old = spark.createDataFrame(snapshot_rows(old_keys, data.draw(st.lists(values, min_size=8, max_size=8)),
                                              data.draw(st.lists(campaigns, min_size=8, max_size=8))), KPI_SNAPSHOT)
    new = spark.createDataFrame(snapshot_rows(new_keys, data.draw(st.lists(values, min_size=8, max_size=8)),
                                              data.draw(st.lists(campaigns, min_size=8, max_size=8))), KPI_SNAPSHOT)
    once = upsert_snapshot(old, new)
    rows = once.collect()
    assert len(rows) == len(old_keys) + len(set(new_keys) - set(old_keys))
    got = {tuple(r[k] for k in SNAPSHOT_KEY): tuple(r) for r in rows}
    for r in new.collect():
        assert got[tuple(r[k] for k in SNAPSHOT_KEY)] == tuple(r)
    twice = upsert_snapshot(once, new)
    assert sorted(map(str, rows)) == sorted(map(str, twice.collect()))


@settings(max_examples=4, deadline=None)
@given(st.data())
def test_history_merge_keeps_other_campaigns(spark, data):
    hkeys = st.tuples(st.sampled_from(["M1", "M2"]), st.sampled_from(["1", "2"]), st.sampled_from(["SEGMENT"]),
                      campaigns)
    old_keys = data.draw(st.lists(hkeys, max_size=8, unique=True))
    new_keys = data.draw(st.lists(hkeys, max_size=6, unique=True))
    old = spark.createDataFrame([(*k, Decimal("1.00"), "old") for k in old_keys], KPI_HISTORY)
    new = spark.createDataFrame([(*k, None, "new") for k in new_keys], KPI_HISTORY)
    merged = {tuple(r[k] for k in HISTORY_KEY): r["kpi_log"] for r in upsert_history(old, new).collect()}
    assert set(merged) == set(old_keys) | set(new_keys)
    assert all(merged[k] == ("new" if k in new_keys else "old") for k in merged)
