"""Tier alerts: the same for any split and order of the journal, and equal to grading day by day."""

from __future__ import annotations

import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from salesladder.context import CURR_CYCLE
from salesladder.plans.in_campaign import achieved_sales_job
from salesladder.sources.schemas import INVOICE_JOURNAL
from salesladder.sources.tables import load_tables
from salesladder.streaming.alerts import TierAlerts, standings, tier_alerts
from tests.builders import D, account, ladder, month_calendar, snap, tables, ts


def by_hand(spark, base):
    """Alerts from plain loops; closed sales are what is left of the achieved sales without the open campaign's lines."""
    t = load_tables(spark, base)
    thresholds, cycle, lines = defaultdict(list), {}, defaultdict(lambda: defaultdict(Decimal))
    for r in t.segment_ladder.collect():
        thresholds[r.dataset, r.cycle_id].append((r.rep_segment, r.sales_threshold))
    for r in t.kpi_snapshot.where(f"kpi_cd = '{CURR_CYCLE}'").collect():
        cycle[r.dataset, r.accountnumber] = r.kpi_val_nr
    for r in t.invoice_journal.collect():
        lines[r.dataset, r.invoiceaccount, r.purpose][r.invoicedate.date()] += r.awardsales or 0
    achieved = {(r.dataset, r.accountnumber): r.kpi_val_nr for r in achieved_sales_job(spark, base).collect()}
    found = []
    for r in t.kpi_accounts.collect():
        key = r.dataset, r.accountnumber.lstrip(" ")
        days = lines.get((r.dataset, r.accountnumber, r.currcamp), {}) if r.currcamp else {}

        def tier(sales):
            return max((s + 1 for s, limit in thresholds.get((r.dataset, cycle.get(key)), []) if limit is not None and limit <= max(sales, 0)), default=0)

        sales = achieved[key] - sum(days.values())
        best = tier(sales)
        for day in sorted(days):
            sales += days[day]
            found += [(r.dataset, r.accountnumber, r.currcamp, t, day, sales) for t in range(best + 1, tier(sales) + 1)]
            best = max(best, tier(sales))
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_alerts_equal_grading_day_by_day(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = tier_alerts(spark, base)
    assert got.dtypes == [("dataset", "string"), ("accountnumber", "string"), ("campaign", "string"), ("tier", "int"),
                          ("reached_on", "date"), ("sales", "decimal(28,2)")]
    want = by_hand(spark, base)
    assert want and sorted(map(tuple, got.collect())) == want


def _line(acc, day, sales, purpose="2021-05"):
    return "M1", acc.rjust(10), ts(f"2021-05-{day:02d} 10:00"), D(1), 1, purpose, D(sales)


def test_late_lines_withdraw_alerts(spark):
    # Made-up reps: 1 and 2 start with 50 from the closed campaign (first tier); the ladder has steps at 100 and 500.
    t = tables(spark, kpi_accounts=[account("1", 10, "2021-05", "2021-04"), account("2", 10, "2021-05", "2021-04")],
               kpi_snapshot=[snap("1", CURR_CYCLE, 2), snap("2", CURR_CYCLE, 2)], segment_ladder=ladder(), campaign_calendar=month_calendar(),
               campaign_sales=[("M1", a.rjust(10), "2021-04", D(50)) for a in "12"])
    root = tempfile.mkdtemp(prefix="tier-alerts-")
    standings(t).write.parquet(os.path.join(root, "reps"))

    def arrive(lines):
        spark.createDataFrame(lines, INVOICE_JOURNAL).repartition(2).write.mode("append").parquet(os.path.join(root, "arrivals"))
        # Each time a new object takes over, as after a restart.
        store = TierAlerts(spark.read.parquet(os.path.join(root, "reps")), os.path.join(root, "store"), os.path.join(root, "checkpoint"))
        store.update(os.path.join(root, "arrivals"), max_files_per_trigger=1)
        return sorted((r.accountnumber.strip(), r.tier, r.reached_on.day, float(r.sales)) for r in store.alerts().collect())

    assert arrive([_line("1", 10, 60), _line("2", 3, 600), _line("1", 4, 900, purpose="2021-04")]) == [
        ("1", 2, 10, 110.0), ("2", 2, 3, 650.0), ("2", 3, 3, 650.0)]
    # A credit note dated the same day undoes rep 1's alert; a late line moves one of rep 2's to an earlier day.
    assert arrive([_line("1", 10, -20), _line("2", 1, 70)]) == [("2", 2, 1, 120.0), ("2", 3, 3, 720.0)]
    # A tier that is lost and reached again keeps its first day; a missing amount counts as nothing.
    assert arrive([_line("1", 12, 20), _line("1", 13, -90), _line("1", 14, 90), _line("1", 12, None)]) == [
        ("1", 2, 12, 110.0), ("2", 2, 1, 120.0), ("2", 3, 3, 720.0)]


def test_order_of_arrival_and_a_repeated_batch_change_nothing(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="tier-alerts-")
    t = load_tables(spark, tiny_dir)
    standings(t).write.parquet(os.path.join(root, "reps"))
    lines = t.invoice_journal.where("purpose >= '2021-10'").collect()
    random.Random(3).shuffle(lines)
    store = TierAlerts(spark.read.parquet(os.path.join(root, "reps")), os.path.join(root, "store"), os.path.join(root, "checkpoint"))
    for part in range(3):
        spark.createDataFrame(lines[part::3], INVOICE_JOURNAL).coalesce(1).write.mode("append").parquet(os.path.join(root, "arrivals"))
        store.update(os.path.join(root, "arrivals"))
        # The job fails after the batch was written and before that was noted: the note goes missing.
        for name in (f"{part}", f".{part}.crc"):
            path = os.path.join(root, "checkpoint", "commits", name)
            if part < 2 and os.path.exists(path):
                os.remove(path)
    assert sorted(map(tuple, store.alerts().collect())) == by_hand(spark, tiny_dir)
