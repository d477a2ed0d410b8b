"""Building-block reports against their expected-result SQL, on generated tables and the odd-row copy."""

from __future__ import annotations

import os

import pytest

from salesladder.plans import blocks
from salesladder.plans.sql_text import sql_text
from tests.conftest import assert_same, data_root

BLOCKS = [
    "scan_market", "normalize_accounts", "campaign_parts", "mailplan_roster", "classify_requalification",
    "carry_forward", "changed_rows", "attach_kpis", "require_kpis", "attach_history", "inactivity_boundary",
    "flag_recent_invoice", "flag_first_achievement", "tier_for_amount", "next_threshold", "campaign_end_lookup",
    "shift_campaign", "trailing_sales", "sales_in_account_range", "open_campaign_sales", "pivot_kpis",
]


@pytest.mark.parametrize("rule,where", [
    ("strict", "(old_value <> new_value) OR active"),
    ("null_safe", "old_value IS DISTINCT FROM new_value"),
])
def test_changed_rows_other_rules(spark, rule, where):
    base = os.path.join(data_root(), "sf0.01")
    sql = sql_text("changed_rows").replace("coalesce(old_value, -1) <> coalesce(new_value, -1) OR active", where)
    assert_same(blocks.changed_rows(spark, base, rule=rule), base, sql)
