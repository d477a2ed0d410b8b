"""Campaign-close steps against their expected-result SQL, on generated tables and on the odd-row copy."""

from __future__ import annotations

import os

import pytest

from salesladder.plans import close
from salesladder.plans.sql_text import sql_text
from tests.conftest import assert_same, data_root

JOBS = ["qualified_sales_close"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_expected_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    df = getattr(close, f"{name}_job")(spark, base)
    assert_same(df, base, sql_text(name))
