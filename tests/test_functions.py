"""Column functions against plain-Python statements of the same rules, on generated values."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesladder.functions.campaigns import campaign_month, is_quarter_end, quarter, quarter_pos, two_digits
from salesladder.functions.text import number_text

amounts = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                      allow_nan=False, allow_infinity=False)


def printed(d: Decimal) -> str:
    """How the source database prints a number: no trailing fraction zeros, no lone leading zero."""
    s = format(d, "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    if s.startswith("0."):
        s = s[1:]
    elif s.startswith("-0."):
        s = "-" + s[2:]
    return s


@settings(max_examples=5, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=300))
def test_number_text(spark, values):
    values = values + [Decimal("0.00"), Decimal("0.50"), Decimal("-0.50"), Decimal("120.50"), Decimal("100.00")]
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.DecimalType(18, 2))]))
    got = [r[0] for r in df.select(number_text(F.col("v"))).collect()]
    assert got == [printed(v) for v in values]


campaigns = st.one_of(
    st.builds(lambda y, m: f"{y}-{m:02d}", st.integers(2000, 2030), st.integers(0, 99)),
    st.text(alphabet="0123456789-x ", max_size=9),
    st.none(),
)


def month_of(c: str | None) -> int | None:
    if c is None or len(c) < 7 or not c[5:7].isdigit() or not c[5:7].isascii():
        return None
    return int(c[5:7])


@settings(max_examples=5, deadline=None)
@given(st.lists(campaigns, min_size=1, max_size=300))
def test_campaign_parts(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    n = two_digits("c")
    rows = df.select(n, campaign_month("c"), quarter(n), quarter_pos(n), is_quarter_end(n)).collect()
    for c, (nr, month, q, pos, end) in zip(values, rows):
        want = month_of(c)
        assert nr == want
        assert month == (want if want is not None and 1 <= want <= 12 else None)
        if want is None:
            assert (q, pos, end) == (None, None, None)
        else:
            assert q == -(-want // 3) and pos == (want - 1) % 3 and end == (want in (3, 6, 9, 12))
