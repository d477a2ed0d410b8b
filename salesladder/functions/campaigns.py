"""Campaign arithmetic on ``YYYY-NN`` campaign strings.

A campaign's number is characters 6-7; 03, 06, 09 and 12 end a quarter.
Malformed or empty campaigns give NULL rather than failing, as ANSI casts would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source system's "empty" marker, U+0002; it is not NULL and sorts below every campaign.
EMPTY_MARKER = "\x02"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """The source system stores an empty string where it means NULL."""
    return F.nullif(col_(c), F.lit(""))


def two_digits(c: Column | str) -> Column:
    """Integer of characters 6-7 when both are digits, else NULL."""
    part = F.substring(col_(c), 6, 2)
    return F.when(part.rlike("^[0-9]{2}$"), part.cast("int"))


def campaign_month(c: Column | str) -> Column:
    """Campaign number 1..12, else NULL."""
    n = two_digits(c)
    return F.when(n.between(1, 12), n)


def quarter(n: Column) -> Column:
    return F.ceil(n / F.lit(3)).cast("int")


def quarter_pos(n: Column) -> Column:
    """Position in the quarter, 0..2, never negative."""
    return F.pmod(n - F.lit(1), F.lit(3)).cast("int")


def is_quarter_end(n: Column) -> Column:
    return n.isin(3, 6, 9, 12)


def literal_quarter_end(campaign: str | None) -> bool:
    """Whether a campaign parameter ends a quarter (characters 6-7 are 03, 06, 09 or 12)."""
    return bool(campaign) and campaign[5:7] in ("03", "06", "09", "12")
