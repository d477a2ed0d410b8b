"""Text forms used in KPI logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesladder.functions.campaigns import col_

LOG_PREFIX = "AWS: "


def number_text(amount: Column) -> Column:
    """A decimal printed the way the source database prints numbers.

    Trailing fraction zeros and a lone leading zero are dropped: 120.50 is
    ``120.5``, 0.50 is ``.5``, -0.50 is ``-.5`` and 0 is ``0``.
    """
    s = amount.cast("string")
    s = F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, "0+$", ""), "\\.$", "")).otherwise(s)
    return F.regexp_replace(s, "^(-?)0\\.", "$1.")


def sales_log(amount: Column) -> Column:
    """Audit log of a recomputed value: ``AWS: `` plus the amount."""
    return F.concat(F.lit(LOG_PREFIX), number_text(amount))


def logged_amount(log: Column | str) -> Column:
    """The amount that a log starts with (up to 16 digits before the point and two behind it), else NULL; a note may follow after a blank."""
    number = F.regexp_extract(col_(log), "^" + LOG_PREFIX + r"(-?(?:[0-9]{1,16}(?:\.[0-9]{1,2})?|\.[0-9]{1,2}))(?: |\z)", 1)
    return F.nullif(number, F.lit("")).cast("decimal(18,2)")
