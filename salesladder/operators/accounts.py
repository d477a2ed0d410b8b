"""Work-list cleaning and campaign parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesladder.functions.campaigns import (
    EMPTY_MARKER, empty_to_null, is_quarter_end, quarter, quarter_pos, two_digits,
)

ACCOUNT_COLUMNS = (
    "dataset", "accountnumber", "account_key", "loatoassign", "lastinvoice", "removalreason",
    "currcamp", "lastcampend", "purpose", "reappcamp",
)


def account_key(c: str = "accountnumber"):
    """The trimmed account key: the raw key without leading spaces (other blanks kept)."""
    return F.ltrim(F.col(c))


def normalize_accounts(accounts: DataFrame) -> DataFrame:
    """Add ``account_key`` beside the raw key and turn empty markers into NULL.

    ``purpose`` becomes NULL when it is exactly chr(2) or empty. Empty strings in
    ``currcamp``, ``lastcampend`` and ``reappcamp`` become NULL; ``reappcamp``
    keeps chr(2), which means "no reappointment" and sorts below every campaign.
    Columns other than the work-list columns are kept after them.
    """
    purpose = F.col("purpose")
    extra = [c for c in accounts.columns if c not in ACCOUNT_COLUMNS]
    return accounts.withColumns({
        "account_key": account_key(),
        "currcamp": empty_to_null("currcamp"),
        "lastcampend": empty_to_null("lastcampend"),
        "purpose": F.when(purpose == F.lit(EMPTY_MARKER), F.lit(None).cast("string")).otherwise(empty_to_null(purpose)),
        "reappcamp": empty_to_null("reappcamp"),
    }).select(*ACCOUNT_COLUMNS, *extra)


def campaign_parts(df: DataFrame, campaign: str = "currcamp", prefix: str = "") -> DataFrame:
    """Campaign number, quarter, position in the quarter and quarter-end flag of a campaign column.

    All four are NULL when characters 6-7 are not two digits.
    """
    n = two_digits(campaign)
    return (
        df.withColumn(f"{prefix}campaign_nr", n)
        .withColumns({
            f"{prefix}quarter": quarter(F.col(f"{prefix}campaign_nr")),
            f"{prefix}quarter_pos": quarter_pos(F.col(f"{prefix}campaign_nr")),
            f"{prefix}quarter_end": is_quarter_end(F.col(f"{prefix}campaign_nr")),
        })
    )
