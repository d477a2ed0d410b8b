"""The mail-plan roster of a campaign close and per-rep close decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesladder.functions.campaigns import literal_quarter_end
from salesladder.operators.dimensions import bounded_broadcast

ROSTER_COLUMNS = ("dataset", "accountnumber", "loatoassign", "removalreason", "reappcamp")


def attach_group(reps: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each rep's sales group (``level``, ``levelcode``, ``mailplan``, ``status``) and ``has_group``.

    Market, level and code must match exactly; a NULL code matches nothing.
    """
    known = bounded_broadcast(groups.select(F.col("dataset").alias("_g_ds"), "level", "levelcode", "mailplan", "status", F.lit(True).alias("has_group")), source=groups)
    same = (F.col("dataset") == F.col("_g_ds")) & (F.col("grouplevel") == F.col("level")) & (F.col("groupcode") == F.col("levelcode"))
    return reps.join(known, same, "left").drop("_g_ds").fillna(False, subset=["has_group"])


def mailplan_roster(reps: DataFrame, groups: DataFrame, mailplan: str) -> DataFrame:
    """Reps whose sales group (market, level, code) is in use (status 0) and belongs to ``mailplan``.

    Matching is exact, so a code with a stray blank or a NULL code matches
    nothing. Groups are unique per market, level and code, so each rep appears
    at most once. The account key is returned trimmed.
    """
    in_use = bounded_broadcast(
        groups.where((F.col("status") == 0) & (F.col("mailplan") == F.lit(mailplan)))
        .select(F.col("dataset").alias("_g_ds"), F.col("level").alias("_g_lvl"), F.col("levelcode").alias("_g_code")),
        source=groups,
    )
    joined = reps.join(
        in_use,
        (F.col("dataset") == F.col("_g_ds")) & (F.col("grouplevel") == F.col("_g_lvl")) & (F.col("groupcode") == F.col("_g_code")),
        "inner",
    )
    return joined.select(
        "dataset", F.ltrim("accountnumber").alias("accountnumber"), "loatoassign", "removalreason", "reappcamp"
    )


def requalifies(loa: Column, campaign: str) -> Column:
    """At the close of ``campaign``: quarter end with tenure >= 3, or tenure exactly 3."""
    return F.coalesce((F.lit(literal_quarter_end(campaign)) & (loa >= 3)) | (loa == 3), F.lit(False))


def requalification_label(curr: Column, loa: Column, campaign: str) -> Column:
    """``new`` for a new-rep cycle, ``requalify`` when the tier is recomputed, else ``carry``."""
    return (
        F.when(curr >= 5, F.lit("new"))
        .when(requalifies(loa, campaign), F.lit("requalify"))
        .otherwise(F.lit("carry"))
    )
