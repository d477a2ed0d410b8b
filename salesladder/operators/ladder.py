"""Tier lookups on the market's threshold ladder (band joins).

The ladder of each (market, cycle) is collected once into an array of
``(rep_segment, sales_threshold)`` structs and broadcast, size-checked. A
rep's tier and next threshold are then array expressions on its own row, so
the band join needs neither a nested-loop join nor an aggregation shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesladder.operators.dimensions import bounded_broadcast


def ladder_bands(ladder: DataFrame) -> DataFrame:
    """``dataset, cycle_id, bands``: one array of thresholds per market and cycle."""
    bands = ladder.groupBy("dataset", "cycle_id").agg(
        F.collect_list(F.struct("rep_segment", "sales_threshold")).alias("bands")
    )
    return bounded_broadcast(bands, source=ladder)


def attach_bands(df: DataFrame, bands: DataFrame, cycle: Column, out: str = "bands") -> DataFrame:
    """Add the ladder array of the row's market and ``cycle`` (NULL when there is none)."""
    b = bands.select(F.col("dataset").alias("_lad_ds"), F.col("cycle_id").alias("_lad_cy"), F.col("bands").alias(out))
    return df.join(b, (F.col("dataset") == F.col("_lad_ds")) & (cycle == F.col("_lad_cy")), "left").drop("_lad_ds", "_lad_cy")


def tier_for_amount(bands: Column, amount: Column) -> Column:
    """1 + the largest segment whose threshold is at most ``max(amount, 0)``.

    NULL when the amount is NULL (a NULL amount is not clamped to 0), when no
    threshold qualifies, or when there is no ladder. A NULL threshold never
    qualifies. The largest qualifying *segment* counts even if a higher segment
    has a lower threshold.
    """
    floor = F.greatest(amount, F.lit(0))
    reached = F.filter(bands, lambda b: b["sales_threshold"] <= floor)
    return F.when(amount.isNotNull(), F.array_max(F.transform(reached, lambda b: b["rep_segment"])) + F.lit(1)).cast("int")


def next_threshold(bands: Column, amount: Column) -> Column:
    """The smallest positive threshold strictly above ``amount`` (negative amounts not clamped)."""
    above = F.filter(
        F.transform(bands, lambda b: b["sales_threshold"]),
        lambda t: (t > amount) & (t > F.lit(0)),
    )
    return F.array_min(above)
