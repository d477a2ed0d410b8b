"""Size-checked broadcast of small dimension tables.

The ladder, calendar, parameters and sales-group tables are small by design
(per market: cycles x segments, campaigns of a few years, a few hundred
groups). Before a job broadcasts one it counts at most ``max_rows + 1`` rows;
above the bound the table is left to the planner, which then uses a shuffle
join. The count is a cheap action on a small table and keeps a wrongly large
dimension from being shipped to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT, source: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    ``source`` is the table ``df`` is derived from when the derivation never
    grows it (a filter, a projection, a per-key fold into arrays): counting
    the source then bounds ``df`` without running the derivation (a scan
    instead of a shuffle).
    """
    n = (source if source is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
