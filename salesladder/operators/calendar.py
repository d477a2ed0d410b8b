"""Calendar lookups: campaign end dates and stepping campaigns back or forward.

Each market has its own calendar; campaign order is the order of
``campnumber``. Stepping past either end of a market's calendar, or from a
campaign the calendar lacks, gives NULL.

A market's calendar is small and bounded by its time span (twelve campaigns a
year), so it is folded into one sorted array per market and broadcast,
size-checked. Every lookup is then an array expression on the row itself:
one tiny broadcast join on the market replaces a window and a join per lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesladder.operators.dimensions import bounded_broadcast

CALENDAR = "_calendar"


def market_calendars(calendar: DataFrame) -> DataFrame:
    """``dataset, calendar``: each market's ``(campnumber, enddate)`` entries sorted by campaign."""
    arrays = calendar.groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.struct("campnumber", "enddate"))).alias("calendar")
    )
    return bounded_broadcast(arrays, source=calendar)


def attach_calendar(df: DataFrame, calendars: DataFrame, out: str = CALENDAR) -> DataFrame:
    """Add the row's market calendar array as column ``out`` (NULL for a market without a calendar)."""
    if out in df.columns:
        return df
    c = calendars.select(F.col("dataset").alias("_cal_ds"), F.col("calendar").alias(out))
    return df.join(c, F.col("dataset") == F.col("_cal_ds"), "left").drop("_cal_ds")


def position_of(cal: Column, campaign: Column) -> Column:
    """1-based position of ``campaign`` in the calendar; 0 when absent, NULL when the campaign is NULL."""
    return F.array_position(F.transform(cal, lambda e: e["campnumber"]), campaign)


def entry_at(cal: Column, campaign: Column, by: Column | int = 0) -> Column:
    """The calendar entry ``by`` positions after ``campaign`` (before when negative); NULL outside the calendar."""
    step = F.lit(by) if isinstance(by, int) else by
    pos = position_of(cal, campaign)
    return F.when(pos > 0, F.get(cal, pos - F.lit(1) + step))


def shift_campaign(df: DataFrame, calendars: DataFrame, campaign: str, by: int | Column, out: str = "shifted") -> DataFrame:
    """Move ``campaign`` ``by`` positions along the row's market calendar (back when negative)."""
    w = attach_calendar(df, calendars)
    return w.withColumn(out, entry_at(F.col(CALENDAR), F.col(campaign), by)["campnumber"])


def attach_campaign_end(df: DataFrame, calendars: DataFrame, campaign: str, out: str = "enddate",
                        by: int | Column = 0) -> DataFrame:
    """Add the end date of ``campaign`` (moved ``by`` positions) in the row's market calendar."""
    w = attach_calendar(df, calendars)
    return w.withColumn(out, entry_at(F.col(CALENDAR), F.col(campaign), by)["enddate"])


def day_after_text(enddate: Column) -> Column:
    """The day after a date as ``yyyyMMdd`` text."""
    return F.date_format(F.date_add(enddate, 1), "yyyyMMdd")


def previous_campaigns(calendar: DataFrame, campaign: str, steps: int = 2) -> DataFrame:
    """Per market: ``dataset, pc1 .. pc<steps>``, the campaigns 1..steps positions before ``campaign``.

    One row per market; NULLs where the calendar lacks ``campaign`` or starts later.
    """
    cals = market_calendars(calendar)
    cols = [entry_at(F.col("calendar"), F.lit(campaign), -k)["campnumber"].alias(f"pc{k}") for k in range(1, steps + 1)]
    # One row per market of the size-checked calendar arrays.
    return F.broadcast(cals.select("dataset", *cols))
