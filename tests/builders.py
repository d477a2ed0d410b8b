"""Small in-memory tables for hand-computed cases. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesladder.sources.schemas import TABLE_SCHEMAS
from salesladder.sources.tables import KPI_TABLES, Tables

EMPTY = "\x02"


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def month_calendar(dataset: str = "M1", first_year: int = 2020, last_year: int = 2022) -> list[tuple]:
    rows = []
    for y in range(first_year, last_year + 1):
        for m in range(1, 13):
            nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
            rows.append((dataset, f"{y}-{m:02d}", nxt - dt.timedelta(days=1)))
    return rows


def ladder(dataset: str = "M1", cycles=range(1, 17)) -> list[tuple]:
    """Segment 0 at 0, 1 at 100 and 2 at 500 for every cycle."""
    return [(dataset, c, s, D(t)) for c in cycles for s, t in ((0, 0), (1, 100), (2, 500))]


def tables(spark, **rows) -> Tables:
    frames = {}
    for name in KPI_TABLES:
        frames[name] = spark.createDataFrame(rows.get(name, []), TABLE_SCHEMAS[name])
    return Tables(**frames)


def account(acc: str, loa: int | None, currcamp: str, lastcampend: str | None = None, purpose: str | None = EMPTY,
            lastinvoice: dt.datetime | None = None, removal: int | None = 0, reappcamp: str | None = EMPTY,
            dataset: str = "M1") -> tuple:
    return (dataset, acc.rjust(10), loa, lastinvoice, removal, currcamp, lastcampend, purpose, reappcamp)


def snap(acc: str, code: str, value, dataset: str = "M1", campaign: str = "2021-06", text: str | None = None) -> tuple:
    return (dataset, acc, code, D(value), text, campaign)
