"""Applying results to the snapshot and the history (merge by key).

Plain Parquet has no MERGE, so an upsert is an anti join of the stored rows
with the result keys plus the results. Result keys must be unique: a repeated
key is an error raised before anything is written.

Results only ever touch a few KPI codes of a market's snapshot, or a few
(market, campaign) partitions of the history. All other stored rows are kept by a
filter, so only the touched parts are shuffled against the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesladder.sources.schemas import KPI_HISTORY, KPI_SNAPSHOT

SNAPSHOT_KEY = ["dataset", "accountnumber", "kpi_cd"]
HISTORY_KEY = ["dataset", "accountnumber", "kpi_cd", "campaign"]
SNAPSHOT_COLUMNS = [f.name for f in KPI_SNAPSHOT.fields]
HISTORY_COLUMNS = [f.name for f in KPI_HISTORY.fields]


class RepeatedKeyError(ValueError):
    """Results hold the same key more than once."""


def touched_parts(results: DataFrame, key: Sequence[str], parts: Sequence[str], what: str = "results") -> list[tuple]:
    """The different ``parts`` of the results (a few columns of ``key`` with few values); fails when a key occurs more than once.

    Empty text and NULL are one value.
    """
    named = [F.coalesce(c, F.lit("")).alias(c) for c in parts]
    found = results.groupBy(*key).agg(F.count("*").alias("rows")).groupBy(*named).agg(
        F.max(F.struct("rows", *[F.col(k).alias(f"_{k}") for k in key])).alias("most")).collect()
    for most in (r["most"] for r in found if r["most"]["rows"] > 1):
        raise RepeatedKeyError(f"{what} repeat key {list(most)[1:]} ({most['rows']} rows)")
    return [tuple(r)[:-1] for r in found]


def _null_safe_anti(left: DataFrame, right_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key (compared NULL-safely) is not among ``right_keys``.

    Empty text and NULL are one key: a partitioned table stores both in the same folder.
    """
    r = right_keys.select(*[F.col(k).alias(f"_k_{k}") for k in key])
    cond = None
    for k in key:
        c = F.nullif(F.col(k), F.lit("")).eqNullSafe(F.nullif(F.col(f"_k_{k}"), F.lit("")))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")


def _by_touched(stored: DataFrame, touched: list[tuple], parts: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Stored rows whose ``parts`` no result shares, which are kept by a filter alone, and the others."""
    if not touched:
        return stored, stored.where(F.lit(False))
    same = F.struct(*[F.coalesce(c, F.lit("")) for c in parts]).isin(*[F.struct(*map(F.lit, values)) for values in touched])
    return stored.where(~same), stored.where(same)


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def upsert_snapshot(snapshot: DataFrame, results: DataFrame) -> DataFrame:
    """The snapshot with ``results`` applied by market, account and KPI code.

    A result row replaces the stored row even when its values are NULL; stored
    rows of other keys are kept unchanged. Keys compare exactly and NULL-safely.
    """
    res = _typed(results, KPI_SNAPSHOT)
    parts = ["dataset", "kpi_cd"]
    untouched, in_touched = _by_touched(snapshot, touched_parts(res, SNAPSHOT_KEY, parts, "snapshot results"), parts)
    return _typed(untouched.unionByName(_null_safe_anti(in_touched, res, SNAPSHOT_KEY)), KPI_SNAPSHOT).unionByName(res)


def upsert_history(history: DataFrame, results: DataFrame) -> DataFrame:
    """The history with ``results`` applied by market, account, KPI code and campaign.

    Rows of campaigns the results do not touch are never changed, so the
    history stays sparse, and applying the same results twice equals once.
    """
    untouched, changed = history_parts(history, results)
    return untouched.unionByName(changed)


def history_parts(history: DataFrame, results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The updated history in two parts: campaigns without results, and campaigns with results applied."""
    res = _typed(results, KPI_HISTORY)
    parts = ["dataset", "campaign"]
    untouched, in_touched = _by_touched(history, touched_parts(res, HISTORY_KEY, parts, "history results"), parts)
    replaced = _null_safe_anti(in_touched, res, HISTORY_KEY)
    return _typed(untouched, KPI_HISTORY), _typed(replaced, KPI_HISTORY).unionByName(res)


def with_kpi_code(df: DataFrame, kpi_cd: str) -> DataFrame:
    return df.withColumn("kpi_cd", F.lit(kpi_cd))


def history_to_snapshot(results: DataFrame) -> DataFrame:
    """History-shaped results (with ``kpi_cd``) as snapshot rows: ``kpi_val_nr = kpi_value``, no text."""
    return results.select(
        "dataset", "accountnumber", "kpi_cd",
        F.col("kpi_value").cast("decimal(18,2)").alias("kpi_val_nr"),
        F.lit(None).cast("string").alias("kpi_val_txt"),
        "campaign",
    )
