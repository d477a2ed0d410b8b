"""Reading stored KPI state: pivot, lookups, presence, history rows and change filters.

The snapshot is long (one row per account and KPI code). Jobs pivot it once
into one wide row per account with ``max(when(...))`` — a single shuffle,
with partial aggregation before it — and carry a presence flag per code,
because a stored NULL differs from a missing row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


KEY = ["dataset", "accountnumber"]


def code_column(code: str) -> str:
    return code.lower()


def presence_column(code: str) -> str:
    return f"has_{code.lower()}"


def pivot_kpis(snapshot: DataFrame, codes: Iterable[str], text_codes: Iterable[str] = (), presence: bool = False,
               fail_on_repeats: bool = False) -> DataFrame:
    """Long to wide: ``dataset, accountnumber`` and one ``kpi_val_nr`` column per code.

    ``text_codes`` also get a ``<code>_txt`` column with ``kpi_val_txt``.
    ``presence`` adds ``has_<code>`` flags. With ``fail_on_repeats`` a key
    stored twice for a looked-up code fails the job instead of being hidden by
    the ``max``.
    """
    codes = list(dict.fromkeys(codes))
    text_codes = list(text_codes)
    aggs: list[Column] = []
    for code in codes:
        match = F.col("kpi_cd") == F.lit(code)
        value = F.max(F.when(match, F.col("kpi_val_nr")))
        if fail_on_repeats:
            value = F.when(
                F.count(F.when(match, F.lit(1))) > 1,
                F.raise_error(F.concat(F.lit(f"repeated snapshot key for {code}: "), F.first("dataset"), F.lit("/"), F.first("accountnumber"))),
            ).otherwise(value).cast("decimal(18,2)")
        aggs.append(value.alias(code_column(code)))
        if presence:
            aggs.append((F.count(F.when(match, F.lit(1))) > 0).alias(presence_column(code)))
        if code in text_codes:
            aggs.append(F.max(F.when(match, F.col("kpi_val_txt"))).alias(f"{code_column(code)}_txt"))
    return (
        snapshot.where(F.col("kpi_cd").isin(*codes))
        .groupBy(*KEY)
        .agg(*aggs)
    )


def attach_kpis(df: DataFrame, snapshot: DataFrame, codes: Iterable[str], key: str = "account_key",
                presence: bool = False, fail_on_repeats: bool = False) -> DataFrame:
    """Left-join stored values of ``codes`` onto ``df`` by market and trimmed key; a missing row gives NULL."""
    wide = pivot_kpis(snapshot, codes, presence=presence, fail_on_repeats=fail_on_repeats).withColumnRenamed("accountnumber", "_snap_acc")
    joined = df.join(wide, (df["dataset"] == wide["dataset"]) & (F.col(key) == F.col("_snap_acc")), "left")
    out = joined.drop(wide["dataset"]).drop("_snap_acc")
    if presence:
        out = out.fillna(False, subset=[presence_column(c) for c in codes])
    return out


def require_kpis(df: DataFrame, snapshot: DataFrame, codes: Iterable[str], key: str = "accountnumber") -> DataFrame:
    """Keep rows of ``df`` whose snapshot has a row for every code (the value may be NULL)."""
    codes = list(codes)
    wide = pivot_kpis(snapshot, codes, presence=True).withColumnRenamed("accountnumber", "_snap_acc")
    present = F.lit(True)
    for c in codes:
        present = present & F.col(presence_column(c))
    wide = wide.where(present).drop(*[presence_column(c) for c in codes])
    joined = df.join(wide, (df["dataset"] == wide["dataset"]) & (F.col(key) == F.col("_snap_acc")), "inner")
    return joined.drop(wide["dataset"]).drop("_snap_acc")


def attach_history(df: DataFrame, history: DataFrame, kpi_cd: str, campaign: str | Column,
                   value_out: str = "hist_value", log_out: str = "hist_log", key: str = "accountnumber") -> DataFrame:
    """Left-join the history row of one code and one campaign.

    ``campaign`` is a literal or a column of ``df`` (for example the campaign
    before the close in the row's market). The right side is filtered first,
    then joined, so reps without a row keep NULLs.
    """
    h = history.where(F.col("kpi_cd") == F.lit(kpi_cd))
    if isinstance(campaign, str):
        h = h.where(F.col("campaign") == F.lit(campaign))
        cond_extra = None
    else:
        cond_extra = campaign
    h = h.select(
        F.col("dataset").alias("_h_ds"), F.col("accountnumber").alias("_h_acc"), F.col("campaign").alias("_h_c"),
        F.col("kpi_value").alias(value_out), F.col("kpi_log").alias(log_out),
    )
    cond = (F.col("dataset") == F.col("_h_ds")) & (F.col(key) == F.col("_h_acc"))
    if cond_extra is not None:
        cond = cond & (cond_extra == F.col("_h_c"))
    return df.join(h, cond, "left").drop("_h_ds", "_h_acc", "_h_c")


CHANGE_RULES = ("nvl", "strict", "null_safe")


def changed(old: Column, new: Column, rule: str, keep_if: Column | None = None) -> Column:
    """The three change filters of the close jobs.

    * ``nvl``: ``coalesce(old, -1) <> coalesce(new, -1)``, or ``keep_if``
    * ``strict``: both non-NULL and different, or ``keep_if``
    * ``null_safe``: different with two NULLs equal; ``keep_if`` is ignored
    """
    if rule == "nvl":
        cond = F.coalesce(old, F.lit(-1)) != F.coalesce(new, F.lit(-1))
    elif rule == "strict":
        cond = old != new
    elif rule == "null_safe":
        return ~old.eqNullSafe(new)
    else:
        raise ValueError(f"unknown change rule {rule!r}; expected one of {CHANGE_RULES}")
    if keep_if is not None:
        cond = cond | keep_if
    return F.coalesce(cond, F.lit(False))


def changed_rows(df: DataFrame, old: str, new: str, rule: str, keep_if: Column | None = None) -> DataFrame:
    """Rows whose value changed under ``rule``, or that ``keep_if`` forces."""
    return df.where(changed(F.col(old), F.col(new), rule, keep_if))


def carry_forward(df: DataFrame, snapshot: DataFrame, history: DataFrame, kpi_cd: str, previous_campaign: Column,
                  key: str = "accountnumber") -> DataFrame:
    """Add ``stored_value`` (the snapshot value of ``kpi_cd``) and ``prev_log``, the log stored for exactly
    ``previous_campaign`` — never taken from another campaign, so a missing row gives NULL.
    """
    w = attach_kpis(df, snapshot, [kpi_cd], key=key).withColumnRenamed(code_column(kpi_cd), "stored_value")
    return attach_history(w, history, kpi_cd, previous_campaign, value_out="_carried_value", log_out="prev_log",
                          key=key).drop("_carried_value")
