"""Readers for the KPI tables.

Every reader takes the folder that holds ``<table>.parquet`` and applies the
declared schema. Filters written on the returned DataFrames (market, campaign,
KPI code) are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesladder.context import RunContext
from salesladder.sources.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table from ``base`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


def scan_market(spark: SparkSession, path: str, dataset: str, table: str = "invoice_journal") -> DataFrame:
    """One market's rows of a table, exact match on ``dataset`` (case and blanks count).

    ``path`` is the folder holding the tables. Repeated rows stay as stored.
    """
    return read_table(spark, path, table).where(F.col("dataset") == F.lit(dataset))


@dataclass(frozen=True)
class Tables:
    """The bundle of KPI tables a job reads. Any field may be replaced by a derived DataFrame."""

    rep_master: DataFrame
    kpi_accounts: DataFrame
    sales_groups: DataFrame
    kpi_snapshot: DataFrame
    kpi_history: DataFrame
    campaign_sales: DataFrame
    invoice_journal: DataFrame
    segment_ladder: DataFrame
    campaign_calendar: DataFrame
    system_params: DataFrame

    def replace(self, **changes: DataFrame) -> "Tables":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(changes)
        return Tables(**values)

    def for_market(self, dataset: str | None) -> "Tables":
        """The same tables with only one market's rows; all rows when ``dataset`` is None."""
        if dataset is None:
            return self
        return Tables(**{k: getattr(self, k).where(F.col("dataset") == F.lit(dataset)) for k in self.__dataclass_fields__})


KPI_TABLES = (
    "rep_master", "kpi_accounts", "sales_groups", "kpi_snapshot", "kpi_history", "campaign_sales",
    "invoice_journal", "segment_ladder", "campaign_calendar", "system_params",
)


def load_tables(spark: SparkSession, base: str) -> Tables:
    """Lazily open every KPI table under ``base``; nothing is read until an action runs."""
    return Tables(**{name: read_table(spark, base, name) for name in KPI_TABLES})


def run_inputs(spark: SparkSession, base: str, ctx: RunContext) -> tuple[Tables, RunContext]:
    """The tables under ``base``, cut to the run's market if it has one, and the run's parameters."""
    return load_tables(spark, base).for_market(ctx.dataset), ctx
