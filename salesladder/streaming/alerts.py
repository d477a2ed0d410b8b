"""Tier alerts: the day on which each rep first reached each higher tier in its open campaign, as invoices arrive.

The stream keeps one sum per rep and day as its state, so a line counts on its own
day however late it comes. After each micro-batch the reps with new lines are graded
again from their daily sums, and the newest grading of a rep replaces all earlier ones:
a credit note that arrives late withdraws the alerts that it disproves.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesladder.context import CURR_CYCLE
from salesladder.operators.calendar import market_calendars
from salesladder.operators.ladder import attach_bands, ladder_bands, tier_for_amount
from salesladder.operators.sales import asked_campaigns
from salesladder.plans.in_campaign import sales_campaigns, with_closed_sales, with_stored
from salesladder.session import scratch_folder
from salesladder.sources.schemas import INVOICE_JOURNAL
from salesladder.sources.tables import Tables, load_tables
from salesladder.streaming.files import FILES_PER_BATCH, arriving, start, table_as_stream

TOTAL = "decimal(28,2)"
REP_DAY = ["dataset", "accountnumber", "currcamp", "day"]
DAY_SUMS = f"dataset string, accountnumber string, currcamp string, day date, amount {TOTAL}, batch long"
GRADINGS = (f"rep long, dataset string, accountnumber string, campaign string, "
            f"alerts array<struct<tier: int, reached_on: date, sales: {TOTAL}>>, batch long")


def standings(t: Tables) -> DataFrame:
    """Where each work-list rep stands before its open campaign: sales of the cycle's closed campaigns, their tier, and the ladder.

    ``rep`` numbers the rows, so that a rep listed twice is graded once for each row.
    """
    calendars = market_calendars(t.campaign_calendar)
    curr = F.col("curr_cycl_id_nr")
    w = with_closed_sales(with_stored(t, [CURR_CYCLE]), t, calendars, curr, sales_campaigns(t, calendars)[1])
    w = attach_bands(w, ladder_bands(t.segment_ladder), curr)
    return w.select(F.monotonically_increasing_id().alias("rep"), "dataset", "accountnumber", "currcamp",
                    F.col("stored_campaign").alias("campaign"), "closed_sales", "bands",
                    F.coalesce(tier_for_amount(F.col("bands"), F.col("closed_sales")), F.lit(0)).alias("start_tier"))


def grade(days: DataFrame, reps: DataFrame) -> DataFrame:
    """``rep, dataset, accountnumber, campaign, alerts`` for every rep with daily sums (``amount`` per rep and ``day``).

    A tier counts from the end of the first day on which the sales so far reach or pass it. A rep's
    days are few, as they are booked to one campaign, so the running sum is an ordinary window.
    """
    by_day = Window.partitionBy("rep").orderBy("day")
    w = days.join(reps, ["dataset", "accountnumber", "currcamp"])
    w = w.withColumn("sales", (F.col("closed_sales") + F.sum("amount").over(by_day)).cast(TOTAL))
    w = w.withColumn("tier", F.coalesce(tier_for_amount(F.col("bands"), F.col("sales")), F.lit(0)))
    best = F.greatest("start_tier", F.max("tier").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    w = w.withColumn("best", best)
    passed = F.transform(F.sequence(F.col("best") + 1, F.col("tier")),
                         lambda tier: F.struct(tier.alias("tier"), F.col("day").alias("reached_on"), F.col("sales").alias("sales")))
    return w.groupBy("rep", "dataset", "accountnumber", "campaign").agg(
        F.flatten(F.collect_list(F.when(F.col("tier") > F.col("best"), passed))).alias("alerts"))


class TierAlerts:
    """The alerts of one work list, kept up to date as invoice lines arrive.

    ``reps`` are its :func:`standings`, written to a table, since restarts must see the same
    ones; when a campaign closes, the next work list gets a ``folder`` and ``checkpoint`` of its
    own. :meth:`update` may be stopped or fail at any point and be called again.
    """

    def __init__(self, reps: DataFrame, folder: str, checkpoint: str):
        self.spark, self.reps, self.checkpoint = reps.sparkSession, reps, checkpoint
        self.days, self.gradings = os.path.join(folder, "days"), os.path.join(folder, "gradings")

    def follow(self, source_dir: str, max_files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
        """Start taking in the journal files that are new in ``source_dir``. Lines without a date belong to no day."""
        open_now = asked_campaigns(self.reps, "currcamp")[0]
        lines = arriving(self.spark, source_dir, INVOICE_JOURNAL, max_files_per_trigger).where(
            F.col("purpose").isin(open_now) & F.col("invoicedate").isNotNull())
        sums = lines.groupBy("dataset", F.col("invoiceaccount").alias("accountnumber"), F.col("purpose").alias("currcamp"),
                             F.to_date("invoicedate").alias("day")).agg(F.sum(F.coalesce("awardsales", F.lit(0))).cast(TOTAL).alias("amount"))
        return start(sums.writeStream.outputMode("update").foreachBatch(self._take_in), self.checkpoint, available_now)

    def _take_in(self, changed: DataFrame, batch: int) -> None:
        # A batch that is repeated after a failure writes equal rows once more, to folders of its own.
        name, number = f"{batch}-{uuid.uuid4().hex[:12]}", F.lit(batch).cast("long").alias("batch")
        changed.select(*REP_DAY, "amount", number).write.parquet(os.path.join(self.days, name))
        touched = self.spark.read.schema(DAY_SUMS).parquet(os.path.join(self.days, name)).select(*REP_DAY[:3]).distinct()
        every = self.spark.read.schema(DAY_SUMS).option("recursiveFileLookup", "true").parquet(self.days)
        days = every.join(touched, REP_DAY[:3], "left_semi").groupBy(*REP_DAY).agg(F.max_by("amount", "batch").alias("amount"))
        grade(days, self.reps).select("*", number).write.parquet(os.path.join(self.gradings, name))

    def update(self, source_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
        """Take in what has arrived and return."""
        self.follow(source_dir, max_files_per_trigger).awaitTermination()

    def alerts(self) -> DataFrame:
        """The alerts that hold now: one row per rep and tier above the one it started from."""
        log = self.spark.read.schema(GRADINGS).option("recursiveFileLookup", "true").parquet(self.gradings)
        now = log.groupBy("rep").agg(F.max_by(F.struct("dataset", "accountnumber", "campaign", "alerts"), "batch").alias("now"))
        return now.select("now.dataset", "now.accountnumber", "now.campaign", F.inline("now.alerts"))


def tier_alerts(spark: SparkSession, base: str, out: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Take in the whole invoice journal under ``base`` as a stream and return the alerts."""
    out = out or scratch_folder(spark, "tier_alerts")
    reps = standings(load_tables(spark, base))
    reps.write.parquet(os.path.join(out, "reps"))
    store = TierAlerts(spark.read.schema(reps.schema).parquet(os.path.join(out, "reps")), os.path.join(out, "alerts"),
                       os.path.join(out, "checkpoint"))
    store.update(table_as_stream(base, "invoice_journal"), max_files_per_trigger)
    return store.alerts()
