"""Near-duplicate groups: block-wise comparison of rows that share a key, and connected components.

No step emits all pairs of a group or collects a group in one task. Groups are
cut into blocks, each task compares a pair of blocks, and a compared row
returns one line: the smallest row it is connected to there, and how many
partners it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesladder.llm.tables import keep

BLOCK_ROWS = 1000

# Given rows, returns a function that tells for two arrays of row positions which of the pairs are linked.
PairTest = Callable[[pd.DataFrame], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the lowest row that the links ``a[i]-b[i]`` connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _linked_rows(rows: pd.DataFrame, test: PairTest) -> pd.DataFrame:
    """Compare all pairs inside each run of equal ``task`` values; rows come sorted by ``task`` and ``id``."""
    task, block, across = (rows[c].to_numpy() for c in ("task", "block", "across"))
    n, step = len(rows), 1
    found_a, found_b = [], []
    linked = test(rows)
    left = np.arange(n)
    while left.size:
        left = left[left < n - step]
        left = left[task[left] == task[left + step]]
        pair = left[~across[left] | (block[left] != block[left + step])]
        if pair.size:
            pair = pair[linked(pair, pair + step)]
            found_a.append(pair)
            found_b.append(pair + step)
        step += 1
    a = np.concatenate(found_a or [np.empty(0, np.int64)])
    b = np.concatenate(found_b or [np.empty(0, np.int64)])
    weight = rows["weight"].to_numpy()
    links = np.bincount(a, weight[b], n) + np.bincount(b, weight[a], n)
    hit = np.flatnonzero(links)
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"id": ids[hit], "root": ids[local_roots(n, a, b)[hit]], "links": links[hit].astype(np.int64)})


def link_within_keys(members: DataFrame, test: PairTest, details: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link rows that share a ``key`` and pass ``test``.

    ``members`` has ``key`` long, ``id`` long and ``weight`` long (how many equal
    rows the row stands for). ``details`` has further columns for ``test`` by
    ``id``; they join only rows that share a key with another. Returns ``id``,
    ``root`` (a linked or connected row's id, the lowest there) and ``links``
    (weight of the partners found there), one row per id, key and pair of
    blocks with a link. Keys with more than ``block_rows`` rows are cut into
    blocks and each pair of blocks is a task of its own.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / F.lit(block_rows)).cast("int")
    dealt = (
        members.join(sizes, "key")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("across", F.col("block") != F.col("other"))
        .withColumn("task", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")))
        .drop("rows", "blocks", "other")
    )
    if details is not None:
        dealt = dealt.join(details, "id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            task = rows["task"].to_numpy()
            last = int(np.searchsorted(task, task[-1])) if len(task) else 0
            waiting = rows.iloc[last:].reset_index(drop=True)
            if last:
                yield _linked_rows(rows.iloc[:last].reset_index(drop=True), test)
        if waiting is not None and len(waiting):
            yield _linked_rows(waiting, test)

    return dealt.repartition("task").sortWithinPartitions("task", "id").mapInPandas(
        compare, "id long, root long, links long")


def connected_components(links: DataFrame, purpose: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link to another.

    ``links`` has the long columns ``a`` and ``b``. Each turn first connects
    the larger neighbours of every node to its smallest one, then the smaller
    ones, until all components are stars; the number of turns grows with the
    logarithm of the longest chain. Every turn is staged in the shared folder.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    edges = keep(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                 .distinct(), purpose)
    before = state(edges)
    while before[0]:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).union(edges.select("low", "high"))
        smallest = both.groupBy("node").agg(F.min("next").alias("least_next"))
        large = (both.where("next > node").join(smallest, "node")
                 .select(F.col("next").alias("high"), F.least("node", "least_next").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        joined = large.join(lowest, "high")
        small = joined.select(F.explode(F.array(
            F.struct(F.col("high"), F.col("lowest").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("lowest").alias("low")))).alias("e")).select("e.*")
        edges = keep(small.where("high != low").distinct(), purpose)
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
