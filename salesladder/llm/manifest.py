"""Merkle manifest of a table: one root digest for all rows, and a proof for each row.

The rows of a partition (for example a language) are leaves in ascending order.
Every eight consecutive nodes are hashed to their parent until one is left, the
partition's root; the partitions' roots lead to the manifest's root likewise.

Trees are built in segments aligned to whole subtrees. The builder of a segment
appends each node to its log as soon as the node is complete, children before
their parent, so it never holds more than one open run for each level. The place
of any node in that log follows from the sizes of the subtrees before it, which is
how proofs find siblings without an index. The tops of the segments are the leaves
of the next, 512 times smaller, round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesladder.llm.tables import keep
from salesladder.operators.dimensions import bounded_broadcast

ARITY = 8
SEGMENT_LEVELS = 3
SEGMENT = ARITY ** SEGMENT_LEVELS

PATHS = "tree string, rank long, before array<string>, after array<string>, root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field_text(value: Column) -> Column:
    """A value as the digests see it: ``-`` for NULL, else its length in UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row's fields; lengths before the values keep neighbouring fields apart."""
    return F.sha2(F.concat(*map(field_text, fields)).cast("binary"), 256)


def tree_height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // ARITY), height + 1
    return height


def completion_log(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes of a segment in the order in which they are complete."""
    log, runs = [], [[] for _ in range(height)]
    for i, node in enumerate(leaves):
        log.append(node)
        for run in runs:
            run.append(node)
            if len(run) < ARITY and i < len(leaves) - 1:
                break
            node = digest("".join(run))
            run.clear()
            log.append(node)
    return log


def log_position(level: int, index: int, leaves: int, height: int) -> int:
    """Where node ``index`` of a level stands in the completion log of a segment.

    Complete by then are the nodes over the leaves up to its last one, on its own
    level and below, and the higher nodes whose leaves all lie before it.
    """
    end = min((index + 1) * ARITY ** level, leaves)
    below = sum(-(-end // ARITY ** h) for h in range(level + 1))
    return below + sum(index // ARITY ** (h - level) for h in range(level + 1, height + 1)) - 1


def siblings(log: Sequence[str], leaf: int, leaves: int, height: int) -> tuple[list[str], list[str]]:
    """For each level of a segment, the digests left and right of a leaf's ancestor in its run, joined."""
    before, after = [], []
    for level in range(height):
        index = leaf // ARITY ** level
        first = index - index % ARITY
        last = min(first + ARITY, -(-leaves // ARITY ** level))
        run = [log[log_position(level, i, leaves, height)] for i in range(first, last)]
        before.append("".join(run[:index - first]))
        after.append("".join(run[index - first + 1:]))
    return before, after


def fold(node: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The root that a node leads to with the given siblings."""
    for left, right in zip(before, after):
        node = digest(left + node + right)
    return node


def ranked(rows: DataFrame, tree: str, order: Sequence[str], purpose: str) -> DataFrame:
    """Add each row's ``rank`` (from 0) in its tree and the tree's ``size``; no task holds a whole tree.

    Rows are dealt out by range; only the number of rows of each tree in each range is added up.
    """
    placed = keep(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                  .withColumn("place", F.monotonically_increasing_id()), purpose).withColumn("part", F.shiftright("place", 33))
    runs = placed.groupBy(tree, "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(tree)
    runs = runs.select(tree, "part", (F.sum("rows").over(whole.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
                       F.sum("rows").over(whole).alias("size"))
    return placed.join(runs, [tree, "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _height(size: int) -> int:
    """Levels that a segment adds: all of a small tree, the lowest ones of a large one."""
    return tree_height(size) if size <= SEGMENT else SEGMENT_LEVELS


def segments(nodes: DataFrame, purpose: str) -> DataFrame:
    """The completion log of every segment, with the path from its top to the root of its tree.

    ``nodes`` has ``tree``, ``rank``, ``size`` and ``digest``. Returns ``tree``,
    ``segment``, ``log``, ``before`` and ``after`` (one entry for each level above
    the segment) and ``root``.
    """
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank")
        size = int(rows["size"].iloc[0])
        log = completion_log(rows["digest"].tolist(), _height(size))
        return pd.DataFrame({"tree": [rows["tree"].iloc[0]], "segment": [int(rows["rank"].iloc[0]) // SEGMENT], "size": [size], "log": [log]})

    built = keep(nodes.groupBy("tree", F.floor(F.col("rank") / SEGMENT).alias("segment")).applyInPandas(
        build, "tree string, segment long, size long, log array<string>"), purpose)
    top = F.element_at("log", -1)
    nothing = F.array().cast("array<string>")
    large = built.where(F.col("size") > SEGMENT)
    if large.isEmpty():
        return built.select("tree", "segment", "log", nothing.alias("before"), nothing.alias("after"), top.alias("root"))
    tops = large.select("tree", F.col("segment").alias("rank"), F.ceil(F.col("size") / SEGMENT).alias("size"), top.alias("digest"))
    above = paths(tops, segments(tops, purpose)).withColumnRenamed("rank", "segment")
    return built.join(above, ["tree", "segment"], "left").select(
        "tree", "segment", "log", F.coalesce("before", nothing).alias("before"), F.coalesce("after", nothing).alias("after"),
        F.coalesce("root", top).alias("root"))


def _with_segments(nodes: DataFrame, logs: DataFrame, each, schema: str) -> DataFrame:
    """Apply ``each(row, before, after, log)`` to every node, with its siblings up to the root and its segment's row of ``logs``."""
    def look_up(rows: pd.DataFrame, log: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(log):
            return pd.DataFrame(columns=names)
        segment = next(log.itertuples(index=False))
        upper_before, upper_after = list(segment.before), list(segment.after)
        height, out = _height(int(rows["size"].iloc[0])), []
        for row in rows.itertuples(index=False):
            before, after = siblings(segment.log, row.rank % SEGMENT, len(rows), height)
            out.append(each(row, before + upper_before, after + upper_after, segment))
        return pd.DataFrame(out, columns=names)

    names = [part.split()[0] for part in schema.split(", ")]
    keyed = nodes.withColumn("segment", F.floor(F.col("rank") / SEGMENT))
    return keyed.groupBy("tree", "segment").cogroup(logs.groupBy("tree", "segment")).applyInPandas(look_up, schema)


def paths(nodes: DataFrame, logs: DataFrame) -> DataFrame:
    """The siblings of every node from its own level up, left and right ones apart, and its tree's root."""
    return _with_segments(nodes, logs, lambda row, before, after, segment: (row.tree, row.rank, before, after, segment.root), PATHS)


def build_manifest(rows: DataFrame, purpose: str = "manifest") -> DataFrame:
    """The logs of all segments of all trees, joined to one root.

    ``rows`` has ``tree``, ``rank``, ``size`` and ``digest``. Trees are ordered by
    name. Returns what :func:`segments` does, with paths up to the common root and
    each tree's own root as ``subroot``.
    """
    logs = segments(rows, purpose)
    subroots = logs.groupBy("tree").agg(F.min("root").alias("digest"))
    tops = ranked(subroots.withColumn("all", F.lit("")), "all", ["tree"], purpose).select(
        F.col("all").alias("tree"), "rank", "size", "digest", F.col("tree").alias("name"))
    upper = tops.select("name", "rank").join(paths(tops.drop("name"), segments(tops.drop("name"), purpose)), "rank").select(
        F.col("name").alias("tree"), F.col("before").alias("more_before"), F.col("after").alias("more_after"), F.col("root").alias("top"))
    # One row for each tree. A join by shuffle would bring all segments of a large tree to one task.
    return keep(logs.join(bounded_broadcast(keep(upper, purpose)), "tree").select(
        "tree", "segment", "log", F.concat("before", "more_before").alias("before"), F.concat("after", "more_after").alias("after"),
        F.col("root").alias("subroot"), F.col("top").alias("root")), purpose)


def verify_rows(rows: DataFrame, fields: Sequence[str], partition: str, key: str, received: dict[str, Column] | None = None) -> DataFrame:
    """Put ``rows`` in a manifest, and check each against what was received of it.

    ``fields`` are hashed in the given order; ``partition`` names the column that
    parts the trees (NULL first) and ``key`` the one that orders their leaves.
    ``received`` gives other values for some fields, as they arrived elsewhere; a
    row is verified when these, folded with the siblings from the manifest, lead to
    its root. Returns the key, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest
    of all siblings, from the leaf's level up), ``folded_root`` and ``verified``.
    NULL values are told from empty ones. Rows that repeat a key are leaves of their
    own, ordered by digest. An empty table gives an empty result.
    """
    arrived = [(received or {}).get(name, F.col(name)) for name in fields]
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
        leaf_digest([F.col(name) for name in fields]).alias("digest"), leaf_digest(arrived).alias("arrived"))
    # As text, since a column with NULLs would reach Python as floating point.
    nodes = ranked(leaves, "tree", ["key", "digest", "arrived"], "manifest-leaves").withColumn("key", F.col("key").cast("string"))
    manifest = build_manifest(nodes.select("tree", "rank", "size", "digest"))
    kind = rows.schema[key].dataType.simpleString()

    def check(row, before: list[str], after: list[str], segment) -> tuple:
        proof = digest("".join(left + right for left, right in zip(before, after)))
        return row.key, row.digest, segment.subroot, segment.root, proof, fold(row.arrived, before, after)

    checked = _with_segments(nodes, manifest, check, "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return checked.select(
        F.col("key").cast(kind).alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def verify_documents(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Manifest of documents by language, in ascending doc_id order; see :func:`verify_rows`."""
    return verify_rows(docs, ["doc_id", "source", "lang", "n_chars", "text"], "lang", "doc_id", received)
