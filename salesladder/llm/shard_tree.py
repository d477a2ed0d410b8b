"""Sharding by a hierarchical weighted hash tree.

A row descends from region to rack to shard. At each level every child draws
``-ln(u) / weight`` with ``u`` hashed from the row's key and the child's name,
and the smallest draw wins, so a child gets rows in proportion to its weight. A
draw depends on no sibling: when a weight changes, rows move only into or out
of the subtree whose weight changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesladder.llm.tables import corpus_table

SLOT_BUCKETS = 1024
FIRST_SHARDS = 16


@dataclass(frozen=True)
class Node:
    """A region, a rack or, without children, a shard with its number and weight."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def regular_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 4, weights: dict[int, float] | None = None) -> Node:
    """Shards 0, 1, ... filled into racks and racks into regions; ``weights`` gives shards another weight than 1."""
    leaves = [Node(f"shard {i}", shard=i, own_weight=(weights or {}).get(i, 1.0)) for i in range(shards)]

    def fold(nodes: list[Node], per: int, kind: str) -> list[Node]:
        return [Node(f"{kind} {i // per}", tuple(nodes[i:i + per])) for i in range(0, len(nodes), per)]

    return Node("all", tuple(fold(fold(leaves, shards_per_rack, "rack"), racks_per_region, "region")))


def with_new_shard(tree: Node, weight: float = 1.0) -> Node:
    """The tree with one more shard in a region of its own: every row that moves goes to the new shard."""
    def leaves(node: Node) -> int:
        return sum(map(leaves, node.children)) if node.children else 1

    i = leaves(tree)
    leaf = Node(f"shard {i}", shard=i, own_weight=weight)
    return Node(tree.name, (*tree.children, Node(f"region of shard {i}", (Node(f"rack of shard {i}", (leaf,)),))))


def grown_tree(shards: int, first: int = FIRST_SHARDS) -> Node:
    """The tree of a dataset that was first dealt into ``first`` shards and then grew one by one; rows never move between old shards."""
    tree = regular_tree(min(shards, first))
    for _ in range(first, shards):
        tree = with_new_shard(tree)
    return tree


def shard_for(key: Column, tree: Node) -> Column:
    """Number of the shard that a row with this key belongs to; a NULL key counts as a key like any other."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_for(key, tree.children[0])
    draws = []
    for i, child in enumerate(tree.children):
        hashed = F.shiftrightunsigned(F.xxhash64(F.lit(child.name), key), 11)  # 53 bits
        uniform = (hashed.cast("double") + 0.5) / float(2**53)
        draws.append(F.struct((-F.ln(uniform) / child.weight).alias("draw"), F.lit(i).alias("child")))
    winner = F.least(*draws)["child"]
    chosen = F.when(winner == 0, shard_for(key, tree.children[0]))
    for i, child in enumerate(tree.children[1:], 1):
        chosen = chosen.when(winner == i, shard_for(key, child))
    return chosen


def number_within_shards(rows: DataFrame, buckets: int = SLOT_BUCKETS) -> DataFrame:
    """Add ``slot``: 0, 1, ... without a gap in each ``shard``.

    Rows are numbered inside hashed buckets of a shard, and each bucket starts
    where the ones before it end, so no task orders a whole shard. Rows equal in
    id, size and checksum are interchangeable.
    """
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)).cast("int"))
    counts = dealt.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("shard").alias("of_shard"), F.col("bucket").alias("of_bucket"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    numbered = dealt.withColumn("inside", F.row_number().over(inside) - 1)
    # At most shards x buckets rows.
    return (numbered.join(F.broadcast(starts), (F.col("shard") == F.col("of_shard")) & (F.col("bucket") == F.col("of_bucket")))
            .withColumn("slot", (F.col("start") + F.col("inside")).cast("long"))
            .drop("bucket", "of_shard", "of_bucket", "start", "inside"))


def assign_shards(docs: DataFrame, shards: int = FIRST_SHARDS, first: int = FIRST_SHARDS) -> DataFrame:
    """Place documents by ``doc_id`` alone and number them inside their shards.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; NULL text has none),
    text_crc32, law (``key``), shard, slot and grown_shard (the shard with one
    more; ``first`` shards was the dataset's first number). Repeated rows each get a slot; a NULL doc_id is placed like any other
    key; other columns are ignored.
    """
    tree = grown_tree(shards, min(shards, first))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text).cast("long").alias("text_crc32"), F.lit("key").alias("law"),
                       shard_for(F.col("doc_id"), tree).cast("int").alias("shard"),
                       shard_for(F.col("doc_id"), with_new_shard(tree)).cast("int").alias("grown_shard"))
    return number_within_shards(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def with_shard(docs: DataFrame, shards: int = FIRST_SHARDS, name: str = "shard") -> DataFrame:
    """``docs`` with the shard of each document; a column that already has this name is replaced."""
    return docs.withColumn(name, shard_for(F.col("doc_id"), grown_tree(shards)).cast("int"))


def assign_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards."""
    return assign_shards(corpus_table(spark, folder, "documents"))
