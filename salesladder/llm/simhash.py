"""SimHash near-duplicates found by multi-index hashing.

A fingerprint of 64 bits is cut into three segments. If two fingerprints differ
in at most four bits, the first or second segment differs in at most one bit or
the third is equal. Each fingerprint therefore probes the Hamming ball of radius
1 around its first two segments and the exact third one. Of two segments that
differ in one bit, one has a 0 there, so it is enough to turn zeros into ones.
Rows that meet under a segment value are checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from salesladder.llm.linking import connected_components, link_within_keys
from salesladder.llm.tables import corpus_table, keep

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# First bit and number of bits of each segment, and how many of its bits may differ in a probe.
SEGMENTS = ((0, 22, 1), (22, 21, 1), (43, 21, 0))


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingles' hashes.

    A-Z are lowered; words are runs without ASCII white space. A text of fewer
    words is one shingle; NULL and texts without words give 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(tokens) - words + 1)
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 65536):  # bounded memory on very long texts
        a = starts[at:min(at + 65536, n)].tolist()
        b = ends[min(words, len(tokens)) - 1:][at:at + len(a)].tolist()
        hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in zip(a, b)], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


@F.pandas_udf(LongType())
def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column form of ``text_fingerprint``."""
    for batch in texts:
        yield pd.Series([text_fingerprint(t) for t in batch], dtype="int64")


def _segment(fingerprint: Column, first: int, bits: int) -> Column:
    return F.shiftrightunsigned(fingerprint, 64 - first - bits).bitwiseAND(F.lit((1 << bits) - 1))


def _ball(table: int, value: Column, bits: int) -> Column:
    """Keys of the values that turn one zero of ``value`` into a one."""
    zeros = F.filter(F.array(*[F.lit(1 << k) for k in range(bits)]), lambda bit: value.bitwiseAND(bit) == 0)
    return F.transform(zeros, lambda bit: F.xxhash64(F.lit(table), value.bitwiseOR(bit)))


def _near(rows: pd.DataFrame) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    prints = rows["id"].to_numpy().view(np.uint64)
    return lambda a, b: np.bitwise_count(prints[a] ^ prints[b]) <= MAX_BITS


def group_fingerprints(prints: DataFrame) -> DataFrame:
    """``node`` and ``component`` for each distinct ``fingerprint`` within 4 bits of another one."""
    distinct = keep(prints.select(F.col("fingerprint").alias("id")).distinct(), "simhash-distinct")
    tables, probes = [], []
    for i, (first, bits, radius) in enumerate(SEGMENTS):
        value = _segment(F.col("id"), first, bits)
        tables.append(F.xxhash64(F.lit(i), value))
        if radius:
            probes.append(_ball(i, value, bits))
    table = distinct.select("id", F.explode(F.array(*tables)).alias("key"))
    probe = distinct.select("id", F.explode(F.concat(*probes)).alias("key"))
    met = probe.join(table.select("key").distinct(), "key", "left_semi").select("id", "key")
    members = table.union(met).withColumn("weight", F.lit(1).cast("long"))
    links = link_within_keys(members, _near)
    return connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), "simhash-links")


def _with_lowest(prints: DataFrame) -> DataFrame:
    """``place`` and ``fingerprint`` of every row with ``lowest``, the smallest place in its group."""
    groups = group_fingerprints(prints)
    # Copies are summed up by fingerprint before groups are formed.
    first = prints.groupBy("fingerprint").agg(F.min("place").alias("first"))
    named = first.join(groups, first.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first").alias("lowest"))
    return prints.join(named.join(lowest, "component").select("fingerprint", "lowest"), "fingerprint")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id: the smallest doc_id reachable over links of up to 4 bits.

    Texts without words share fingerprint 0 and are linked like any other.
    Repeated rows give repeated results. A NULL doc_id never names a group, so
    the component_id is NULL only where a group has no other.
    """
    prints = keep(docs.select(F.col("doc_id").alias("place"), fingerprints("text").alias("fingerprint")), "simhash-prints")
    return _with_lowest(prints).select(
        F.col("place").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("lowest").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with the columns it came with.

    Rows are told apart by doc_id and text, so unlike texts under one doc_id all
    stay, and of repeated rows the first. Documents without a doc_id
    all stay, as nothing tells them apart.
    """
    name = "copy_number"
    while name in docs.columns:
        name += "_"
    place = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    prints = keep(docs.select(place.alias("place"), fingerprints("text").alias("fingerprint")), "simhash-prints")
    surplus = _with_lowest(prints).where("place != lowest").select("place.*").distinct()
    copies = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return (docs.join(surplus, (docs["doc_id"] == surplus["doc_id"]) & (F.xxhash64(docs["text"]) == surplus["text_hash"]), "left_anti")
            .withColumn(name, F.row_number().over(copies))
            .where((F.col(name) == 1) | F.col("doc_id").isNull()).drop(name))


def near_duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups over all documents."""
    return near_duplicate_groups(corpus_table(spark, folder, "documents"))
