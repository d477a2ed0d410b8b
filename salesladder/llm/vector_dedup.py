"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random normal (2-stable) directions, and the
quantised projections name a bucket in each of several tables. Vectors that
share a bucket are compared by exact cosine. With 8 projections of width 1.5 and
20 tables, a pair at cosine 0.93 shares a bucket with probability 0.97 and a pair
at 0.97 with over 0.999.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesladder.llm.linking import connected_components, link_within_keys
from salesladder.llm.tables import corpus_table, keep

MIN_COSINE = 0.93
TABLES = 20
PROJECTIONS = 8
WIDTH = 1.5
SEED = 11


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def bucket_keys(units: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each vector and table; vectors of another label or size never share one."""
    size = units.shape[1]
    rng = np.random.default_rng((SEED, size))
    directions = rng.normal(size=(size, TABLES * PROJECTIONS))
    shifts = rng.uniform(0, WIDTH, TABLES * PROJECTIONS)
    factors = rng.integers(1, 2**62, (TABLES, PROJECTIONS + 2)) | 1
    cells = np.floor((units @ directions + shifts) / WIDTH).astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
    mixed = (cells * factors[:, :PROJECTIONS]).sum(axis=2) + labels[:, None] * factors[:, -2] + factors[:, -1]
    mixed ^= mixed >> 31
    return mixed * 0x1B873593CC9E2D51


def _hash_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, rows in batch.groupby(batch["embedding"].str.len()):
            units = unit_rows(np.stack(rows["embedding"].to_numpy()).astype(float))
            keys = bucket_keys(units, rows["label"].to_numpy(dtype=np.int64))
            yield pd.DataFrame({"id": rows["id"].to_numpy(), "weight": rows["weight"].to_numpy(), "keys": list(keys),
                                "unit": [u.tobytes() for u in units]})


def _close(rows: pd.DataFrame) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    key, keys = rows["key"].to_numpy(), np.stack(rows["keys"].to_numpy())
    units = [np.frombuffer(u) for u in rows["unit"]]
    width = max(map(len, units))
    units = np.stack([np.pad(u, (0, width - len(u))) for u in units])

    def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = np.zeros(len(a), bool)
        for at in range(0, len(a), 20_000):
            i, j = a[at:at + 20_000], b[at:at + 20_000]
            close = np.einsum("ij,ij->i", units[i], units[j]) >= MIN_COSINE
            i, j, near = i[close], j[close], np.flatnonzero(close)
            # A pair that meets in several tables counts in the first of them.
            first = (keys[i] == keys[j]).argmax(axis=1)
            out[at + near[keys[i, first] == key[i]]] = True
        return out

    return linked


def link_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every vector.

    Vectors link when their labels are equal and not NULL and their cosine is at
    least 0.93. NULL, empty and zero vectors and those with NULL or non-finite
    components link with nothing. Equal vectors, repeated rows included, are one
    vector with copies, each of which counts as a link. The component_id is the
    smallest vec_id reachable, itself included.
    """
    sound = (F.col("label").isNotNull() & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = keep(vectors.select("vec_id", F.when(sound, F.xxhash64("label", "embedding")).alias("h1"),
                               F.when(sound, F.xxhash64(F.lit(1), "embedding")).alias("h2"), "label",
                               F.when(sound, F.col("embedding")).alias("embedding")), "vectors")
    distinct = keep(rows.where("h1 is not null and vec_id is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")), "distinct-vectors")
    hashed = keep(distinct.select("id", "weight", F.col("label").cast("long").alias("label"), "embedding").mapInPandas(
        _hash_vectors, "id long, weight long, keys array<long>, unit binary"), "vector-buckets")
    members = hashed.select("id", "weight", F.explode("keys").alias("key"))
    links = keep(link_within_keys(members, _close, hashed.select("id", "keys", "unit")), "vector-links")
    partners = links.groupBy("id").agg(F.sum("links").alias("partners"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), "vector-groups")
    known = (distinct.select("h1", "h2", "id", "weight").join(partners, "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("h1", "h2", (F.col("weight") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.select("vec_id", "h1", "h2").join(known, ["h1", "h2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def link_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors of the embeddings table."""
    return link_vectors(corpus_table(spark, folder, "embeddings"))
