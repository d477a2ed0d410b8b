"""Hard negatives: vectors of another label that lie almost as close to an anchor as its positives.

Scores are inner products of integers, so they are exact and ties are well defined.
Most pairs never get there. Every vector is stored as a few one-bit codes: it is
rotated, the signs of its components are kept together with how well they align
with it, and what they leave over is coded in the same way once more. An anchor's
inner product with a code is a handful of bit counts. By Cauchy-Schwarz the part
that no code covers adds at most the product of two lengths, which gives an interval
that surely holds the score. Only pairs whose interval can still reach the best
ones are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesladder.llm.tables import keep

SCALE = 256
CODES = 4
PLANES = 6  # bits for each component of an anchor
SEED = 23
PART_ROWS = 16_384  # rows that a task holds while anchors pass by
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 64, 4_096
POSITIVES = NEGATIVES = 5
LEAST_PERCENT = 80
LARGEST = 2 ** 63 - 1

VECTOR = "row long, vec_id long, label long, size int, vector binary, bits binary, lengths binary"


def rotations(size: int) -> list[np.ndarray]:
    """One random rotation for each code; the same ones for all vectors of a size."""
    rng = np.random.default_rng((SEED, size))
    return [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(CODES)]


def packed(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    data = np.packbits(signs, axis=-1)
    room = -data.shape[-1] % 8
    return np.ascontiguousarray(np.pad(data, [(0, 0)] * (data.ndim - 1) + [(0, room)])).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits (rows, codes, words), and for each row its alignment with every code and the length of the rest."""
    size = vectors.shape[1]
    left, bits, lengths = vectors, [], []
    for turn in rotations(size):
        left = left @ turn
        plus = left > 0
        aligned = np.abs(left).sum(axis=1) / np.sqrt(max(1, size))
        left = left - np.where(plus, 1, -1) * (aligned / np.sqrt(max(1, size)))[:, None]
        bits.append(packed(plus))
        lengths.append(aligned)
    return np.stack(bits, axis=1), np.stack([*lengths, np.linalg.norm(left, axis=1)], axis=1)


@dataclass
class Vectors:
    """Some rows: numbers and labels, integer components, codes, and where given the windows that scores must lie in."""

    row: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    bits: np.ndarray
    lengths: np.ndarray
    least: np.ndarray | None = None
    most: np.ndarray | None = None

    def __getitem__(self, which) -> Vectors:
        return Vectors(*(None if v is None else v[which] for v in vars(self).values()))

    @staticmethod
    def of(rows: pd.DataFrame, windows: bool) -> Vectors:
        def unpack(column: str, kind: type, *shape: int) -> np.ndarray:
            return np.frombuffer(b"".join(rows[column]), kind).reshape(len(rows), *shape)

        size = int(rows["size"].iloc[0])
        return Vectors(rows["row"].to_numpy(), rows["vec_id"].to_numpy(), rows["label"].to_numpy(), unpack("vector", np.float64, size),
                       unpack("bits", np.uint64, CODES, -(-size // 64)), unpack("lengths", np.float64, CODES + 1),
                       np.stack(rows["least"].to_numpy()) if windows else None, np.stack(rows["most"].to_numpy()) if windows else None)


def score_intervals(anchors: Vectors, rows: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Bounds on the inner product of every anchor with every row, from bit counts alone."""
    size = anchors.vector.shape[1]
    estimate = np.zeros((len(anchors.row), len(rows.row)))
    doubt = np.zeros_like(estimate)
    turned = anchors.vector
    norm = np.linalg.norm(turned, axis=1)
    for code, turn in enumerate(rotations(size)):
        turned = turned @ turn
        low = turned.min(axis=1, initial=0)
        step = np.maximum((turned.max(axis=1, initial=0) - low) / (2 ** PLANES - 1), 1e-300)
        level = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
        rough = low[:, None] + step[:, None] * level
        words = rows.bits[:, code]
        plus = np.zeros(estimate.shape, np.int64)  # sum of the levels where the code is +1
        for plane in range(PLANES):
            mine = packed((level >> plane & 1).astype(bool))
            for word in range(words.shape[1]):
                plus += np.bitwise_count(mine[:, word, None] & words[None, :, word]).astype(np.int64) << plane
        ones = np.bitwise_count(words).sum(axis=1, dtype=np.int64)
        inner = 2 * (low[:, None] * ones + step[:, None] * plus) - rough.sum(axis=1)[:, None]
        estimate += rows.lengths[:, code] * inner / np.sqrt(max(1, size))
        doubt += np.linalg.norm(turned - rough, axis=1)[:, None] * rows.lengths[:, code]
    doubt += norm[:, None] * rows.lengths[:, CODES]
    doubt += 1e-9 * norm[:, None] * rows.lengths.sum(axis=1) + 1e-6  # rounding
    return estimate - doubt, estimate + doubt


def integer_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of two equally long lists of integer vectors; beyond 64 bits the nearest 64-bit number."""
    if len(a) == 0 or np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2.0 ** 53:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    exact = (sum(int(x) * int(y) for x, y in zip(p, q)) for p, q in zip(a.tolist(), b.tolist()))
    return np.array([max(-LARGEST, min(LARGEST, s)) for s in exact], np.int64)


def first_of_each(slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray, row: np.ndarray, best: int) -> np.ndarray:
    """Positions of the ``best`` highest scores of every slot, ties by vec_id."""
    order = np.lexsort((row, vec_id, -score, slot))
    slots = slot[order]
    starts = np.searchsorted(slots, slots)
    return order[np.arange(len(order)) - starts < best]


def search(anchors: Vectors, rows: Vectors, same_label: bool, best: int) -> pd.DataFrame:
    """For each window of each anchor, the ``best`` highest scores in it among rows of the same label, or of others."""
    windows = anchors.least.shape[1]
    found = tuple(np.empty(0, np.int64) for _ in range(4))  # slot (anchor and window), score, vec_id, row
    bar = np.full((len(anchors.row), windows), -np.inf)  # the score to reach once enough were found
    for at in range(0, len(rows.row), ROWS_AT_ONCE):
        part = rows[at:at + ROWS_AT_ONCE]
        low, high = score_intervals(anchors, part)
        fits = ((anchors.label[:, None] == part.label) == same_label) & (anchors.row[:, None] != part.row)
        reach = np.zeros_like(fits)
        for w in range(windows):
            least, most = anchors.least[:, w, None], anchors.most[:, w, None]
            floor = np.maximum(least, bar[:, w, None])
            if len(part.row) >= best:
                sure = np.where(fits & (low >= least) & (high <= most), low, -np.inf)
                floor = np.maximum(floor, np.partition(sure, -best, axis=1)[:, -best, None])
            reach |= ~(high < floor) & ~(low > most)
        i, j = np.nonzero(reach & fits)
        score = integer_scores(anchors.vector[i], part.vector[j])
        for w in range(windows):
            inside = (score >= anchors.least[i, w]) & (score <= anchors.most[i, w])
            new = i[inside] * windows + w, score[inside], part.vec_id[j[inside]], part.row[j[inside]]
            found = tuple(np.concatenate(pair) for pair in zip(found, new))
        kept = first_of_each(*found, best)
        found = tuple(column[kept] for column in found)
        slots, counts = np.unique(found[0], return_counts=True)
        full = slots[counts == best]
        bar.reshape(-1)[full] = found[1][np.searchsorted(found[0], full, side="right") - 1]
    slot, score, vec_id, row = found
    return pd.DataFrame({"anchor": anchors.row[slot // windows], "window": slot % windows, "score": score, "vec_id": vec_id, "row": row})


def search_all(anchors: DataFrame, rows: DataFrame, parts: int, same_label: bool, best: int) -> DataFrame:
    """:func:`search` of all anchors in all rows: ``anchor``, ``window``, ``score``, ``vec_id``, ``row`` and ``rank``.

    Rows are dealt into parts of bounded size. Every part has its task, which
    holds its rows and lets the anchors pass by.
    """
    columns = [part.split()[0] for part in VECTOR.split(", ")]
    nothing = F.lit(None).cast("array<long>")
    held = rows.select(*columns, nothing.alias("least"), nothing.alias("most"), F.lit(0).alias("passing"),
                       F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("part"))
    passing = anchors.select(*columns, "least", "most", F.lit(1).alias("passing"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, waiting, known = None, [], None
        for batch in batches:
            for (size, part, moving), run in batch.groupby(["size", "part", "passing"]):
                if (size, part) != key:
                    key, waiting, known = (size, part), [], None
                if not moving:
                    waiting.append(run)
                    continue
                if known is None and waiting:
                    known, waiting = Vectors.of(pd.concat(waiting), windows=False), []
                for at in range(0, len(run) if known else 0, ANCHORS_AT_ONCE):
                    yield search(Vectors.of(run.iloc[at:at + ANCHORS_AT_ONCE], windows=True), known, same_label, best)

    dealt = held.unionByName(passing).repartition("size", "part").sortWithinPartitions("size", "part", "passing")
    found = dealt.mapInPandas(look_up, "anchor long, window int, score long, vec_id long, row long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def coded_vectors(vectors: DataFrame, anchor: Column) -> DataFrame:
    """The usable rows with a number of their own, integer components and codes; ``anchor`` marks the anchors."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float(np.finfo(float).max) / SCALE))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(anchor, F.lit(False)).alias("anchor"))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].str.len()):
                whole = np.floor(SCALE * np.stack(rows["embedding"].to_numpy()).astype(float))
                bits, lengths = encode(whole)
                yield pd.DataFrame({
                    "row": rows["row"], "vec_id": rows["vec_id"], "label": rows["label"], "size": size, "vector": [v.tobytes() for v in whole],
                    "bits": [b.tobytes() for b in bits], "lengths": [x.tobytes() for x in lengths], "anchor": rows["anchor"]})

    return keep(usable.mapInPandas(code, VECTOR + ", anchor boolean"), "coded-vectors")


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels that don't beat the positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchor`` is a condition on
    them. Components become floor(256 * x), and a score is the inner product of two
    such vectors. An anchor's positives are the ``positives`` highest-scoring other
    rows of its label. A negative scores at least ``least_percent`` of the positive's
    score and at most as much. Ties go to the smaller vec_id.

    Rows without an id, a label or a vector, or with a component that is NULL or not
    finite, take no part; vectors of different lengths aren't compared. Rows that
    repeat a vec_id are rows of their own. An empty table gives an empty result.
    """
    rows = coded_vectors(vectors, anchor)
    parts = max(1, -(-rows.count() // PART_ROWS))
    anchors = rows.where("anchor")
    anything = anchors.withColumns({"least": F.array(F.lit(-LARGEST)), "most": F.array(F.lit(LARGEST))})
    best = keep(search_all(anything, rows, parts, True, positives).select(
        "anchor", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Window i of an anchor belongs to its positive i. No row lies in the window of a negative score or of a missing positive.
    windows = best.groupBy(F.col("anchor").alias("row")).agg(F.map_from_entries(F.collect_list(F.struct("window", "positive_score"))).alias("best"))
    asked = anchors.join(windows, "row").withColumn("scores", F.expr(f"transform(sequence(0, {positives - 1}), i -> try_element_at(best, i))")).withColumns({
        "least": F.expr(f"transform(scores, s -> if(s >= 0, ({least_percent} * cast(s as decimal(20)) + 99) div 100, {LARGEST}))"),
        "most": F.expr(f"transform(scores, s -> coalesce(s, {-LARGEST}))")})
    found = search_all(asked, rows, parts, False, negatives)
    return (found.join(best, ["anchor", "window"]).join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
