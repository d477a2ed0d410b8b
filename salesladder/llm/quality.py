"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Every document becomes a sparse vector x. Its score adds single weights and
low-rank pairwise interactions, sum_{i<j} <v_i, v_j> x_i x_j, computed in time
linear in the entries as half of |sum_i v_i x_i|^2 - sum_i |v_i x_i|^2.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from salesladder.llm.tables import corpus_table, id_checksum, sample_ids

WORD_BUCKETS = 1 << 15
STEPS = 12
FACTORS = 8
TRAINING_ROWS = 8_000  # the classifier is fitted on at most so many labelled documents
EPOCHS = 12
BATCH = 64
THRESHOLD = 0.3
FOLDS = 5

_LETTERS_LOWER = bytes(range(97, 123))
_LETTERS_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SPACES = b" \t\n\r\x0b\x0c"
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_PLAIN_MARKS = b".,;:'\"!?-()"
_RUN = re.compile(rb"([^\s])\1{2,}")


def _level(share: float) -> int:
    """A share between 0 and 1 as one of STEPS levels, finer near 0."""
    return min(STEPS - 1, int(STEPS * math.sqrt(max(0.0, min(1.0, share)))))


def structure_levels(text: str, n_chars: float | None) -> list[int]:
    """How a text is built, as one level for each statistic; the last one is the length that the metadata states."""
    data = text.encode("utf-8", "surrogatepass")
    size = max(1, len(data))

    def share(of: bytes) -> float:
        return (len(data) - len(data.translate(None, of))) / size

    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    upper, lower = share(_LETTERS_UPPER), share(_LETTERS_LOWER)
    return [
        _level(upper / max(1e-9, upper + lower)), _level(share(_DIGITS)), _level(share(_MARKS)),
        _level(share(_MARKS) - share(_PLAIN_MARKS)), _level(share(_SPACES)), _level(data.count(b"!") / n),
        _level(1 - len(set(words)) / n), _level(1 - len(set(lines)) / len(lines)),
        _level(sum(len(m.group()) for m in _RUN.finditer(data)) / size), min(STEPS - 1, int(len(data) / n)),
        min(STEPS - 1, int(math.log2(n))), min(STEPS - 1, int(math.log2(1 + n / len(lines)))),
        0 if n_chars is None or n_chars != n_chars else 1 + min(STEPS - 2, int(math.log2(1 + max(0, n_chars)) / 2)),
    ]


N_STATISTICS = len(structure_levels("", None))
N_FEATURES = WORD_BUCKETS + N_STATISTICS * STEPS


def features(text: str | None, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values; words and statistics each have length 1. NULL counts as empty text."""
    text = text or ""
    words = {zlib.crc32(w.encode("utf-8", "surrogatepass")) % WORD_BUCKETS for w in set(text.lower().split())}
    levels = [WORD_BUCKETS + i * STEPS + v for i, v in enumerate(structure_levels(text, n_chars))]
    index = np.array([*words, *levels], np.int64)
    value = np.full(len(index), 1 / math.sqrt(N_STATISTICS))
    value[:len(words)] = 1 / math.sqrt(max(1, len(words)))
    return index, value


@dataclass
class FactorisationMachine:
    """Bias, single weights and factors; ``margin`` is the log odds of a good document."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, index: np.ndarray, value: np.ndarray) -> float:
        part = self.factors[index] * value[:, None]
        total = part.sum(axis=0)
        return float(self.bias + self.weights[index] @ value + 0.5 * (total @ total - (part * part).sum()))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 5) -> FactorisationMachine:
    """Log-loss fit with AdaGrad. With labels of one class only (or none), the score is constant."""
    good = float(labels.sum())
    prior = (good + 1) / (len(labels) + 2)
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(math.log(prior / (1 - prior)), np.zeros(N_FEATURES), rng.normal(0, 0.05, (N_FEATURES, FACTORS)))
    if good in (0.0, float(len(labels))):
        model.factors[:] = 0
        return model
    seen_w, seen_v = np.full(N_FEATURES, 1e-2), np.full((N_FEATURES, FACTORS), 1e-2)
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            index = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen])
            counts = np.array([len(rows[i][0]) for i in chosen])
            first = np.cumsum(counts) - counts
            part = model.factors[index] * value[:, None]
            total = np.add.reduceat(part, first)
            margin = (model.bias + np.add.reduceat(model.weights[index] * value, first)
                      + 0.5 * ((total ** 2).sum(axis=1) - np.add.reduceat((part ** 2).sum(axis=1), first)))
            slope = np.repeat(1 / (1 + np.exp(-margin)) - labels[chosen], counts) / len(chosen)
            used, where = np.unique(index, return_inverse=True)
            grad_w = np.bincount(where, slope * value) + 1e-5 * model.weights[used]
            grad_v = 1e-5 * model.factors[used]
            pull = (slope * value)[:, None] * (np.repeat(total, counts, axis=0) - part)
            for f in range(FACTORS):
                grad_v[:, f] += np.bincount(where, pull[:, f])
            seen_w[used] += grad_w ** 2
            seen_v[used] += grad_v ** 2
            model.weights[used] -= 0.3 * grad_w / np.sqrt(seen_w[used])
            model.factors[used] -= 0.05 * grad_v / np.sqrt(seen_v[used])
    return model


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on labelled documents outside the held-out fold, at most ``limit`` of them.

    Documents without a label, with a NULL label or with contradicting labels
    are not learned from.
    """
    known = (labels.where("doc_id is not null and quality is not null").where(id_checksum(F.col("doc_id")) % FOLDS != 0)
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
             .where("quality = most").select("doc_id", "quality"))
    chosen = sample_ids(known, "doc_id", limit)  # bounded, so it can be broadcast
    texts = docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [features(t, n) for t, n in zip(batch["text"], batch["n_chars"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "index": [i.astype(np.int32).tobytes() for i, _ in pairs],
                                "value": [v.astype(np.float32).tobytes() for _, v in pairs]})

    rows = texts.mapInPandas(encode, "doc_id long, quality int, index binary, value binary").toPandas()
    rows = rows.sort_values(["doc_id", "index"]).drop_duplicates("doc_id")
    encoded = [(np.frombuffer(i, np.int32).astype(np.int64), np.frombuffer(v, np.float32).astype(float))
               for i, v in zip(rows["index"], rows["value"])]
    return fit(encoded, (rows["quality"].to_numpy(dtype=float) > 0).astype(float))


def quality_score(model: FactorisationMachine, text: Column, n_chars: Column) -> Column:
    """Probability that a text is good, for every row."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        machine = shared.value
        for texts, sizes in batches:
            margins = np.array([machine.margin(*features(t, n)) for t, n in zip(texts, sizes)], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -500, 500))))

    return F.pandas_udf(score, DoubleType())(text, n_chars.cast("double"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.3) for every document.

    NULL text is scored as empty text and a missing length as unknown; repeated
    rows are scored alike; without usable labels all scores are equal.
    """
    model = train(docs, labels)
    return (docs.select("doc_id", (id_checksum(F.col("doc_id")) % FOLDS == 0).alias("held_out"),
                        quality_score(model, F.col("text"), F.col("n_chars")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least 0.3, with the columns they came with."""
    name = "quality_score"
    while name in docs.columns:
        name += "_"
    model = train(docs, labels)
    return docs.withColumn(name, quality_score(model, F.col("text"), F.col("n_chars"))).where(F.col(name) >= THRESHOLD).drop(name)


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the classifier learned from the labels beside them."""
    return score_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
