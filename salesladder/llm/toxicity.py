"""Toxicity by the nearest labelled examples.

A text is compared with labelled examples by the cosine of their TF-IDF vectors,
and the closest ones vote on its label, each with the square of its cosine. The
vocabulary holds the terms that point to toxic examples: whole words, and the
first letters of longer ones, so that unseen forms of a word are found too.

The examples lie in an inverted index whose postings are cut into blocks, each
with its largest weight. The maxima bound what any example of a block can reach,
so blocks are read from the highest bound down until no other can change the
result: the nearest examples are exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesladder.llm.tables import corpus_table, id_checksum, keep, sample_ids_by_group

TRAINING_ROWS = 6_000  # examples are drawn from at most so many labelled documents
MAX_TERMS = 4_096
STEMS = (5, 6)
NEIGHBOURS = 20
PRIOR_VOTES = 0.2  # weight of the chance that a text without telling terms is toxic, among the votes
BLOCK = 64
THRESHOLD = 0.7
FOLDS, HELD_OUT = 3, 1
EVIDENCE = 3

_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> Counter:
    """How often each word stands in a text, in lower case; anything but a letter ends a word."""
    counts = Counter((text or "").lower().split())
    for token in [t for t in counts if not t.isalpha()]:
        times = counts.pop(token)
        for word in _WORD.findall(token):
            counts[word] += times
    return counts


def terms(counts: Counter) -> Counter:
    """The words, and the beginnings of longer ones, marked ``*``."""
    found = Counter(counts)
    for word, times in counts.items():
        for size in STEMS:
            if len(word) > size:
                found[word[:size] + "*"] += times
    return found


@dataclass
class ExampleIndex:
    """Inverted index over labelled examples.

    ``idf`` holds the vocabulary's weights; ``examples`` has for each example its
    doc_id, its label and its terms with their counts. ``class_weights`` undo the
    shares in which the labels were sampled, and ``prior`` is the chance that a text
    without any term of the vocabulary is toxic.
    """

    idf: dict[str, float]
    examples: list[tuple[int, int, dict[str, int]]]
    class_weights: tuple[float, float] = (1.0, 1.0)
    prior: float = 0.5
    number: dict[str, int] = field(init=False)

    def __post_init__(self) -> None:
        self.number = {t: i for i, t in enumerate(self.idf)}
        self.stems = {t[:-1]: i for t, i in self.number.items() if t.endswith("*")}
        self.weights = np.array(list(self.idf.values()), float)
        vectors = [(doc_id, label, *self.vector({self.number[t]: n for t, n in counts.items()})) for doc_id, label, counts in self.examples]
        # Examples with the same leading term lie together, which makes the blocks' bounds tight.
        vectors = sorted((v for v in vectors if len(v[2])), key=lambda v: (int(v[2][v[3].argmax()]), v[0]))
        self.ids = np.array([v[0] for v in vectors], np.int64)
        self.labels = np.array([v[1] for v in vectors], np.int64)
        self.votes = np.array(self.class_weights)[self.labels] if vectors else np.empty(0)
        blocks = -(-len(vectors) // BLOCK)
        self.place = np.zeros((len(self.idf), blocks), np.int32)  # where the postings of a term and block lie; 0: it has none
        postings = [np.zeros(BLOCK)]
        for at, (_, _, index, value) in enumerate(vectors):
            block, inside = divmod(at, BLOCK)
            for term, weight in zip(index, value):
                if not self.place[term, block]:
                    self.place[term, block] = len(postings)
                    postings.append(np.zeros(BLOCK))
                postings[self.place[term, block]][inside] = weight
        self.postings = np.stack(postings)
        self.block_max = self.postings.max(axis=1)[self.place]

    def known_terms(self, text: str | None) -> dict[int, int]:
        """Numbers and counts of the vocabulary's terms in a text."""
        found: dict[int, int] = {}
        for word, times in words(text).items():
            if word in self.number:
                found[self.number[word]] = times
            for size in STEMS:
                stem = self.stems.get(word[:size])
                if stem is not None and len(word) > size:
                    found[stem] = found.get(stem, 0) + times
        return found

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and TF-IDF weights of length 1; both empty without a term of the vocabulary."""
        index = np.array(sorted(counts), np.int64)
        value = self.weights[index] * (1 + np.log([counts[i] for i in index.tolist()]))
        return index, value / np.linalg.norm(value) if len(index) else value

    def nearest(self, index: np.ndarray, value: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` closest examples with a term in common; of equal ones the first."""
        bounds = value @ self.block_max[index]
        best, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            # The slack covers that both sums are rounded.
            if bounds[block] <= 0 or (len(best) == k and bounds[block] < cosines[-1] - 1e-9):
                break
            found = value @ self.postings[self.place[index, block]]
            hit = np.flatnonzero(found > 0)
            best, cosines = np.concatenate([best, hit + block * BLOCK]), np.concatenate([cosines, found[hit]])
            order = np.lexsort((best, -cosines))[:k]
            best, cosines = best[order], cosines[order]
        return best, cosines

    def score(self, text: str | None) -> tuple[float, list[int], list[float]]:
        """Chance that a text is toxic, with the doc_ids and cosines of its closest examples."""
        index, value = self.vector(self.known_terms(text))
        best, cosines = self.nearest(index, value)
        votes = cosines ** 2 * self.votes[best]
        chance = (PRIOR_VOTES * self.prior + votes @ self.labels[best]) / (PRIOR_VOTES + votes.sum())
        return float(chance), self.ids[best[:EVIDENCE]].tolist(), cosines[:EVIDENCE].tolist()


def _surprise(toxic: Column, clean: Column, share: float) -> Column:
    """Likelihood-ratio statistic of a term that ``toxic`` and ``clean`` examples hold, against the overall ``share``."""
    def part(count: Column, expected: float) -> Column:
        return F.when(count > 0, count * F.log(count / ((toxic + clean) * expected))).otherwise(0.0)

    return 2 * (part(toxic, share) + part(clean, 1 - share))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> ExampleIndex:
    """Index at most ``limit`` labelled documents outside the held-out fold, as many toxic as clean ones if there are enough.

    A term joins the vocabulary when toxic examples hold it more often than chance
    explains: less than one of all terms would get in by accident. Documents
    without a label, with a NULL label or with contradicting labels are not learned from.
    """
    known = (labels.where("doc_id is not null and toxic is not null").where(id_checksum(F.col("doc_id")) % FOLDS != HELD_OUT)
             .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
             .where("toxic = most").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic")))
    all_of = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    overall = (all_of.get(1, 0) + 1) / (sum(all_of.values()) + 2)
    if len(all_of) < 2:
        return ExampleIndex({}, [], prior=overall)

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [terms(words(t)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "terms": [list(c) for c in found], "counts": [list(c.values()) for c in found]})

    chosen = F.broadcast(sample_ids_by_group(known, "doc_id", "toxic", limit))  # bounded by ``limit``
    examples = keep(docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"]).mapInPandas(
        count_terms, "doc_id long, toxic int, terms array<string>, counts array<int>"), "toxicity-examples")
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ExampleIndex({}, [], prior=overall)
    total = sum(sizes.values())
    held = examples.select("doc_id", "toxic", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select(
        "doc_id", "toxic", F.col("t.terms").alias("term"), F.col("t.counts").alias("times"))
    spread = held.groupBy("term").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
    share = sizes[1] / total
    chance = 2 * math.log(10 * max(1, spread.count()))
    telling = (spread.where(F.col("in_toxic") > share * (F.col("in_toxic") + F.col("in_clean")))
               .withColumn("surprise", _surprise(F.col("in_toxic"), F.col("in_clean"), share)).where(F.col("surprise") > chance)
               .orderBy(F.desc("surprise"), "term").limit(MAX_TERMS).select("term", (F.col("in_toxic") + F.col("in_clean")).alias("df")).collect())
    idf = {r["term"]: 1 + math.log((total + 1) / (r["df"] + 1)) for r in telling}
    rows = held.where(F.col("term").isin(list(idf))).groupBy("doc_id", "toxic").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "times"))).alias("counts")).collect()
    weights = tuple((all_of[c] / sum(all_of.values())) / (sizes[c] / total) for c in (0, 1))
    clean, toxic = (weights[c] * (sizes[c] - sum(r["toxic"] == c for r in rows)) for c in (0, 1))  # examples without a term
    return ExampleIndex(idf, [(r["doc_id"], r["toxic"], r["counts"]) for r in rows], weights, (toxic + overall) / (toxic + clean + 1))


def toxicity(index: ExampleIndex, text: Column) -> Column:
    """A struct for every text: ``score``, and the closest examples as ``examples`` (doc_ids) and ``cosines``."""
    shared = SparkSession.active().sparkContext.broadcast(index)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            yield pd.DataFrame([known.score(t) for t in texts], columns=["score", "examples", "cosines"])

    return F.pandas_udf(score, "score double, examples array<long>, cosines array<double>")(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.7), and the closest examples as evidence.

    NULL and empty texts score like others without a telling term: the share of toxic
    documents among such examples. Repeated rows are scored alike; without labels of
    both kinds all scores are equal.
    """
    found = docs.select("doc_id", toxicity(train(docs, labels), F.col("text")).alias("t"))
    return found.select("doc_id", (id_checksum(F.col("doc_id")) % FOLDS == HELD_OUT).alias("held_out"), F.col("t.score").alias("score"),
                        (F.col("t.score") >= THRESHOLD).cast("int").alias("predicted"), "t.examples", "t.cosines")


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from the labels beside them."""
    scored = score_toxicity(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")
