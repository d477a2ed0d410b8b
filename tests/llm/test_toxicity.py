"""Nearest labelled examples against brute force, and held-out accuracy, on texts made up for the test.

"grolm" and "vask" stand in for insults; all other words mean nothing.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from salesladder.llm import toxicity as tx

DOCS = "doc_id long, text string, score string, toxic string"
LABELS = "doc_id long, toxic int, text string"


def made_up_texts(n=900, seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    docs, labels = [], []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.choice([8, 40, 300]))]
        toxic = i % 6 == 0
        if toxic:
            for _ in range(rng.randint(1, 4)):
                text[rng.randrange(len(text))] = rng.choice(["Grolm", "grolm!", "vaskor" + rng.choice(words), "vaskor" + rng.choice(words)])
        docs.append((i, " ".join(text), "x", "x"))
        if i % 4:
            labels.append((i, int(toxic), "x"))
    docs += [(n, None, None, None), (n + 1, "", "x", "x"), (n + 2, "12 !?", "x", "x"), docs[7], (n + 3, "grolm " * 50_000, "x", "x")]
    labels += [(None, 1, "x"), (5, None, "x"), (7, 0, "x"), (7, 1, "x"), (10 * n, 1, "x")]
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = made_up_texts()
    scored = tx.score_toxicity(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert sorted(r["doc_id"] for r in scored) == sorted(d[0] for d in docs)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in scored)
    held = [r for r in scored if r["held_out"] and r["doc_id"] < 900]
    toxic = [r["doc_id"] % 6 == 0 for r in held]
    assert np.mean([r["predicted"] == t for r, t in zip(held, toxic)]) > 0.98
    # A score is a chance: what was labelled toxic agrees with the mean score.
    assert abs(np.mean([r["score"] for r in held]) - np.mean(toxic)) < 0.03
    of = {r["doc_id"]: r for r in scored}
    assert of[900]["score"] == of[901]["score"] == of[902]["score"] < 0.3
    assert of[903]["predicted"] == 1 and all(i % 6 == 0 for i in of[903]["examples"])


def test_nothing_to_learn_from(spark):
    docs, labels = made_up_texts(60)
    frame = spark.createDataFrame(docs, DOCS)
    for few in ([], [label for label in labels if label[1] == 0]):
        scores = {r["score"] for r in tx.score_toxicity(frame, spark.createDataFrame(few, LABELS)).collect()}
        assert len(scores) == 1 and scores.pop() <= 0.5
    assert tx.score_toxicity(frame.limit(0), spark.createDataFrame(labels, LABELS)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_nearest_examples_are_exact(seed, monkeypatch):
    monkeypatch.setattr(tx, "BLOCK", 7)
    rng = random.Random(seed)
    idf = {f"t{i}": rng.uniform(1, 6) for i in range(60)}

    def counts():
        return {rng.choice(list(idf)): rng.randint(1, 5) for _ in range(rng.randint(0, 6))}

    examples = [(i, rng.randint(0, 1), counts()) for i in range(500)]
    index = tx.ExampleIndex(idf, examples)

    def vector(found):
        v = np.array([idf[t] * (1 + math.log(found[t])) if t in found else 0 for t in idf])
        return v / (np.linalg.norm(v) or 1)

    everything = np.stack([vector(c) for _, _, c in examples])
    for _ in range(100):
        asked = counts()
        best, cosines = index.nearest(*index.vector({index.number[t]: n for t, n in asked.items()}))
        want = everything @ vector(asked)
        assert np.allclose(cosines, sorted(want[want > 0], reverse=True)[:tx.NEIGHBOURS])
        assert np.allclose(want[index.ids[best]], cosines)


def test_words_and_stems():
    assert tx.words("Ab, ab c3d\nÉtÉ--ab  12") == {"ab": 3, "c": 1, "d": 1, "été": 1}
    assert tx.terms(tx.words("abcdef abcdefg")) == {"abcdef": 1, "abcdefg": 1, "abcde*": 2, "abcdef*": 1}
    index = tx.ExampleIndex({"abcde*": 2.0, "abcdefg": 1.0, "abcdef*": 1.0}, [(1, 1, {"abcde*": 1})])
    assert index.known_terms("abcdef abcdefg abcde") == {0: 2, 1: 1, 2: 1}
