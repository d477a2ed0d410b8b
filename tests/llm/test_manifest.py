"""Merkle manifest against a plain tree over made-up rows, and its log against the order in which a recursion ends."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from salesladder.llm import manifest as mf

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, rank int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(nodes):
    """The root, and for each leaf its siblings by level, left and right ones apart."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for leaf, i in enumerate(at):
            run = runs[i // 8]
            paths[leaf].append(("".join(run[:i % 8]), "".join(run[i % 8 + 1:])))
        level, at = [sha("".join(run)) for run in runs], [i // 8 for i in at]
    return level[0], paths


def expected(rows, arrived):
    trees = {}
    for row, other in zip(rows, arrived):
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, plain_leaf(row), plain_leaf(other), row[0]))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = []
    for name in names:
        leaves = sorted(trees[name])
        built.append((leaves, *plain_tree([leaf[2] for leaf in leaves])))
    root, tops = plain_tree([b[1] for b in built])
    want = []
    for (leaves, subroot, paths), top in zip(built, tops):
        for (_, _, leaf, other, doc_id), path in zip(leaves, paths):
            path, node = path + top, other
            for left, right in path:
                node = sha(left + node + right)
            want.append((doc_id, leaf, subroot, root, sha("".join(a + b for a, b in path)), node, node == root))
    return sorted(want, key=str)


def made_up_docs(n):
    rng = random.Random(n)
    rows = [(i * 3, rng.choice(["", None, "Ab cé", "x" * 40, f"Text {i}"]), rng.choice([None, "", "de", "é", "en", "en", "en"]),
             rng.choice([None, "s"]), rng.choice([None, 0, 12]), "t", 0) for i in range(n)]
    rng.shuffle(rows)
    return rows + [rows[0], (None, "A", "de", None, None, None, None), (rows[-1][0], "Other", rows[-1][2], "s", 1, "t", 0)]


@pytest.mark.parametrize("n", [1, 9, 600, 4500])
def test_manifest(spark, n):
    rows = made_up_docs(n)
    odd_ids = [r if r[0] is None or r[0] % 2 or r[1] is None else (r[0], r[1].lower(), *r[2:]) for r in rows]
    received = {"text": F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))}
    found = mf.verify_documents(spark.createDataFrame(rows, DOCS).repartition(5), received)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    want = expected(rows, odd_ids)
    assert sorted(map(tuple, found.collect()), key=str) == want
    assert {w[-1] for w in want} == {True, False}


def test_no_rows(spark):
    assert mf.verify_documents(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 64, 65, 100, 512])
@pytest.mark.parametrize("extra", [0, 1])
def test_log_positions(leaves, extra):
    height = mf.tree_height(leaves) + extra
    counts = [-(-leaves // 8 ** h) for h in range(height + 1)]
    order = []

    def visit(level, index):
        if level:
            for child in range(index * 8, min(index * 8 + 8, counts[level - 1])):
                visit(level - 1, child)
        order.append((level, index))

    visit(height, 0)
    assert [mf.log_position(level, index, leaves, height) for level, index in order] == list(range(len(order)))
    names = [str(i) for i in range(leaves)]
    log = mf.completion_log(names, height)
    assert len(log) == len(order)
    assert [node for node, (level, _) in zip(log, order) if level == 0] == names
    for leaf in {0, leaves // 2, leaves - 1}:
        assert mf.fold(names[leaf], *mf.siblings(log, leaf, leaves, height)) == log[-1]
