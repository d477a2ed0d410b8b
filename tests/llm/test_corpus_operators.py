"""Training-text operators against brute force, on small rows made up for the tests.

Every table holds NULLs, empty texts, repeated rows, ties and a column whose name
an operator uses itself.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesladder.llm import (
    decontaminate, language, line_dedup, mixing, quality, shard_tree, simhash, suffix_dedup, token_files, vector_dedup,
)
from salesladder.llm.linking import local_roots
from salesladder.llm.tables import sample_ids_by_group

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def make_docs(seed=1, n=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(80)]

    def prose(words):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\n", ", "]) for _ in range(words))

    passage = prose(80)
    rows = []
    for i in range(n):
        text = prose(rng.choice([3, 40, 120]))
        if i % 5 == 0:
            text += passage
        if i % 7 == 0 and i:
            text = rows[i - 1][1]
        if i % 11 == 0 and rows and rows[i - 1][1]:
            text = rows[i - 1][1].replace(" ", "  ", 1)
        rows.append((i, text, rng.choice(["aa", "bb", None]), rng.choice(["s1", "s2", "é", None]), len(text), "x"))
    rows += [(n, None, None, None, None, None), (n + 1, "", "aa", "s1", 0, "x"), (n + 2, " \n\t", "aa", "s1", 3, "x"), rows[3]]
    return rows


@pytest.fixture(scope="module")
def rows():
    return make_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def data_of(text):
    return (text or "").encode()


def test_repeated_passages(docs, no_docs, rows):
    size = suffix_dedup.WINDOW
    texts = [data_of(r[1]) for r in rows]
    seen = Counter(b[i:i + size] for b in texts for i in range(len(b) - size + 1))
    want = Counter()
    for row, data in zip(rows, texts):
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if seen[data[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        want[row[0], len(data), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest()] += 1
    assert Counter(tuple(r)[:5] for r in suffix_dedup.remove_repeats(docs).collect()) == want
    assert suffix_dedup.remove_repeats(no_docs).count() == 0


def test_crowded_grams_are_resolved_alike(docs, monkeypatch):
    want = sorted(map(str, suffix_dedup.remove_repeats(docs).collect()))
    monkeypatch.setattr(suffix_dedup, "SHARD_SEGMENTS", 1)
    assert sorted(map(str, suffix_dedup.remove_repeats(docs).collect())) == want


@pytest.mark.parametrize("letters", [b"ab", b"a", b"\0\xff", b"abcdefgh"])
def test_suffix_array(letters):
    rng = random.Random(4)
    for n in (1, 2, 3, 50, 400):
        data = bytes(rng.choice(letters) for _ in range(n))
        assert suffix_dedup.suffix_array(data, n).tolist() == sorted(range(n), key=lambda i: data[i:])


def test_suffix_array_of_chosen_starts():
    rng = random.Random(5)
    for _ in range(300):
        data = bytes(rng.choices(b"abc\x00", k=rng.randint(1, 60)))
        starts = np.array(sorted(rng.sample(range(len(data)), rng.randint(0, len(data)))), np.int64)
        places = suffix_dedup.suffix_array(data, 60, starts).tolist()
        assert set(starts.tolist()) <= set(places)
        assert places == sorted(set(places), key=lambda i: data[i:])


def test_simhash_groups(docs, no_docs, rows):
    def fingerprint(text):
        words = data_of(text).lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = np.array([fingerprint(r[1]) for r in rows], np.uint64)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 4)
    roots = local_roots(len(rows), a, b)
    lowest = {root: min(r[0] for r, other in zip(rows, roots) if other == root) for root in roots}
    want = Counter((r[0], f"{int(p):016x}", lowest[root]) for r, p, root in zip(rows, prints, roots))
    assert Counter(map(tuple, simhash.near_duplicate_groups(docs).collect())) == want
    kept = simhash.without_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(lowest.values())) and kept.columns == docs.columns
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_unlike_texts_under_one_id_all_stay(spark):
    rows = [(1, "one two three four five six"), (1, "seven eight nine ten eleven twelve"), (2, "one two three four five six")]
    kept = simhash.without_near_duplicates(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == rows[:2]


def test_vector_links(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + 0.06 * rng.normal(size=16)).tolist() for i in range(90)]
    rows = [(i, v, i % 2 if i % 9 else None) for i, v in enumerate(vectors)]
    rows += [(100, vectors[1], 1), (101, vectors[1], 1), (102, [0.0] * 16, 1), (103, None, 1), (104, [1.0, None], 1),
             (105, [float("nan")] * 16, 1), (106, [], 0), (107, [3.0, 4.0], 1), (108, [6.0, 8.0], 1)]
    got = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    sound = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    unit = {r[0]: np.array(r[1]) / np.linalg.norm(r[1]) for r in sound}
    pairs = [(a[0], b[0]) for a in sound for b in sound
             if a[0] != b[0] and a[2] == b[2] and len(a[1]) == len(b[1]) and unit[a[0]] @ unit[b[0]] >= 0.93]
    links = Counter(a for a, _ in pairs)
    found = sum(r["n_links"] for r in got)
    assert all(r["n_links"] <= links[r["vec_id"]] for r in got) and found >= 0.9 * len(pairs) > 0
    assert {r["vec_id"] for r in got} == {r[0] for r in rows}
    assert all(r["component_id"] <= r["vec_id"] and r["kept"] == (r["component_id"] == r["vec_id"]) for r in got)


def test_token_files(docs, no_docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for row in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((row[0], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_files.encode_documents(docs, path).collect())) == sorted(want)
    assert token_files.encode_documents(no_docs, path).count() == 0


def test_pieces_are_encoded_as_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read())
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choice(["a", "B", " ", " ", "\n", "'s", "9", "é", "　", "\t", "<|endoftext|>", "."]) for _ in range(12))
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), np.uint16).tolist() == want, text


def test_mix_reaches_its_targets(docs, no_docs, rows):
    got = mixing.mix_documents(docs).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((r[0], len(data_of(r[1]).split())) for r in rows)
    assert all(r["taken"] <= 2 * r["size"] for r in got)
    for target in {r["target"] for r in got}:
        mine = [r for r in got if r["target"] == target]
        assert abs(sum(r["taken"] for r in mine) - target * len({r["source_size"] for r in mine})) <= 2 * max(r["size"] for r in mine) + 1
    assert sorted(map(str, mixing.mix_documents(docs.repartition(3)).collect())) == sorted(map(str, got))
    assert mixing.mix_documents(no_docs).count() == 0


def test_flow_moves_shared_documents_where_they_are_needed():
    used = mixing.route_words({("a",): 10, ("a", "b"): 10, ("b",): 1}, {"a": 12.0, "b": 9.0}, repeats=2)
    assert used == pytest.approx({("a",): 10, ("a", "b"): 10, ("b",): 1})


def test_many_sources_are_routed_at_once():
    capacity = {(i,): 10 + i % 7 for i in range(20_000)} | {("x", "y"): 5, ("y",): 5}
    quotas = {i: 7.0 * (1 + i % 4) for i in range(20_000)} | {"x": 4.0, "y": 6.0}
    used = mixing.route_words(capacity, quotas, repeats=2)
    assert all(used[i,] == min(quotas[i], 2 * capacity[i,]) for i in range(20_000))
    assert used["x", "y"] + used["y",] == pytest.approx(10)


def test_growth_moves_rows_only_into_the_new_shard(spark):
    keys = spark.range(5000)
    for first, shards in ((3, 3), (3, 4), (16, 16), (16, 17), (16, 19)):
        old, new = (shard_tree.shard_for(F.col("id"), shard_tree.grown_tree(n, first)) for n in (shards, shards + 1))
        moved = keys.select(old.alias("a"), new.alias("b")).where("a != b")
        assert [r["b"] for r in moved.select("b").distinct().collect()] == [shards]
    docs = keys.select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    grown = shard_tree.assign_shards(docs, 17).select("doc_id", F.col("grown_shard").alias("foreseen"))
    assert grown.join(shard_tree.assign_shards(docs, 18), "doc_id").where("shard != foreseen").count() == 0


def test_shards(docs, no_docs, rows):
    got = shard_tree.assign_shards(docs).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (r[0], len(data_of(r[1])) + 1, zlib.crc32(data_of(r[1]))) for r in rows)
    for shard in range(16):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 16) for r in got)
    assert shard_tree.assign_shards(no_docs).count() == 0


def test_heavier_shard_draws_rows_only_into_its_subtrees(spark):
    keys = spark.range(20000)
    old, new = shard_tree.regular_tree(16), shard_tree.regular_tree(16, weights={5: 3.0})
    moved = keys.select(shard_tree.shard_for(F.col("id"), old).alias("a"), shard_tree.shard_for(F.col("id"), new).alias("b"))
    counts = {r["b"]: r["count"] for r in moved.groupBy("b").count().collect()}
    assert counts[5] / 20000 == pytest.approx(3 / 18, abs=0.02)
    assert moved.where("a != b and b >= 8").count() == 0  # nothing moves into the region whose weight is as before


def test_decontamination(spark, docs, no_docs, rows):
    window = decontaminate.WINDOW_WORDS
    long_text = rows[0][1]
    bench = [(1, long_text[20:220]), (2, "ee " + long_text[60:200]), (3, rows[1][1][:9]), (4, None), (5, " . "), (1, long_text[20:220]), (None, "zz")]
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    words = decontaminate.words_of
    windows = {}
    for item, text in bench:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + window]), set()).add(item)
    want = Counter()
    for row in rows:
        w, hit, items = words(row[1]), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if (found := windows.get(tuple(w[i:i + size]))) is not None:
                    hit |= set(range(i, i + size))
                    items |= found
        names = sorted(str(i) for i in items if i is not None)
        want[row[0], len(w), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)] += 1
    assert Counter(tuple(r)[:6] for r in decontaminate.contamination_report(docs, benchmark).collect()) == want
    assert decontaminate.without_benchmark_text(docs, benchmark).columns == docs.columns
    assert decontaminate.contamination_report(no_docs, benchmark).count() == 0
    assert decontaminate.contamination_report(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_benchmark_blocks_are_held_one_at_a_time(spark, docs, rows, monkeypatch, capsys):
    bench = [(i, rows[i][1][:150]) for i in range(12)]
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    want = sorted(map(str, decontaminate.contamination_report(docs, benchmark).collect()))
    clean = sorted(map(str, decontaminate.without_benchmark_text(docs, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 4)
    report = decontaminate.contamination_report(docs, benchmark)
    assert sorted(map(str, report.collect())) == want
    assert sorted(map(str, decontaminate.without_benchmark_text(docs, benchmark).collect())) == clean
    capsys.readouterr()
    report.explain()
    assert len(set(re.findall(r"match\(text#\d+\)#(\d+)", capsys.readouterr().out))) == 1


def test_a_phrase_shared_by_all_items_makes_no_pairs():
    # Made-up texts: every item and every document holds the same 12 words; each tenth document has 20 words of one item.
    phrase = " ".join(f"p{i}" for i in range(12))
    items = [(f"{i:04d}", f"x{i} {phrase} " + " ".join(f"y{i}-{j}" for j in range(4))) for i in range(1500)]
    block = decontaminate.BenchmarkBlock(items, decontaminate.WINDOW_WORDS)
    looked_at = []
    uncounted = decontaminate._passages
    texts = [f"a b {phrase} c{i}" if i % 10 else f"{items[i][1]} {phrase}" for i in range(1000)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontaminate, "_passages", lambda *a: looked_at.append(len(a[0])) or uncounted(*a))
        found = decontaminate.match_texts(pd.Series(texts), block)
    assert len(looked_at) == 101  # once for the phrase, once for each document of its own kind
    digest = hashlib.sha256(",".join(i for i, _ in items).encode()).hexdigest()
    assert set(found["n_items"]) == {1500} and set(found["items_sha256"]) == {digest} and set(found["items"]) == {None}
    assert found["spans"][1] == [{"first": 2, "end": 14}]
    assert found["longest"][1] == {"n_words": 12, "doc_word": 2, "item_id": "1499", "item_word": 1}
    words = len(decontaminate.words_of(items[10][1]))
    assert found["longest"][10] == {"n_words": words, "doc_word": 0, "item_id": "0010", "item_word": 0}
    assert found["spans"][10] == [{"first": 0, "end": words + 12}]


def test_similar_lines(spark, no_docs):
    rng = random.Random(6)
    lines = ["".join(rng.choice("abc ") for _ in range(rng.randint(20, 40))) for _ in range(60)]
    for line in lines[:40]:
        chars = list(line)
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(chars))
            chars[at:at + rng.randint(0, 1)] = rng.choice(["", "d", "é"])
        lines.append("".join(chars))
    table = spark.createDataFrame([(line,) for line in sorted(set(lines)) if len(line) >= 20], "line string")
    got = line_dedup.similar_lines(table.select(F.xxhash64("line").alias("id"), "line")).count()
    a, b = table.select(F.col("line").alias("a")), table.select(F.col("line").alias("b"))
    assert got == a.join(b, F.expr("a < b and levenshtein(a, b) <= 2")).count() > 0
    assert line_dedup.repeated_lines(no_docs).count() == 0


def test_similar_short_lines(spark):
    rng = random.Random(7)
    lines = {"".join(rng.choices("abcd ", k=rng.randint(1, 21))) for _ in range(80)}
    for line in sorted(lines):
        for _ in range(2):
            at = rng.randint(0, len(line))
            line = line[:at] + rng.choice(["", "a", "é"]) + line[at + rng.randint(0, 1):]
            lines.add(line)
    lines |= {"Are. Is anwh reenen.", "Are is anwh reenen.", "今日はとても暑い。", "今日はとても寒い。", "Yes.", "Yet."}
    table = spark.createDataFrame([(line,) for line in sorted(lines)], "line string").withColumn("id", F.xxhash64("line"))
    a, b = (table.select(F.col("id").alias(side), F.col("line").alias(f"line_{side}")) for side in "ab")
    want = a.join(b, F.expr("a < b and levenshtein(line_a, line_b) <= least(2, floor(least(length(line_a), length(line_b)) / 5))"))
    got = sorted(map(tuple, line_dedup.similar_lines(table).collect()))
    assert got == sorted(map(tuple, want.select("a", "b").collect())) and len(got) > 20


def test_similar_lines_with_emoji(spark):
    lines = ["see you at the station tonight", "see you at the station tonight🎉🎉", "🎉see you at the 🚉 tonight", "🎉🎉see you at the 🚉tonight"]
    table = spark.createDataFrame([(line,) for line in lines], "line string").withColumn("id", F.xxhash64("line"))
    names = {r["id"]: lines.index(r["line"]) for r in table.collect()}
    assert {frozenset((names[a], names[b])) for a, b in line_dedup.similar_lines(table).collect()} == {frozenset((0, 1)), frozenset((2, 3))}


def test_repeated_lines(spark):
    line = "a line that is long enough to compare"
    rows = [(1, f"{line}\n\n{line}\nshort"), (2, f"{line}s\nnew\n\nshort"), (3, None), (4, "")]
    got = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, 4, 1, 0, [2]), (2, 4, 1, 1, [0, 3]), (3, 0, 0, 0, []), (4, 1, 0, 0, [])]


def test_repeated_rows_keep_the_lines_of_one(spark):
    line = "a line that is long enough to compare"
    rows = [(1, line), (2, f"{line}s\n\nnew\nnew"), (2, f"{line}s\n\nnew\nnew"), (2, f"{line}s\n\nnew\nnew"), (3, None), (3, None)]
    got = sorted(map(tuple, line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == [(1, 1, 0, 0, []), (2, 4, 1, 1, [0, 3]), (2, 4, 3, 0, [0, 2, 3]), (2, 4, 3, 0, [0, 2, 3]), (3, 0, 0, 0, []), (3, 0, 0, 0, [])]


def test_language_path_is_the_best():
    rng = np.random.default_rng(3)
    for n in (1, 2, 30, 200):
        scores = rng.normal(size=(n, 3)) * 4
        total = scores[0].copy()
        for row in scores[1:]:
            total = np.maximum(total, total.max() - 15) + row
        path = language.best_path(scores, 15)
        assert scores[np.arange(n), path].sum() - 15 * (np.diff(path) != 0).sum() == pytest.approx(total.max())


def test_languages_and_quality_on_held_out_documents(spark, small_dir, docs, no_docs):
    table, labels = spark.read.parquet(f"{small_dir}/documents.parquet"), spark.read.parquet(f"{small_dir}/labels.parquet")
    found = language.identify_languages(table).join(table.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    scored = quality.score_documents(table, labels).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = (scored["score"][scored["quality"] == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None]).mean() >= 0.9
    signs = spark.createDataFrame([(1, "² ½ ① 12 Ⅷ"), (2, "²a")] + [(i, "a") for i in range(3, 12)], "doc_id long, text string").withColumn("lang", F.lit("aa"))
    assert [r["lang_pred"] for r in language.identify_languages(signs).orderBy("doc_id").limit(2).collect()] == [language.UNKNOWN, "aa"]
    nameless = language.identify_languages(signs.withColumn("lang", F.lit(None).cast("string")))
    assert {tuple(r) for r in nameless.select("lang_pred", "score").collect()} == {(language.UNKNOWN, 0.0)}
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs).collect()}
    assert odd[60] == odd[61] == odd[62] == language.UNKNOWN
    assert language.identify_languages(no_docs).count() == 0
    nothing = quality.score_documents(docs, labels.limit(0))
    assert nothing.select("score").distinct().count() == 1 and nothing.count() == docs.count()


def test_rare_languages_are_learned(spark):
    rows = [(i, "common words here", "aa") for i in range(600)] + [(i, "żółw śpi", "zz") for i in range(600, 606)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.learn(docs, limit=20).languages == ["aa", "zz"]
    chosen = sample_ids_by_group(docs, "doc_id", "lang", 20).groupBy("lang").count()
    assert dict(map(tuple, chosen.collect())) == {"aa": 14, "zz": 6}


def test_factorisation_identity():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.1, rng.normal(size=9), rng.normal(size=(9, 3)))
    index, value = np.array([1, 4, 7]), np.array([0.5, 1.0, -2.0])
    pairs = sum(model.factors[index[i]] @ model.factors[index[j]] * value[i] * value[j] for i in range(3) for j in range(i))
    assert model.margin(index, value) == pytest.approx(0.1 + model.weights[index] @ value + pairs)
