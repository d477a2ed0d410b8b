"""Benchmark decontamination with suffix arrays of the training text.

Each task turns a shard of documents into word numbers, sorts the suffixes that
can begin a match, and looks every benchmark suffix up by binary search. Matches
found at consecutive positions are joined to the longest verbatim passages. What a
run of matches says about the benchmark is worked out once, however many documents
hold it, so a phrase shared by all of both sides makes no row for each pair. The
benchmark is the stated query set: it goes to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesladder.llm.tables import corpus_table, keep

WINDOW_WORDS = 10
BLOCK_ITEMS = 20_000
SHARD_WORDS = 2_000_000
RUNS_REMEMBERED = 256

# Words are runs of digits, letters and non-ASCII characters; A-Z are lowered, everything else separates.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

SPANS = "array<struct<first: int, end: int>>"
PASSAGE = "struct<n_words: int, doc_word: int, item_id: string, item_word: int>"
MATCHES = f"n_words int, spans {SPANS}, n_items int, items_sha256 string, longest {PASSAGE}, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


@dataclass
class TestWindows:
    """Windows of a block of benchmark items: distinct word sequences, and where each occurs."""

    numbers: dict[bytes, int]  # word -> 1, 2, ...
    words: np.ndarray  # distinct windows x window words; 0 beyond a short window's end
    lengths: np.ndarray
    first: np.ndarray  # occurrences of window i: first[i] to first[i + 1]
    item: np.ndarray
    offset: np.ndarray
    item_ids: list[str | None]


def test_windows(items: list[tuple[str | None, str | None]], window: int) -> TestWindows:
    """Cut items into windows of ``window`` words; a shorter item is one window, an item without words none."""
    numbers: dict[bytes, int] = {}
    found: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    for i, (_, text) in enumerate(items):
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for at in range(max(1, len(ids) - window + 1) if ids else 0):
            found.setdefault(tuple(ids[at:at + window]), []).append((i, at))
    table = np.zeros((len(found), window), np.int64)
    for row, key in enumerate(found):
        table[row, :len(key)] = key
    places = np.array([p for v in found.values() for p in v], np.int64).reshape(-1, 2)
    return TestWindows(numbers, table, np.array([len(k) for k in found], np.int64),
                       np.cumsum([0, *map(len, found.values())]), places[:, 0], places[:, 1], [i for i, _ in items])


def _packed(words: np.ndarray, bits: int) -> list[np.ndarray]:
    """Columns of word numbers joined to as few integers as hold them, in the same order."""
    per = max(1, 62 // bits)
    out = []
    for at in range(0, words.shape[1], per):
        key = np.zeros(len(words), np.int64)
        for column in range(at, min(at + per, words.shape[1])):
            key = (key << bits) | words[:, column]
        out.append(key)
    return out


def _bounds(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Binary search of all ``wanted`` rows at once in the sorted ``keys``: the first place not before (or after) them."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]), np.int64)
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(keys[0]) - 1)
        less, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for k, w in zip(keys, wanted):
            less |= equal & (k[middle] < w)
            equal &= k[middle] == w
        right = open_ & (less | equal if after else less)
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def find_in_shard(text: np.ndarray, tests: TestWindows) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``text`` (word numbers, 0: none of the benchmark's) where a window begins, and which window.

    Builds the suffix array of the shard to the depth of a window; suffixes
    that meet a foreign word before the shortest window ends can't match and are
    left out.
    """
    depth, bits = tests.words.shape[1], int(len(tests.numbers) + 1).bit_length()
    foreign = np.flatnonzero(text == 0)
    next_foreign = np.append(foreign, len(text))[np.searchsorted(foreign, np.arange(len(text)))]
    suffixes = np.flatnonzero(next_foreign - np.arange(len(text)) >= tests.lengths.min())
    padded = np.append(text, np.zeros(depth, text.dtype)).astype(np.int64)
    known = np.minimum(next_foreign[suffixes] - suffixes, depth)
    keys = _packed(np.where(np.arange(depth) < known[:, None], padded[suffixes[:, None] + np.arange(depth)], 0), bits)
    order = np.lexsort(keys[::-1])
    keys, suffixes = [k[order] for k in keys], suffixes[order]
    beyond = np.arange(depth) >= tests.lengths[:, None]
    low = _bounds(keys, _packed(tests.words, bits), after=False)
    high = _bounds(keys, _packed(np.where(beyond, (1 << bits) - 1, tests.words), bits), after=True)
    counts = high - low
    window = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
    return suffixes[at], window


def _passages(places: np.ndarray, window: np.ndarray, tests: TestWindows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join windows that follow each other in the same item and in the text to the longest verbatim passages.

    Returns the number of words, the place in the text, the item and the place in it of each.
    """
    counts = tests.first[window + 1] - tests.first[window]
    use = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(tests.first[window], counts)
    place, length = np.repeat(places, counts), np.repeat(tests.lengths[window], counts)
    item, offset = tests.item[use], tests.offset[use]
    order = np.lexsort((place, place - offset, item))
    place, length, item, offset = place[order], length[order], item[order], offset[order]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(place - offset) != 0) | (np.diff(place) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1
    return place[last] + length[last] - place[first], place[first], item[first], offset[first]


class BenchmarkBlock:
    """A block of benchmark items, and what has lately been found out about runs of its windows."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.tests = test_windows(items, window)
        self.run = lru_cache(RUNS_REMEMBERED)(self._run)
        self.items = lru_cache(RUNS_REMEMBERED)(self._items)

    def _run(self, run: bytes) -> tuple[np.ndarray, tuple[int, int, str | None, int]]:
        """The items that hold a window of the run, and the longest passage in it, counted from the run's first word."""
        words, place, item, offset = _passages(*np.frombuffer(run, np.int64).reshape(2, -1), self.tests)
        best = np.lexsort((offset, item, place, words))[-1]
        return np.unique(item), (int(words[best]), int(place[best]), self.tests.item_ids[item[best]], int(offset[best]))

    def _items(self, runs: frozenset[bytes]) -> tuple[int, str, list[str]]:
        """The different ids of the items that share a window with any of the runs: number, digest and sorted list."""
        numbers = np.unique(np.concatenate([self.run(r)[0] for r in runs])).tolist() if runs else []
        names = sorted({self.tests.item_ids[i] for i in numbers} - {None})
        return len(names), hashlib.sha256(",".join(names).encode("utf-8", "surrogatepass")).hexdigest(), names


def match_texts(texts: pd.Series, block: BenchmarkBlock, list_items: bool = False) -> pd.DataFrame:
    """Words, spans of hit words, items and longest passage of each text of one shard."""
    tests = block.tests
    number = tests.numbers.get
    parts, starts, at = [], [], 0
    for text in texts:
        ids = np.fromiter((number(w, 0) for w in words_of(text)), np.int32)
        parts += [ids, np.zeros(1, np.int32)]  # no match runs on into the next text
        starts.append(at)
        at += len(ids) + 1
    n_words = np.diff([*starts, at]) - 1
    spans, runs, longest = [[] for _ in starts], [set() for _ in starts], [None] * len(starts)
    places = window = np.empty(0, np.int64)
    if len(tests.words) and at > len(starts):
        places, window = find_in_shard(np.concatenate(parts), tests)
    if places.size:
        change = np.bincount(places, minlength=at + 1) - np.bincount(places + tests.lengths[window], minlength=at + 1)
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2)
        for doc, (first, end) in zip(np.searchsorted(starts, edges[:, 0], "right") - 1, edges.tolist()):
            spans[doc].append({"first": first - starts[doc], "end": end - starts[doc]})
        order = np.lexsort((window, places))
        places, window = places[order], window[order]
        cuts = np.flatnonzero(np.diff(places) > 1) + 1
        for at_, found in zip(np.split(places, cuts), np.split(window, cuts)):
            doc = int(np.searchsorted(starts, at_[0], "right")) - 1
            run = np.concatenate([at_ - at_[0], found]).tobytes()
            runs[doc].add(run)
            words, place, item, offset = block.run(run)[1]
            passage = (words, place + int(at_[0]) - starts[doc], item, offset)
            if longest[doc] is None or passage[:2] > longest[doc][:2]:
                longest[doc] = passage
    items = [block.items(frozenset(r)) for r in runs]
    return pd.DataFrame({
        "n_words": n_words, "spans": spans, "n_items": [n for n, _, _ in items], "items_sha256": [digest for _, digest, _ in items],
        "longest": [p and dict(zip(("n_words", "doc_word", "item_id", "item_word"), p)) for p in longest],
        "items": [names if list_items else None for _, _, names in items]})


def _matcher(items: list[tuple[str | None, str | None]], window: int, list_items: bool) -> Callable[[Column], Column]:
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        block = BenchmarkBlock(items, window)
        for texts in batches:
            shard = (texts.str.len().fillna(0).cumsum() // (SHARD_WORDS * 6)).to_numpy()
            yield pd.concat([match_texts(part, block, list_items) for _, part in texts.groupby(shard)], ignore_index=True)

    return F.pandas_udf(match, MATCHES)


def _merged(spans: Column) -> Column:
    """Spans that touch or overlap put together."""
    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), add)


def find_benchmark_text(docs: DataFrame, text: Column, benchmark: DataFrame, name: str, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the column ``name``, a struct of what the text shares with the benchmark.

    n_words; spans (first word and end of each run of hit words); n_items and
    items_sha256 (of the sorted item ids joined by commas); longest (the longest
    verbatim passage, with its place in the text and in an item; NULL if there is none).

    ``benchmark`` has item_id and text. It is read in blocks of about ``BLOCK_ITEMS``
    items. The matches of each block but the last are written, by hash of the text,
    before the next one is read, so no task or driver holds more than one block. Only
    with several blocks are the item ids of a text listed, since their digest needs all of them.
    """
    tests = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    blocks = max(1, -(-tests.count() // BLOCK_ITEMS))

    def matches(i: int) -> Column:
        part = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        items = sorted(((r["item_id"], r["text"]) for r in part.collect()), key=lambda r: (r[0] or "", r[1]))
        return _matcher(items, window, blocks > 1)(text)

    if blocks == 1:
        return docs.withColumn(name, matches(0)).withColumn(name, F.col(name).dropFields("items"))
    key, last, others = (f"{name}_{part}" for part in ("key", "last", "others"))
    written = [keep(docs.select(F.xxhash64(text).alias(key), matches(i).alias("found")), "benchmark-matches")
               .where(F.size("found.spans") > 0).dropDuplicates([key]) for i in range(blocks - 1)]
    earlier = reduce(DataFrame.union, written).groupBy(key).agg(F.collect_list("found").alias(others))  # one entry per block
    found = docs.withColumn(key, F.xxhash64(text)).withColumn(last, matches(blocks - 1)).join(earlier, key, "left")
    every = F.concat(F.array(last), F.coalesce(others, F.array()))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform(every, lambda b: b["items"]))))
    return found.withColumn(name, F.struct(
        F.col(last)["n_words"].alias("n_words"), _merged(F.flatten(F.transform(every, lambda b: b["spans"]))).alias("spans"),
        F.size(items).alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        F.array_max(F.transform(every, lambda b: b["longest"])).alias("longest"))).drop(key, last, others)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document shares with the benchmark.

    Returns doc_id, n_words, n_hit (words inside a window of 10 words that an
    item holds too), n_items, items_sha256 (over the sorted item ids joined by
    commas), contaminated, and longest (words of the longest passage). NULL texts
    have no words; repeated items count once; an item without an id can hit words
    but isn't counted.
    """
    found = find_benchmark_text(docs.select("doc_id", "text"), F.col("text"), benchmark, "found")
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return found.select(
        "doc_id", F.col("found.n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.col("found.n_items").cast("long").alias("n_items"), "found.items_sha256", (n_hit > 0).alias("contaminated"),
        F.coalesce("found.longest.n_words", F.lit(0)).alias("longest"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of the benchmark, with the columns they came with.

    NULL and empty texts hold none and stay; repeated rows stay or go together.
    """
    name = "found"
    while any(c.startswith(name) for c in docs.columns):
        name += "_"
    return find_benchmark_text(docs, F.col("text"), benchmark, name).where(F.size(F.col(name)["spans"]) == 0).drop(name)


def contamination_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents against all benchmark items."""
    return contamination_report(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
