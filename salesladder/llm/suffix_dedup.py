"""Removal of long repeated passages with suffix arrays.

Every 200-byte string that starts in two places is found, without a limit on how
often or how far apart. Strings that are equal have the same lowest-hashed 32-byte
gram, so each run of neighbouring strings with the same lowest gram is cut out as
one segment and segments are grouped by that gram; grams met only once are done
with. For the rest each task builds suffix arrays by two-stage sorting: only
suffixes smaller than their successor are sorted directly, the others follow from
them by a scan over the buckets of first bytes. Neighbours in the array with a
common prefix of 200 bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesladder.llm.tables import corpus_table, keep

WINDOW = 200
GRAM = 32  # a power of two
BUFFER_BYTES = 1 << 20
SHARD_BYTES = 1 << 20
# Grams with more distinct segments are resolved string by string, spread over all tasks.
SHARD_SEGMENTS = 20_000

_PLACE = np.uint64((1 << 24) - 1)
_NONE = np.uint64(2**64 - 1)


def text_bytes(text: str | None) -> bytes:
    """A text as UTF-8; NULL is empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A mixed 64-bit hash of the GRAM bytes at each place."""
    value, size, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while size < GRAM:
        value = value[:-size] * np.uint64(factor) + value[size:]
        size, factor = size * 2, factor * factor % 2**64
    value ^= value >> np.uint64(33)
    value *= np.uint64(0xFF51AFD7ED558CCD)
    return value ^ (value >> np.uint64(29))


def _sliding_lowest(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def gram_segments(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with the same lowest gram: piece, first start in it, number of starts, hash of the gram."""
    ends = np.cumsum([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces), np.uint8)
    if len(data) < WINDOW:
        return (np.empty(0, np.int64),) * 4
    grams = _gram_hashes(data)
    placed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    lowest = _sliding_lowest(placed, WINDOW - GRAM + 1)
    for end, piece in zip(ends.tolist(), pieces):  # windows that would run on into the next piece
        lowest[max(end - len(piece), end - WINDOW + 1):end] = _NONE
    first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    count = np.diff(np.append(first, len(lowest)))
    real = lowest[first] != _NONE
    first, count = first[real], count[real]
    piece = np.searchsorted(ends, first, "right")
    begins = ends - np.array([len(p) for p in pieces])
    return piece, first - begins[piece], count, grams[(lowest[first] & _PLACE).astype(np.int64)].view(np.int64)


def _find_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def flush(rows: list, pieces: list[bytes]) -> pd.DataFrame:
        piece, start, count, key = gram_segments(pieces)
        digest = xxhash.xxh3_64_intdigest
        content = [digest(pieces[p][a:a + n + WINDOW - 1]) for p, a, n in zip(piece.tolist(), start.tolist(), count.tolist())]
        row, offset = np.array([r for r, _ in rows], np.int64), np.array([o for _, o in rows], np.int64)
        return pd.DataFrame({"row": row[piece], "key": key, "content": np.array(content, np.uint64).view(np.int64),
                             "start": start + offset[piece], "n": count.astype(np.int32)})

    for batch in batches:
        rows, pieces, size = [], [], 0
        for row, text in zip(batch["row"], batch["text"]):
            data = text_bytes(text)
            for offset in range(0, max(1, len(data) - WINDOW + 1), BUFFER_BYTES):
                piece = data[offset:offset + BUFFER_BYTES + WINDOW - 1]
                rows.append((row, offset))
                pieces.append(piece)
                size += len(piece)
                if size >= BUFFER_BYTES:
                    yield flush(rows, pieces)
                    rows, pieces, size = [], [], 0
        if pieces:
            yield flush(rows, pieces)


def suffix_array(data: bytes, depth: int = WINDOW, starts: np.ndarray | None = None) -> np.ndarray:
    """Places of suffixes in the order of their first ``depth`` bytes (at least), by two-stage sorting.

    With ``starts``, only those places (and a few more) are put in order.
    """
    text = np.frombuffer(data, np.uint8)
    n = len(text)
    # A suffix is smaller than its successor if the next different byte is larger; the end counts as smallest.
    differs = np.flatnonzero(text[1:] != text[:-1])
    following = np.repeat(np.append(differs, n - 1), np.diff(np.concatenate([[-1], differs, [n - 1]])))
    smaller = np.flatnonzero(np.append(text[1:], 0)[following] > text[following])
    if starts is not None:  # a start is induced from the next directly sorted suffix, so no others are needed
        needed = np.zeros(len(smaller) + 1, bool)
        needed[np.searchsorted(smaller, starts)] = True
        smaller = smaller[needed[:-1]]
    letters = data.decode("latin-1")
    direct = np.array(sorted(smaller.tolist(), key=lambda i: letters[i:i + depth]), np.int64)
    sizes = np.bincount(text[direct], minlength=256)
    direct = np.split(direct, np.cumsum(sizes)[:-1])
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        bucket = induced[byte]
        turn = 0
        while turn < len(bucket):  # runs of one byte induce each other inside the bucket
            before = bucket[turn] - 1
            before = before[before >= 0]
            before = before[text[before] == byte]
            if before.size:
                bucket.insert(len(bucket), before)
            turn += 1
        order = np.concatenate([*bucket, direct[byte]]) if bucket else direct[byte]
        out.append(order)
        before = order[order > 0] - 1
        before = before[text[before] > byte]
        if before.size:
            first = text[before]
            before = before[np.argsort(first, kind="stable")]
            counts = np.bincount(first, minlength=256)
            for other, part in zip(np.flatnonzero(counts), np.split(before, np.cumsum(counts[counts > 0])[:-1])):
                induced[other].append(part)
    return np.concatenate(out)


def repeated_starts(segments: list[bytes], copies: np.ndarray) -> np.ndarray:
    """Places in the joined segments where a window starts that starts elsewhere too, in another segment or a copy of its own."""
    data = b"".join(segments)
    ends = np.cumsum([len(s) for s in segments])
    owners = np.repeat(np.arange(len(segments)), [len(s) for s in segments])
    whole = np.arange(len(data)) + WINDOW <= ends[owners]
    places = suffix_array(data, starts=np.flatnonzero(whole))
    places = places[whole[places]]
    owner = owners[places]
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    alike = np.arange(len(places) - 1)  # neighbours whose common prefix is long enough so far
    for at in range(0, WINDOW, 8):
        alike = alike[words[places[alike] + at] == words[places[alike + 1] + at]]
    repeated = copies[owner] > 1
    repeated[alike] = repeated[alike + 1] = True
    # Equal windows are neighbours, so a copy's status needs no passing on.
    return np.sort(places[repeated])


def _runs(segments: pd.DataFrame, places: np.ndarray) -> pd.DataFrame:
    """Runs of repeated window starts, counted from the start of their segment."""
    ends = np.cumsum(segments["bytes"].str.len().to_numpy())
    owner = np.searchsorted(ends, places, "right")
    first = np.flatnonzero(np.append(True, (np.diff(places) != 1) | (np.diff(owner) != 0))[:len(places)])
    begins = ends - segments["bytes"].str.len().to_numpy()
    of = owner[first]
    return pd.DataFrame({"key": segments["key"].to_numpy()[of], "content": segments["content"].to_numpy()[of],
                         "skip": places[first] - begins[of], "n_repeated": np.diff(np.append(first, len(places)))})


def _sort_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Suffix arrays over groups of whole keys; rows come sorted by key."""
    waiting = None
    for batch in batches:
        rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        key, size = rows["key"].to_numpy(), rows["bytes"].str.len().to_numpy().cumsum()
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        done = 0
        for begin in first[1:].tolist():
            if size[begin - 1] - (size[done - 1] if done else 0) >= SHARD_BYTES:
                part = rows.iloc[done:begin].reset_index(drop=True)
                yield _runs(part, repeated_starts(part["bytes"].tolist(), part["copies"].to_numpy()))
                done = begin
        waiting = rows.iloc[done:].reset_index(drop=True)
    if waiting is not None and len(waiting):
        yield _runs(waiting, repeated_starts(waiting["bytes"].tolist(), waiting["copies"].to_numpy()))


def _single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for key, content, copies, data in zip(batch["key"], batch["content"], batch["copies"], batch["bytes"]):
            digests = [xxhash.xxh3_128_digest(data[i:i + WINDOW]) for i in range(len(data) - WINDOW + 1)]
            yield pd.DataFrame({"key": key, "content": content, "copies": copies, "skip": range(len(digests)), "window": digests})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"]):
            data = text_bytes(text)
            rows = pd.DataFrame([w if isinstance(w, dict) else w.asDict() for w in wanted])
            rows["bytes"] = [data[a:a + n + WINDOW - 1] for a, n in zip(rows["start"], rows["n"])]
            yield rows[["key", "content", "copies", "bytes"]]


def repeated_runs(texts: DataFrame) -> DataFrame:
    """``row``, ``start`` and ``n``: runs of window starts in each text that start elsewhere too.

    ``texts`` has ``row``, a long that names the text, and ``text``.
    """
    found = keep(texts.mapInPandas(_find_segments, "row long, key long, content long, start long, n int"), "gram-segments")
    # Written first, so that the join deals both sides out anew and a very common gram can be split.
    met_again = keep(found.groupBy("key").agg(F.count("*").alias("times")).where("times > 1").select("key"), "grams-met-again")
    segments = keep(found.join(met_again, "key"), "repeated-grams")
    # Equal segments are sorted once, with the number of their copies.
    distinct = segments.groupBy("key", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "n")).alias("at"))
    wanted = distinct.select("at.row", F.struct("key", "content", "copies", "at.start", "at.n").alias("w")).groupBy("row").agg(
        F.collect_list("w").alias("wanted"))  # no more than a text has segments
    cut = keep(texts.join(wanted, "row").select("text", "wanted").mapInPandas(
        _cut, "key long, content long, copies long, bytes binary"), "segment-bytes")
    crowded = cut.groupBy("key").agg(F.count("*").alias("rows")).where(F.col("rows") > SHARD_SEGMENTS).select("key")
    runs = "key long, content long, skip long, n_repeated long"
    sorted_ = cut.join(crowded, "key", "left_anti").repartition("key").sortWithinPartitions("key").mapInPandas(_sort_shards, runs)
    single = cut.join(crowded, "key").mapInPandas(_single_windows, "key long, content long, copies long, skip long, window binary")
    again = single.groupBy("window").agg(F.sum("copies").alias("times")).where("times > 1").select("window")
    counted = single.join(again, "window").select("key", "content", "skip", F.lit(1).cast("long").alias("n_repeated"))
    repeated = keep(sorted_.union(counted), "repeated-windows")
    return segments.join(repeated, ["key", "content"]).select("row", (F.col("start") + F.col("skip")).alias("start"), F.col("n_repeated").alias("n"))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
            data, spans = text_bytes(text), []
            for start, end in sorted((r["start"], r["start"] + r["n"] + WINDOW - 1) for r in (runs if runs is not None else ())):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            digest, at = hashlib.sha256(), 0
            for start, end in [*spans, [len(data), len(data)]]:
                digest.update(data[at:start])
                at = end
            out.append((doc_id, len(data), sum(b - a for a, b in spans), len(spans), digest.hexdigest(), spans))
        result = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])
        result["doc_id"] = batch["doc_id"].astype("Int64").to_numpy()
        yield result


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut out every byte covered by a 200-byte string that also starts anywhere else, in the same document or another.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the bytes left)
    and spans (start and end of each removed run). NULL text is empty; texts of
    fewer than 200 bytes stay whole; repeated rows are copies of each other.
    """
    texts = docs.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    runs = repeated_runs(texts.select("row", "text")).distinct().groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return texts.join(runs, "row", "left").select("doc_id", "text", "runs").mapInPandas(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>")


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents."""
    return remove_repeats(corpus_table(spark, folder, "documents"))
