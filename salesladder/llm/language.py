"""Language identification of mixed-language text.

Each word's script narrows the languages it can belong to; letter trigrams then
give it a score for each of them. A Viterbi pass over the words, with a penalty
for every switch, labels spans, and the language with most letters names the text.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesladder.llm.tables import corpus_table, id_checksum, sample_ids_by_group

# First code point of each script's range, in order; a range ends where the next begins.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other Indic"), (0x0E00, "Thai"),
    (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Latin"),
    (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Han"), (0xFB00, "Latin"), (0xFB50, "Arabic"), (0xFF00, "Latin"),
    (0x20000, "Han"),
]
GRAM_BUCKETS = 1 << 14
TRAINING_ROWS = 6_000  # the model is learned from at most so many labelled documents
SWITCH_PENALTY = 15.0
RARE_SCRIPT = 0.01
CACHED_WORDS = 300_000
UNKNOWN = "und"
FOLDS = 3
HELD_OUT_FOLD = 1

_WORD = regex.compile(r"\p{L}+")
_STARTS = [s for s, _ in SCRIPTS]
_NAMES = sorted({n for _, n in SCRIPTS})


def script_number(word: str) -> int:
    """The script of a word's first letter, as its place in the sorted script names."""
    return _NAMES.index(SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1])


def gram_buckets(word: str) -> list[int]:
    """Hashed letter trigrams of a word with its edges marked."""
    edged = f"^{word}$"
    return [zlib.crc32(edged[i:i + 3].encode("utf-8", "surrogatepass")) % GRAM_BUCKETS for i in range(len(edged) - 2)]


@dataclass
class LanguageModel:
    """Log probabilities of trigrams, and which languages write in which script."""

    languages: list[str]
    grams: np.ndarray  # buckets x languages
    scripts: np.ndarray  # scripts x languages, True where the script is in use


def learn(docs: DataFrame, limit: int = TRAINING_ROWS) -> LanguageModel:
    """Count trigrams and scripts by language over at most ``limit`` documents outside the held-out fold, shared out evenly among the languages."""
    usable = docs.where("doc_id is not null and lang is not null").where(id_checksum(F.col("doc_id")) % FOLDS != HELD_OUT_FOLD)
    chosen = sample_ids_by_group(usable, "doc_id", "lang", limit)  # bounded, so it can be broadcast

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts = found.setdefault(lang, Counter())
                for word, n in Counter(_WORD.findall((text or "").lower())).items():
                    for bucket in gram_buckets(word):
                        counts[bucket] += n
                    counts[-1 - script_number(word)] += n
        for lang, counts in found.items():
            yield pd.DataFrame({"lang": lang, "bucket": list(counts), "n": list(counts.values())})

    counts = (usable.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
              .mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((GRAM_BUCKETS, len(languages)))
    scripts = np.zeros((len(_NAMES), len(languages)))
    column = counts["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(dtype=int)
    bucket, n = counts["bucket"].to_numpy(dtype=int), counts["n"].to_numpy(dtype=float)
    grams = bucket >= 0
    table[bucket[grams], column[grams]] = n[grams]
    scripts[-1 - bucket[~grams], column[~grams]] = n[~grams]
    smooth = table + 0.5
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=0)), scripts > RARE_SCRIPT * scripts.sum(axis=0))


class WordScores:
    """Scores of words by language, remembered for the words seen last."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.places: dict[str, int] = {}
        self.table = np.empty((0, len(model.languages)))

    def prepare(self, words: set[str]) -> None:
        """Score the words that aren't known yet, all at once."""
        new = [w for w in words if w not in self.places]
        if len(self.places) + len(new) > CACHED_WORDS:
            new, self.places, self.table = list(words), {}, self.table[:0]
        if not new:
            return
        grams = [gram_buckets(w) for w in new]
        first = np.cumsum([0, *map(len, grams)])[:-1]
        scores = np.add.reduceat(self.model.grams[np.fromiter((g for word in grams for g in word), int)], first)
        fits = self.model.scripts[[script_number(w) for w in new]]
        scores = np.where(fits, scores, scores.min(axis=1, keepdims=True) - SWITCH_PENALTY)
        scores = np.where(fits.any(axis=1, keepdims=True), scores - scores.max(axis=1, keepdims=True), 0.0)
        self.places.update(zip(new, range(len(self.table), len(self.table) + len(new))))
        self.table = np.concatenate([self.table, scores])

    def of(self, words: list[str]) -> np.ndarray:
        return self.table[np.fromiter(map(self.places.__getitem__, words), int, len(words))]


def one_language(scores: np.ndarray, penalty: float) -> int:
    """The language of a text in which no stretch gains enough in another one to pay for a switch, else -1."""
    main = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, [main]], axis=0)
    lowest = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gain[:-1]]), axis=0)
    return main if (gain - lowest).max() <= penalty / 2 else -1


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The languages of a text's words with the highest sum of scores less ``penalty`` for each switch (Viterbi)."""
    main = one_language(scores, penalty) if len(scores) else 0
    if main >= 0:
        return np.full(len(scores), main)
    rows = iter(scores.tolist())
    total = next(rows)
    bits = [1 << i for i in range(len(total))]
    switches = []  # word, language to come from, and the set of languages that are better reached from it
    for i, row in enumerate(rows, 1):
        top = max(total)
        floor = top - penalty
        if min(total) < floor:
            switches.append((i, total.index(top), sum([b for t, b in zip(total, bits) if t < floor])))
            total = [(t if t > floor else floor) + x for t, x in zip(total, row)]
        else:
            total = [t + x for t, x in zip(total, row)]
    path, end, language = np.empty(len(scores), int), len(scores), total.index(max(total))
    for i, top, moved in reversed(switches):
        if moved >> language & 1:
            path[i:end] = language
            end, language = i, top
    path[:end] = language
    return path


def label_text(words: list[str], path: np.ndarray, languages: list[str]) -> dict:
    """Main language, its share of the letters, and the spans of a text's words."""
    if not words or not languages:
        return {"lang": UNKNOWN, "score": 0.0, "spans": []}
    letters = np.bincount(path, [len(w) for w in words], len(languages))
    first = np.flatnonzero(np.append(True, np.diff(path) != 0))
    spans = [{"lang": languages[path[a]], "first_word": int(a), "n_words": int(b - a)}
             for a, b in zip(first, [*first[1:], len(path)])]
    main = int(letters.argmax())
    return {"lang": languages[main], "score": float(letters[main] / letters.sum()), "spans": spans}


def language_spans(model: LanguageModel, text: Column) -> Column:
    """Language, score and spans of every text as one struct column."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordScores(shared.value)
        for texts in batches:
            out = []
            for at in range(0, len(texts), 200):
                # Without a language to choose from, no word can be told.
                part = [_WORD.findall((t or "").lower()) if known.model.languages else [] for t in texts.iloc[at:at + 200]]
                known.prepare(set().union(*part))
                out += [label_text(words, best_path(known.of(words)), known.model.languages) for words in part]
            yield pd.DataFrame(out, columns=["lang", "score", "spans"])

    kind = "lang string, score double, spans array<struct<lang:string, first_word:int, n_words:int>>"
    return F.pandas_udf(label, kind)(text)


def identify_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score and n_spans for every document.

    Texts without a letter, NULL included, are ``und`` with score 0, as are all
    texts where no document has a language to learn from. Repeated rows are
    labelled alike.
    """
    found = docs.select("doc_id", (id_checksum(F.col("doc_id")) % FOLDS == HELD_OUT_FOLD).alias("held_out"),
                        language_spans(learn(docs), F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                        F.size("found.spans").alias("n_spans"))


def identify_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with a model learned from those with a known language."""
    return identify_languages(corpus_table(spark, folder, "documents"))
