"""Mixing overlapping sources to target weights by min-cost flow.

Documents are summed by membership pattern (the set of sources that hold them).
A flow then routes words from patterns to source quotas: each further repetition
of a pattern's documents costs more than the one before, so text is repeated
only where the quotas need it. The patterns' shares are met with whole documents
in a seeded order.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesladder.llm.tables import corpus_table, keep

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], ratio: float, most: float) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources in code point order (NULL last) take ``weights`` in turn and share
    ``ratio`` times all words; no target passes ``most`` times its source's
    size, and what it gives up is shared again by weight.
    """
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = ratio * sum(sizes.values()), list(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in full]
    return targets


def route_words(capacity: dict[tuple, int], quotas: dict[str | None, float], repeats: int) -> dict[tuple, float]:
    """Words to take of each membership pattern.

    A pattern can give its words up to ``repeats`` times, the k-th time at cost
    k - 1. Successive cheapest paths fill the quotas: each step sends words along
    the path of least cost, which may take words back from one source to give
    them to another. Sources that share no document with another need no search.
    """
    shared = {s for p in capacity if len(p) > 1 for s in p}
    alone = {p: min(quotas[p[0]], float(repeats * words)) for p, words in capacity.items()
             if len(p) == 1 and p[0] in quotas and p[0] not in shared}
    capacity = {p: words for p, words in capacity.items() if p not in alone}
    quotas = {s: words for s, words in quotas.items() if (s,) not in alone}
    patterns, nothing = list(capacity), object()  # None names a source
    flow = {(p, s): 0.0 for p in patterns for s in p if s in quotas}
    used = {p: 0.0 for p in patterns}
    need = dict(quotas)
    tiny = 1e-6 * (1 + sum(quotas.values()))
    holders: dict = {}
    for p in patterns:
        for s in p:
            holders.setdefault(s, []).append(p)

    def room(p: tuple) -> tuple[float, int]:
        """Words left at the present repetition, and its cost."""
        for k in range(repeats):
            if used[p] < (k + 1) * capacity[p] - tiny:
                return (k + 1) * capacity[p] - used[p], k
        return 0.0, repeats

    while True:
        cost = {p: room(p)[1] for p in patterns if room(p)[0] > tiny}
        reach: dict = {}
        queue = sorted(cost, key=lambda p: (cost[p], str(p)))
        best = nothing
        for start in queue:  # cheapest first; exchanges between sources cost nothing
            frontier = [start]
            reach.setdefault(start, (nothing, start))
            while frontier and best is nothing:
                p = frontier.pop(0)
                for s in p:
                    if s not in need or ("source", s) in reach:
                        continue
                    reach["source", s] = (p, start)
                    if need[s] > tiny:
                        best = s
                        break
                    for q in holders[s]:
                        if flow.get((q, s), 0.0) > tiny and q not in reach:
                            reach[q] = (s, start)
                            frontier.append(q)
            if best is not nothing:
                break
        if best is nothing:
            return alone | used
        path, s = [], best
        while True:
            p, start = reach["source", s]
            path.append((p, s))
            back = reach[p][0]
            if back is nothing:
                break
            path.append((p, back))
            s = back
        amount = min([need[best], room(start)[0], *(flow[e] for e in path[1::2])])
        for i, edge in enumerate(path):
            flow[edge] += amount if i % 2 == 0 else -amount
        used[start] += amount
        need[best] -= amount


def membership_pattern(sources: Column) -> Column:
    """The set of sources that hold a document, as JSON text; NULL is a source like any other."""
    return F.to_json(F.array_sort(F.array_distinct(sources)))


def _seeded_order(doc_id: Column, seed: int) -> Column:
    """A number of 62 bits that orders documents at random but alike in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 2)


def _cutoffs(sized: DataFrame, rest: dict[str, float]) -> dict[str, int]:
    """For each pattern the place in the seeded order up to which documents add up closest to ``rest`` words.

    A histogram of the order finds the bin where the sum is reached; only that
    bin's documents are then summed one by one.
    """
    spark = sized.sparkSession
    bins = sized.groupBy("pattern", F.shiftright("place", 50).alias("bin")).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("pattern").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    summed = bins.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    wanted = spark.createDataFrame(list(rest.items()), "wanted_of string, wanted double")
    edge = (summed.join(F.broadcast(wanted), F.col("pattern") == F.col("wanted_of"))
            .where("before <= wanted and wanted < before + words")
            .select("wanted_of", "bin", "before", "wanted"))  # one bin for each pattern
    running = Window.partitionBy("pattern").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    inside = (sized.join(F.broadcast(edge), (F.col("pattern") == F.col("wanted_of")) & (F.shiftright("place", 50) == F.col("bin")))
              .withColumn("sum", F.col("before") + F.sum("size").over(running))
              .groupBy("pattern", "bin").agg(F.max(F.expr("if(sum - size / 2 <= wanted, place, null)")).alias("last")))
    # Without a document taken, the cut lies just before the bin.
    return {r["pattern"]: r["last"] if r["last"] is not None else (r["bin"] << 50) - 1 for r in inside.collect()}


def mix_plan(docs: DataFrame, sources: Column, weights: Sequence[float] = (3, 1, 2), ratio: float = 1.5,
             repeats: int = 2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """How often to take each document so that every source gets its target words.

    ``sources`` is an array column: the sources that hold a document. Returns
    ``rules`` with a row per membership pattern (``pattern``, ``times``,
    ``cutoff``: documents up to it in the seeded order are taken once more) and
    ``targets`` with a row per source (``source``, ``source_size``, ``target``).
    One row per pattern and source passes through the driver, never documents.
    """
    spark = docs.sparkSession
    sized = keep(docs.select("doc_id", membership_pattern(sources).alias("pattern"),
                             word_count(F.col("text")).alias("size"), _seeded_order(F.col("doc_id"), seed).alias("place")),
                 "mix-sizes")
    summed = sized.groupBy("pattern").agg(F.sum("size").alias("words")).collect()
    text = {tuple(json.loads(r["pattern"])): r["pattern"] for r in summed}
    capacity = {tuple(json.loads(r["pattern"])): r["words"] for r in summed}
    sizes: dict[str | None, int] = {}
    for pattern, words in capacity.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + words
    targets = source_targets(sizes, weights, ratio, repeats) if sizes else {}
    used = route_words(capacity, targets, repeats)
    times = {p: min(repeats, int((used[p] + 1e-3) // capacity[p])) if capacity[p] else 0 for p in capacity}
    rest = {p: used[p] - times[p] * capacity[p] for p in capacity if times[p] < repeats}
    cut = _cutoffs(sized, {text[p]: float(w) for p, w in rest.items() if w >= 0.5}) if capacity else {}
    rules = spark.createDataFrame([(text[p], times[p], cut.get(text[p], -1)) for p in capacity],
                                  "pattern string, times int, cutoff long")
    goals = spark.createDataFrame([(s, sizes[s], targets[s]) for s in targets],
                                  "source string, source_size long, target double")
    return rules, goals


def with_repetitions(docs: DataFrame, sources: Column, rules: DataFrame, name: str, seed: int = 7) -> DataFrame:
    """``docs`` with the integer column ``name``: how often the mix takes each document."""
    rule = rules.select(F.col("pattern").alias(f"{name}_of"), F.col("times").alias(f"{name}_times"), F.col("cutoff").alias(f"{name}_cut"))
    more = (_seeded_order(F.col("doc_id"), seed) <= F.col(f"{name}_cut")).cast("int")
    return (docs.join(F.broadcast(rule), membership_pattern(sources) == F.col(f"{name}_of"), "left")
            .withColumn(name, F.coalesce(F.col(f"{name}_times") + more, F.lit(0)))
            .drop(f"{name}_of", f"{name}_times", f"{name}_cut"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Words that a mix of single-source documents takes of each one.

    Returns doc_id, size, source_size, target (of its source) and taken. A NULL
    source is a source of its own, NULL text has no words, repeated rows with one
    doc_id are taken alike, and an empty table gives no rows.
    """
    source = F.array(F.col("source"))
    rules, goals = mix_plan(docs, source)
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    goals = goals.withColumnRenamed("source", "goal_of")
    return (with_repetitions(rows, source, rules, "taken_times")
            .join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("goal_of")), "left")
            .select("doc_id", "size", "source_size", "target", (F.col("taken_times") * F.col("size")).cast("long").alias("taken")))


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with the columns it came with."""
    name = "times_taken"
    while any(c.startswith(name) for c in docs.columns):
        name += "_"
    source = F.array(F.col("source"))
    rules, _ = mix_plan(docs, source)
    taken = with_repetitions(docs, source, rules, name).where(F.col(name) > 0)
    return taken.withColumn(name, F.explode(F.array_repeat(F.lit(0), F.col(name)))).drop(name)


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, mixed with source weights 3, 1, 2 in turn to 150% of their words."""
    return mix_documents(corpus_table(spark, folder, "documents"))
