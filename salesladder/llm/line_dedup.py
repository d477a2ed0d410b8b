"""Removal of repeated and nearly repeated lines by a segment-partition edit join.

Two lines within k edits, cut into k + 1 segments, share at least one segment.
Every distinct line is therefore indexed by its k + 1 segments together with its
length, and looks up those of its own substrings that could be a segment of a line
up to k characters shorter. Short lines allow fewer edits and have fewer segments,
since two edits turn "Yes." into "Yet!" or "No 1." into "No 27". Lines that meet are compared by edit distance, computed
on a band of 2k + 1 diagonals held in the bits of an integer. All steps are
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesladder.llm.tables import corpus_table, keep
from salesladder.operators.dimensions import bounded_broadcast

MAX_EDITS = 2
CHARS_PER_EDIT = 5  # the shorter line of a pair allows one edit for each so many characters
FREQUENT_LETTERS = "etnaoirs"


def _units(line: Column) -> Column:
    """A line with four bytes to a character, emoji included, so that a substring is found without counting characters."""
    return F.encode(line, "UTF-32")


def _substring_keys(units: Column, choices: list[tuple[int, int, int]], edits: int) -> Column:
    """Keys of chosen substrings: for each (segment i, characters less, moved by) the text that stands where segment i
    of a line with so many characters less would, moved to the right.
    """
    def key(choice: Column) -> Column:
        length = F.shiftright(F.octet_length(units), 2) - choice["less"]
        begin = (choice["segment"] * length / (edits + 1)).cast("int")
        size = ((choice["segment"] + 1) * length / (edits + 1)).cast("int") - begin
        return F.xxhash64(choice["segment"], length, F.substring(units, 4 * (begin + choice["moved"]) + 1, 4 * size))

    fixed = F.array(*[F.struct(F.lit(i).alias("segment"), F.lit(less).alias("less"), F.lit(moved).alias("moved")) for i, less, moved in choices])
    return F.transform(fixed, key)


def _keys_by_length(units: Column, choices: Callable[[int], list[tuple[int, int, int]]], edits: int, longer: bool) -> Column:
    """Keys for every number of edits that applies to a line, as the shorter or also as the ``longer`` one of a pair."""
    length = F.shiftright(F.octet_length(units), 2)
    keys = []
    for allowed in range(1, edits + 1):
        applies = length >= allowed * CHARS_PER_EDIT
        if allowed < edits:
            applies &= length < (allowed + 1) * CHARS_PER_EDIT + (allowed if longer else 0)
        keys.append(F.when(applies, _substring_keys(units, choices(allowed), allowed)).otherwise(F.array().cast("array<bigint>")))
    return F.concat(*keys)


def index_keys(units: Column, edits: int = MAX_EDITS) -> Column:
    """A key for each segment of a line."""
    return _keys_by_length(units, lambda allowed: [(i, 0, 0) for i in range(allowed + 1)], edits, longer=False)


def probe_keys(units: Column, edits: int = MAX_EDITS) -> Column:
    """Keys under which lines within reach, equally long or shorter, can be found.

    If segment i is the first to match, at most i edits lie before it and
    ``allowed - i`` behind it, which bounds how far it can have moved.
    """
    def choices(allowed: int) -> list[tuple[int, int, int]]:
        return [(i, less, moved) for less in range(allowed + 1) for i in range(allowed + 1)
                for moved in range(max(-i, less - (allowed - i)), min(i, less + allowed - i) + 1)]

    return _keys_by_length(units, choices, edits, longer=True)


def edit_distance_within(a: Column, b: Column, edits: int = MAX_EDITS) -> Column:
    """Whether two texts, given as arrays of characters, are within ``edits`` edits; ``a`` has up to ``edits`` more.

    Works down the shorter text. Bit k of a column's vectors stands for the
    diagonal k - edits; the vectors say where the distance rises or falls by one
    to the next cell, so one step updates the whole band. The distance is summed
    along the diagonal that ends in the last cell.
    """
    width = 2 * edits + 1
    full = (1 << width) - 1
    ahead = F.size(a) - F.size(b)

    def step(state: Column, j: Column) -> Column:
        same = F.lit(0)
        for k in range(width):
            at = j + (k - edits)
            same = same + F.when(F.get(a, at) == F.get(b, j), 1 << k).otherwise(0)
        return F.struct(state["up"].alias("up"), state["down"].alias("down"), state["distance"].alias("distance"), same.alias("same"))

    def level(state: Column) -> Column:
        up, down, same = state["up"], state["down"], state["same"]
        return F.struct(up.alias("up"), down.alias("down"), state["distance"].alias("distance"),
                        (((same.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(same).bitwiseOR(down)).bitwiseAND(F.lit(full)).alias("level"))

    def turn(state: Column) -> Column:
        up, down, flat = state["up"], state["down"], state["level"]
        rise = down.bitwiseOR(F.bitwise_not(flat.bitwiseOR(up))).bitwiseAND(F.lit(full))
        fall = flat.bitwiseAND(up)
        moved = F.shiftright(flat, 1)
        return F.struct(fall.bitwiseOR(F.bitwise_not(moved.bitwiseOR(rise))).bitwiseAND(F.lit(full)).alias("up"),
                        moved.bitwiseAND(rise).alias("down"),
                        (state["distance"] + 1 - F.expr("1").bitwiseAND(F.call_function("shiftright", flat, ahead + edits))).alias("distance"))

    def bind(value: Column, then) -> Column:
        """Apply ``then`` to a value that is computed once."""
        return F.transform(F.array(value), then)[0]

    start = F.struct(F.lit(full >> edits << edits).alias("up"), F.lit(0).alias("down"), ahead.alias("distance"))
    end = F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start,
                      lambda state, j: F.when(state["distance"] > edits, state).otherwise(bind(bind(step(state, j), level), turn)))
    return F.when(F.size(b) == 0, ahead <= edits).otherwise(end["distance"] <= edits)


def _letter_counts(line: Column) -> Column:
    """How often a line has each of the frequent letters."""
    return F.array(*[F.length(line) - F.length(F.replace(line, F.lit(c), F.lit(""))) for c in FREQUENT_LETTERS])


def similar_lines(lines: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Pairs ``a`` and ``b`` of distinct lines within ``edits`` edits, each pair once.

    A pair is allowed one edit for each five characters of its shorter line, up to
    ``edits``: with two, lines from 10 characters on may differ in two edits, those
    of 5 to 9 characters in one, and still shorter ones are similar to no other.

    ``lines`` has ``id`` (a hash that names equal lines alike) and ``line``. Only
    lines that meet another one under a key fetch their text. Spark's thresholded
    distance is part of the join, so that no pair leaves it but similar ones, and
    the band of ``edit_distance_within`` then verifies each of them.
    """
    comparable = lines.where(F.length("line") >= CHARS_PER_EDIT)
    keyed = keep(comparable.select("id", _units(F.col("line")).alias("units"))
                 .select("id", index_keys(F.col("units"), edits).alias("index"), probe_keys(F.col("units"), edits).alias("probes"))
                 .groupBy("id").agg(F.first("index").alias("index"), F.first("probes").alias("probes")), "line-keys")
    index = keyed.select(F.explode("index").alias("key"), F.col("id").alias("b"))
    probes = keyed.select(F.explode("probes").alias("key"), F.col("id").alias("a"))
    met = keep(probes.join(index, (probes.key == index.key) & (F.col("a") != F.col("b")), "left_semi"), "line-probes")
    found = keep(index.join(met.select("key").distinct(), "key", "left_semi"), "line-index")
    wanted = met.select(F.col("a").alias("id")).union(found.select("b")).distinct()
    texts = keep(comparable.join(bounded_broadcast(keep(wanted, "line-ids")), "id").groupBy("id").agg(F.first("line").alias("line"))
                 .withColumn("letters", _letter_counts(F.col("line"))), "line-texts")
    left = met.join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a"), F.col("letters").alias("letters_a")), "a")
    right = found.join(texts.select(F.col("id").alias("b"), F.col("line").alias("line_b"), F.col("letters").alias("letters_b")), "b")
    # An edit changes two of the counts by one each at most, which rules out most pairs at little cost.
    apart = sum((F.abs(F.col("letters_a")[i] - F.col("letters_b")[i]) for i in range(len(FREQUENT_LETTERS))), F.lit(0))
    allowed = F.least(F.lit(edits), F.floor(F.least(F.length("line_a"), F.length("line_b")) / CHARS_PER_EDIT))
    near = left.join(right, (left.key == right.key) & (F.col("a") != F.col("b")) & (apart <= 2 * edits)
                     & F.levenshtein("line_a", "line_b", edits).between(0, allowed))
    # Stored, so that a line is split once and not again at each step of the comparison.
    spelled = keep(near.select("a", "b", F.split("line_a", "").alias("chars_a"), F.split("line_b", "").alias("chars_b")), "line-spelling")
    checked = spelled.where(edit_distance_within(F.col("chars_a"), F.col("chars_b"), edits))
    return checked.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """For every document the numbers of the lines that came before, in it or in another document.

    Lines are ordered by doc_id (NULL first) and place. Returns doc_id, n_lines,
    n_repeated (equal to an earlier line), n_similar (the first of their kind,
    but within ``edits`` edits of a line whose first place is earlier; fewer edits
    for lines under 10 characters, see ``similar_lines``), and
    removed: the numbers of both, from 0. Blank lines always stay, NULL text has
    no lines. Of rows with the same doc_id and text one comes first; all lines of
    the others are repeated.
    """
    texts = docs.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    lines = (texts.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("number", "line"))
             .where(F.trim("line") != "").withColumn("id", F.xxhash64("line")))
    place = F.struct("doc_id", "row", "number")
    first = keep(lines.groupBy("id").agg(F.min(place).alias("first"), F.count("*").alias("times")), "first-lines")
    pairs = similar_lines(lines.select("id", "line"), edits)
    firsts = first.select("id", "first")
    ordered = (pairs.join(firsts.select(F.col("id").alias("a"), F.col("first").alias("first_a")), "a")
               .join(firsts.select(F.col("id").alias("b"), F.col("first").alias("first_b")), "b"))
    later = keep(ordered.select(F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b")).alias("id"))
                 .distinct().withColumn("similar", F.lit(True)), "similar-lines")
    outcome = first.join(later, "id", "left").where("times > 1 or similar")
    # Copies of a row share its hash, so their line numbers are collected as sets; in a copied row every line is found here.
    found = (lines.select("doc_id", "row", "number", "id").join(outcome, "id")
             .withColumn("repeated", F.struct("doc_id", "row", "number") != F.col("first"))
             .groupBy("row").agg(F.collect_set("number").alias("all"), F.collect_set(F.when(F.col("repeated"), F.col("number"))).alias("repeated"),
                                 F.collect_set(F.when(~F.col("repeated") & F.col("similar"), F.col("number"))).alias("similar")))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long")
    rows = (texts.select("doc_id", "row", n_lines.alias("n_lines")).groupBy("row")
            .agg(F.min("doc_id").alias("doc_id"), F.min("n_lines").alias("n_lines"), F.count("*").alias("copies")))
    none = F.array().cast("array<int>")
    again = F.col("copy") > 1
    return (rows.join(found, "row", "left").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "n_lines", F.coalesce(F.when(again, F.col("all")).otherwise(F.col("repeated")), none).alias("repeated"),
                    F.coalesce(F.when(~again, F.col("similar")), none).alias("similar"))
            .select("doc_id", "n_lines", F.size("repeated").cast("long").alias("n_repeated"), F.size("similar").cast("long").alias("n_similar"),
                    F.array_sort(F.concat("repeated", "similar")).alias("removed")))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(removed, i)), "\n")


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of all documents, with up to two edits."""
    return repeated_lines(corpus_table(spark, folder, "documents"))
