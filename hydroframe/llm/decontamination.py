"""Finds benchmark questions in documents, even with other numbers, names or units.

Both sides are brought to a template form: numbers, names (capitalised words)
and units after a number become placeholders of their type.  A capitalised word
that begins a sentence is tried as a name and as a plain word.
Windows of a few template words are hash-joined.  The windows of one document
and one question at neighbouring offsets are put together, and the values in
their placeholders are compared.  Where too few words are the question's own to
tell, most values of the question must always meet the same value in the
document, and different ones different values.  Otherwise it is a chance
likeness, not the question with other parameters.

Documents send a window into the join only if a fixed-size bitmap of the
questions' windows has its place set, so clean text is never shuffled however
large the benchmark is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.common import read_stored, row_key, saved
from hydroframe.llm.substring_dedup import window_hashes

WINDOW_WORDS = 8
MIN_SHARE = 0.5
BITMAP_BITS = 20
MEMO_WORDS = 200_000
TOKENS = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[.!?]")
#: Units of measure and money.
UNITS = frozenset("""
    mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres
    mg g kg t lb lbs oz gram grams kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres
    s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years
    percent cent cents dollar dollars euro euros usd eur gbp
""".split())
WORD, NUMBER, CAPITALISED, STOP, UNIT = range(5)
WINDOWS = "places array<int>, hash long, words array<long>, slots array<int>"


class _Tokens(dict):
    """Each token's hash with its kind in the lowest three bits."""

    def __missing__(self, token: str) -> int:
        lower = token.lower()
        kind = (NUMBER if token[0].isdigit() else STOP if token in ".!?" else UNIT if lower in UNITS
                else CAPITALISED if token[0].isupper() and not token.isupper() else WORD)
        if len(self) > MEMO_WORDS:
            self.clear()
        self[token] = value = (xxhash.xxh64_intdigest(lower.encode("utf-8", "surrogatepass")) & ~7) | kind
        return value


@dataclass(frozen=True)
class Template:
    """The words of a text as they are compared: a number, unit or name is a placeholder."""

    #: The hash of each word, of its template form, and the type of its placeholder or 0.
    values: np.ndarray
    forms: np.ndarray
    slots: np.ndarray
    #: The place in the text of each word, and of the end after the last.
    places: np.ndarray
    #: Which words differ from those of the first template of the text.
    own: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, slots: np.ndarray, places: np.ndarray, own: np.ndarray) -> Template:
        return cls(values, np.where(slots > 0, slots.astype(np.uint64), values), slots, places, own)


def templates(text: str, tokens: _Tokens) -> tuple[Template, Template]:
    """Two templates of ``text``, as a capitalised word that begins a sentence may be a name or not.

    The first takes it for a plain word.  The second takes it for a name, and
    names of several words for one.
    """
    found = TOKENS.findall(text)
    values = np.fromiter(map(tokens.__getitem__, found), np.uint64, len(found))
    kinds = (values & np.uint64(7)).astype(np.int32)
    before = np.concatenate([[STOP], kinds[:-1]])[:len(kinds)]
    slots = np.where(kinds == NUMBER, NUMBER, 0)
    slots[(kinds == CAPITALISED) & (before != STOP)] = CAPITALISED
    slots[(kinds == UNIT) & (before == NUMBER)] = UNIT
    words = kinds != STOP
    values, slots, kinds, before = (values & ~np.uint64(7))[words], slots[words], kinds[words], before[words]
    places = np.arange(len(values) + 1)
    plain = Template.of(values, slots, places, np.ones(len(values), bool))
    if not len(values):
        return plain, plain
    name = kinds == CAPITALISED
    starts = np.flatnonzero(~(name & (before == CAPITALISED)))
    ends = np.append(starts, len(values))
    own = (name & (before == STOP))[starts] | (np.diff(ends) > 1)
    return plain, Template.of(np.add.reduceat(values, starts), np.where(name, CAPITALISED, slots)[starts], ends, own)


def _windows(text: str | None, size: int, shorter: list[int], tokens: _Tokens, bitmap: np.ndarray | None) -> list[tuple]:
    """(places, hash, words, slots) of each window of ``text`` that the bitmap lets pass.

    Windows of the ``shorter`` lengths have no placeholders.
    """
    rows, (plain, names) = [], templates(text or "", tokens)
    as_is = Template.of(plain.values, np.zeros_like(plain.slots), plain.places, plain.own)
    for t, size in [(plain, size), (names, size), *((as_is, n) for n in shorter)]:
        places = max(0, len(t.values) - size + 1)
        hashes = window_hashes(t.forms, size)[:places]
        slots = np.concatenate([[0], np.cumsum(t.slots > 0)])
        bare = (slots[size:] - slots[:-size] == size)[:places]
        if bare.any():
            # Without a plain word all templates are alike, so the values have to be the same.
            hashes = np.where(bare, window_hashes(t.values, size)[:places], hashes)
        sums = np.concatenate([[0], np.cumsum(t.own)])
        passed = sums[size:] > sums[:-size]
        if bitmap is not None:
            passed = passed & bitmap[hashes >> np.uint64(64 - BITMAP_BITS)]
        signed, hashes = t.values.view(np.int64), hashes.view(np.int64)
        rows += [(t.places[p:p + size + 1], int(hashes[p]), signed[p:p + size], t.slots[p:p + size])
                 for p in np.flatnonzero(passed)]
    return rows


def question_windows(questions: DataFrame, size: int) -> DataFrame:
    """item_id, n_words and the windows of every question (columns item_id and text).

    A question shorter than ``size`` is one window.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _Tokens()
        for batch in batches:
            rows = []
            for i, t in zip(batch["item_id"], batch["text"], strict=True):
                n = len(templates(t or "", tokens)[0].values)
                rows += [(i, n, *w) for w in _windows(t, size, [n] if 0 < n < size else [], tokens, None)]
            yield pd.DataFrame(rows, columns=["item_id", "n_words", "places", "hash", "words", "slots"])

    return questions.select("item_id", "text").mapInPandas(cut, "item_id long, n_words int, " + WINDOWS)


def _along_offsets(words: DataFrame, pair: list[str]) -> DataFrame:
    """One row per stretch of a document and word of the question that is found there.

    Every added or missing word moves the rest of a question to another offset.
    A stretch takes in all offsets within the question's length.  Stretches
    overlap by half, so offsets up to half that length apart always share one.
    A word found at several offsets of a stretch counts at the one with most words.
    """
    stretches = F.array(*[F.struct(F.lit(k).alias("k"), F.floor((2 * F.col("offset") + k * F.col("n_words"))
                                                               / (2 * F.col("n_words"))).alias("number")) for k in (0, 1)])
    return (words.groupBy(*pair, "offset").agg(F.collect_list(F.struct("word", "words", "found_words", "slots")).alias("run"))
            .select(*pair, "offset", "run", F.explode(stretches).alias("stretch"))
            .select(*pair, "offset", "stretch", F.size("run").alias("length"), F.inline("run"))
            .groupBy(*pair, "stretch", "word")
            .agg(F.max(F.struct("length", "offset", "words", "found_words", "slots")).alias("best"))
            .select(*pair, "stretch", "word", "best.*"))


def contaminations(docs: DataFrame, questions: DataFrame, size: int = WINDOW_WORDS,
                   min_share: float = MIN_SHARE) -> DataFrame:
    """One row per document and question that it holds.

    Columns: row_key, doc_id, item_id, share (part of the question's words
    found in one stretch, at least ``min_share``), same_values (whether all
    numbers, names and units are the question's own).  Needs doc_id and text in
    ``docs``, item_id and text in ``questions``.  NULL and empty texts match
    nothing, and questions without an item_id are left out.  A question of fewer
    than ``size`` words is too little to tell by its template, so it has to stand
    word for word.
    """
    asked = saved(question_windows(questions.where("item_id is not null"), size))
    high = F.shiftrightunsigned("hash", 64 - BITMAP_BITS)
    bitmap = np.zeros(1 << BITMAP_BITS, bool)
    known = asked.select(high, F.size("words")).distinct().collect()
    bitmap[[r[0] for r in known]] = True
    shorter = sorted({r[1] for r in known} - {size})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _Tokens()
        for batch in batches:
            rows = [(k, i, int(places[0]), *w)
                    for k, i, t in zip(batch["row_key"], batch["doc_id"].astype(object), batch["text"], strict=True)
                    for places, *w in _windows(t, size, shorter, tokens, bitmap)]
            out = pd.DataFrame(rows, columns=["row_key", "doc_id", "at", "hash", "found_words", "found_slots"])
            yield out.astype({"doc_id": "Int64"})

    found = docs.select(row_key().alias("row_key"), "doc_id", "text").mapInPandas(
        find, "row_key long, doc_id long, at int, hash long, found_words array<long>, found_slots array<int>")
    pair = ["row_key", "doc_id", "item_id", "n_words"]
    words = (found.join(asked, "hash").where(F.col("found_slots") == F.col("slots"))
             .select(*pair, (F.col("at") - F.col("places")[0]).alias("offset"), "places",
                     F.posexplode(F.arrays_zip("words", "found_words", "slots")).alias("i", "w"))
             .select(*pair, "offset", "w.*", F.explode(F.sequence(
                 F.get("places", F.col("i")), F.get("places", F.col("i") + 1) - 1)).alias("word")).distinct())
    aligned = _along_offsets(words, pair)
    slot = F.col("slots") > 0
    aligned = aligned.groupBy(*pair, "stretch").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.when(slot, F.struct("words", "found_words"))).alias("pairs"),
        F.count_distinct(F.when(slot, F.col("words"))).alias("asked_values"),
        F.count_distinct(F.when(slot, F.col("found_words"))).alias("found_values"),
        F.count_if(F.col("words") == F.col("found_words")).alias("n_same"))
    # Pairs beyond the first of a value, on either side.
    clashes = 2 * F.col("pairs") - F.col("asked_values") - F.col("found_values")
    mostly_agree = 2 * clashes < F.greatest("pairs", F.lit(1))
    return (aligned.where((F.col("n_same") / F.col("n_words") >= min_share) | mostly_agree)
            .withColumn("share", F.col("n") / F.col("n_words")).where(F.col("share") >= min_share)
            .groupBy("row_key", "doc_id", "item_id")
            .agg(F.max("share").alias("share"), F.max(F.col("n_same") == F.col("n")).alias("same_values")))


def without_contamination(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no question, whether it has an item_id or not."""
    asked = questions.select(F.xxhash64("text").alias("item_id"), "text")
    found = contaminations(docs, asked).select(F.col("row_key").alias("found_key"))
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["found_key"], "left_anti")


def document_contaminations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    found = contaminations(read_stored(spark, tables_dir, "documents"), read_stored(spark, tables_dir, "benchmark"))
    return found.drop("row_key")
