"""Removal of passages that occur more than once in a corpus.

A window of ``min_words`` consecutive words is repeated if the same words also
start anywhere else.  Every word that a repeated window covers is removed.

Counting all windows would shuffle one row per word of the corpus.  Windows are
found level by level instead, from half the length: only where a short window
is repeated is it extended to twice the length and counted again.  The first
level needs no row per word either.  Of all short windows inside one long
window, that with the smallest hash stands for it.  Equal long windows have
equal representatives, so a long window can only be repeated if its
representative is.  About one word in ten starts a representative.

Windows are compared by 64-bit hashes of their words, and one must match at
both lengths to be removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.common import hottest, read_stored, row_key, saved, spread_join

MIN_WORDS = 35

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of the UTF-8 ``text``; ASCII white space parts words."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, built from runs of half that length by doubling."""
    hashes, have = words, 1
    while have < length and len(hashes):
        step = min(have, length - have)
        hashes = hashes[:-step] * _MULTIPLIER + hashes[step:]
        hashes ^= hashes >> _SHIFT
        have += step
    return hashes


def running(pick: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``span`` values."""
    have = 1
    while have < span and len(values):
        step = min(have, span - have)
        values, have = pick(values[:-step], values[step:]), have + step
    return values


def representatives(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the half-length windows, and for each window of ``min_words`` the smallest inside it."""
    half = (min_words + 1) // 2
    short = window_hashes(words, half)
    return short, running(np.minimum, short, min_words - half + 1)


def first_level(text: Column, min_words: int) -> Column:
    """The hashes of the half-length windows that stand for a window of ``min_words``, one per place."""
    span = min_words - (min_words + 1) // 2 + 1

    @F.pandas_udf("array<long>")
    def level(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            short, least = representatives(word_hashes(text), min_words)
            if len(least):
                around = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
                short = short[running(np.maximum, around, span) == short]
            rows.append(short.view(np.int64) if len(least) else np.zeros(0, np.int64))
        return pd.Series(rows, dtype=object)

    return level(F.coalesce(text, F.lit("")).cast("binary"))


def second_level(packed_text: Column, survivors: Column, min_words: int) -> Column:
    """Hashes and places of the windows of ``min_words`` whose representative is among ``survivors``."""

    @F.pandas_udf("hashes array<long>, places array<int>")
    def level(texts: pd.Series, kept: pd.Series) -> pd.DataFrame:
        hashes, places = [], []
        for text, alive in zip(_unpacked(texts), kept, strict=True):
            words = word_hashes(text)
            starts = np.flatnonzero(np.isin(representatives(words, min_words)[1].view(np.int64), alive))
            hashes.append(window_hashes(words, min_words)[starts].view(np.int64))
            places.append(starts.astype(np.int32))
        return pd.DataFrame({"hashes": hashes, "places": places})

    return level(packed_text, survivors)


def repeated(windows: DataFrame) -> DataFrame:
    """The rows of ``windows`` whose column ``hash`` has a value that comes more than once.

    A passage that very many documents share is looked up by many tasks.
    """
    often = saved(windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    return spread_join(windows, often.select("hash"), "hash", F.xxhash64(*windows.columns), hottest(often, "hash"), "left_semi")


def compressed(text: Column) -> Column:
    """``text`` as compressed UTF-8, for texts that have to be shuffled; NULL becomes empty."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(zstandard.ZstdCompressor(level=3).compress, texts)), dtype=object)

    return pack(F.coalesce(text, F.lit("")).cast("binary"))


def _unpacked(texts: pd.Series) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, texts)


def kept_words(packed_text: Column, places: Column, min_words: int) -> Column:
    """A struct of n_words, n_removed and text, the words that no window starting at ``places`` covers."""

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places in zip(_unpacked(texts), starts, strict=True):
            words = text.split()
            if places is None:
                rows.append((len(words), 0, b" ".join(words).decode("utf-8", "replace")))
                continue
            edges = np.zeros(len(words) + 1, np.int32)
            edges[places] += 1
            edges[places + min_words] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            kept = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g)
            rows.append((len(words), int(gone.sum()), kept.decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    return cut(packed_text, places)


def repeats_removed(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every row of ``docs`` as a struct ``row`` without its text, and a struct ``kept``.

    kept holds n_words, n_removed and text: the remaining words joined by one
    blank.  Windows are judged on the texts as given, not on what is left.
    Needs the columns doc_id and text; others may have any name.  A NULL or
    empty text has no words.  A repeated row counts as another occurrence of
    all its windows, so both rows lose them.
    """
    keyed = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text",
                        row_key().alias("row_key"))
    short = saved(keyed.select("row_key", first_level(F.col("text"), min_words).alias("hashes"))
                  .where(F.size("hashes") > 0))
    survivors = (repeated(short.select("row_key", F.explode("hashes").alias("hash")))
                 .groupBy("row_key").agg(F.collect_set("hash").alias("survivors")))
    texts = keyed.select("row", "row_key", compressed(F.col("text")).alias("packed"))
    long = saved(texts.select("row_key", "packed").join(survivors, "row_key")
                 .select("row_key", second_level(F.col("packed"), F.col("survivors"), min_words).alias("found"))
                 .where(F.size("found.hashes") > 0))
    windows = long.select("row_key", F.explode(F.arrays_zip("found.hashes", "found.places")).alias("w")).select(
        "row_key", F.col("w.hashes").alias("hash"), F.col("w.places").alias("place"))
    places = repeated(windows).groupBy("row_key").agg(F.collect_set("place").alias("places"))
    return (texts.join(places, "row_key", "left")
            .select("row", kept_words(F.col("packed"), F.col("places"), min_words).alias("kept")))


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from the texts; documents that lose every word go.

    Texts that lose nothing keep their words but not their line breaks.
    """
    cut = repeats_removed(docs, min_words)
    return cut.where("kept.n_removed < kept.n_words or kept.n_removed = 0").select(
        *[F.col("kept.text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def document_passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as parts of repeated passages, and a digest of what is kept."""
    docs = read_stored(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats_removed(docs).select("row.doc_id", "kept.n_words", "kept.n_removed",
                                        F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256"))
