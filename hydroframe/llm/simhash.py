"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints within ``max_bits`` differing bits link their documents.
Candidate pairs come from an embedding: the fingerprint is cut into 32
segments of two bits, and each segment's bit count is a coordinate.  The
Manhattan distance of two such points never exceeds the fingerprints' Hamming
distance.  So a pair within ``max_bits`` bits differs in at most that many
coordinates, and if the coordinates are dealt into twice as many blocks, the
two points agree in at least half of the blocks.  The range join therefore
lays one grid over each choice of half the blocks, joins points that share a
grid cell, keeps those within the Manhattan distance, and verifies the exact
bit distance.  No pair within the distance is missed.

Documents of equal fingerprint are reduced to one point first, so exact copies
cost nothing further however many there are.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.common import forget_kept, hottest, read_stored, saved, spread_join
from hydroframe.llm.components import star_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 32
#: One bit of each two-bit segment.
LOW_BITS = 0x5555555555555555

shingle_hash = functools.partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 for a text without words.

    Words are lower-cased in A-Z and parted by ASCII white space.  A bit is set
    if more than half of the shingles' hashes set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    shingles = map(b" ".join, runs) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(shingle_hash, shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a long."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        forget_kept()
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return prints(text)


def segment_counts(print_: Column) -> Column:
    """The 32 segment bit counts in one long: each count n (0 to 2) as n ones in its segment.

    Written so, the number of differing bits of two points is their Manhattan
    distance.
    """
    low, up = F.lit(LOW_BITS), F.shiftrightunsigned(print_, 1)
    one_or_more = print_.bitwiseOR(up).bitwiseAND(low)
    both = print_.bitwiseAND(up).bitwiseAND(low)
    return one_or_more.bitwiseOR(F.shiftleft(both, 1))


def grid_masks(max_bits: int) -> list[int]:
    """One mask per choice of half of ``2 * max_bits`` blocks of segments, as signed longs."""
    n = 2 * max_bits
    edges = [SEGMENTS * i // n for i in range(n + 1)]
    blocks = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, max_bits)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values of column ``fingerprint`` within ``max_bits`` bits.

    ``max_bits`` may be 1 to 16.  A pair that shares several cells is taken
    from the first of them.
    """
    points = prints.select("fingerprint").distinct().withColumn("point", segment_counts(F.col("fingerprint")))
    masks = F.array(*map(F.lit, grid_masks(max_bits)))
    cells = points.select("fingerprint", "point", F.posexplode(masks).alias("grid", "mask")).select(
        "fingerprint", "grid", F.col("point").bitwiseAND(F.col("mask")).alias("cell"))
    a = cells.withColumnRenamed("fingerprint", "a")
    b = cells.withColumnRenamed("fingerprint", "b")
    counts_apart = F.bit_count(segment_counts(F.col("a")).bitwiseXOR(segment_counts(F.col("b"))))
    bits_apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    points_apart = segment_counts(F.col("a")).bitwiseXOR(segment_counts(F.col("b")))
    shared = F.transform(masks, lambda mask: points_apart.bitwiseAND(mask) == 0)
    return (a.join(b, ["grid", "cell"]).where(F.col("a") < F.col("b"))
            .where(counts_apart <= max_bits).where(bits_apart <= max_bits)
            .where(F.array_position(shared, True) == F.col("grid") + 1).select("a", "b"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The columns of :func:`near_duplicates`, and text_key, a hash of the row's text."""
    prints = saved(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                               fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("n")))
    stars = star_components(similar_fingerprints(prints, max_bits))
    rooted = (classes.join(stars, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")))
    components = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    by_row = F.xxhash64("doc_id", "text_key")
    return spread_join(prints, named, "fingerprint", by_row, hottest(classes, "fingerprint")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_key")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    component_id is the smallest doc_id that links lead to, the row's own
    included.  Needs the columns doc_id and text; others may have any name.  A
    NULL text is treated as one without words: fingerprint zero, linked like
    any other.  A NULL doc_id takes part but names no component; a component
    of such rows alone has a NULL component_id.  Repeated rows are returned as
    often as they come.
    """
    return _grouped(docs, shingle_words, max_bits).drop("text_key")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group: that of the smallest doc_id.

    Rows repeated in full (doc_id and text) stay once.  Rows without a doc_id
    stay only where their whole group has none.
    """
    found = _grouped(docs, shingle_words, max_bits)
    kept = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.struct("doc_id", "text_key").alias("kept_row")))
    return (docs.join(kept, F.struct(docs["doc_id"], F.xxhash64(docs["text"])) == kept["kept_row"], "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_stored(spark, tables_dir, "documents"))
