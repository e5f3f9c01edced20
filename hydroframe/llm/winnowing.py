"""Document fingerprints by winnowing.

Every run of a few words is hashed.  Of each window of neighbouring runs the
one with the smallest hash is selected, the rightmost among equals, and kept
with its place.  The selected hashes are the fingerprint.  Windows that share
their words select the same hash, so two texts with ``GRAM_WORDS + WINDOW - 1``
consecutive words in common always have a hash in common, and its two places
tell where they agree.

Everything runs in DataFrame operations.  Comparing documents with their
neighbours moves each text once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.llm.common import read_stored
from hydroframe.llm.license_scan import WORD_BREAKS
from hydroframe.operators.ordering import with_positions

GRAM_WORDS = 5
WINDOW = 8
#: Low bits of a hash that give way to the place while windows are compared.
PLACE_BITS = 31
LAST_PLACE = (1 << PLACE_BITS) - 1
#: Documents whose ids differ in the last so many bits only are sorted together.
GROUP_BITS = 7
#: Groups whose first documents are broadcast; beyond that many, Spark joins them by shuffling.
BROADCAST_GROUPS = 1_000_000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _gram(words: Column, at: Column, gram_words: int) -> Column:
    """The hash of the run of words at ``at``, which ends early at the end of the text."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(gram_words)])


def _least(values: Column, span: int) -> Column:
    """The least of each value and the ``span - 1`` after it, by doubling."""
    def wider(by: int) -> Callable[[Column], Column]:
        return lambda v: F.zip_with(v, F.slice(v, by + 1, F.size(v)), lambda a, b: F.least(a, b))

    have = 1
    while have < span:
        step = min(have, span - have)
        values, have = _once(values, wider(step)), have + step
    return values


def fingerprint(text: Column, gram_words: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """The fingerprint of ``text``: an array of (hash, place), by place in words from 0.

    Words are lower-cased runs of ASCII letters and digits and of all other
    characters beyond ASCII.  A text with fewer words than a run is one run; one
    with fewer runs than a window is one window.  A text without words, such as
    NULL, has an empty fingerprint.
    """

    def select(words: Column) -> Column:
        firsts = F.slice(words, 1, F.greatest(F.size(words) - (gram_words - 1), F.least(F.size(words), F.lit(1))))
        high = F.lit(-1 << PLACE_BITS)
        # Equal hashes are told apart by their place, the last one being the least.
        ranked = F.transform(firsts, lambda _, i: _gram(words, i, gram_words).bitwiseAND(high)
                             .bitwiseOR(F.lit(LAST_PLACE) - i))
        chosen = _once(_least(ranked, window), lambda least: F.array_distinct(
            F.slice(least, 1, F.greatest(F.size(least) - (window - 1), F.least(F.size(least), F.lit(1))))))
        places = F.transform(chosen, lambda c: (F.lit(LAST_PLACE) - c.bitwiseAND(F.lit(LAST_PLACE))).cast("int"))
        return F.transform(places, lambda p: F.struct(_gram(words, p, gram_words).alias("hash"), p.alias("place")))

    return _once(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAKS), ""), select)


def likeness(a: Column, b: Column) -> Column:
    """Share of the different hashes of two fingerprints that both have, 0 to 1; two empty ones are alike."""
    common = F.size(F.array_intersect(a["hash"], b["hash"]))
    return F.coalesce(F.try_divide(common, F.size(F.array_union(a["hash"], b["hash"]))), F.lit(1.0))


def _beside_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Rows of ``docs`` in groups of neighbouring ids, and the window that goes through a group.

    The first row of the next group comes last in each group, marked
    ``extra``, so every row finds its next document in its own group and texts
    move once.  The ids of a group differ in their last bits only, so no group
    grows with the number of documents.
    """
    group = F.shiftright("doc_id", GROUP_BITS)
    firsts = (docs.where("doc_id is not null").groupBy(group.alias("group")).agg(F.max("doc_id").alias("first_id")))
    firsts = with_positions(firsts, [F.col("group")], "number")
    n_groups = firsts.count()
    goes_to = (firsts.select(F.col("first_id"), (F.col("number") % F.lit(max(n_groups, 1)) + 1).alias("number"))
               .join(firsts.select("number", F.col("group").alias("above")), "number").select("first_id", "above"))
    if n_groups <= BROADCAST_GROUPS:
        goes_to = F.broadcast(goes_to)
    # Rows without an id have no neighbours, so they may go anywhere.
    own = F.coalesce(group, F.floor(F.rand(seed=7) * (1 << 20)))
    places = F.array_compact(F.array(F.struct(own.alias("group"), F.lit(False).alias("extra")),
                                     F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("group"),
                                                                                F.lit(True).alias("extra")))))
    placed = (docs.withColumn("text_key", F.xxhash64("text")).join(goes_to, F.col("doc_id") == F.col("first_id"), "left")
              .select("doc_id", "text", "text_key", F.isnull("doc_id").alias("no_id"), F.inline(places)))
    return placed, Window.partitionBy("no_id", "group").orderBy("extra", F.desc("doc_id"), "text_key")


def compared_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited copy, compared with each other and with the next document.

    The next document is that of the next lower doc_id, and after the lowest
    the highest.  The edited copy has its last half (rounded down) replaced by
    as many characters from the beginning of the next document, or all if it
    has fewer.  Columns: doc_id, text (NULL becomes empty), edited, prints,
    edited_prints, near_edited and near_next (:func:`likeness`).

    Rows that repeat an id follow each other in a fixed order.  A row without
    an id counts as its own next document.  Needs the columns doc_id and text;
    others may have any name.
    """
    rows, in_order = _beside_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    following = F.when(F.col("no_id"), F.col("text")).otherwise(F.lead("text").over(in_order))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("following", F.lit(1), half))
    printed = (rows.withColumn("following", following).withColumn("edited", edited)
               .withColumn("prints", fingerprint(F.col("text"))))
    next_prints = F.when(F.col("no_id"), F.col("prints")).otherwise(F.lead("prints").over(in_order))
    return (printed.withColumn("next_prints", next_prints).where("not extra")
            .withColumn("edited_prints", fingerprint(F.col("edited")))
            .select("doc_id", "text", "edited", "prints", "edited_prints",
                    likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
                    likeness(F.col("prints"), F.col("next_prints")).alias("near_next")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, as digests, and how alike they are."""

    def digest(prints: str) -> Column:
        return F.sha2(F.array_join(F.col(prints)["hash"].cast("array<string>"), ",").cast("binary"), 256)

    compared = compared_with_next(read_stored(spark, tables_dir, "documents"))
    return compared.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        digest("prints").alias("fingerprint"), digest("edited_prints").alias("edited_fingerprint"),
        "near_edited", "near_next")
