"""Ranked search by words, one term at a time with a limited set of accumulators.

Documents are dealt into blocks, and each block is indexed by the terms that
queries ask for.  A query goes through its terms in a block, rarest first, and
keeps an accumulator, the score so far, for every document that it meets.  As
soon as the most that the remaining terms can add is less than the k-th best
score so far, a document without an accumulator can no longer get in, and no
more are created.  The documents that have one are scored to the end, so the
result is exact.

Scores are whole numbers: a term's weight falls with the number of documents
that hold it, and its gain in a document rises with its occurrences and falls
with the document's length.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.llm.common import read_stored, saved

TOP = 10
DOCUMENT_BLOCK = 20_000
QUERY_BLOCK = 1_000
#: Percent of a document's length norm that depends on its length.
LENGTH_SHARE = 90
#: The longest bitmap of asked terms, in bits of a hash: 16 million places.
MOST_BITS = 24

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a blank.
TO_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term stands in the UTF-8 ``text``: runs of ASCII letters, digits and all non-ASCII characters."""
    return Counter(text.translate(TO_TERMS).split())


def _counted(text: Column, asked: np.ndarray | None = None) -> Column:
    """A struct of n_terms, with repeats, and of the hashes and occurrences of the terms in the bitmap ``asked``."""

    @F.pandas_udf("n_terms long, terms array<long>, times array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            counts = term_counts(text)
            terms = np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts))
            times = np.fromiter(counts.values(), np.int64, len(counts))
            known = slice(None) if asked is None else asked[terms >> np.uint64(64 - int(math.log2(len(asked))))]
            rows.append((int(times.sum()), terms[known].view(np.int64), times[known].astype(np.int32)))
        return pd.DataFrame(rows, columns=["n_terms", "terms", "times"])

    return count(F.coalesce(text, F.lit("")).cast("binary"))


def asked_terms(terms: DataFrame) -> np.ndarray:
    """A bitmap of the column ``term``, with about sixteen places for each one and at most ``2**MOST_BITS``.

    Terms that share a place with an asked one pass too; they find no query later.
    """
    bits = min(MOST_BITS, max(10, math.ceil(math.log2(16 * terms.count() + 1))))
    places = terms.select(F.shiftrightunsigned("term", 64 - bits).cast("int").alias("place")).distinct().toPandas()
    bitmap = np.zeros(1 << bits, bool)
    bitmap[places["place"].to_numpy(np.int64)] = True
    return bitmap


class BlockIndex:
    """The documents of one block by term, each with the gain of the term there."""

    def __init__(self, docs: pd.DataFrame, asked: np.ndarray):
        """``docs`` has doc_id, norm, terms and times; ``asked`` holds the hashes of the terms to keep."""
        self.ids = docs["doc_id"].to_numpy(np.int64)
        sizes = docs["terms"].map(len).to_numpy(np.int64)
        terms, times = np.concatenate([*docs["terms"]]), np.concatenate([*docs["times"]]).astype(np.int64)
        rows = np.repeat(np.arange(len(docs)), sizes)
        kept = np.isin(terms, asked)
        order = np.flatnonzero(kept)[np.argsort(terms[kept], kind="stable")]
        self.rows, times = rows[order], times[order]
        norm = docs["norm"].to_numpy(np.int64)[self.rows]
        self.gains = 1_000_000_000 * times // (1000 * times + 8 * norm)
        found, starts = np.unique(terms[order], return_index=True)
        self.places = dict(zip(found.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)])))

    def best(self, terms: list[int], weights: list[int], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` documents with the highest scores above 0; ties to the smaller id.

        ``terms`` come with the rarest first.
        """
        lists = [(w, *self.places[t]) for t, w in zip(terms, weights, strict=True) if t in self.places]
        rest = sum(w * int(self.gains[a:b].max()) for w, a, b in lists)
        scores, creating = np.zeros(len(self.ids), np.int64), True
        for weight, a, b in lists:
            if creating and len(scores) >= top:
                creating = rest >= np.partition(scores, -top)[-top]
            rows, gains = self.rows[a:b], self.gains[a:b]
            rest -= weight * int(gains.max())
            if not creating:
                open_ = scores[rows] > 0
                rows, gains = rows[open_], gains[open_]
            scores[rows] += weight * gains
        rows = np.flatnonzero(scores)
        if len(rows) > top:
            rows = rows[scores[rows] >= np.partition(scores[rows], -top)[-top]]
        rows = rows[np.lexsort((self.ids[rows], -scores[rows]))[:top]]
        return self.ids[rows], scores[rows]


def ranked(queries: DataFrame, docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` with the highest scores above 0 for each row of ``queries``.

    Takes item_id and text, and doc_id and text; other columns may have any
    name.  Columns: item_id, rank (from 1), doc_id, score; equal scores by
    ascending doc_id.  A term counts once per query.  NULL and empty texts hold
    no term: such a query finds nothing.  Queries repeated in full are asked
    once, and an item_id with several texts gets a ranking for each.  A
    document without a doc_id counts towards the weights but can't be returned;
    repeated documents are ranked one by one.
    """
    asked = saved(queries.select("item_id", F.xxhash64("text").alias("text_key"), "text").distinct()
                  .select("item_id", "text_key", F.explode(_counted(F.col("text"))["terms"]).alias("term")))
    bitmap = asked_terms(asked.select("term").distinct())
    counted = saved(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                _counted(F.col("text"), bitmap).alias("found")).select("doc_id", "row", "found.*"))
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    n_docs, n_terms = F.lit(n_docs), F.lit(n_terms or 1)

    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1)))
    plans = (asked.join(holding, "term").groupBy("item_id", "text_key")
             .agg(F.sort_array(F.collect_list(F.struct("df", "term", weight.alias("weight")))).alias("plan"))
             .select("item_id", "text_key", F.col("plan.term").alias("terms"), F.col("plan.weight").alias("weights")))

    query_blocks, doc_blocks = (max(1, -(-df.count() // size)) for df, size in ((plans, QUERY_BLOCK), (counted, DOCUMENT_BLOCK)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    norm = F.lit(100 - LENGTH_SHARE) + F.call_function("div", LENGTH_SHARE * F.col("n_terms") * n_docs, n_terms)
    plans = plans.select(F.pmod(F.xxhash64("item_id", "text_key"), F.lit(query_blocks)).cast("int").alias("q"),
                         every(doc_blocks).alias("d"), "*")
    held = (counted.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
            .select(every(query_blocks).alias("q"), F.pmod(F.xxhash64("row"), F.lit(doc_blocks)).cast("int").alias("d"),
                    "doc_id", norm.alias("norm"), "terms", "times"))

    def search(plans: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(plans) and len(held):
            index = BlockIndex(held, np.unique(np.concatenate([*plans["terms"]])))
            for item, key, terms, weights in zip(plans["item_id"].astype(object), plans["text_key"], plans["terms"],
                                                 plans["weights"], strict=True):
                ids, scores = index.best(terms.tolist(), weights.tolist(), top)
                found += [(item, key, i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
        return pd.DataFrame(found, columns=["item_id", "text_key", "doc_id", "score"]).astype({"item_id": "Int64"})

    best = (plans.groupBy("q", "d").cogroup(held.groupBy("q", "d"))
            .applyInPandas(search, "item_id long, text_key long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item_id", "text_key").orderBy(F.desc("score"), "doc_id"))
    return best.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return ranked(read_stored(spark, tables_dir, "benchmark"), read_stored(spark, tables_dir, "documents"))
