"""Packs documents into training batches with little padding.

Sequences in one batch are padded to one length.  The padded lengths (bucket
boundaries) are chosen by dynamic programming over the histogram of all
sequence lengths, so that the total padding is the least possible for that
number of buckets.  Inside each bucket, batches are filled up to a budget of
padded tokens.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.llm.common import read_stored, saved
from hydroframe.llm.token_counts import token_count

CONTEXT_TOKENS = 2048
BUCKETS = 8
BATCH_TOKENS = 65_536
SHARD_ROWS = 50_000


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """At most ``buckets`` padded lengths, ascending, with the least total padding.

    ``lengths`` are distinct and positive, ``counts`` how many sequences have
    each.  Every sequence is padded to the next boundary.
    """
    order = np.argsort(lengths)
    length = np.array(lengths, np.int64)[order]
    before = np.concatenate([[0], np.cumsum(np.array(counts, np.int64)[order])])
    n = len(length)
    if not n:
        return []
    # Padded tokens of one bucket that holds lengths i to j - 1; the tokens themselves are the same for every choice.
    cost = (before[None, 1:] - before[:-1, None]) * length[None, :]
    cost = np.where(np.arange(n)[:, None] <= np.arange(n)[None, :], cost, np.iinfo(np.int64).max // 4)
    best, cuts = cost[0], []
    for _ in range(min(buckets, n) - 1):
        total = np.concatenate([[0], best[:-1]])[:, None] + cost
        cuts.append(total.argmin(axis=0))
        best = total.min(axis=0)
    chosen, at = [], n - 1
    for cut in reversed(cuts):
        chosen.append(int(length[at]))
        at = int(cut[at]) - 1
        if at < 0:
            break
    else:
        chosen.append(int(length[at]))
    return sorted(chosen)


def pack(counted: DataFrame, context: int = CONTEXT_TOKENS, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Assign the documents of ``counted`` (doc_id, n_tokens) to batches.

    A document of more than ``context`` tokens becomes several sequences, all
    full but the last.  One row per sequence: doc_id, first_token, n_tokens,
    padded_to (the bucket), shard and batch; the three together name a batch.
    A batch holds at most ``batch_tokens`` padded tokens, or one sequence.
    Buckets are split into shards of about ``shard_rows`` sequences that are
    filled side by side, so no task holds a whole bucket; only the last batch
    of a shard can be short.  A document without tokens (or with NULL) is
    listed once, in no batch.

    The histogram has at most ``context`` rows, which the driver reads.
    """
    tokens = F.coalesce("n_tokens", F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(tokens - 1, F.lit(0)).cast("long"), F.lit(context))
    sequences = counted.select("doc_id", tokens.alias("all"), F.explode(starts).alias("first_token")).select(
        "doc_id", "first_token", F.least(F.col("all") - F.col("first_token"), F.lit(context)).cast("long").alias("n_tokens"))
    histogram = sequences.where("n_tokens > 0").groupBy("n_tokens").count().collect()
    bounds = best_boundaries([r["n_tokens"] for r in histogram], [r["count"] for r in histogram], buckets)
    if not bounds:
        return sequences.selectExpr("*", "cast(null as long) padded_to", "cast(null as long) shard", "cast(null as long) batch")

    padded, shards, low = [], [], 0
    for bound in bounds:
        rows = sum(r["count"] for r in histogram if low < r["n_tokens"] <= bound)
        inside = F.col("n_tokens").between(low + 1, bound)
        padded.append(F.when(inside, F.lit(bound)))
        shards.append(F.when(inside, F.lit(-(-rows // shard_rows))))
        low = bound
    dealt = sequences.withColumn("padded_to", F.coalesce(*padded).cast("long")).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "first_token"), F.coalesce(*shards)).cast("long"))
    place = F.row_number().over(Window.partitionBy("padded_to", "shard").orderBy("doc_id", "first_token")) - 1
    in_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_to")), F.lit(1))
    batched = dealt.where("n_tokens > 0").withColumn("batch", F.floor(place / in_batch).cast("long"))
    return batched.unionByName(dealt.where("n_tokens = 0").withColumn("batch", F.lit(None).cast("long")))


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Batches of the documents in ``docs`` (columns doc_id and text; others may have any name)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(saved(docs.select("doc_id", token_count(F.col("text"), path).alias("n_tokens"))))


def document_batches(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training batches of all documents."""
    return packed_documents(read_stored(spark, tables_dir, "documents"), tokenizer_dir)
