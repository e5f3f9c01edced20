"""Exact top-k search by inner product over an impact-ordered index.

Vectors are integers.  In each block of vectors, every dimension is a posting
list cut into segments of equal quantised impact.  A query adds up segments in
order of falling contribution.  At any time each vector has a proven lower and
upper bound of its score: what it has collected, the least and the most that
its remaining segments can give, and the quantisation error.  The search stops
early only when few vectors can still reach the k-th best lower bound; those
are scored exactly.  So the result is exact.

Queries and vectors meet block by block, and each pair of blocks is one small
group, whatever the size of the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.llm.common import read_stored, saved

SCALE = 256
TOP = 5
QUERY_STEP = 50
STEP = 4
QUERY_BLOCK = 4096
VECTOR_BLOCK = 20_000
CHECKS = 8


class ImpactIndex:
    """The posting segments of one block of integer vectors (one row each)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)  # exact for scores below 2**53, and fast
        levels = np.floor_divide(vectors, STEP)
        self.members, dims, values = [], [], []
        for d in range(vectors.shape[1]):
            order = np.argsort(levels[:, d], kind="stable")
            found, first = np.unique(levels[order, d], return_index=True)
            self.members += np.split(order, first[1:])
            dims += [d] * len(found)
            values += found.tolist()
        self.dims = np.array(dims, np.int64)
        self.middle = np.array(values, np.float64) * STEP + (STEP - 1) / 2
        self.first = np.flatnonzero(np.diff(self.dims, prepend=-1))

    def possible(self, query: np.ndarray, top: int) -> np.ndarray:
        """Rows that may be among the ``top`` best, all true members included."""
        n = len(self.vectors)
        if n <= top or not len(self.dims):
            return np.arange(n)
        gains = query[self.dims] * self.middle
        least = np.minimum.reduceat(gains, self.first)
        gains -= np.repeat(least, np.diff(self.first, append=len(gains)))
        error = np.abs(query).sum() * (STEP - 1) / 2
        order = np.argsort(-gains, kind="stable")
        # The most that the segments from each place on can add to one vector: the best of each dimension.
        scores, bounds = np.zeros(n), np.linspace(0, len(order), CHECKS + 1).astype(int)
        for a, b in zip(bounds, bounds[1:]):
            for s in order[a:b]:
                if gains[s] > 0:
                    scores[self.members[s]] += gains[s]
            rest = np.zeros(len(query))
            np.maximum.at(rest, self.dims[order[b:]], gains[order[b:]])
            reach = np.partition(scores, n - top)[n - top] - 2 * error - rest.sum()
            rows = np.flatnonzero(scores >= reach)
            if len(rows) <= n // 16:
                break
        return rows

    def search(self, query: np.ndarray, ids: np.ndarray, own: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` best vectors but those with the id ``own``; ties to the smaller id."""
        mine = int((ids == own).sum())
        rows = self.possible(query, top + mine)
        rows = rows[ids[rows] != own]
        scores = self.vectors[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:top]
        return ids[rows][best], scores[best].astype(np.int64)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; missing components at the end are 0."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def nearest(queries: DataFrame, vectors: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have the columns vec_id and vector (array of long).  Columns:
    query_id, rank (from 1), vec_id, score.  A query never finds its own id;
    ties go to the smaller vec_id.  Vectors of unequal length are compared as
    if filled up with zeros.  Queries that repeat an id are taken once.
    """
    queries = queries.dropDuplicates(["vec_id"])
    n_queries, n_vectors = queries.count(), vectors.count()
    query_blocks, vector_blocks = (max(1, -(-n // size)) for n, size in ((n_queries, QUERY_BLOCK), (n_vectors, VECTOR_BLOCK)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    asked = queries.select(spread(query_blocks).alias("q"), every(vector_blocks).alias("v"), "vec_id", "vector")
    held = vectors.select(every(query_blocks).alias("q"), spread(vector_blocks).alias("v"), "vec_id", "vector")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            width = max(map(len, [*asked["vector"], *held["vector"]]))
            index, ids = ImpactIndex(_matrix(held["vector"], width)), held["vec_id"].to_numpy()
            for own, query in zip(asked["vec_id"], _matrix(asked["vector"], width).astype(np.float64), strict=True):
                best, scores = index.search(query, ids, own, top)
                found.append(pd.DataFrame({"query_id": own, "vec_id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = (asked.groupBy("q", "v").cogroup(held.groupBy("q", "v"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= top)


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and vector, each component times ``scale`` and rounded down.

    Rows with a NULL vec_id or vector, or a component that is NULL, NaN or
    infinite, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    vectors = saved(whole_vectors(read_stored(spark, tables_dir, "embeddings")))
    return nearest(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
