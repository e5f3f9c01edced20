"""Compresses vectors into short codes, with codebooks found by Lloyd's algorithm over two trees.

Vectors are integers, cut into equal parts.  Each part position has a codebook
of a few entries, and a vector's code names the nearest entry for each part.

Every block of vectors keeps a tree per part position.  A node knows the box
around its parts, their number and their sum.  The entries of the codebook form
a tree too, and both are descended together: the least and the greatest
distance between two boxes rule out all entries of a node at once.  Where one
entry is left, the whole node is assigned by its stored sum.  Only leaves with
several entries left compare single parts, in whole numbers.  So the result is
that of comparing every part with every entry.

The trees are built once.  A round reads them, and only sums for each entry
leave the tasks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroframe.llm.common import read_stored, saved

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BLOCK_ROWS = 4096
LEAF_ROWS = 16
#: Components stay below this, so that no sum of squares leaves 64 bits.
LARGEST = 1 << 26
#: Sums by label are broadcast up to so many labels.
BROADCAST_LABELS = 1_000_000


class BoxTree:
    """Points sorted into a balanced tree, with the box and the sum of each node.

    Level ``d`` has ``2**d`` nodes.  Node i holds the points from
    ``starts(d)[i]`` to the next start, in the order ``order``.
    """

    def __init__(self, points: np.ndarray, leaf_rows: int):
        n = len(points)
        self.depth = max(0, (n // leaf_rows).bit_length() - 1)
        self.order = np.arange(n)
        for d in range(self.depth):
            ends, middles = self.starts(d), self.starts(d + 1)[1::2]
            for a, middle, b in zip(ends, middles, ends[1:]):
                inside = points[self.order[a:b]]
                widest = inside[:, np.ptp(inside, axis=0).argmax()]
                self.order[a:b] = self.order[a:b][np.argpartition(widest, middle - a)]
        self.points = points[self.order]
        firsts = [self.starts(d)[:-1] for d in range(self.depth + 1)]
        self.low, self.high, self.sums = ([pick.reduceat(self.points, first) for first in firsts]
                                          for pick in (np.minimum, np.maximum, np.add))

    def starts(self, d: int) -> np.ndarray:
        return np.arange((1 << d) + 1) * len(self.order) >> d

    def nearest(self, entries: np.ndarray) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
        """The nearest of ``entries`` to every point, ties to the first.

        Returns the nodes assigned as a whole, as (level, nodes, entries) for
        each level, and the other points with theirs.
        """
        book = BoxTree(entries, 1)
        nodes, left, whole = np.zeros(1, np.int64), np.ones((1, 1), bool), []
        for d in range(max(self.depth, book.depth) + 1):
            here, there = min(d, self.depth), min(d, book.depth)
            if 0 < d <= self.depth:
                nodes, left = np.repeat(2 * nodes, 2) + np.tile([0, 1], len(nodes)), np.repeat(left, 2, axis=0)
            if 0 < d <= book.depth:
                left = np.repeat(left, 2, axis=1)
            low, high = self.low[here][nodes, None], self.high[here][nodes, None]
            apart = np.maximum(np.maximum(book.low[there] - high, low - book.high[there]), 0)
            across = np.maximum(book.high[there] - low, high - book.low[there])
            bound = np.where(left, (across ** 2).sum(axis=2), np.iinfo(np.int64).max).min(axis=1)
            left = left & ((apart ** 2).sum(axis=2) <= bound[:, None])
            if there == book.depth:
                sizes, place = np.diff(book.starts(there)), left.argmax(axis=1)
                sure = (left.sum(axis=1) == 1) & (sizes[place] == 1)
                whole.append((here, nodes[sure], book.order[book.starts(there)[place[sure]]]))
                nodes, left = nodes[~sure], left[~sure]
        starts = self.starts(self.depth)
        sizes = np.diff(starts)[nodes]
        rows = np.repeat(starts[nodes] - np.concatenate([[0], np.cumsum(sizes)[:-1]])[:len(nodes)], sizes) + np.arange(sizes.sum())
        possible = np.zeros((len(nodes), len(entries)), bool)
        possible[:, book.order] = np.repeat(left, np.diff(book.starts(book.depth)), axis=1)
        away = ((self.points[rows, None] - entries) ** 2).sum(axis=2)
        return whole, rows, np.where(np.repeat(possible, sizes, axis=0), away, np.iinfo(np.int64).max).argmin(axis=1)

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points nearest to each entry."""
        counts, sums = np.zeros(len(entries), np.int64), np.zeros_like(entries)
        whole, rows, found = self.nearest(entries)
        for d, nodes, chosen in whole:
            np.add.at(counts, chosen, np.diff(self.starts(d))[nodes])
            np.add.at(sums, chosen, self.sums[d][nodes])
        np.add.at(counts, found, 1)
        np.add.at(sums, found, self.points[rows])
        return counts, sums

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point, in the order first given, its nearest entry and the squared distance."""
        whole, rows, found = self.nearest(entries)
        chosen = np.zeros(len(self.order), np.int64)
        chosen[rows] = found
        for d, nodes, entry in whole:
            starts = self.starts(d)
            for a, b, e in zip(starts[nodes], starts[nodes + 1], entry):
                chosen[a:b] = e
        codes, away = np.zeros_like(chosen), np.zeros_like(chosen)
        codes[self.order] = chosen
        away[self.order] = ((self.points - entries[chosen]) ** 2).sum(axis=1)
        return codes, away


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row per vector; missing components at the end are 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    if np.abs(out).max(initial=0) >= LARGEST:
        raise ValueError(f"a scaled component is {LARGEST} or more, too large for exact distances")
    return out


def tree_blocks(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """``vectors`` (row, vector) in blocks: the rows and the tree of each part position."""
    rows = T.ArrayType(vectors.schema["row"].dataType)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in _and_end(batches):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(map(len, held)) >= BLOCK_ROWS):
                block = pa.Table.from_batches(held).combine_chunks()
                held = []
                row, vector = (block[c].combine_chunks() for c in ("row", "vector"))
                trees = [pickle.dumps(BoxTree(part, LEAF_ROWS)) for part in np.split(_matrix(vector, width), parts, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(row)], row), pa.array([trees], pa.list_(pa.binary()))], ["rows", "trees"])

    return vectors.mapInArrow(build, T.StructType([T.StructField("rows", rows), T.StructField("trees", T.ArrayType(T.BinaryType()))]))


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; entries without any stay.

    The driver reads one row per part position and entry.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for trees in batch["trees"]:
                for part, (tree, entries) in enumerate(zip(map(pickle.loads, trees), codebooks, strict=True)):
                    counts, sums = tree.totals(entries)
                    yield pd.DataFrame({"part": part, "entry": range(len(entries)), "n": counts, "sums": list(sums)})

    found = blocks.select("trees").mapInPandas(add_up, "part int, entry int, n long, sums array<long>")
    sums = [F.sum(F.col("sums")[i]) for i in range(codebooks.shape[2])]
    moved = codebooks.copy()
    for part, entry, n, *total in found.where("n > 0").groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
        moved[part, entry] = np.array(total) // n
    return moved


def _coded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """row, code and error of every vector in ``blocks``."""
    row = blocks.schema["rows"].dataType.elementType

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch["rows"], batch["trees"], strict=True):
                found = [pickle.loads(t).codes(entries) for t, entries in zip(trees.as_py(), codebooks, strict=True)]
                digits = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                step = 2 * len(codebooks)
                codes = [digits[i:i + step] for i in range(0, len(digits), step)]
                yield pa.RecordBatch.from_arrays([rows.values, pa.array(codes), pa.array(sum(e for _, e in found))],
                                                 ["row", "code", "error"])

    return blocks.mapInArrow(name, T.StructType([T.StructField("row", row), T.StructField("code", T.StringType()),
                                                 T.StructField("error", T.LongType())]))


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; NULL if the vector or a component is NULL, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors``, and the codebooks as an array by part, entry and component.

    Takes vec_id, vector (array of long) and any other columns.  Columns: row,
    a struct of all columns but the vector; code, the entry of each part as two
    hexadecimal digits; error, the squared distance of the vector from the
    entries.  The codebooks start with the parts of the vectors of the smallest
    vec_ids (NULL last), and ``entries`` is at most 256.

    Rows whose vector is NULL are left out.  Shorter vectors are filled up with
    zeros, also to a whole number of parts.  Fewer rows than ``entries`` give
    smaller codebooks, and without any row there is no code.  Repeated rows
    count one by one.  A component of ``LARGEST`` or more is an error.
    """
    kept = vectors.where("vector is not null")
    rows = kept.select(F.struct(*[c for c in vectors.columns if c != "vector"]).alias("row"), "vector")
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts) * parts
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.array([[*r["vector"], *[0] * (width - len(r["vector"]))] for r in first], np.int64).reshape(-1, parts, width // parts)
    codebooks = start.transpose(1, 0, 2).copy()
    blocks = saved(tree_blocks(rows, width, parts))
    for _ in range(rounds if first else 0):
        codebooks = next_codebooks(blocks, codebooks)
    return _coded(blocks, codebooks), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error summed over its label."""
    embeddings = read_stored(spark, tables_dir, "embeddings")
    coded, codebooks = compress(embeddings.select("vec_id", "label", whole_numbers(F.col("embedding")).alias("vector")))
    coded = saved(coded.select("row.vec_id", "row.label", "code", "error"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    if by_label.count() <= BROADCAST_LABELS:
        by_label = F.broadcast(by_label)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
