"""Vector codes against comparing every part with every entry."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from hydroframe.llm import vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of integer ``vectors`` (one row each, by ascending id)."""
    cut = np.stack(np.split(np.asarray(vectors, np.int64), parts, axis=1))
    books = cut[:, :entries].copy()

    def away():
        return ((cut[:, :, None] - books[:, None]) ** 2).sum(axis=3)

    for _ in range(rounds):
        nearest = away().argmin(axis=2)
        for p in range(parts):
            for e in set(nearest[p].tolist()):
                inside = cut[p][nearest[p] == e]
                books[p, e] = inside.sum(axis=0) // len(inside)
    return [bytes(c).hex() for c in away().argmin(axis=2).T.astype(np.uint8)], away().min(axis=2).sum(axis=0), books


@pytest.mark.parametrize(("spread", "entries", "rows"), [(5000, 16, 900), (2, 16, 700), (300, 5, 333), (100, 256, 600), (9, 16, 7)])
def test_codes_match_all_comparisons(spark, monkeypatch, spread, entries, rows):
    """Wide and narrow values (with many equal distances), odd codebook sizes, fewer rows than entries, several blocks."""
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 128)
    rng = np.random.default_rng(rows)
    middles = rng.integers(-spread * 5, spread * 5, (12, 12))
    vectors = (middles[rng.integers(0, 12, rows)] + rng.integers(-spread, spread + 1, (rows, 12))).tolist()
    codes, errors, books = plain_codes(vectors, 4, entries, 3)
    table = spark.createDataFrame([(i, v, "kept") for i, v in enumerate(vectors)], "vec_id long, vector array<long>, code string")
    found, codebooks = vector_codes.compress(table.repartition(3), parts=4, entries=entries, rounds=3)
    assert (codebooks == books).all()
    assert {(r.row.vec_id, r.row.code, r.code, r.error) for r in found.collect()} == {
        (i, "kept", c, e) for i, (c, e) in enumerate(zip(codes, errors.tolist()))}


def test_trees_assign_whole_nodes():
    """Of well separated groups, hardly any point is compared by itself."""
    rng = np.random.default_rng(1)
    middles = rng.integers(-10_000, 10_000, (16, 8))
    points = middles[np.arange(4096) % 16] + rng.integers(-50, 50, (4096, 8))
    whole, rows, _ = vector_codes.BoxTree(points, 16).nearest(middles)
    assert sum(len(nodes) for _, nodes, _ in whole) < 1000 and len(rows) < 400


def test_odd_rows(spark):
    """NULL and unequal vectors, NULL and repeated ids, an empty table, and too large components."""
    schema = "vec_id long, vector array<long>"
    rows = [(None, [1, 2, 3]), (1, [1, 2]), (1, [1, 2]), (2, None), (3, [])]
    found, books = vector_codes.compress(spark.createDataFrame(rows, schema), parts=2, entries=2)
    assert Counter(r.row.vec_id for r in found.collect()) == {None: 1, 1: 2, 3: 1}
    assert books.shape == (2, 2, 2)
    found, books = vector_codes.compress(spark.createDataFrame([], schema))
    assert found.count() == 0 and books.size == 0
    with pytest.raises(Exception, match="too large"):
        vector_codes.compress(spark.createDataFrame([(1, [1 << 40])], schema))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registered_job(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").orderBy("vec_id").collect()
    kept = [r for r in table if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    codes, errors, books = plain_codes(np.floor(4096 * np.array([r.embedding for r in kept])), 8, 16, 6)
    by_label = defaultdict(int)
    for r, e in zip(kept, errors.tolist()):
        by_label[r.label] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = vector_codes.embedding_codes(spark, f"{data_root}/{folder}")
    assert Counter(map(tuple, found.collect())) == Counter(
        (r.vec_id, c, e, by_label[r.label], digest) for r, c, e in zip(kept, codes, errors.tolist()))
