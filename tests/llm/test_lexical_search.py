"""Ranked search against a plain scoring of every document."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from hydroframe.llm import lexical_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms_of(text):
    return TERMS.findall((text or "").translate(LOWER))


def plain_ranking(queries, docs, top=10):
    """item_id, rank, doc_id and score, by scoring each document for each query."""
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, n_terms = sum(map(bool, sizes)), sum(sizes)
    holding = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in holding.items()}
    rows = []
    for item_id, text in set(queries):
        scored = []
        for (doc_id, times), size in zip(counted, sizes):
            norm = 10 + 90 * size * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (10**9 * times[t] // (1000 * times[t] + 8 * norm)) for t in set(terms_of(text)) & times.keys())
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return Counter(rows)


@pytest.fixture(scope="module")
def made_up():
    """Texts of few words, so that many scores are equal; repeated, empty and NULL rows, accents and long texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["été", "ÉTÉ", "don't", "İx", "a_b", " "]
    docs = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.choice([1, 3, 8, 200]))))
            for i in range(300)]
    docs += [docs[5], docs[5], (400, None), (401, ""), (402, " .. "), (None, "w1 w2"), (403, "W39 " * 5000), (-7, docs[9][1])]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 12])))) for i in range(25)]
    return [*queries, queries[0], (0, "w1 w30"), (50, None), (51, "unheard of"), (None, "w3 w39")], docs


@pytest.mark.parametrize("block", [20_000, 40])
def test_rankings_match_a_plain_scoring(spark, made_up, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "DOCUMENT_BLOCK", block)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", block)
    queries, docs = made_up
    found = lexical_search.ranked(spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int"),
                                  spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, terms string"))
    assert Counter(map(tuple, found.collect())) == plain_ranking(queries, docs)


def test_empty_tables(spark, made_up):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    some = spark.createDataFrame([(1, 1, "w1 w2")], "item_id long, doc_id long, text string")
    for queries, docs in ((none, some), (some, none), (none, none)):
        assert lexical_search.ranked(queries, docs).count() == 0


def test_accumulators_stop_without_losing_a_document():
    """Rare terms decide, so most documents that hold only the frequent one never get an accumulator."""
    n = 5000
    docs = pd.DataFrame({"doc_id": range(n), "norm": 100,
                         "terms": [np.array([1, 2] if i % 100 == 0 else [2]) for i in range(n)],
                         "times": [np.array([3, 1 + i % 7] if i % 100 == 0 else [1 + i % 7]) for i in range(n)]})
    index = lexical_search.BlockIndex(docs, np.array([1, 2]))
    ids, scores = index.best([1, 2], [4000, 10], 10)
    gain = lambda t: 10**9 * t // (1000 * t + 800)
    full = sorted((-(4000 * gain(3) * (i % 100 == 0) + 10 * gain(1 + i % 7)), i) for i in range(n))[:10]
    assert [(-s, i) for i, s in zip(ids, scores)] == full


def test_registered_job(spark, sf001):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(*columns).collect()]
    found = lexical_search.benchmark_rankings(spark, sf001)
    assert Counter(map(tuple, found.collect())) == plain_ranking(read("benchmark", "item_id", "text"), read("documents", "doc_id", "text"))
