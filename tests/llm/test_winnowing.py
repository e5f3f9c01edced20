"""Winnowed fingerprints and the comparison of neighbouring documents against plain Python."""

import hashlib
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from hydroframe.llm import winnowing

SCHEMA = "doc_id long, text string, prints string, extra int"

#: Made-up texts: ties of equal words, one word, no word, accents, characters beyond 16 bits.
TEXTS = ["", None, "one", "One two, three", "the same " * 40, "ÉTÉ été 😀 fin", "... !!",
         " ".join(f"w{i * 7919 % 101}" for i in range(300)), " ".join(f"w{i * 7919 % 101}" for i in range(50, 350)),
         "a b c d e f g h i j k l m", "😀" * 9]


def plain_prints(text, gram=5, window=8):
    """(hash, place) of the rightmost smallest hash of every window."""
    words = [w for w in re.split(winnowing.WORD_BREAKS, (text or "").lower()) if w]

    def hashed(at):
        value = 42
        for word in words[at:at + gram]:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        return value - (1 << 64) if value >> 63 else value

    hashes = [hashed(i) for i in range(max(len(words) - gram + 1, min(len(words), 1)))]
    chosen = []
    for start in range(max(len(hashes) - window + 1, min(len(hashes), 1))):
        places = range(start, min(start + window, len(hashes)))
        place = min(places, key=lambda p: (hashes[p] >> winnowing.PLACE_BITS, -p))
        if place not in chosen:
            chosen.append(place)
    return [(hashes[p], p) for p in chosen]


@pytest.mark.parametrize(("gram", "window"), [(5, 8), (1, 1), (3, 5)])
def test_fingerprints_match_every_window(spark, gram, window):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = docs.select("doc_id", winnowing.fingerprint(F.col("text"), gram, window).alias("p")).collect()
    assert {r.doc_id: [tuple(p) for p in r.p] for r in found} == {
        i: plain_prints(t, gram, window) for i, t in enumerate(TEXTS)}


def test_a_shared_passage_is_always_found():
    passage = [f"shared{i}" for i in range(winnowing.GRAM_WORDS + winnowing.WINDOW - 1)]
    for before in range(20):
        one = plain_prints(" ".join([f"a{i}" for i in range(before)] + passage + ["x", "y"]))
        two = plain_prints(" ".join(["b"] * 3 + passage + [f"c{i}" for i in range(before)]))
        common = {h: p for h, p in one}.keys() & {h: p for h, p in two}.keys()
        assert common
        h = common.pop()
        assert dict(one)[h] - before == dict(two)[h] - 3


def expected(rows):
    """doc_id, digest of the edited text, near_edited and near_next, for unique ids."""
    ordered = sorted(rows, key=lambda r: -r[0])
    for (doc_id, text, *_), (_, after, *_) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        sets = [{h for h, _ in plain_prints(t)} for t in (text, edited, after)]
        near = [len(sets[0] & s) / len(sets[0] | s) if sets[0] | s else 1.0 for s in sets[1:]]
        yield doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), *near


@pytest.mark.parametrize("spacing", [1, 100, -(1 << 40)])
def test_neighbours_near_and_far_apart(spark, spacing, tmp_path):
    """Ids of one group, of several, and of one group each."""
    rows = [(i * spacing, TEXTS[i % len(TEXTS)], "clash", 1) for i in range(60)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = winnowing.document_fingerprints(spark, str(tmp_path))
    got = {tuple(r) for r in found.select("doc_id", "n_chars", "edited_sha256", "near_edited", "near_next").collect()}
    assert got == set(expected(rows))
    by_text = {(r.fingerprint, TEXTS[r.doc_id // spacing % len(TEXTS)] or "") for r in found.collect()}
    assert len(by_text) == len({t or "" for t in TEXTS})


def test_without_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c d"), (None, None), (3, "x y z"), (3, "x y z"), (2, "p q")]
    found = winnowing.compared_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.edited) for r in found) == Counter(
        [(None, "a b a b"), (None, ""), (3, "x yx "), (3, "x yp "), (2, "p x")])
    assert winnowing.compared_with_next(spark.createDataFrame([], "doc_id long, text string")).count() == 0
