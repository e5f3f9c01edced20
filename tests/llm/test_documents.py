"""Token counts, licences, near duplicates and repeated passages against plain Python."""

import os
import re
from collections import Counter, defaultdict

import pytest

from hydroframe.llm import license_scan, simhash, substring_dedup, token_counts

SCHEMA = "doc_id long, text string, row_key string, n_words int"


def many_documents():
    """Made-up texts: copies, near copies, shared passages, licence lines, long, empty and NULL texts."""
    words = [f"w{i * 7919 % 1009}" for i in range(1, 900)]
    passage = " ".join(f"shared{i}" for i in range(60))
    notice = "Permission is hereby granted, free of charge, to any new person obtaining a copy of this software"
    texts = [" ".join(words[i * 40:i * 40 + 120]) for i in range(12)]
    texts += [texts[0], texts[0] + " tail", texts[1].replace("w2", "W2", 1), passage, "a b " + passage + " c d",
              passage[:200] + "\n\n" + passage, "the MIT License, mit-license and Apache license; GNU General Public License",
              notice + " and associated documentation files", "mit", "license mit license", "", " \n ", None, None,
              "é" * 50, "x y", "X y", "a\x1cb c", "Released under the MIT License.", " ".join(["same"] * 80),
              " ".join(["one two three"] * 30), "word " * 3000, "big" * 20000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, "no id here", None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(many_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def test_license_phrases_match_a_plain_search(documents, nothing):
    def expected(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        at = [(i, label) for label, phrase in license_scan.PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in at]
        return (len(words), len(at), min(places, default=None), max(places, default=None),
                ",".join(sorted({label for _, label in at})))

    found = license_scan.license_summary(documents)
    # A row that comes twice shares its spans with the copy.
    got = rows_of(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == Counter((r[0], *expected(r[1])) for r in many_documents())
    labels = {r["doc_id"]: (r["labels"], r["score"]) for r in found.collect()}
    assert labels[19][0] == "mit" and 0.8 <= labels[19][1] <= 1
    assert labels[18] == ("apache,gpl,mit", 0.5)
    assert labels[0] == ("", 0.0)
    assert license_scan.license_summary(nothing).count() == 0


def test_related_licences_are_told_apart(spark):
    """Notices as their licences word them, whole and with a changed word."""
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {
        cc.format(""): "cc-by", cc.format("-NonCommercial"): "cc-by-nc", cc.format("-ShareAlike"): "cc-by-sa",
        cc.format("-NoDerivatives"): "cc-by-nd", cc.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa",
        cc.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd", "Text licensed under CC BY-SA 4.0": "cc-by-sa",
        "Text licensed under CC BY 4.0 and more": "cc-by",
        "To the extent possible under law, the authors has waived all copyright and related or neighboring rights to this work": "cc0",
        "Permission to use, copy, modify, and/or distribute this code for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0": "epl",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.": "mit",
        cc.format("") + " Figures: " + cc.format("-ShareAlike"): "cc-by,cc-by-sa",
        "Free software for the public, released without any terms": "",
    }
    found = license_scan.license_summary(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["labels"] for r in found.collect()} == dict(enumerate(texts.values()))


def test_near_duplicates_match_all_pairs(documents, nothing):
    prints = [(r[0], simhash.fingerprint_of(r[1])) for r in many_documents()]
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for (doc_id, _), g in zip(prints, group):
        least[g].append(doc_id)
    expected = Counter((doc_id, f"{p & (2**64 - 1):016x}", min((d for d in least[g] if d is not None), default=None))
                       for (doc_id, p), g in zip(prints, group))
    assert rows_of(simhash.near_duplicates(documents), "doc_id", "fingerprint", "component_id") == expected
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len(least)
    assert simhash.near_duplicates(nothing).count() == 0


def test_fingerprint_of_one_shingle_is_its_hash():
    assert simhash.fingerprint_of("A b\tc") == int(simhash.shingle_hash(b"a b c").to_bytes(8, "little").hex(), 16) \
        or simhash.fingerprint_of("A b\tc") & (2**64 - 1) == simhash.shingle_hash(b"a b c")


def test_similar_fingerprints_finds_every_pair(spark):
    base = [0, -1, 0x0123456789ABCDEF, -0x0123456789ABCDEF]
    near = [b ^ sum(1 << k % 63 for k in range(i, i + 7 * bits, 7)) for b in base for i in range(0, 60, 5) for bits in range(5)]
    prints = sorted(set(base + near))
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    found = simhash.similar_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("min_words", [35, 8])
def test_passages_match_a_plain_count(documents, min_words):
    split = [(r[0], re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in many_documents()]
    seen = Counter(tuple(w[i:i + min_words]) for _, w in split for i in range(len(w) - min_words + 1))
    expected = Counter()
    for doc_id, words in split:
        gone = {i + k for i in range(len(words) - min_words + 1) if seen[tuple(words[i:i + min_words])] > 1
                for k in range(min_words)}
        expected[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    found = substring_dedup.repeats_removed(documents, min_words).select("row.doc_id", "kept.*")
    assert rows_of(found, "doc_id", "n_words", "n_removed", "text") == expected


def test_passage_dedup_keeps_columns_and_empty_tables(documents, nothing):
    assert substring_dedup.without_repeats(documents).columns == documents.columns
    assert substring_dedup.repeats_removed(nothing).count() == 0


@pytest.mark.parametrize("chunk", [40, 1000, 50_000])
def test_token_counts_do_not_depend_on_chunks(chunk):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read(), chunk)
    texts = [r[1] or "" for r in many_documents()][:-4] + [
        "it's <|endoftext|> a<|startoftext|>b", "don't 12345 ...!? " * 40, "y" * 3000 + " z", " á ́x" * 30]
    expected = [len(e) for e in counter.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts) == expected


def test_tokens_of_single_words():
    """Made-up words with marks, contractions, special strings, composed and rare letters, as the library counts them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    cores = ["a", "Word", "endoftext", "ENDOFTEXT", "été", "a\u0301b", "ΑΣ", "ΑΣΑ", "ǅa", "ßẞ", "ﬁn", "İst", "ſt", "\u1112\u1161\u11ab",
             "한국", "日本", "𝒜b", "ʰa", "ªa", "x1", "x_y", "", "two.parts", "٣", "re", "s", "til", "x" * 300]
    marks = ["", ".", "'", "''", "...", "***", "<|", "|>", "(\"", "“", "-", "!?", ",'"]
    words = [before + core + after for core in cores for before in marks for after in marks]
    expected = [len(e) for e in counter.tokenizer.encode_batch(words, add_special_tokens=False)]
    assert {w: n for w, n in zip(words, counter.count(words)) if n != expected[words.index(w)]} == {}


def test_token_count_column(documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = documents.select("doc_id", token_counts.token_count(documents["text"], path).alias("n"))
    by_id = {r["doc_id"]: r["n"] for r in counted.collect()}
    assert by_id[20] == 1 and by_id[22] == 0 and by_id[24] == 0
    assert nothing.select(token_counts.token_count(nothing["text"], path)).count() == 0
