"""Language ID, packing, decontamination, URL filter, vector search and archives on small made-up rows."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydroframe.llm import common, decontamination, language_id, packing, url_filter, vector_search, warc

ENGLISH = "the house and the garden are near the river where they were walking with their friends".split()
GERMAN = "das haus und der garten sind nahe am fluss wo sie mit ihren freunden spazieren gingen".split()


def sentences(words, n, seed):
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=12)) for _ in range(n)]


@pytest.fixture(scope="module")
def pieces():
    return language_id.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_forward_sums_all_segmentations():
    pieces = ("▁", "a", "b", "ab", "▁a", "ba")
    chances = np.array([[0.1, 0.2], [0.2, 0.1], [0.3, 0.1], [0.15, 0.3], [0.05, 0.1], [0.1, 0.1], [0.01, 0.01]])
    word = "▁abab"
    total = np.zeros(2)
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        parts = [word[a:b] for a, b in zip(at, at[1:])]
        if all(p in pieces for p in parts):
            total += np.prod([chances[pieces.index(p)] for p in parts], axis=0)
    model = language_id.LanguageModel(pieces, ("x", "y"), chances)
    assert np.allclose(np.exp(model.word_scores(["abab", "a"]))[0], total)
    counts = language_id.expected_counts(["abab"], np.ones((1, 2)), pieces, chances)
    lengths = np.array([*map(len, pieces), 1])
    assert np.allclose(lengths @ counts, len(word))


def test_languages_of_held_out_texts(spark, pieces):
    rows = [(i, lang, t) for i, (lang, t) in enumerate(
        [("en", t) for t in sentences(ENGLISH, 60, 1)] + [("de", t) for t in sentences(GERMAN, 60, 2)])]
    odd = [(900, None, None), (901, None, ""), (902, None, "12 ... 34"), (None, None, "the house"), (903, "en", "½ ²"),
           (904, None, "garten" * 5000)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string")
    model = language_id.train(docs.where("doc_id % 3 <> 0"), pieces)
    found = {r["doc_id"]: r["p"] for r in docs.select("doc_id", language_id.predicted_language(docs["text"], model).alias("p")).collect()}
    assert [found[i]["lang_pred"] for i, *_ in rows] == [lang for _, lang, _ in rows]
    assert all(0 <= p["score"] <= 1 for p in found.values())
    assert [found[i]["lang_pred"] for i in (900, 901, 902, None, 903, 904)] == ["und", "und", "und", "en", "und", "de"]
    assert language_id.with_known_language(docs, model).count() == len(rows) + 2
    untaught = language_id.train(docs.limit(0), pieces)
    assert docs.select(language_id.predicted_language(docs["text"], untaught)["lang_pred"]).distinct().collect() == [("und",)]
    assert language_id.with_known_language(docs, untaught).count() == len(rows) + 2


def test_best_boundaries_match_all_choices():
    pick = random.Random(5)
    for buckets in (1, 2, 3, 9):
        lengths = pick.sample(range(1, 60), 7)
        counts = [pick.randint(1, 50) for _ in lengths]

        def padding(bounds, lengths=lengths, counts=counts):
            return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))

        choices = [c for k in range(1, buckets + 1) for c in itertools.combinations(sorted(lengths), k) if max(lengths) in c]
        found = packing.best_boundaries(lengths, counts, buckets)
        assert len(found) <= buckets and padding(found) == min(map(padding, choices))
    assert packing.best_boundaries([], [], 4) == []


def test_packing_keeps_every_token_within_the_budget(spark):
    rows = [(i, i * 37 % 290) for i in range(500)] + [(500, None), (501, 12_345), (None, 7), (3, 111)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), 256, 4, 1000, 100).collect()
    tokens, batches = Counter(), Counter()
    for r in packed:
        tokens[r["doc_id"]] += r["n_tokens"]
        if r["n_tokens"]:
            assert r["n_tokens"] <= r["padded_to"] <= 256
            batches[r["padded_to"], r["shard"], r["batch"]] += r["padded_to"]
        else:
            assert r["batch"] is None
    assert max(batches.values()) <= 1000
    expected = Counter()
    for doc_id, n in rows:
        expected[doc_id] += n or 0
    assert tokens == expected
    assert packing.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_questions_with_other_values_are_found(spark):
    question = "A train leaves the old station at 7 with Anna on board and travels 120 km before Anna gets off after 3 hours"
    other = question.replace("Anna", "Boris").replace("120 km", "95 miles").replace("7", "8")
    mixed = question.replace("Anna gets", "Boris gets")
    docs = [(1, f"Some words. {question}. More words"), (2, f"Before it {other} and after"), (3, mixed), (4, "nothing here"),
            (5, None), (None, question), (6, ""), (7, question[:30]), (1, f"Some words. {question}. More words")]
    asked = spark.createDataFrame([(10, question), (11, None), (12, "short one"), (None, question)], "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["same_values"]) for r in decontamination.contaminations(docs, asked).collect()}
    assert found == {(1, 10, True), (2, 10, False), (3, 10, False), (None, 10, True)}
    assert sorted(r["doc_id"] for r in decontamination.without_contamination(docs, asked).collect()) == [4, 5, 6, 7]
    assert decontamination.contaminations(docs, asked.limit(0)).count() == 0


def held_questions(spark, question, *texts):
    """The numbers of the texts that hold the question."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(1, question)], "item_id long, text string")
    return sorted(r["doc_id"] for r in decontamination.contaminations(docs, asked).collect())


def test_questions_with_added_and_missing_words_are_found(spark):
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re") for b in ("ba", "do", "fe", "gi", "hu", "po", "sa")]
    added = " ".join([*words[:12], "really", *words[12:24], "very", *words[24:]])
    missing = " ".join([*words[:11], *words[12:23], *words[24:]])
    apart = " ".join([*words[:12], *["other"] * 100, *words[12:24], *["other"] * 100, *words[24:]])
    assert held_questions(spark, " ".join(words), added, missing, apart) == [0, 1]


def test_names_that_begin_sentences_and_longer_names_are_found(spark):
    question = "Tom has 3 red apples. Tom buys 4 more apples. Tom eats 2 apples. How many apples are left?"
    others = [question.replace("Tom", name) for name in ("Sam", "Mary Ann", "Tom")]
    assert held_questions(spark, question, *others, "Sam has a red car. How many cars are left?") == [0, 1, 2]
    assert held_questions(spark, others[1], *others) == [0, 1, 2]


def test_clashing_values_count_in_weak_matches_only(spark):
    question = "A shop sells 4 red pens and 6 blue pens each day while another shop nearby sells 4 green pens every day"
    parted = question.replace("4 red", "5 red").replace("4 green", "7 green")
    joined = question.replace("4", "5").replace("6", "5")
    assert held_questions(spark, question, parted, joined) == [0, 1]
    numbers = "add 1 2 1 2 1 2 1 2 1 2 1 2"
    assert held_questions(spark, numbers, "add 3 4 3 4 3 4 3 4 3 4 3 4", "add 3 4 5 6 7 8 9 10 11 12 13 14") == [0]


def test_lists_of_numbers_match_only_themselves(spark):
    numbers = " ".join(str(i * i) for i in range(20))
    others = " ".join(str(i * i + 7) for i in range(40))
    assert held_questions(spark, f"Add {numbers}", others, f"of {numbers} we", "no number", f"Add {others}") == [1]
    assert held_questions(spark, numbers, others, f"of {numbers} we") == [1]


def test_short_questions_and_questions_without_an_id_are_found(spark):
    question = "What is the capital city of France?"
    texts = [f"Quiz. {question} Paris.", question.replace("France", "Spain"), question, "What is the capital?"]
    assert held_questions(spark, question, *texts) == [0, 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(None, question), (None, None), (None, "?")], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.without_contamination(docs, asked).collect()) == [1, 3]


def test_url_rules_and_model(spark):
    urls = {
        "https://A.Example.org/es/x?q=1": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "x://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
        "x://b.com/de/a://c": ("b.com", "/de/a://c", "com/de/", "block"),
        "x://notorg/": ("notorg", "/", None, None),
        "x://k.org": ("k.org", "", None, None),
        "no host": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "<p>green garden green garden</p>", 1) for i, u in enumerate(urls)],
                                  "page_id long, url string, html string, host int")
    rows = {r["page_id"]: r for r in url_filter.judged_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule)
        assert rows[i]["verdict"] == verdict if verdict else rows[i]["verdict"] in ("allow", "block")
    assert url_filter.judged_urls(pages.limit(0)).count() == 0


def test_url_model_agrees_with_the_rules_on_held_back_urls(spark, data_root):
    """A dot after the host hides a URL from the rules but leaves its words, so the model has to judge it."""
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").select("page_id", "url", "html")
    ruled = {r["page_id"]: r["verdict"] for r in url_filter.judged_urls(pages).where("rule is not null").collect()}
    hidden = F.when(F.col("page_id") % 5 == 0, F.regexp_replace("url", "(://[^/?#]+)", "$1.")).otherwise(F.col("url"))
    judged = url_filter.judged_urls(pages.withColumn("url", hidden)).where("rule is null and page_id % 5 = 0").collect()
    hits = [r["verdict"] == ruled[r["page_id"]] for r in judged if r["page_id"] in ruled]
    usual = max(Counter(ruled[r["page_id"]] for r in judged if r["page_id"] in ruled).values())
    assert len(hits) > 20
    assert sum(hits) >= 0.9 * len(hits) and sum(hits) > usual, (sum(hits), usual, len(hits))


def test_segmentation_is_the_best_of_all_ways_to_split(spark):
    pick = random.Random(11)
    counts = {"".join(pick.choices("abc", k=pick.randint(1, 10))): pick.randint(1, 90) for _ in range(60)}
    counts |= {"abcabcabcabc": 40, "zz": 3}
    names = sorted({"".join(pick.choices("abcd", k=pick.randint(1, 13))) for _ in range(60)} | {"xabcabcabcabcx", "q"})
    total = sum(counts.values()) + 1

    def score(words):
        return sum(np.log(counts[w] / total) if w in counts else -np.log(total) - url_filter.UNKNOWN_LETTER * len(w) for w in words)

    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r["name"]: r["words"] for r in url_filter.segmented(spark.createDataFrame([(n,) for n in names], "name string"), words).collect()}
    assert sorted(found) == names
    for name, split in found.items():
        assert "".join(split) == name
        ways = ([name[a:b] for a, b in itertools.pairwise([0, *cuts, len(name)])]
                for k in range(len(name)) for cuts in itertools.combinations(range(1, len(name)), k))
        assert np.isclose(score(split), max(map(score, ways)))


def test_url_model_matches_plain_counts(spark):
    rules = [("allow", "good.net/"), ("block", "bad.net/")]
    urls = ["x://good.net/green/garden12", "x://good.net/greengarden", "x://bad.net/pills", "x://bad.net/pills/77", "x://bad.net/greenpills",
            "x://new.com/gardengreen", "x://new.com/pills34", "x://new.com/pills34", "x://unheard.com/", None]
    pages = spark.createDataFrame([(i, u, "<b>green</b> garden pills good bad net new com") for i, u in enumerate(urls)],
                                  "page_id long, url string, html string")
    split = [("allow", "host:good host:net path:green path:garden path:2_digits"), ("allow", "host:good host:net path:green path:garden"),
             ("block", "host:bad host:net path:pills"), ("block", "host:bad host:net path:pills path:2_digits"),
             ("block", "host:bad host:net path:green path:pills"), (None, "host:new host:com path:garden path:green"),
             (None, "host:new host:com path:pills path:2_digits"), (None, "host:new host:com path:pills path:2_digits"),
             (None, "host:unheard host:com"), (None, "")]
    seen = {v: Counter(w for verdict, words in split for w in words.split() if verdict == v) for v in ("allow", "block")}
    kinds = len({w for _, words in split for w in words.split()})
    expected = []
    for _, words in split:
        odds = np.log(3 / 4) + sum(np.log((seen["allow"][w] + 1) / (seen["allow"].total() + kinds + 1))
                                   - np.log((seen["block"][w] + 1) / (seen["block"].total() + kinds + 1)) for w in words.split())
        expected.append(1 / (1 + np.exp(-odds)))
    rows = sorted(url_filter.judged_urls(pages, rules).collect())
    assert np.allclose([r["score"] for r in rows], expected)
    assert [r["verdict"] for r in rows] == ["allow"] * 2 + ["block"] * 3 + ["allow"] + ["block"] * 4


def test_hot_keys_are_spread_without_losing_rows(spark):
    many = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    few = many.groupBy("key").agg(F.count("*").alias("n"))
    hot = common.hottest(few, "key")
    assert hot == [7]
    joined = common.spread_join(many, few, "key", F.xxhash64("id"), hot)
    assert joined.agg(F.count("*"), F.countDistinct("id"), F.sum("n")).first() == (30_000, 30_000, 10_001**2 + 19_999)


@pytest.mark.parametrize("spread", [30, 2])
def test_nearest_matches_all_products(spark, spread):
    pick = np.random.default_rng(3)
    rows = [(i, (pick.normal(size=8) * spread / 256).tolist()) for i in range(400)]
    rows += [(400, rows[0][1]), (401, rows[0][1]), (402, None), (403, [None] * 8), (404, [float("nan")] * 8), (None, rows[0][1]), (450, [])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = {r["vec_id"]: (r["vector"] + [0] * 8)[:8] for r in vectors.collect()}
    assert len(whole) == 403
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in vector_search.nearest(vectors.where("vec_id % 50 = 0"), vectors).collect()} == expected
    assert vector_search.nearest(vectors.limit(0), vectors).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["<p>one</p>", "<p>é\r\n\r\nWARC/1.1</p>", None, "", "<p>one</p>", "x" * 300_000, "<p>one</p>"]
    rows = [(i, f"http://b.a.org/{i % 3}" if i else None, h, "clash") for i, h in enumerate(html)]
    pages = spark.createDataFrame([*rows, (None, "http://c/\n", "last", None)], "page_id long, url string, html string, key string")
    captures = warc.write_archives(pages, f"{tmp_path}/archives")
    files = warc.write_index(captures, f"{tmp_path}/index")
    found = {r["page_id"]: r for r in warc.read_captures(pages, f"{tmp_path}/archives", f"{tmp_path}/index", files).collect()}
    for i, text in [*enumerate(html), (None, "last")]:
        payload = (text or "").encode()
        assert found[i]["payload_bytes"] == len(payload)
        assert found[i]["payload_digest"] == warc.payload_digest(payload)
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {3: 2, 4: 0, 6: 0}
    reader = warc.ArchiveReader(f"{tmp_path}/archives", f"{tmp_path}/index", files)
    assert [payload.decode() for _, _, payload in reader.read("org,a,b)/1", "1")] == [html[1]]
    assert not [*reader.find("org,a,b)/9", "1"), *reader.find("", "")]
    nothing = warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert warc.write_index(nothing, f"{tmp_path}/none") == []


def test_archives_give_back_repeated_pages_from_many_index_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    rows = [(i, f"http://a.org/{i % 7}", f"page {i}") for i in range(100)]
    rows += [(5, "http://a.org/5", f"version {n}") for n in range(20)] + [(None, None, f"lost {n % 4}") for n in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_index(warc.write_archives(pages, f"{tmp_path}/archives"), f"{tmp_path}/index")
    reader = warc.ArchiveReader(f"{tmp_path}/archives", f"{tmp_path}/index", files)
    assert max(len(reader.lines(f.name, f.start, f.size)[0]) for f in files) > 2
    found = warc.read_captures(pages, f"{tmp_path}/archives", f"{tmp_path}/index", files).collect()
    assert Counter((r["page_id"], r["payload_digest"]) for r in found) == Counter(
        (i, warc.payload_digest(html.encode())) for i, _, html in rows)
