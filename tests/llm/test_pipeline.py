"""The corpus pipeline and registered corpus queries over small tables; all texts are made up for the test."""

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from hydroframe.llm import components, language_id, substring_dedup, token_counts
from hydroframe.llm.common import HOT_ROWS

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "A train leaves the old station at 7 with Anna on board and travels 120 km before Anna gets off after 3 hours"


def text_of(seed, n_words=120):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(3, 9))) for _ in range(n_words))


def write_tables(spark, folder, rows):
    docs = [(i, text, "en", "web", len(text or "")) for i, text in rows]
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    shared = text_of(99, 60)
    rows = [(i, text_of(i)) for i in range(1, 9)]
    rows += [(20, text_of(1)), (21, text_of(2).upper()), (3, text_of(3))]  # copies and a repeated row
    rows += [(30, f"{text_of(30)} {shared} {text_of(31)}"), (31, f"{text_of(32)} {shared} {text_of(33)}")]
    rows += [(40, f"{text_of(40)} {QUESTION} {text_of(41)}"), (50, None), (51, ""), (52, "12 ... 34")]
    packed = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)).collect()
    assert {r["doc_id"] for r in packed} == {*range(1, 9), 30, 31}
    tokens = {i: sum(r["n_tokens"] for r in packed if r["doc_id"] == i) for i in (3, 30)}
    left = spark.createDataFrame([(3, text_of(3)), (30, f"{text_of(30)} {text_of(31)}")], "doc_id long, text string")
    for_ids = corpus_pipeline.pack_into_batches(spark, left, "").collect()
    assert tokens == {i: sum(r["n_tokens"] for r in for_ids if r["doc_id"] == i) for i in (3, 30)}


def test_pipeline_stores_only_its_last_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "job_output_dir", lambda _, job: f"{tmp_path}/{job}")
    packed = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [(i, text_of(i)) for i in range(1, 5)]))
    assert packed.count() == 4
    left = [spark.read.parquet(f"{tmp_path}/corpus_{name}").count() for name, _ in corpus_pipeline.STAGES]
    assert left == [0, 0, 0, 0, 4]


def test_pipeline_of_an_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0


def test_registered_queries_return_what_they_promise(spark, tmp_path):
    shared = text_of(99, 40)
    rows = [(1, f"{text_of(1, 20)}\n{shared}"), (2, f"{shared}  {text_of(2, 3000)}"), (3, None), (4, "é ü"), (5, text_of(5))]
    folder = write_tables(spark, tmp_path, rows)
    cut = {r["doc_id"]: r for r in substring_dedup.document_passage_dedup(spark, folder).collect()}
    counted = {r["doc_id"]: r for r in token_counts.document_token_counts(spark, folder).collect()}
    known = {r["doc_id"]: r for r in language_id.document_languages(spark, folder).collect()}
    for i, text in rows:
        kept = (text or "").replace(shared, " ").split()
        assert cut[i]["kept_sha256"] == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert cut[i]["n_words"] - cut[i]["n_removed"] == len(kept)
        assert counted[i]["n_bytes"] == len((text or "").encode())
        assert counted[i]["over_limit"] == (counted[i]["n_tokens"] > 2048) == (i == 2)
        assert known[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)


@pytest.mark.parametrize("center", [0, 10_000])
def test_components_with_a_node_of_very_many_links(spark, center):
    n = 3 * HOT_ROWS
    links = [(center, i) for i in range(1, n)] + [(n + 1, n + 2), (n + 2, n + 3), (5, 5), (None, 6), (7, 1)]
    found = dict(components.star_components(spark.createDataFrame(links, "a long, b long")).collect())
    least = min(center, 1)
    assert found == {i: least for i in {center, *range(1, n)} - {least}} | {n + 2: n + 1, n + 3: n + 1}
