"""Turns raw documents into batches for training a language model.

Each stage takes the documents that the stage before it kept.  Its result is
written to the session's shared checkpoint folder and read back, so a failed
run loses one stage at most and no plan spans several stages.  A stage's table
is emptied as soon as the next one is written, so storage holds two at most.

Documents without text or without a letter go in the first stage.  A NULL or
repeated doc_id is no trouble: repeated rows are copies of each other, and one
of them stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hydroframe.llm import decontamination, language_id, packing, simhash, substring_dedup
from hydroframe.llm.common import read_stored, small_batches
from hydroframe.sources.sinks import job_output_dir, write_table


def drop_without_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language."""
    small_batches(spark)
    return language_id.with_known_language(docs, language_id.learned_from(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once."""
    return substring_dedup.without_repeats(docs)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a question of the table ``benchmark``."""
    return decontamination.without_contamination(docs, read_stored(spark, sf_dir, "benchmark"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the documents to training batches."""
    return packing.packed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", drop_without_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_questions", drop_benchmark_questions),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage in turn to the table ``documents`` under ``sf_dir``."""
    docs, done = read_stored(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        folder = job_output_dir(spark, f"corpus_{name}")
        kept = write_table(stage(spark, docs, sf_dir), folder)
        if done:
            write_table(spark.createDataFrame([], docs.schema), done)
        docs, done = kept, folder
    return docs
