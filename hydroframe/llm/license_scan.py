"""Finds licence notices in documents by diagonal voting.

All runs of a few words of every document are hashed and joined to the same
runs of known notices.  A match at word p of the document and word t of the
notice lies on the diagonal p - t; a notice copied word for word puts all its
matches on one diagonal, and an inserted or missing word moves the rest to a
neighbouring one.  Matches are aggregated by diagonal, neighbouring diagonals
are merged into spans, and a span is accepted if it covers enough of the
notice's words.  Notices of related licences differ by a word, so where several
are found at one place, the one with most words there is meant.

Everything runs in DataFrame operations.  Only matches are shuffled.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.llm.common import lower_ascii, read_stored, row_key

#: Runs of characters that part words: ASCII without digits and letters.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN_WORDS = 3
MIN_SHARE = 0.8

#: Phrases whose every mention counts, as (label, phrase).
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
#: Wordings of public licences and their short notices, as (label, notice).
NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc-nd", "licensed under cc by nc nd 4 0"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives 4 0 international license"),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4 0"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike 4 0 international license"),
    ("cc-by-nd", "licensed under cc by nd 4 0"),
    ("cc-by-nd", "creative commons attribution noderivatives 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license"),
    ("cc0", "cc0 1 0 universal public domain dedication"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to "
            "this work"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public "
            "license 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to "
            "the warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
TEMPLATE_RUN = "array<struct<label:string,template:int,size:int,phrase:boolean,place:int,n:int,run:array<string>>>"


def words_of(text: Column) -> Column:
    """The words of ``text``: lower-cased runs of ASCII digits, letters and all non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(text), WORD_BREAKS), "")


def _run_hash(words: list[Column]) -> Column:
    return F.xxhash64(F.lit(len(words)), *words)


def template_runs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]],
                  run_words: int) -> tuple[DataFrame, list[int]]:
    """One row per run of words of each template, with its hash; and the run lengths that occur.

    A template shorter than ``run_words`` is one run.
    """
    rows = []
    for number, (label, wording) in enumerate([*phrases, *notices]):
        words = [w for w in re.split(WORD_BREAKS, wording.lower()) if w]
        n = min(run_words, len(words))
        rows += [{"label": label, "template": number, "size": len(words), "phrase": number < len(phrases), "place": i,
                  "n": n, "run": words[i:i + n]} for i in range(len(words) - n + 1)]
    lengths = sorted({r["n"] for r in rows})
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), TEMPLATE_RUN)))
    by_length = [F.when(F.col("n") == n, _run_hash([F.col("run")[i] for i in range(n)])) for n in lengths]
    return table.withColumn("run_hash", F.coalesce(*by_length)), lengths


def license_spans(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  run_words: int = RUN_WORDS, min_share: float = MIN_SHARE) -> DataFrame:
    """Every place in ``docs`` where a phrase or notice stands.

    Columns: row_key (``row_key`` of the document), label, phrase (whether
    a phrase, else a notice), first and last word (from 0) and share, the part
    of the template's words that is covered.  Phrases have to stand word for
    word; a notice needs ``min_share`` of its words, in order, within one and a
    half times its length.  Of notices that overlap, only those with most words
    found stay, and of these those with the largest share.  Identical rows share
    their spans.

    The runs of the templates are broadcast: they number less than the words
    of the two lists.
    """
    runs, lengths = template_runs(docs.sparkSession, phrases, notices, run_words)
    words = docs.select(row_key().alias("row_key"), words_of(F.col("text")).alias("words"))
    placed = words.select("row_key", "words", F.posexplode("words").alias("at", "word"))
    hashes = [_run_hash([F.col("word"), *(F.get("words", F.col("at") + i) for i in range(1, n))]) for n in lengths]
    found = (placed.select("row_key", "words", "at", F.explode(F.array(*hashes)).alias("run_hash"))
             .join(F.broadcast(runs), "run_hash")
             .where(F.slice("words", F.col("at") + 1, F.col("n")) == F.col("run")))

    template = ["row_key", "template", "label", "phrase", "size"]
    diagonals = (found.groupBy(*template, (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.min("at").alias("first"), F.max(F.col("at") + F.col("n") - 1).alias("last"),
                      F.collect_set(F.struct("place", "n")).alias("runs")))
    along = Window.partitionBy(*template).orderBy("first", "diagonal")
    shift = F.abs(F.col("diagonal") - F.lag("diagonal").over(along))
    gap = F.col("first") - F.lag("last").over(along)
    most = F.floor(F.col("size") / 6)
    apart = F.when((shift <= most) & (gap <= most + 1), 0).otherwise(1)
    merged = (diagonals.withColumn("apart", apart).withColumn("span", F.sum("apart").over(along))
              .groupBy(*template, "span")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                   F.flatten(F.collect_list("runs")).alias("runs")))
    covered = F.size(F.array_distinct(F.flatten(
        F.transform("runs", lambda r: F.sequence(r["place"], r["place"] + r["n"] - 1)))))
    spans = (merged.withColumn("covered", covered).withColumn("share", F.col("covered") / F.col("size"))
             .where(F.when(F.col("phrase"), F.col("share") == 1).otherwise(
                 (F.col("share") >= min_share) & (F.col("last") - F.col("first") < 1.5 * F.col("size")))))
    # Spans of one document that overlap form a place.
    in_order = Window.partitionBy("row_key", "phrase").orderBy("first", "last", "template")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    places = spans.withColumn("starts", F.coalesce(F.col("first") > reached, F.lit(True))).withColumn(
        "place", F.count_if("starts").over(in_order))
    most = F.max(F.struct("covered", "share")).over(Window.partitionBy("row_key", "phrase", "place"))
    return (places.withColumn("most", most).where(F.col("phrase") | (F.struct("covered", "share") == F.col("most")))
            .select("row_key", "label", "phrase", "first", "last", "share"))


def license_summary(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (columns doc_id and text; others may have any name).

    n_words; n_base, first_word and last_word: number, smallest and largest
    start of the phrases' places; base_labels and labels: the labels found by
    phrases, and by phrases and notices, sorted and comma-joined, empty if
    none; score: the largest share of a notice that is covered, at least a half
    if a phrase stands, else 0.  A NULL text has no words.
    """
    spans = license_spans(docs)
    base = F.when(F.col("phrase"), F.col("first"))
    found = spans.groupBy("row_key").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max(F.when(F.col("phrase"), 0.5).otherwise(F.col("share"))).alias("score"))
    counted = docs.select("doc_id", row_key().alias("row_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_summary(read_stored(spark, tables_dir, "documents").select("doc_id", "text"))
