"""Language identification by unigram pieces, summed over all segmentations.

A language is a probability for each piece of a fixed public vocabulary.  The
probability of a word is the sum over every way to cut it into pieces, which a
forward pass over its letters gives without listing them.  Training runs
expectation maximisation on word counts from labelled documents: forward and
backward passes give each piece's expected count, Spark adds them up, and only
the vocabulary-sized totals come to the driver.

Words are scored once per Python worker and kept in a memo, so a text costs
little more than finding its words.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.common import kept_in_worker, read_stored, saved

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 1000
ROUNDS = 3
MEMO_WORDS = 300_000
WORDS_AT_ONCE = 1 << 13
TEXTS_AT_ONCE = 256
#: Runs of letters; longer ones are scored in parts.
WORDS = re.compile(r"[^\W\d_]{1,30}")
WORD_START = "▁"


def read_pieces(model_file: str) -> list[str]:
    """The pieces of a SentencePiece vocabulary, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


@functools.lru_cache(maxsize=2)
def _prefixes(pieces: tuple[str, ...]) -> dict[str, int]:
    """Every start of a piece, with the piece's number, or -1 where it is none itself."""
    table = {p[:n]: -1 for p in pieces for n in range(1, len(p))}
    table.update({p: i for i, p in enumerate(pieces)})
    return table


@dataclass(frozen=True)
class Lattice:
    """All pieces inside a list of words, ordered by where they end and then by word."""

    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: list[str], pieces: tuple[str, ...]) -> Lattice:
        """Takes up to ``WORDS_AT_ONCE`` words.  A letter that is no piece counts as the unknown piece, numbered after the last."""
        table, unknown, found = _prefixes(pieces), len(pieces), []
        for w, word in enumerate(words):
            word = WORD_START + word
            for i in range(len(word)):
                # End, word, start and piece in one number, so that sorting the numbers sorts the pieces.
                place = w << 26 | i << 20
                piece = table.get(word[i:i + 1])
                found.append((i + 1) << 40 | place | (unknown if piece is None or piece < 0 else piece))
                for j in range(i + 2, len(word) + 1):
                    if piece is None:
                        break
                    piece = table.get(word[i:j])
                    if piece is not None and piece >= 0:
                        found.append(j << 40 | place | piece)
        edges = np.sort(np.array(found, np.int64))
        return cls(edges >> 26 & 0x3FFF, edges >> 20 & 0x3F, edges >> 40, edges & 0xFFFFF,
                   np.array([len(w) + 1 for w in words], np.int64))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """For each word, place and language, the summed probability of all cuts of the letters before it."""
        sums = np.zeros((len(self.lengths), int(self.lengths.max(initial=0)) + 1, chances.shape[1]))
        sums[:, 0] = 1
        bounds = np.searchsorted(self.end, np.arange(sums.shape[1] + 1))
        for at in range(1, sums.shape[1]):
            part = slice(bounds[at], bounds[at + 1])
            words = self.word[part]
            firsts = np.flatnonzero(np.diff(words, prepend=-1))
            step = sums[words, self.start[part]] * chances[self.piece[part]]
            sums[words[firsts], at] = np.add.reduceat(step, firsts)
        return sums

    def backward(self, chances: np.ndarray) -> np.ndarray:
        """The same for the letters from each place on."""
        sums = np.zeros((len(self.lengths), int(self.lengths.max(initial=0)) + 1, chances.shape[1]))
        sums[np.arange(len(self.lengths)), self.lengths] = 1
        order = np.lexsort((self.word, self.start))
        starts = self.start[order]
        bounds = np.searchsorted(starts, np.arange(sums.shape[1] + 1))
        for at in range(sums.shape[1] - 2, -1, -1):
            part = order[bounds[at]:bounds[at + 1]]
            words = self.word[part]
            firsts = np.flatnonzero(np.diff(words, prepend=-1))
            sums[words[firsts], at] = np.add.reduceat(sums[words, self.end[part]] * chances[self.piece[part]], firsts)
        return sums


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: one row per piece and one for the unknown piece, one column per language."""

    pieces: tuple[str, ...]
    languages: tuple[str, ...]
    chances: np.ndarray
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The log probability of each word in each language."""
        scores = np.empty((len(words), len(self.languages)))
        for i in range(0, len(words), WORDS_AT_ONCE):
            lattice = Lattice.of(words[i:i + WORDS_AT_ONCE], self.pieces)
            ends = lattice.forward(self.chances)[np.arange(len(lattice.lengths)), lattice.lengths]
            scores[i:i + WORDS_AT_ONCE] = np.log(ends)
        return scores


class WordScores:
    """Scores of words under one model, each worked out once."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.scores = np.empty((MEMO_WORDS, len(model.languages)))

    def text_scores(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The log probability in each language of each text, given as its words."""
        new = [w for w in set().union(*texts) if w not in self.rows]
        if len(self.rows) + len(new) > len(self.scores):
            self.rows, new = {}, list(set().union(*texts))
            self.scores = np.empty((max(MEMO_WORDS, len(new)), len(self.model.languages)))
        if new:
            at = len(self.rows)
            self.scores[at:at + len(new)] = self.model.word_scores(new)
            self.rows.update(zip(new, range(at, at + len(new)), strict=True))
        row = self.rows.__getitem__
        return [self.scores[np.fromiter(map(row, words), np.int64, len(words))].sum(axis=0) for words in texts]


def expected_counts(words: list[str], counts: np.ndarray, pieces: tuple[str, ...], chances: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in ``words``, whose ``counts`` have a column per language."""
    if len(words) > WORDS_AT_ONCE:
        return sum(expected_counts(words[i:i + WORDS_AT_ONCE], counts[i:i + WORDS_AT_ONCE], pieces, chances)
                   for i in range(0, len(words), WORDS_AT_ONCE))
    lattice = Lattice.of(words, pieces)
    before, after = lattice.forward(chances), lattice.backward(chances)
    whole = before[np.arange(len(words)), lattice.lengths]
    use = (before[lattice.word, lattice.start] * chances[lattice.piece] * after[lattice.word, lattice.end]
           * (counts / whole)[lattice.word])
    return np.stack([np.bincount(lattice.piece, use[:, i], len(pieces) + 1) for i in range(chances.shape[1])], axis=1)


def labelled_words(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """(lang, word, n) over about ``rows_per_language`` documents of each language, picked by a hash of doc_id."""
    known = docs.where("doc_id is not null and lang is not null and text is not null")
    shares = {r["lang"]: min(1.0, rows_per_language / r["count"]) for r in known.groupBy("lang").count().collect()}
    if not shares:
        return docs.sparkSession.createDataFrame([], "lang string, word string, n long")
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(v)) for k, v in shares.items()])
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total: Counter[tuple[str, str]] = Counter()
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                total.update((lang, w) for w in WORDS.findall(text.lower()))
            yield pd.DataFrame([(*k, n) for k, n in total.items()], columns=["lang", "word", "n"])

    return (picked.select("lang", "text").mapInPandas(count, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, pieces: list[str], rows_per_language: int = ROWS_PER_LANGUAGE,
          rounds: int = ROUNDS) -> LanguageModel:
    """Learn every language that ``lang`` names from the columns doc_id, lang and text.

    The sample is bounded: ``rows_per_language`` documents of each language on
    average.  Rows with a NULL in one of the columns teach nothing.
    """
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    pieces_, counted = tuple(pieces), saved(labelled_words(docs, rows_per_language).repartition(tasks))
    languages = tuple(sorted(r["lang"] for r in counted.select("lang").distinct().collect()))
    size = len(pieces_) + 1
    chances = np.full((size, len(languages)), 1 / size)
    for _ in range(rounds if languages else 0):
        now = chances

        def expect(batches: Iterator[pd.DataFrame], now: np.ndarray = now) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(now)
            for batch in batches:
                counts = np.zeros((len(batch), len(languages)))
                counts[np.arange(len(batch)), [languages.index(k) for k in batch["lang"]]] = batch["n"]
                total += expected_counts(batch["word"].tolist(), counts, pieces_, now)
            piece, lang = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "lang": lang, "uses": total[piece, lang]})

        uses = (counted.mapInPandas(expect, "piece long, lang long, uses double")
                .groupBy("piece", "lang").agg(F.sum("uses").alias("uses")).toPandas())
        chances = np.full((size, len(languages)), 0.1)
        chances[uses["piece"], uses["lang"]] += uses["uses"]
        chances /= chances.sum(axis=0)
        chances[-1] = 1e-7
    return LanguageModel(pieces_, languages, chances)


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score for each whole text.

    score is the language's probability among the learned ones, all equally
    likely beforehand.  A NULL text, one without letters, and any text if the
    model knows no language, give ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = kept_in_worker(f"languages {model.name}", lambda: WordScores(model))
        for batch in batches:
            out: list[tuple[str, float]] = []
            texts = batch.tolist()
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                some = texts[i:i + TEXTS_AT_ONCE]
                found = [WORDS.findall(t.lower()) if t and model.languages else [] for t in some]
                for text, words, total in zip(some, found, known.text_scores(found), strict=True):
                    if not words or not any(c.isalpha() for c in text):
                        out.append((UNDETERMINED, 0.0))
                        continue
                    best = int(total.argmax())
                    out.append((model.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict(text)


def held_out() -> Column:
    """Whether a document is kept for testing: a quarter of them, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned_from(docs: DataFrame, tokenizer_dir: str | None = None) -> LanguageModel:
    """A model learned from those of ``docs`` that are not held out."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return train(docs.where(~held_out()).select("doc_id", "lang", "text"), read_pieces(path))


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a language; those without letters go.

    A model that knows no language cannot tell, so every text with a letter stays.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(predicted_language(F.col("text"), model)["lang_pred"] != UNDETERMINED)


def document_languages(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The predicted language of every document."""
    docs = read_stored(spark, tables_dir, "documents")
    found = docs.select("doc_id", held_out().alias("held_out"),
                        predicted_language(F.col("text"), learned_from(docs, tokenizer_dir)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
