"""Exact token counts of whole texts, however long, as a public tokenizer gives them.

A text longer than one chunk is encoded in overlapping chunks with offsets.
Two neighbouring chunks are spliced where both have a token boundary at the
same white space: no merge of such a tokenizer crosses white space, so what
stands on either side of it is encoded as in the whole text.  An overlap
without such a place (a run of letters without blanks, say) is doubled until
there is one.

Tokenizers of this kind also allow a memo: a word between blanks has the same
number of tokens wherever it stands, so short texts add up the counts of their
words.  Most new words are letters with marks around them.  What the tokenizer
makes of a letter or of a run of marks is asked once, and the letters then go to
its model directly, which takes a fifth of the time of a whole call.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.common import kept_in_worker, read_stored

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
MEMO_WORDS = 300_000
TEXTS_AT_ONCE = 256
#: White space to every tokenizer's pattern language.
BLANKS = " \t\n\r"
#: A word of letters, with marks before and after it.
LETTERS = re.compile(r"([^\w\s]*)([^\W\d_]*)([^\w\s]*)")

Offsets = list[tuple[int, int]]


def drops_white_space(spec: str) -> bool:
    """Whether the tokenizer of this JSON splits at white space and leaves it out of all tokens."""
    top = json.loads(spec).get("pre_tokenizer") or {}
    for part in top.get("pretokenizers", [top]):
        if part.get("type") in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer"):
            return True
        if part.get("type") == "Split" and part["behavior"] == "Removed" and part["invert"]:
            pattern = part["pattern"].get("Regex", "")
            return " " not in pattern and r"\s" not in pattern.replace(r"[^\s", "")
    return False


@functools.lru_cache(maxsize=2)
def load_tokenizer(spec: str):
    """The tokenizer of this JSON, without truncation and padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_in_chunks(text: str, offsets_of: Callable[[str], Offsets], chunk: int = CHUNK_CHARS,
                    overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, encoded in overlapping chunks.

    ``offsets_of`` gives the (start, end) of each token of a string.  The
    count is that of the whole text for every chunk and overlap length.
    """
    total, start, counted_to = 0, 0, 0
    tokens = offsets_of(text[:chunk])
    end = min(chunk, len(text))
    while end < len(text):
        wide, splice = overlap, None
        while splice is None:
            next_start = max(start, end - wide)
            next_end = min(len(text), next_start + max(chunk, 2 * wide))
            following = offsets_of(text[next_start:next_end])
            splice = _common_boundary(text, start, tokens, end, next_start, following, counted_to)
            if splice is None and next_start == start:
                break
            wide *= 2
        if splice is None:
            # The chunks start together: the longer one replaces the shorter.
            tokens, end = following, next_end
            chunk = max(chunk, 2 * (end - start))
            continue
        total += sum(1 for a, _ in tokens if counted_to <= start + a < splice)
        tokens, start, end, counted_to = following, next_start, next_end, splice
    return total + sum(1 for a, _ in tokens if start + a >= counted_to)


def _common_boundary(text: str, start: int, tokens: Offsets, end: int, next_start: int, following: Offsets,
                     counted_to: int) -> int | None:
    """The last blank in the overlap that no token of either chunk covers; None without one."""
    inside = {start + i for a, b in tokens if start + b > next_start for i in range(a, b)}
    inside |= {next_start + i for a, b in following if next_start + a < end for i in range(a, b)}
    for at in range(end - 1, max(next_start, counted_to), -1):
        if text[at] in BLANKS and at not in inside:
            return at
    return None


class LetterForms(dict[int, str]):
    """For ``str.translate``: the form in which a tokenizer hands each letter to its model.

    A letter that does not stay inside a word, or whose form depends on its
    place, becomes ``UNCLEAR``.
    """

    UNCLEAR = "\0"

    def __init__(self, pieces: Callable[[str], list[str]]):
        self.pieces = pieces
        self.edge = pieces("a")

    def __missing__(self, letter: int) -> str:
        found, edge = self.pieces(f"a{chr(letter)}a"), self.edge
        inside = len(found) == 1 and edge == ["a"] and found[0][:1] + found[0][-1:] == "aa" and chr(letter) != "Σ"
        self[letter] = found[0][1:-1] if inside else self.UNCLEAR
        return self[letter]


class TokenCounter:
    """Counts the tokens of texts with one tokenizer, given as its JSON."""

    def __init__(self, spec: str, chunk: int = CHUNK_CHARS, memo_words: int = MEMO_WORDS):
        self.tokenizer = load_tokenizer(spec)
        self.chunk = chunk
        self.memo_words = memo_words
        self.by_word = drops_white_space(spec)
        self.memo: dict[str, int] = {}
        self.forms = LetterForms(self._pieces) if self.by_word else {}
        self.marks: dict[tuple[str, str], int | None] = {("", ""): 0}

    def _pieces(self, text: str) -> list[str]:
        """The pieces into which ``text`` is cut before the model sees them."""
        normal = self.tokenizer.normalizer
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal.normalize_str(text) if normal else text)]

    def _may_be_special(self, before: str, after: str) -> bool:
        """Whether some word between these marks holds a special string of the tokenizer."""
        for token in self.tokenizer.get_added_tokens_decoder().values():
            if found := LETTERS.fullmatch(token.content):
                first, letters, last = found.groups()
                if before.endswith(first) and after.startswith(last) if letters else first in before or first in after:
                    return True
        return False

    def _mark_tokens(self, before: str, after: str) -> int | None:
        """Tokens of the marks around a word, or None if they don't part from every word."""
        if (before, after) not in self.marks:
            # "'s" and the like take letters along, so each letter is tried next to the marks.
            parted = not self._may_be_special(before, after) and all(self._pieces(before + c + after) == [*self._pieces(before), *self._pieces(c), *self._pieces(after)]
                         for c in string.ascii_letters)
            self.marks[before, after] = sum(self._encoded_lengths([before, after])) if parted else None
        return self.marks[before, after]

    def offsets_of(self, text: str) -> Offsets:
        return self.tokenizer.encode(text, add_special_tokens=False).offsets

    def _encoded_lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, words: Iterable[str]) -> None:
        """Add the number of tokens of each of ``words`` to the memo."""
        others, tokenize = [], self.tokenizer.model.tokenize
        for word in words:
            found = LETTERS.fullmatch(word)
            if found and found[2] and (word.isascii() or unicodedata.is_normalized("NFC", word)):
                before, letters, after = found.groups()
                marks, form = self._mark_tokens(before, after), letters.translate(self.forms)
                if marks is not None and LetterForms.UNCLEAR not in form:
                    self.memo[word] = len(tokenize(form)) + marks
                    continue
            others.append(word)
        self.memo.update(zip(others, self._encoded_lengths(others), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if not self.by_word:
            return self._encoded_lengths(texts)
        words = [() if len(t) > self.chunk else t.replace("\n", " ").split(" ") for t in texts]
        if len(self.memo) > self.memo_words:
            self.memo.clear()
        self._remember(set().union(*words).difference(self.memo))
        return [count_in_chunks(t, self.offsets_of, self.chunk) if len(t) > self.chunk
                else sum(map(self.memo.__getitem__, w)) for t, w in zip(texts, words, strict=True)]


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of ``text`` without begin, end or added special tokens; a NULL text has none.

    ``tokenizer_file`` is a JSON file of the tokenizers library.  It is read
    here and travels with the job, so executors need no copy.  Special strings
    inside a text are handled as the library does by default.  Texts of any
    length are counted whole; memory is bounded by the longest text and the
    memo of ``MEMO_WORDS`` words.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = kept_in_worker(f"tokens {hash(spec)}", lambda: TokenCounter(spec))
        for batch in batches:
            texts = batch.tolist()
            counts: list[int] = []
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                counts += counter.count(texts[i:i + TEXTS_AT_ONCE])
            yield pd.Series(counts, dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, flagging those longer than a model's context.

    One row per document with doc_id, n_bytes (UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens).  A NULL text counts as empty; repeated rows
    are counted one by one; an empty table gives no rows.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_stored(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
