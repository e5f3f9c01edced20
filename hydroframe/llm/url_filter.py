"""Decides by its address alone whether a page may be used.

Rules come first: the longest rule that fits a URL decides.  For the rest,
host names, which run words together, are segmented into words by a unigram
Viterbi search, and a multinomial naive Bayes model over the words of host and
path gives the verdict.  Words are counted in the pages' own text, and the
model learns from the URLs that the rules decide.

Neither the word list nor the model has to fit into one machine.  A join gives
each distinct name the words that can occur inside it, and the name is
segmented with those alone.  The model is a table of words with their odds,
which are added up first per name and then per URL.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.common import hottest, lower_ascii, read_stored, saved, spread_join

ALLOW, BLOCK = "allow", "block"
#: (verdict, host and start of path); a rule holds for all subdomains too.
RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]
#: What each letter of an unknown word costs, so that known words win where they fit.
UNKNOWN_LETTER = 2.5
#: Names and words meet by this many first letters of a word.
KEY_LETTERS = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-cased; else empty."""
    return lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a NULL or incomplete URL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of rule and verdict, or NULL.  Meant for up to a few hundred rules."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        name, slash, start = rule.partition("/")
        here = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fits.append(F.when(here, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None))


def likeliest_words(name: str, scores: dict[str, float], unknown: float) -> list[str]:
    """The split of ``name`` into words with the highest sum of scores.

    ``scores`` holds known words.  Any other run of letters is a word too, for
    ``unknown`` less ``UNKNOWN_LETTER`` per letter.
    """
    lengths = sorted({len(w) for w in scores})
    best, back, run = [0.0], [0], (-math.inf, 0)
    for end in range(1, len(name) + 1):
        run = max((run[0] - UNKNOWN_LETTER, run[1]), (best[-1] + unknown - UNKNOWN_LETTER, end - 1))
        known = [(best[end - n] + scores[name[end - n:end]], end - n) for n in lengths if n <= end and name[end - n:end] in scores]
        score, start = max([run, *known])
        best.append(score)
        back.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end]:end])
        end = back[end]
    return words[::-1]


def page_words(pages: DataFrame) -> DataFrame:
    """Every word of the pages' visible text with its count ``n`` over all pages."""
    text = F.lower(F.regexp_replace("html", r"(?s)<script.*?</script>|<style.*?</style>|<[^>]*>", " "))
    words = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word")).where("word <> ''")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def url_names(host: Column, path: Column) -> Column:
    """The runs of letters in host and path, marked by where they stand; a number counts by its length."""
    def runs(text: Column, place: str) -> Column:
        number = lambda run: F.concat(F.length(run).cast("string"), F.lit(" digits"))
        return F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|\p{N}+"), F.lit(0)), lambda run: F.concat(
            F.lit(place), F.when(run.rlike(r"^\p{N}"), number(run)).otherwise(run)))
    return F.concat(runs(host, "host:"), runs(path, "path:"))


def segmented(names: DataFrame, words: DataFrame) -> DataFrame:
    """Columns name and words: the likeliest split of each row of ``names``, whose names are distinct.

    ``words`` has the columns word and n.  A word can only occur inside a name
    that holds its first ``KEY_LETTERS`` letters, so a name of any length meets
    its words by a few short keys for each of its letters.
    """
    total = (words.agg(F.sum("n")).first()[0] or 0) + 1
    keys = F.flatten(F.transform(F.sequence(F.lit(1), F.length("name")), lambda at: F.transform(
        F.sequence(F.lit(1), F.lit(KEY_LETTERS)), lambda n: F.col("name").substr(at, n))))
    name_id = F.xxhash64("name").alias("name_id")
    # Keys of one or two letters occur in most names: their words are repeated, and the names spread over them.
    common, copies = F.length("key") <= 2, 32
    inside = names.select(name_id, F.length("name").alias("letters"), F.explode(F.array_distinct(keys)).alias("key")).withColumn(
        "copy", F.when(common, F.pmod("name_id", F.lit(copies))).otherwise(0))
    known = words.withColumn("key", F.substring("word", 1, KEY_LETTERS)).withColumn(
        "copy", F.explode(F.when(common, F.sequence(F.lit(0), F.lit(copies - 1))).otherwise(F.array(F.lit(0)))))
    met = (inside.join(known, ["key", "copy"]).where(F.length("word") <= F.col("letters"))
           .groupBy("name_id").agg(F.collect_list(F.struct("word", "n")).alias("known")))

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, known: pd.Series, counts: pd.Series) -> pd.Series:
        rows = []
        for name, found, often in zip(names, known, counts, strict=True):
            scores = {} if found is None else {w: math.log(n / total) for w, n in zip(found, often, strict=True) if w in name}
            rows.append(likeliest_words(name, scores, -math.log(total)))
        return pd.Series(rows, dtype=object)

    return names.select("name", name_id).join(met, "name_id", "left").select(
        "name", split("name", "known.word", "known.n").alias("words"))


def name_odds(names: DataFrame, words: DataFrame) -> DataFrame:
    """Columns name and odds: the log odds of allow against block that a multinomial naive Bayes model gives each name.

    ``names`` has the distinct marked names of ``url_names`` with the numbers of
    their uses in allowed and in blocked URLs, a and b.  A name is worth the
    sum of its words, each with one use more than seen in either class.
    """
    place, plain = F.substring("name", 1, 5), F.substring("name", 6, 2**31 - 1)
    number = plain.rlike(r"^\p{N}")
    cut = segmented(names.where(~number).select(plain.alias("name")).distinct(), words).withColumnRenamed("name", "plain")
    split = names.select("*", place.alias("place"), plain.alias("plain")).join(cut, "plain", "left").select(
        "name", "a", "b", F.explode(F.transform(F.coalesce("words", F.array("plain")), lambda w: F.concat("place", w))).alias("token"))
    split = saved(split)
    tokens = saved(split.groupBy("token").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.count(F.lit(1)).alias("n")))
    all_a, all_b, kinds = tokens.agg(F.sum("a"), F.sum("b"), F.count(F.lit(1))).first()
    share = lambda uses, total: F.log((F.col(uses) + 1) / F.lit((total or 0) + kinds + 1))
    odds = tokens.select("token", (share("a", all_a) - share("b", all_b)).alias("odds"))
    return (spread_join(split.select("name", "token"), odds, "token", F.xxhash64("name"), hottest(tokens, "token"))
            .groupBy("name").agg(F.sum("odds").alias("odds")))


def judged_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and score (probability of allow) of every row of ``pages``.

    Needs page_id, url and html; other columns may have any name.  rule is NULL
    where the model decides.  A URL without host has an empty host and path;
    like any URL without known words it gets the more frequent verdict, allow
    on a tie.  Repeated rows are judged each.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = saved(split.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
                 .withColumn("row", F.monotonically_increasing_id()))
    allowed, blocked = F.count_if(F.col("fit.verdict") == ALLOW), F.count_if(F.col("fit.verdict") == BLOCK)
    a, b = urls.agg(allowed, blocked).first()
    uses = urls.select("row", "fit", F.explode(url_names(F.col("host"), F.col("path"))).alias("name"))
    names = saved(uses.groupBy("name").agg(allowed.alias("a"), blocked.alias("b"), F.count(F.lit(1)).alias("n")))
    odds = name_odds(names, saved(page_words(pages)))
    sums = (spread_join(uses.select("row", "name"), odds, "name", F.col("row"), hottest(names, "name"))
            .groupBy("row").agg(F.sum("odds").alias("odds")))
    # Rounded, so that the order of adding up never decides.
    total = F.round(F.coalesce("odds", F.lit(0.0)) + math.log((a + 1) / (b + 1)), 9)
    return urls.join(sums, "row", "left").withColumn("score", 1 / (1 + F.exp(-total))).select(
        "page_id", "host", "path", "fit.rule",
        F.coalesce("fit.verdict", F.when(F.col("score") >= 0.5, ALLOW).otherwise(BLOCK)).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judged_urls(read_stored(spark, tables_dir, "pages"))
