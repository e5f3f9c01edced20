"""Source names of one district that differ by few letters.

A name with at most two edits keeps one of its thirds unchanged, moved by two
places at most.  So names are joined on their thirds, and only pairs that share
one are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroframe.operators.quality import normal_name_udf

MOST_EDITS = 2


def _piece(length: Column, parts: int, moved: Column | int = 0) -> Column:
    """Of a name of ``length`` cut into ``parts``, what stands at the place of ``part`` in ``name``, moved on by ``moved``."""
    start, end = (F.floor(length * (F.col("part") + i) / parts).cast("int") for i in (0, 1))
    return F.when((start + moved >= 0) & (end + moved <= F.length("name")), F.substring("name", start + moved + 1, end - start))


def similar_names(names: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """Pairs of names of one district within ``most_edits`` insertions, deletions or replacements.

    Takes district, name, digits and n, one row per district and name.  Both
    names of a pair have the same digits.  ``name_a`` is the lesser one.
    """
    parts = most_edits + 1
    up_to = lambda first, last: F.explode(F.sequence(F.lit(first), F.lit(last)))
    each = names.withColumn("part", up_to(0, most_edits))
    held = each.select("district", "digits", F.col("name").alias("short"), F.col("n").alias("n_short"), "part",
                       F.length("name").alias("length"), _piece(F.length("name"), parts).alias("piece"))
    # A longer name, or one of equal length, looks for the parts of shorter ones.
    asking = (each.withColumn("less", up_to(0, most_edits)).withColumn("moved", up_to(-most_edits, most_edits))
              .withColumn("length", F.length("name") - F.col("less"))
              .select("district", "digits", F.col("name").alias("long"), F.col("n").alias("n_long"), "part", "length",
                      _piece(F.col("length"), parts, F.col("moved")).alias("piece")).where("piece is not null"))
    edits = F.levenshtein("short", "long", most_edits)
    once = (F.col("length") < F.length("long")) | (F.col("short") < F.col("long"))
    pairs = (held.join(asking, ["district", "digits", "length", "part", "piece"]).where(once & (edits >= 0))
             .select("district", "short", "long", edits.alias("n_edits"), "n_short", "n_long").distinct())
    first = F.col("short") < F.col("long")
    either = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    return pairs.select("district", F.least("short", "long").alias("name_a"), F.greatest("short", "long").alias("name_b"), "n_edits",
                        either("n_short", "n_long").alias("n_sources_a"), either("n_long", "n_short").alias("n_sources_b"))


def similar_source_names(sources: DataFrame) -> DataFrame:
    """Names that may be one source entered twice, per district, with the number of sources of each.

    Districts and names are compared in their normal form, which is built once
    per distinct spelling.  Empty names are left out.
    """
    normal = normal_name_udf()
    spelt = (sources.where(F.col("district").isNotNull() & F.col("source_name").isNotNull())
             .groupBy("district", "source_name").agg(F.count(F.lit(1)).alias("n")))
    names = (spelt.select(normal("district").alias("district"), normal("source_name").alias("name"), "n").where("name <> ''")
             .groupBy("district", "name").agg(F.sum("n").alias("n")))
    return similar_names(names.withColumn("digits", F.regexp_replace("name", "[^0-9]", "")))
