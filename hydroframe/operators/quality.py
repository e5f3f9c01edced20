"""Raw data quality: NULL/NaN/bad-text profiles, quarantine, repeats, name variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroframe.functions import is_bad_text, parse_decimal_text


def column_profile(df: DataFrame, table_name: str, text_measures: tuple[str, ...] = ()) -> DataFrame:
    """One row per column: rows, NULLs, NaNs (doubles) and unreadable measure texts.

    One aggregate computes every count in a single pass; ``stack`` then turns
    the one wide row into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).cast(T.LongType()).alias(f"_null{i}"))
        is_float = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        aggs.append((F.count_if(F.isnan(c)) if is_float else F.lit(0)).cast(T.LongType()).alias(f"_nan{i}"))
        bad = field.name in text_measures and isinstance(field.dataType, T.StringType)
        aggs.append((F.count_if(is_bad_text(c)) if bad else F.lit(0)).cast(T.LongType()).alias(f"_bad{i}"))
    wide = df.agg(*aggs)
    n = len(df.schema.fields)
    names = [f.name.replace("'", "\\'") for f in df.schema.fields]
    stack = ", ".join(f"'{names[i]}', _null{i}, _nan{i}, _bad{i}" for i in range(n))
    return wide.selectExpr(
        f"'{table_name}' AS table_name", "_rows AS n_rows",
        f"stack({n}, {stack}) AS (column_name, n_null, n_nan, n_bad_text)",
    ).select("table_name", "column_name", "n_rows", "n_null", "n_nan", "n_bad_text")


def split_measures(df: DataFrame, table_name: str, measures: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Split text measures into usable rows and a quarantine of bad values.

    Returns ``(good, bad)``: ``good`` is ``df`` with each measure parsed (bad
    or missing values NULL); ``bad`` has one row per unreadable cell with
    ``table_name``, ``column_name`` and the raw text.
    """
    present = [m for m in measures if m in df.columns]
    good = df.withColumns({m: parse_decimal_text(m) for m in present})
    pairs = ", ".join(f"'{m}', `{m}`" for m in present)
    cells = df.selectExpr(f"stack({len(present)}, {pairs}) AS (column_name, raw_value)")
    bad = cells.where(is_bad_text("raw_value")).select(
        F.lit(table_name).alias("table_name"), "column_name", "raw_value")
    return good, bad


def bad_value_counts(bad: DataFrame) -> DataFrame:
    """Rows per table, column and distinct bad raw text (exact bytes)."""
    return bad.groupBy("table_name", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("n"))


def repeat_profile(df: DataFrame, table_name: str, key_cols: list[str] | None = None) -> DataFrame:
    """Stored rows, distinct rows over ``key_cols`` (all columns by default) and extras.

    One shuffle: group by the key with counts, then a global sum.  NULLs and
    NaNs compare equal in grouping.
    """
    keys = key_cols or df.columns
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(F.sum("_c").cast(T.LongType()).alias("n_rows"),
                       F.count(F.lit(1)).alias("n_distinct")).select(
        F.lit(table_name).alias("table_name"), F.coalesce("n_rows", F.lit(0)).cast(T.LongType()).alias("n_rows"),
        "n_distinct", (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast(T.LongType()).alias("n_extra"))


def normal_name(text: str | None) -> str | None:
    """Outer white space trimmed, Unicode NFC, then full case folding."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text.strip()).casefold()


def normal_name_udf():
    # Built inside a function so the UDF ships by value to Python workers.
    def normalise(text):
        if text is None:
            return None
        return unicodedata.normalize("NFC", text.strip()).casefold()

    @F.pandas_udf(T.StringType())
    def normalised(names: pd.Series) -> pd.Series:
        return names.map(normalise)

    return normalised


def name_variants(names: DataFrame) -> DataFrame:
    """Spellings grouped by normal form (column ``name`` of ``names``).

    Spellings are first counted (a keyed aggregate), and only the distinct
    spellings go through the Python normaliser, in Arrow batches; Spark has no
    built-in Unicode normalisation or full case folding.
    """
    spellings = names.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    normed = spellings.withColumn("normal_name", normal_name_udf()("name"))
    return normed.groupBy("normal_name").agg(
        F.min(F.struct(F.negative("n"), F.col("name"))).getField("name").alias("canonical"),
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("n").cast(T.LongType()).alias("n_rows"),
    )
