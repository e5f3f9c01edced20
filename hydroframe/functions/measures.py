"""Reading text measures as numbers.

Operational tables deliver measures such as capacity or depth as text, with
junk like ``''``, ``n/a``, ``NaN``, ``dry``, ``45%`` or decimal commas.  A value
counts as a number only when, trimmed of spaces, it is a plain decimal:
optional sign, digits with an optional point and fraction (or a point and
digits), and an optional exponent.  Everything else becomes NULL.

``try_cast`` alone is too lax for this (it keeps ``NaN`` and reads hex or
suffixed numbers), so the text is guarded by a regular expression first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLAIN_DECIMAL = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_decimal_text(col: Column | str) -> Column:
    """Text to double: plain decimals parse, anything else is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(PLAIN_DECIMAL), F.trim(c).try_cast(T.DoubleType()))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; other doubles pass unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast(T.DoubleType()), F.lit(None).cast(T.DoubleType()))


def is_bad_text(col: Column | str) -> Column:
    """True for non-NULL text that is not a plain decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.rlike(PLAIN_DECIMAL)


def coerce_measure(df: DataFrame, name: str) -> Column:
    """Numeric form of column ``name``, whatever type it is stored as.

    Text is parsed with :func:`parse_decimal_text`; numbers are cast to double
    with NaN turned into NULL, so callers never see NaN.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_decimal_text(F.col(name))
    return nan_to_null(F.col(name))
