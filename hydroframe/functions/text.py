"""Report text: measures formatted as the dashboard shows them, and time stamps.

``format_number`` rounds half to even on the exact binary value of a double,
the same as Python's ``format``; ``round`` and ``format_string`` round half up
and would turn 12.25 into 12.3.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_measure(col: Column | str, decimals: int, unit: str = "",
                   grouping: bool = False) -> Column:
    """Text such as ``1,304``, ``49.8%`` or ``7.5 mg/L``.

    ``grouping`` keeps comma thousands separators.  A value that rounds to
    zero never shows as negative zero.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.format_number(c.cast("double"), decimals)
    if not grouping:
        text = F.regexp_replace(text, ",", "")
    text = F.regexp_replace(text, r"^-(0(\.0+)?)$", "$1")
    return F.concat(text, F.lit(unit)) if unit else text


def stamp_as_of(at_utc: Column, zone: str = "Asia/Kolkata", suffix: str = "IST") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall time in ``zone`` of a timestamp (an instant).

    The instant is first taken as wall time of the session time zone and then
    converted to ``zone``, so the text is the same whatever the session zone.
    """
    local = F.convert_timezone(F.current_timezone(), F.lit(zone), at_utc.cast("timestamp_ntz"))
    return F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss"), F.lit(" " + suffix))


def add_report_stamp(df: DataFrame, at_utc: datetime, name: str = "as_of") -> DataFrame:
    """``df`` with the report time ``at_utc`` as India Standard Time text."""
    return df.withColumn(name, stamp_as_of(F.lit(at_utc).cast("timestamp")))
