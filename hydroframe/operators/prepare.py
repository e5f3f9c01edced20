"""Cleaning the raw tables: numeric measures, NULL for NaN, and bands.

Each function keeps one output row per input row and every input column
(text untouched); it only replaces measures by their numeric form and adds or
overwrites the band column.  A column that is absent is skipped, so the same
functions work on partial extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hydroframe.functions import coerce_measure, rainfall_category, risk_level, stress_level


def _coerce(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    present = [n for n in names if n in df.columns]
    if not present:
        return df
    return df.withColumns({n: coerce_measure(df, n) for n in present})


def prepare_water_sources(df: DataFrame) -> DataFrame:
    """Numeric capacity, NULL for NaN coordinates, and ``risk_level``."""
    out = _coerce(df, ("capacity_percent", "latitude", "longitude"))
    if "capacity_percent" in out.columns:
        out = out.withColumn("risk_level", risk_level("capacity_percent"))
    return out


def prepare_groundwater(df: DataFrame) -> DataFrame:
    """Numeric depth, NULL for NaN extraction and recharge, and ``stress_level``."""
    out = _coerce(df, ("avg_depth_meters", "extraction_pct", "recharge_rate_mcm"))
    if "avg_depth_meters" in out.columns:
        out = out.withColumn("stress_level", stress_level("avg_depth_meters"))
    return out


def prepare_rainfall(df: DataFrame) -> DataFrame:
    """Numeric rainfall and ``rainfall_category``."""
    out = _coerce(df, ("rainfall_cm",))
    if "rainfall_cm" in out.columns:
        out = out.withColumn("rainfall_category", rainfall_category("rainfall_cm"))
    return out


def prepare_stations(df: DataFrame) -> DataFrame:
    """Numeric pH and dissolved oxygen, NULL for NaN turbidity; no band.

    Oxygen is coerced whether or not the pH column exists.
    """
    return _coerce(df, ("ph_level", "dissolved_oxygen_mg_l", "turbidity_ntu"))


def coerce_numeric(df: DataFrame, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """``cols`` replaced by their numeric form (unreadable text and NaN become NULL)."""
    return _coerce(df, tuple(cols))


def classify_risk(df: DataFrame) -> DataFrame:
    """Adds ``risk_level`` from ``capacity_percent`` (overwriting a stored one)."""
    return df.withColumn("risk_level", risk_level(coerce_measure(df, "capacity_percent")))


def classify_stress(df: DataFrame) -> DataFrame:
    """Adds ``stress_level`` from ``avg_depth_meters``."""
    return df.withColumn("stress_level", stress_level(coerce_measure(df, "avg_depth_meters")))


def classify_rainfall(df: DataFrame) -> DataFrame:
    """Adds ``rainfall_category`` from ``rainfall_cm``."""
    return df.withColumn("rainfall_category", rainfall_category(coerce_measure(df, "rainfall_cm")))
