"""Coercion, bands, report text and map cells on hand-made values."""

import math

import pytest
from pyspark.sql import types as T

from hydroframe.functions import (
    format_measure,
    marker_color,
    mercator_cell_x,
    mercator_cell_y,
    parse_decimal_text,
    rainfall_category,
    risk_level,
    stress_level,
)

TEXT_CASES = [
    ("12", 12.0), (" 12.5 ", 12.5), ("+1e2", 100.0), (".5", 0.5), ("5.", 5.0), ("-2.5", -2.5),
    ("", None), ("n/a", None), ("NaN", None), ("inf", None), ("dry", None), ("trace", None), ("12,5", None),
    ("45%", None), ("12d", None), ("7.2 pH", None), ("0x1p3", None), ("1_000", None), (None, None),
]


def test_parse_decimal_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXT_CASES], "t string")
    got = [r[0] for r in df.select(parse_decimal_text("t")).collect()]
    assert got == [v for _, v in TEXT_CASES]


def _band(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", T.DoubleType())]))
    return [r[0] for r in df.select(fn("x")).collect()]


def test_risk_bands_closed_right_lowest_included(spark):
    values = [None, -0.25, 0.0, 29.75, 30.0, 30.25, 59.75, 60.0, 60.25, 100.0, 100.25]
    assert _band(spark, risk_level, values) == [None, None, "Critical", "Critical", "Critical", "Moderate",
                                                 "Moderate", "Moderate", "Good", "Good", None]


def test_stress_band_zero_has_no_band(spark):
    values = [0.0, 0.25, 20.0, 20.25, 40.0, 40.25, 100.0, 100.25, -1.0, None]
    assert _band(spark, stress_level, values) == [None, "Low", "Low", "Moderate", "Moderate", "High", "High",
                                                   None, None, None]


def test_rainfall_category_open_top(spark):
    values = [0.0, 0.5, 50.0, 50.5, 150.0, 150.5, 300.0, 300.5, 500.0, 500.5, None]
    assert _band(spark, rainfall_category, values) == [None, "Low", "Low", "Moderate", "Moderate", "High", "High",
                                                        "Extreme", "Extreme", "Extreme", None]


def test_marker_color_differs_from_risk_at_edges(spark):
    assert _band(spark, marker_color, [0.0, 29.75, 30.0, 59.75, 60.0, 100.0]) == [
        "red", "red", "orange", "orange", "green", "green"]


@pytest.mark.parametrize("value,decimals,unit,grouping,expected", [
    (12.25, 1, "%", False, "12.2%"),
    (0.5, 0, "", False, "0"),
    (1.5, 0, "", False, "2"),
    (-0.04, 1, " m", False, "0.0 m"),
    (1304.0, 0, "", True, "1,304"),
    (3258920.5, 0, " cm", False, "3258920 cm"),
    (7.5, 1, " mg/L", False, "7.5 mg/L"),
])
def test_format_measure_rounds_half_even_on_binary_value(spark, value, decimals, unit, grouping, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(format_measure("x", decimals, unit, grouping)).first()[0] == expected
    if not grouping and not unit:
        assert expected == format(value, f".{decimals}f").replace("-0", "0")


def _py_cells(lat, lon, zoom, px):
    w = 256 * 2 ** zoom
    lat = max(min(lat, 85.05112878), -85.05112878)
    x = math.floor((lon + 180) / 360 * w / px)
    y = math.floor((1 - math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)) / math.pi) / 2 * w / px)
    return x, y


def test_mercator_cells_match_formula(spark):
    points = [(21.5, 82.25), (0.0, 0.0), (89.9, -179.9), (-89.9, 179.9), (8.01, 68.02)]
    df = spark.createDataFrame(points, "lat double, lon double")
    got = df.select(mercator_cell_x("lon", 6, 80), mercator_cell_y("lat", 6, 80)).collect()
    assert [tuple(r) for r in got] == [_py_cells(a, b, 6, 80) for a, b in points]


def test_dataframe_level_helpers(spark):
    from datetime import datetime, timezone

    from hydroframe.functions import add_report_stamp
    from hydroframe.operators.prepare import classify_rainfall, classify_risk, classify_stress, coerce_numeric

    df = spark.createDataFrame([("30", "20", "300.5", " 7 ")], "capacity_percent string, avg_depth_meters string, "
                               "rainfall_cm string, ph_level string")
    row = classify_rainfall(classify_stress(classify_risk(coerce_numeric(df, ["ph_level"])))).first()
    assert (row.risk_level, row.stress_level, row.rainfall_category, row.ph_level) == ("Critical", "Low", "Extreme", 7.0)
    stamped = add_report_stamp(df, datetime(2024, 1, 1, 0, 0, tzinfo=timezone.utc)).first()
    assert stamped.as_of == "2024-01-01 05:30:00 IST"


def test_stamp_does_not_depend_on_session_time_zone(spark):
    from datetime import datetime, timezone

    from hydroframe.functions import stamp_as_of

    df = spark.createDataFrame([(datetime(2024, 3, 1, 18, 45, 30, tzinfo=timezone.utc),)], "ts timestamp")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(stamp_as_of(df.ts)).first()[0] == "2024-03-02 00:15:30 IST"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stored_band_columns_are_overwritten(spark):
    from hydroframe.operators.prepare import prepare_groundwater, prepare_water_sources

    src = spark.createDataFrame([("70", "Critical")], "capacity_percent string, risk_level string")
    assert prepare_water_sources(src).columns == ["capacity_percent", "risk_level"]
    assert prepare_water_sources(src).first().risk_level == "Good"
    gw = spark.createDataFrame([("0", "High")], "avg_depth_meters string, stress_level string")
    assert prepare_groundwater(gw).first().stress_level is None
