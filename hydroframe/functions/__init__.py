"""Column expressions shared by the operators: coercion, bands, text, map cells."""

from hydroframe.functions.bands import band, marker_color, rainfall_category, risk_level, stress_level
from hydroframe.functions.geo import mercator_cell_x, mercator_cell_y
from hydroframe.functions.measures import (
    PLAIN_DECIMAL,
    coerce_measure,
    is_bad_text,
    nan_to_null,
    parse_decimal_text,
)
from hydroframe.functions.text import add_report_stamp, format_measure, stamp_as_of

__all__ = [
    "PLAIN_DECIMAL",
    "add_report_stamp",
    "band",
    "coerce_measure",
    "format_measure",
    "is_bad_text",
    "marker_color",
    "mercator_cell_x",
    "mercator_cell_y",
    "nan_to_null",
    "parse_decimal_text",
    "rainfall_category",
    "risk_level",
    "stamp_as_of",
    "stress_level",
]
