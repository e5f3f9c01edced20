"""Filter specs, the dashboard filters, the searches and the filter menus.

A spec holds optional equality fields (``None`` means unset) and numeric
ranges with defaults.  Two modes build the predicate from a spec:

* dashboard mode always applies every range, so NULL measures and values
  outside the default range drop out even when nothing is selected;
* search mode applies a range only when it is narrowed (minimum above or
  maximum below its default), and then applies both its bounds.

Equalities compare exact text; NULL never matches.  A predicate on a column
the table lacks is skipped.  All predicates are plain column comparisons, so
Spark pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroframe.operators.ordering import tie_break_order, top_positions, with_positions


# Menu entries that mean "no selection" in the dashboard's filter widgets.
ALL_SELECTIONS = frozenset({"All States", "All Districts", "All Types", "All Risk Levels", "All Years",
                            "All Seasons", "All Categories", "All Levels", "All Status"})


@dataclass(frozen=True)
class _Spec:
    # (field, column, label) for equality fields
    EQUALITIES: ClassVar[tuple[tuple[str, str, str], ...]] = ()
    # (min field, max field, column, default min, default max, label, unit)
    RANGES: ClassVar[tuple[tuple[str, str, str, float, float, str, str], ...]] = ()

    @classmethod
    def from_selection(cls, **values):
        """A spec from widget selections: an "All ..." entry means unset."""
        return cls(**{k: (None if isinstance(v, str) and v in ALL_SELECTIONS else v) for k, v in values.items()})

    def set_equalities(self) -> list[tuple[str, object, str]]:
        return [(col, getattr(self, f), label) for f, col, label in self.EQUALITIES
                if getattr(self, f) is not None]

    def ranges(self) -> list[tuple[str, float, float, bool, str, str]]:
        out = []
        for fmin, fmax, col, dmin, dmax, label, unit in self.RANGES:
            lo, hi = getattr(self, fmin), getattr(self, fmax)
            out.append((col, lo, hi, lo > dmin or hi < dmax, label, unit))
        return out

    def labels(self) -> list[str]:
        """Human-readable labels of the active filters."""
        out = [f"{label}: {value}" for _, value, label in self.set_equalities()]
        for _, lo, hi, narrowed, label, unit in self.ranges():
            if narrowed:
                out.append(f"{label}: {_num(lo)}{unit} - {_num(hi)}{unit}")
        return out


def _num(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


@dataclass(frozen=True)
class SourceSpec(_Spec):
    """Source filter: state, district, type and risk equalities and a capacity range in %."""
    state: str | None = None
    district: str | None = None
    source_type: str | None = None
    risk: str | None = None
    min_cap: float = 0.0
    max_cap: float = 100.0
    EQUALITIES: ClassVar = (("state", "state", "State"), ("district", "district", "District"),
                            ("source_type", "source_type", "Type"), ("risk", "risk_level", "Risk"))
    RANGES: ClassVar = (("min_cap", "max_cap", "capacity_percent", 0.0, 100.0, "Capacity", "%"),)


@dataclass(frozen=True)
class RainfallSpec(_Spec):
    """Rainfall filter: district, year, season and category equalities and a rainfall range in cm."""
    district: str | None = None
    year: int | None = None
    season: str | None = None
    category: str | None = None
    min_rain: float = 0.0
    max_rain: float = 500.0
    EQUALITIES: ClassVar = (("district", "district_name", "District"), ("year", "record_year", "Year"),
                            ("season", "season", "Season"), ("category", "rainfall_category", "Category"))
    RANGES: ClassVar = (("min_rain", "max_rain", "rainfall_cm", 0.0, 500.0, "Rainfall", " cm"),)


@dataclass(frozen=True)
class GroundwaterSpec(_Spec):
    """Groundwater filter: district, year and stress equalities; depth, extraction and recharge ranges."""
    district: str | None = None
    year: int | None = None
    stress: str | None = None
    min_depth: float = 0.0
    max_depth: float = 100.0
    min_ext: float = 0.0
    max_ext: float = 100.0
    min_recharge: float = 0.0
    max_recharge: float = 1000.0
    EQUALITIES: ClassVar = (("district", "district_name", "District"), ("year", "assessment_year", "Year"),
                            ("stress", "stress_level", "Stress"))
    RANGES: ClassVar = (("min_depth", "max_depth", "avg_depth_meters", 0.0, 100.0, "Depth", " m"),
                        ("min_ext", "max_ext", "extraction_pct", 0.0, 100.0, "Extraction", "%"),
                        ("min_recharge", "max_recharge", "recharge_rate_mcm", 0.0, 1000.0, "Recharge", " MCM"))


@dataclass(frozen=True)
class StationSpec(_Spec):
    """Station filter: state, district and status equalities; pH, oxygen and turbidity ranges."""
    state: str | None = None
    district: str | None = None
    status: str | None = None
    min_ph: float = 0.0
    max_ph: float = 14.0
    min_do: float = 0.0
    max_do: float = 15.0
    min_turb: float = 0.0
    max_turb: float = 100.0
    EQUALITIES: ClassVar = (("state", "state_name", "State"), ("district", "district_name", "District"),
                            ("status", "status", "Status"))
    RANGES: ClassVar = (("min_ph", "max_ph", "ph_level", 0.0, 14.0, "pH", ""),
                        ("min_do", "max_do", "dissolved_oxygen_mg_l", 0.0, 15.0, "Dissolved oxygen", " mg/L"),
                        ("min_turb", "max_turb", "turbidity_ntu", 0.0, 100.0, "Turbidity", " NTU"))


def predicate(df: DataFrame, spec: _Spec, mode: str = "dashboard") -> Column:
    """Conjunction of the spec's predicates over ``df`` (a prepared table)."""
    if mode not in ("dashboard", "search"):
        raise ValueError("mode must be 'dashboard' or 'search'")
    present = set(df.columns)
    conds: list[Column] = []
    for col, value, _ in spec.set_equalities():
        if col in present:
            conds.append(F.col(col) == F.lit(value))
    for col, lo, hi, narrowed, _, _ in spec.ranges():
        if col in present and (mode == "dashboard" or narrowed):
            conds.append((F.col(col) >= F.lit(float(lo))) & (F.col(col) <= F.lit(float(hi))))
    if not conds:
        return F.lit(True)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    # A NULL comparison is not true: filters drop the row and count_if skips it.
    return out


#: Columns that preparing a table works out anew, whatever a stored table holds under their names.
_BANDS = frozenset({"risk_level", "stress_level", "category", "rainfall_category"})
_NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType)


def raw_prefilter(raw: DataFrame, spec: _Spec, mode: str = "dashboard") -> DataFrame:
    """The spec's predicates that hold on the raw table, for the Parquet scan.

    Equalities on stored columns and ranges on columns already stored as
    numbers mean the same before and after cleaning (a NaN fails an inclusive
    range just as the NULL it becomes does), so applying them to the raw
    table lets Spark push them into the scan and skip row groups.  The exact
    filter still runs on the prepared table; this only removes rows early.
    """
    fields = {f.name: f.dataType for f in raw.schema.fields}
    conds: list[Column] = []
    for col, value, _ in spec.set_equalities():
        if col in fields and col not in _BANDS:
            conds.append(F.col(col) == F.lit(value))
    for col, lo, hi, narrowed, _, _ in spec.ranges():
        if isinstance(fields.get(col), _NUMERIC) and (mode == "dashboard" or narrowed):
            conds.append(F.col(col) >= F.lit(float(lo)))
            conds.append(F.col(col) <= F.lit(float(hi)))
    for c in conds:
        raw = raw.where(c)
    return raw


def apply_filter(df: DataFrame, spec: _Spec) -> DataFrame:
    """Dashboard filter: equalities plus every range, always applied."""
    return df.where(predicate(df, spec, "dashboard"))


filter_sources = apply_filter
filter_rainfall = apply_filter
filter_groundwater = apply_filter
filter_stations = apply_filter


def _search(df: DataFrame, spec: _Spec, leading: Sequence[Column], keys: Sequence[str],
            limit: int | None) -> DataFrame:
    matched = df.where(predicate(df, spec, "search"))
    order = tie_break_order(matched, leading, keys)
    if limit is not None:
        return top_positions(matched, order, limit)
    return with_positions(matched, order)


def search_sources(df: DataFrame, spec: SourceSpec = SourceSpec(), limit: int | None = None) -> DataFrame:
    """Sources matching ``spec`` by capacity, fullest first (NULLs first)."""
    return _search(df, spec, [F.col("capacity_percent").desc_nulls_first()], ["capacity_percent"], limit)


def search_rainfall(df: DataFrame, spec: RainfallSpec = RainfallSpec(), limit: int | None = None) -> DataFrame:
    """Rainfall reports, newest year first, then wettest (NULLs first)."""
    return _search(df, spec, [F.col("record_year").desc_nulls_first(), F.col("rainfall_cm").desc_nulls_first()],
                   ["record_year", "rainfall_cm"], limit)


def search_groundwater(df: DataFrame, spec: GroundwaterSpec = GroundwaterSpec(),
                       limit: int | None = None) -> DataFrame:
    """Groundwater rows, newest year first, then deepest (NULLs first)."""
    return _search(df, spec, [F.col("assessment_year").desc_nulls_first(),
                              F.col("avg_depth_meters").desc_nulls_first()],
                   ["assessment_year", "avg_depth_meters"], limit)


def search_stations(df: DataFrame, spec: StationSpec = StationSpec(), limit: int | None = None) -> DataFrame:
    """Stations by name ascending (NULLs last)."""
    return _search(df, spec, [F.col("station_name").asc_nulls_last()], ["station_name"], limit)


def filter_summary(tables: Sequence[tuple[str, DataFrame, _Spec]]) -> DataFrame:
    """Per table: active filter labels, their number, stored rows and matched rows.

    ``tables`` holds (name, prepared table, spec).  Matching uses the
    dashboard predicate, so it counts exactly the rows the filter keeps.
    """
    rows = None
    for name, df, spec in tables:
        labels = spec.labels()
        one = df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(predicate(df, spec, "dashboard")).alias("matched_rows"),
        ).select(
            F.lit(name).alias("table_name"),
            F.lit("; ".join(labels)).alias("active_filters"),
            F.lit(len(labels)).cast(T.IntegerType()).alias("n_filters"),
            "total_rows", "matched_rows",
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


def distinct_values(df: DataFrame, col: str, descending: bool = False) -> DataFrame:
    """Distinct non-NULL values of ``col`` with 1-based positions.

    Strings order by code point (their UTF-8 bytes).  The menu of one column
    is small (states, districts, types, years), so numbering it in one window
    is bounded by the number of distinct values, not by the table.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).alias("value")).distinct()
    order = F.col("value").desc() if descending else F.col("value").asc()
    return values.select("value", F.row_number().over(Window.orderBy(order)).cast(T.IntegerType()).alias("position"))


def distinct_years(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL years of ``col``, newest first, with positions."""
    return distinct_values(df, col, descending=True)


def districts_in_state(df: DataFrame, state_col: str, district_col: str, state: str | None = None) -> DataFrame:
    """Districts offered once ``state`` is chosen (all districts when unset)."""
    rows = df if state is None else df.where(F.col(state_col) == F.lit(state))
    return distinct_values(rows, district_col)

