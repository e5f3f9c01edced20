"""Every filter predicate, in both modes, against DuckDB on the stored tables."""

import pytest

from hydroframe.operators.filters import GroundwaterSpec, RainfallSpec, SourceSpec, StationSpec
from hydroframe.plans import dashboard
from hydroframe.plans.oracle import PREPARED_CTES
from tests.compare import compare


def _first(spark, sf001, table, col):
    df = spark.read.parquet(f"{sf001}/{table}.parquet")
    return df.where(df[col].isNotNull()).groupBy(col).count().orderBy("count", ascending=False).first()[0]


def _sql(view, conds, search_order=None):
    where = " AND ".join(conds) if conds else "TRUE"
    if search_order is None:
        return f"WITH {PREPARED_CTES} SELECT * FROM {view} WHERE {where}"
    return (f"WITH {PREPARED_CTES} SELECT row_number() OVER (ORDER BY {search_order}) AS row_num, * "
            f"FROM {view} WHERE {where}")


def _nonempty_and_same(df, sf001, sql):
    assert df.count() > 0
    compare(df, sf001, sql)


def _q(v):
    return "'" + str(v).replace("'", "''") + "'"


@pytest.fixture(scope="module")
def values(spark, sf001):
    return {
        "state": _first(spark, sf001, "water_sources", "state"),
        "district": _first(spark, sf001, "water_sources", "district"),
        "type": _first(spark, sf001, "water_sources", "source_type"),
        "rain_district": _first(spark, sf001, "rainfall_history", "district_name"),
        "gw_district": _first(spark, sf001, "groundwater_levels", "district_name"),
        "st_state": _first(spark, sf001, "water_monitoring_stations", "state_name"),
        "st_district": _first(spark, sf001, "water_monitoring_stations", "district_name"),
    }


def test_source_predicates(spark, sf001, values):
    spec = SourceSpec(state=values["state"], source_type=values["type"], risk="Moderate", min_cap=35, max_cap=90)
    conds = [f"state = {_q(values['state'])}", f"source_type = {_q(values['type'])}", "risk_level = 'Moderate'",
             "capacity_percent BETWEEN 35 AND 90"]
    _nonempty_and_same(dashboard.filtered_sources(spark, sf001, spec), sf001, _sql("srcp", conds))
    spec = SourceSpec(district=values["district"])
    order = ("capacity_percent DESC NULLS FIRST, source_id, source_name, state, district, source_type, latitude, "
             "longitude, updated_at, risk_level")
    _nonempty_and_same(dashboard.search_sources_job(spark, sf001, spec), sf001,
                       _sql("srcp", [f"district = {_q(values['district'])}"], order))


def test_rainfall_predicates(spark, sf001, values):
    spec = RainfallSpec(district=values["rain_district"], season="Monsoon", category="High",
                        min_rain=160, max_rain=290)
    conds = [f"district_name = {_q(values['rain_district'])}", "season = 'Monsoon'",
             "rainfall_category = 'High'", "rainfall_cm BETWEEN 160 AND 290"]
    _nonempty_and_same(dashboard.filtered_rainfall(spark, sf001, spec), sf001, _sql("rainp", conds))
    spec = RainfallSpec(year=2010, max_rain=40)
    order = ("record_year DESC NULLS FIRST, rainfall_cm DESC NULLS FIRST, rainfall_id, district_name, season, "
             "updated_at, rainfall_category")
    _nonempty_and_same(dashboard.search_rainfall_job(spark, sf001, spec), sf001,
                       _sql("rainp", ["record_year = 2010", "rainfall_cm BETWEEN 0 AND 40"], order))


def test_groundwater_predicates(spark, sf001, values):
    spec = GroundwaterSpec(district=values["gw_district"], year=2015, stress="Moderate", min_depth=21, max_depth=39,
                           min_ext=10, max_ext=95, min_recharge=5, max_recharge=900)
    conds = [f"district_name = {_q(values['gw_district'])}", "assessment_year = 2015", "stress_level = 'Moderate'",
             "avg_depth_meters BETWEEN 21 AND 39", "extraction_pct BETWEEN 10 AND 95",
             "recharge_rate_mcm BETWEEN 5 AND 900"]
    _nonempty_and_same(dashboard.filtered_groundwater(spark, sf001, spec), sf001, _sql("gwp", conds))
    spec = GroundwaterSpec(min_ext=50)
    order = ("assessment_year DESC NULLS FIRST, avg_depth_meters DESC NULLS FIRST, well_code, district_name, "
             "extraction_pct, recharge_rate_mcm, loaded_at, stress_level")
    _nonempty_and_same(dashboard.search_groundwater_job(spark, sf001, spec), sf001,
                       _sql("gwp", ["extraction_pct BETWEEN 50 AND 100"], order))


def test_station_predicates(spark, sf001, values):
    spec = StationSpec(state=values["st_state"], district=values["st_district"], status="Active", min_ph=6, max_ph=9,
                       min_do=2, max_do=12, min_turb=1, max_turb=80)
    conds = [f"state_name = {_q(values['st_state'])}", f"district_name = {_q(values['st_district'])}",
             "status = 'Active'", "ph_level BETWEEN 6 AND 9", "dissolved_oxygen_mg_l BETWEEN 2 AND 12",
             "turbidity_ntu BETWEEN 1 AND 80"]
    _nonempty_and_same(dashboard.filtered_stations(spark, sf001, spec), sf001, _sql("st", conds))
    spec = StationSpec(min_turb=10, max_ph=8)
    order = ("station_name ASC NULLS LAST, station_id, state_name, district_name, ph_level, dissolved_oxygen_mg_l, "
             "turbidity_ntu, status, last_reading_at")
    _nonempty_and_same(dashboard.search_stations_job(spark, sf001, spec), sf001,
                       _sql("st", ["ph_level BETWEEN 0 AND 8", "turbidity_ntu BETWEEN 10 AND 100"], order))


def test_filter_summary_with_every_predicate(spark, sf001, values):
    from tests.compare import duck

    specs = dict(
        source_spec=SourceSpec(state=values["state"], district=values["district"], source_type=values["type"],
                               risk="Good", min_cap=61, max_cap=99),
        rainfall_spec=RainfallSpec(district=values["rain_district"], year=2010, season="Monsoon", category="High",
                                   min_rain=151, max_rain=299),
        groundwater_spec=GroundwaterSpec(district=values["gw_district"], year=2015, stress="Moderate", min_depth=21,
                                         max_depth=39, min_ext=10, max_ext=95, min_recharge=5, max_recharge=900),
        station_spec=StationSpec(state=values["st_state"], district=values["st_district"], status="Active",
                                 min_ph=6, max_ph=9, min_do=2, max_do=12, min_turb=1, max_turb=80),
    )
    out = {r.table_name: r for r in dashboard.filter_summary_job(spark, sf001, **specs).collect()}
    assert [out[t].n_filters for t in ("water_sources", "rainfall_history", "groundwater_levels",
                                       "water_monitoring_stations")] == [5, 5, 6, 6]
    conds = {
        "srcp": [f"state = {_q(values['state'])}", f"district = {_q(values['district'])}",
                 f"source_type = {_q(values['type'])}", "risk_level = 'Good'", "capacity_percent BETWEEN 61 AND 99"],
        "rainp": [f"district_name = {_q(values['rain_district'])}", "record_year = 2010", "season = 'Monsoon'",
                  "rainfall_category = 'High'", "rainfall_cm BETWEEN 151 AND 299"],
        "gwp": [f"district_name = {_q(values['gw_district'])}", "assessment_year = 2015", "stress_level = 'Moderate'",
                "avg_depth_meters BETWEEN 21 AND 39", "extraction_pct BETWEEN 10 AND 95",
                "recharge_rate_mcm BETWEEN 5 AND 900"],
        "st": [f"state_name = {_q(values['st_state'])}", f"district_name = {_q(values['st_district'])}",
               "status = 'Active'", "ph_level BETWEEN 6 AND 9", "dissolved_oxygen_mg_l BETWEEN 2 AND 12",
               "turbidity_ntu BETWEEN 1 AND 80"],
    }
    names = {"srcp": "water_sources", "rainp": "rainfall_history", "gwp": "groundwater_levels",
             "st": "water_monitoring_stations"}
    for view, table in names.items():
        sql = f"WITH {PREPARED_CTES} SELECT count(*) AS n FROM {view} WHERE " + " AND ".join(conds[view])
        assert out[table].matched_rows == int(duck(sf001, sql)["n"][0]), table
        assert out[table].total_rows == int(duck(sf001, f"SELECT count(*) AS n FROM {table}")["n"][0])
    assert out["water_sources"].active_filters.startswith(f"State: {values['state']}; District: ")
