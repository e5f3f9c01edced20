"""Map jobs on hand-made sources: coverage, markers, centre and cells."""

from datetime import datetime

from hydroframe.operators import geo
from hydroframe.operators.filters import SourceSpec, apply_filter
from hydroframe.operators.prepare import prepare_water_sources
from hydroframe.schemas import RAW_SCHEMAS

T0 = datetime(2024, 1, 1)


def _sources(spark):
    rows = [
        (1, "Lake A", "S", "D1", "Lake", "12.25", 20.0, 80.0, T0),
        (2, None, "S", None, None, "30", 0.0, 0.0, T0),               # (0, 0) is kept
        (3, "Tank C", "S", "D3", "Tank", "60", None, 81.0, T0),       # one coordinate only
        (4, "Dam D", "S", "D4", "Dam", "59.75", float("nan"), 82.0, T0),
        (5, "Pond E", "S", "D5", "Pond", "n/a", 21.0, 83.0, T0),      # fails the capacity filter
    ]
    return apply_filter(prepare_water_sources(spark.createDataFrame(rows, RAW_SCHEMAS["water_sources"])), SourceSpec())


def test_coverage_counts_one_coordinate_as_filtered_not_mapped(spark):
    row = geo.map_coverage(_sources(spark)).first()
    assert (row.sources_on_map, row.total_filtered, row.coverage_pct) == (2, 4, 50.0)


def test_coverage_of_nothing_is_zero(spark):
    row = geo.map_coverage(_sources(spark).where("false")).first()
    assert (row.sources_on_map, row.total_filtered, row.coverage_pct) == (0, 0, 0.0)


def test_markers_colour_and_plain_text_label(spark):
    out = {r.source_id: r for r in geo.map_markers(geo.geolocated(_sources(spark))).collect()}
    assert sorted(out) == [1, 2]
    assert out[1].color == "red" and out[1].label == "Lake A\nType: Lake\nLocation: D1\nCapacity: 12.2%"
    assert out[2].color == "orange" and out[2].label == "Unknown\nType: Unknown\nLocation: Unknown\nCapacity: 30.0%"


def test_centre_and_clusters_cover_every_located_point(spark):
    located = geo.geolocated(_sources(spark))
    centre = geo.map_center(located).first()
    assert (centre.center_lat, centre.center_lon, centre.n_points) == (10.0, 40.0, 2)
    assert sum(r.n for r in geo.marker_clusters(located).collect()) == 2
    assert sum(r.n for r in geo.density_grid(located).collect()) == 2
