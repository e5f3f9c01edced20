"""Map data: geolocated sources, markers, centre, coverage and grid cells.

Clustering and heat shading happen on a fixed Web Mercator grid, so only one
row per occupied cell leaves the cluster instead of every point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroframe.functions import format_measure, marker_color, mercator_cell_x, mercator_cell_y
from hydroframe.schemas import DEFAULT_ZOOM


def _located():
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & \
        ~F.isnan("latitude") & ~F.isnan("longitude")


def geolocated(src: DataFrame) -> DataFrame:
    """Sources with both coordinates present; coordinates are not validated."""
    return src.where(_located())


def _text_or_unknown(col: str, df: DataFrame):
    return F.coalesce(F.col(col), F.lit("Unknown")) if col in df.columns else F.lit("Unknown")


def map_markers(located: DataFrame) -> DataFrame:
    """One marker per located source: position, colour and a plain-text label."""
    capacity = format_measure("capacity_percent", 1, "%")
    label = F.concat_ws(
        "\n",
        _text_or_unknown("source_name", located),
        F.concat(F.lit("Type: "), _text_or_unknown("source_type", located)),
        F.concat(F.lit("Location: "), _text_or_unknown("district", located)),
        F.concat(F.lit("Capacity: "), F.coalesce(capacity, F.lit("Unknown"))),
    )
    return located.select("source_id", "latitude", "longitude",
                          marker_color("capacity_percent").alias("color"), label.alias("label"))


def map_center(located: DataFrame) -> DataFrame:
    """Mean latitude and longitude of the located sources, and their number."""
    return located.agg(F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"),
                       F.count(F.lit(1)).alias("n_points"))


def map_coverage(src: DataFrame) -> DataFrame:
    """Located sources, all filtered sources, and the located share in percent."""
    return src.agg(F.count_if(_located()).cast(T.LongType()).alias("sources_on_map"),
                   F.count(F.lit(1)).alias("total_filtered")).select(
        "sources_on_map", "total_filtered",
        F.coalesce(F.try_divide(F.col("sources_on_map") * 100.0, F.col("total_filtered")),
                   F.lit(0.0)).alias("coverage_pct"))


def _cells(located: DataFrame, zoom: int, cell_px: int) -> DataFrame:
    return located.select(mercator_cell_x("longitude", zoom, cell_px).alias("cell_x"),
                          mercator_cell_y("latitude", zoom, cell_px).alias("cell_y"),
                          "latitude", "longitude")


def marker_clusters(located: DataFrame, zoom: int = DEFAULT_ZOOM, cell_px: int = 80) -> DataFrame:
    """Points per grid cell with their mean (unclamped) position."""
    return (_cells(located, zoom, cell_px).groupBy("cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("latitude").alias("avg_lat"),
                 F.avg("longitude").alias("avg_lon")))


def density_grid(located: DataFrame, zoom: int = DEFAULT_ZOOM, cell_px: int = 15) -> DataFrame:
    """Unweighted point count per heat-map cell."""
    return _cells(located, zoom, cell_px).groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n"))
