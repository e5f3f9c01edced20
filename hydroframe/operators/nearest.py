"""The nearest well-filled source of every critically low one.

Positions become points of the unit sphere, so the date line and the poles are
nothing special.  Both kinds of sources are sorted into cubes, which are split
step by step.  Each cube of low sources keeps only the cubes of full ones that
can still hold the nearest, judged by the distance of their centres.  Real
distances are taken between the few points that the smallest cubes leave, never
between all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydroframe.sources.sinks import shared_dir

EARTH_RADIUS_KM = 6371.0
#: The smallest cubes are 2 / 2**14 of the Earth's radius wide, about 800 m.
HALVINGS = 14
HALVINGS_PER_STEP = 2
#: Two points are at most this much nearer or farther than their cubes' centres, twice, in cube widths.
SLACK = 2 * math.sqrt(3) + 0.01


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km of two positions in degrees, the shorter way round."""
    half_chord = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
                  + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def on_the_globe(located: DataFrame) -> DataFrame:
    """Rows whose latitude and longitude are within the usual degrees."""
    return located.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def with_cube(positions: DataFrame) -> DataFrame:
    """``positions`` with x, y and z of its smallest cube, saved because every step reads them."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    on_sphere = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    last = (1 << HALVINGS) - 1
    shared_dir(positions.sparkSession)
    return positions.withColumns({
        k: F.least(F.floor((v + 1) / 2 * (last + 1)), F.lit(last)).cast("long") for k, v in on_sphere.items()}).checkpoint()


def cube(of: str = "", halvings_back: int = 0) -> Column:
    """The cube around the columns or struct ``of``, ``halvings_back`` sizes larger."""
    return F.struct(*[F.shiftright(F.col(of + c), halvings_back).alias(c) for c in "xyz"])


def nearest_backup_source(located: DataFrame) -> DataFrame:
    """Per source with risk_level Critical, the nearest one with risk_level Good.

    Takes prepared sources with both coordinates; positions outside the usual
    degrees are left out.  Equal distances (to a thousandth of a millimetre) go to the
    smallest source_id.  Without any good source the backup's columns are NULL.
    """
    placed = on_the_globe(located)
    low = placed.where("risk_level = 'Critical'").select("source_id", "latitude", "longitude")
    asking = with_cube(low.select("latitude", "longitude").distinct())
    backups = with_cube(placed.where("risk_level = 'Good'").groupBy("latitude", "longitude")
                         .agg(F.min(F.struct("source_id", "capacity_percent")).alias("backup")))

    # One cube holds everything at first.
    near = (asking.select(cube("", HALVINGS).alias("a")).distinct()
            .join(backups.select(cube("", HALVINGS).alias("b")).distinct(), F.col("a") == F.col("b")))
    for size in range(HALVINGS - HALVINGS_PER_STEP, -1, -HALVINGS_PER_STEP):
        a = asking.select(cube("", size).alias("a_part")).distinct()
        b = backups.select(cube("", size).alias("b_part")).distinct()
        apart = F.sqrt(sum(F.pow(F.col(f"a_part.{c}") - F.col(f"b_part.{c}"), 2) for c in "xyz"))
        near = (near.join(a, cube("a_part.", HALVINGS_PER_STEP) == F.col("a"))
                .join(b, cube("b_part.", HALVINGS_PER_STEP) == F.col("b"))
                .select(F.col("a_part").alias("a"), F.col("b_part").alias("b"), apart.alias("apart"))
                .withColumn("least", F.min("apart").over(Window.partitionBy("a")))
                .where(F.col("apart") <= F.col("least") + SLACK).select("a", "b"))

    here = asking.select(cube().alias("a"), "latitude", "longitude")
    there = backups.select(cube().alias("b"), F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"), "backup")
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("to_lat"), F.col("to_lon"))
    found = (near.join(here, "a").join(there, "b").withColumn("km", km)
             .groupBy("latitude", "longitude")
             .agg(F.min(F.struct(F.round("km", 9).alias("rounded"), "backup", "km")).alias("best")))
    return low.join(found, ["latitude", "longitude"], "left").select(
        "source_id", F.col("best.backup.source_id").alias("backup_source_id"), F.col("best.km").alias("distance_km"),
        F.col("best.backup.capacity_percent").alias("backup_capacity_percent"))
