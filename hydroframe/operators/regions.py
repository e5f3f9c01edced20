"""Spatial regions of water sources by k-means clustering of coordinates."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KM_PER_DEGREE = 111.195  # length of one degree of latitude (mean Earth radius 6371 km)


def source_regions(located: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Assign each located source to one of ``k`` regions (Spark ML k-means).

    Longitude is scaled by the cosine of the sources' mean latitude, so
    distances are close to kilometres across the region rather than raw
    degrees.  Each k-means iteration is a distributed pass over the points
    that sends only ``k`` centre sums to the driver; the fitted centres
    (``k`` rows) are attached to every point with ``distance_km`` to its
    centre.
    """
    mean_lat = located.agg(F.avg("latitude")).first()[0] or 0.0
    shrink = math.cos(math.radians(mean_lat))
    points = VectorAssembler(inputCols=["latitude", "_x"], outputCol="_xy").transform(
        located.select("source_id", "latitude", "longitude", (F.col("longitude") * shrink).alias("_x")))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_xy", predictionCol="region",
                   initMode="k-means||").fit(points)
    centers = located.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1]) / shrink) for i, c in enumerate(model.clusterCenters())],
        T.StructType([T.StructField("region", T.IntegerType()), T.StructField("center_lat", T.DoubleType()),
                      T.StructField("center_lon", T.DoubleType())]))
    distance = F.sqrt((F.col("latitude") - F.col("center_lat")) ** 2
                      + ((F.col("longitude") - F.col("center_lon")) * shrink) ** 2) * KM_PER_DEGREE
    return (model.transform(points).join(F.broadcast(centers), "region")
            .select("source_id", "latitude", "longitude", F.col("region").cast(T.IntegerType()).alias("region"),
                    "center_lat", "center_lon", distance.alias("distance_km")))
