"""Reports over dated snapshots of the source inventory.

Snapshots are delivered with repeats, replaced values and stale copies.  Every
report first keeps one row per source and snapshot, a keyed aggregate; the
windows after it hold one row per snapshot of one source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroframe.functions import coerce_measure, nan_to_null, risk_level

#: What a version of a source describes.
DESCRIPTION = ("source_name", "state", "district", "source_type", "latitude", "longitude")


def counted_snapshots(snapshots: DataFrame, columns: list[str]) -> DataFrame:
    """source_id, snapshot_at and ``columns`` of the newest row per source and snapshot.

    Newest means the greatest ``updated_at``, and the greatest ``snapshot_id`` among equals.
    """
    newest = F.max_by(F.struct(*columns), F.struct("updated_at", "snapshot_id")).alias("row")
    return snapshots.groupBy("source_id", "snapshot_at").agg(newest).select("source_id", "snapshot_at", "row.*")


def counted_capacities(snapshots: DataFrame) -> DataFrame:
    """source_id, snapshot_at and the numeric capacity_percent of the row that counts."""
    read = snapshots.withColumn("capacity_percent", coerce_measure(snapshots, "capacity_percent"))
    return counted_snapshots(read, ["capacity_percent"])


def source_history(snapshots: DataFrame) -> DataFrame:
    """One row per version of each source's description, with the time it was valid.

    A version starts at a source's first snapshot and wherever the description
    differs from the snapshot before.  NULLs equal each other and NaN
    coordinates are NULL.  ``valid_to`` is NULL for the newest version.
    """
    clean = snapshots.withColumns({c: nan_to_null(c) for c in ("latitude", "longitude")})
    by_time = Window.partitionBy("source_id").orderBy("snapshot_at")
    described = counted_snapshots(clean, list(DESCRIPTION)).select(
        "source_id", "snapshot_at", F.struct(*DESCRIPTION).alias("now"))
    starts = ~F.col("now").eqNullSafe(F.lag("now").over(by_time))
    versions = (described.withColumn("starts", starts)
                .withColumn("version", F.count_if("starts").over(by_time))
                .groupBy("source_id", "version")
                .agg(F.min("snapshot_at").alias("valid_from"), F.min_by("now", "snapshot_at").alias("now"),
                     F.count(F.lit(1)).alias("n_snapshots")))
    next_from = F.lead("valid_from").over(Window.partitionBy("source_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", next_from).select("source_id", "valid_from", "valid_to", "now.*", "n_snapshots")


def source_capacity_change(snapshots: DataFrame) -> DataFrame:
    """Capacity of each source at each snapshot beside that of its snapshot before, in percentage points."""
    by_time = Window.partitionBy("source_id").orderBy("snapshot_at")
    return (counted_capacities(snapshots)
            .withColumn("prev_snapshot_at", F.lag("snapshot_at").over(by_time))
            .withColumn("prev_capacity_percent", F.lag("capacity_percent").over(by_time))
            .withColumn("capacity_change", F.col("capacity_percent") - F.col("prev_capacity_percent")))


def alert_capacity_at_raise(alerts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each low-storage alert beside its source's capacity in the last snapshot at or before its raise.

    Every snapshot holds until the source's next one, so an alert meets at most
    one of them.  The join is on the source, and Spark splits a source with very
    many alerts over several tasks.  Alerts without an earlier snapshot stay.
    """
    until = F.lead("snapshot_at").over(Window.partitionBy("source_id").orderBy("snapshot_at"))
    held = counted_capacities(snapshots).withColumn("until", until).withColumnRenamed("source_id", "of_source")
    raised = (alerts.where((F.col("alert_type") == "LOW_STORAGE") & F.col("source_id").isNotNull())
              .groupBy("alert_id", "source_id").agg(F.min("raised_at").alias("raised_at")))
    then = ((F.col("source_id") == F.col("of_source")) & (F.col("snapshot_at") <= F.col("raised_at"))
            & (F.col("until").isNull() | (F.col("raised_at") < F.col("until"))))
    return raised.join(held, then, "left").select(
        "alert_id", "source_id", "raised_at", "snapshot_at", "capacity_percent", risk_level("capacity_percent").alias("risk_level"))


def storage_outlook(snapshots: DataFrame) -> DataFrame:
    """Each source's chance of being critically low at the next snapshot.

    The chance is the share of earlier cases that were critical one snapshot
    later, over all sources at the same level (capacity in whole tens, 100 with
    the nineties).  Only the ten levels' counts and the dates of the snapshots
    are broadcast.
    """
    dates = snapshots.select("snapshot_at").distinct()
    following = dates.select("snapshot_at", F.lead("snapshot_at").over(Window.orderBy("snapshot_at")).alias("following_at"))
    by_time = Window.partitionBy("source_id").orderBy("snapshot_at")
    levels = (counted_capacities(snapshots).where("capacity_percent between 0 and 100")
              .withColumn("level", F.least(F.floor(F.col("capacity_percent") / 10) * 10, F.lit(90)).cast("int"))
              .withColumn("next_at", F.lead("snapshot_at").over(by_time))
              .withColumn("next_critical", risk_level(F.lead("capacity_percent").over(by_time)) == "Critical")
              .join(F.broadcast(following), "snapshot_at"))
    cases = (levels.where("next_at = following_at").groupBy("level")
             .agg(F.count(F.lit(1)).alias("n_cases"), F.avg(F.col("next_critical").cast("double")).alias("chance_critical")))
    return levels.where("following_at is null").join(F.broadcast(cases), "level", "left").select(
        "source_id", "capacity_percent", "level", F.coalesce("n_cases", F.lit(0)).cast("long").alias("n_cases"), "chance_critical")
