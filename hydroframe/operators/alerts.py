"""Alert feed reports: latest deliveries, escalations, delays, validation, joins.

The feed holds one row per delivery; an alert can arrive again or be
updated later.  "Latest" means the delivery with the greatest
``received_at``.  Per-alert work is a keyed aggregate on ``alert_id``; joins
to stations or sources run after aggregating alerts to one row per station
or per alert, so a station that draws a large share of the alerts does not
concentrate raw rows in one task (adaptive execution splits any skewed join
partition that remains).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroframe.functions import coerce_measure
from hydroframe.operators.history import latest_by
from hydroframe.schemas import ALERT_STATUSES

_MICROS_PER_SECOND = 1_000_000


def latest_deliveries(alerts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``alert_id``: its latest delivery, as delivered.

    ``columns`` narrows the carried columns first; the picked row travels as
    one struct through the shuffle, so leaving out the free-text message
    keeps the shuffle small.
    """
    if columns is not None:
        keep = ["alert_id", "received_at"] + [c for c in columns if c not in ("alert_id", "received_at")]
        alerts = alerts.select(*[c for c in alerts.columns if c in keep])
    return latest_by(alerts, ["alert_id"], "received_at")


def alerts_by_station(alerts: DataFrame, stations: DataFrame) -> DataFrame:
    """Alerts, critical alerts and last raise time per known station."""
    per_station = (latest_deliveries(alerts, ["station_id", "alert_status", "raised_at"])
                   .where(F.col("station_id").isNotNull())
                   .groupBy("station_id")
                   .agg(F.count(F.lit(1)).alias("n_alerts"),
                        F.count_if(F.col("alert_status") == "CRITICAL").cast(T.LongType()).alias("n_critical"),
                        F.max("raised_at").alias("last_raised_at")))
    return (stations.select("station_id", "station_name", "state_name")
            .join(per_station, "station_id")
            .select("station_id", "station_name", "state_name", "n_alerts", "n_critical", "last_raised_at"))


def top_alerting_stations(alerts: DataFrame, stations: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` station ids with the most distinct alerts, ties by id."""
    distinct_pairs = alerts.where(F.col("station_id").isNotNull()).select("station_id", "alert_id").distinct()
    counts = distinct_pairs.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_alerts"))
    order = [F.desc("n_alerts"), F.asc("station_id")]
    top = counts.orderBy(*order).limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("rank"),
                        "station_id", "n_alerts")
    # At most k rows on the left; the station table is reduced to the k ids.
    names = stations.select("station_id", "station_name").join(F.broadcast(ranked.select("station_id")), "station_id")
    return (ranked.join(names, "station_id", "left")
            .select("rank", "station_id", "station_name", "n_alerts").orderBy("rank"))


def critical_escalations(alerts: DataFrame) -> DataFrame:
    """Alerts first delivered below CRITICAL and escalated by a later delivery."""
    critical = F.col("alert_status") == "CRITICAL"
    first = (alerts.groupBy("alert_id")
             .agg(F.min(F.struct("received_at", "alert_status", "alert_type")).alias("_first"))
             .select("alert_id", "_first.*").where(~F.coalesce(critical, F.lit(False)))
             .select("alert_id", "alert_type", F.col("alert_status").alias("first_status"),
                     F.col("received_at").alias("first_received_at")))
    later = alerts.where(critical).select("alert_id", F.col("received_at").alias("escalated_at"))
    return (first.join(later, "alert_id").where("escalated_at > first_received_at")
            .groupBy(*first.columns).agg(F.min("escalated_at").alias("escalated_at"))
            .withColumn("minutes_to_escalate", F.floor(
                (F.unix_micros("escalated_at") - F.unix_micros("first_received_at")) / 60_000_000).cast(T.LongType())))


def late_alerts(alerts: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Delay of each alert's first delivery; late above ``max_delay``, skewed below 0."""
    per_alert = alerts.groupBy("alert_id").agg(
        F.min(F.struct("received_at", "raised_at")).alias("_first"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
    delay_us = F.unix_micros("_first.received_at") - F.unix_micros("_first.raised_at")
    return per_alert.select(
        "alert_id", F.col("_first.raised_at").alias("raised_at"),
        F.col("_first.received_at").alias("first_received_at"),
        (delay_us / F.lit(_MICROS_PER_SECOND)).cast(T.LongType()).alias("delay_seconds"),
        (delay_us > F.lit(max_delay_seconds * _MICROS_PER_SECOND)).alias("is_late"),
        (delay_us < 0).alias("is_skewed"),
        "n_deliveries",
    )


def with_known_id(alerts: DataFrame, ids: DataFrame, key: str, flag: str) -> DataFrame:
    """``alerts`` with ``flag`` true where ``ids`` has the row's ``key``, else NULL.

    Rows without the key match nothing; a hash spreads them over all tasks.
    """
    nowhere = F.concat(F.lit("none "), F.xxhash64("alert_id", "received_at").cast("string"))
    known = ids.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("_id"), F.lit(True).alias(flag)).distinct()
    return (alerts.withColumn("_id", F.coalesce(F.col(key).cast("string"), nowhere))
            .join(known, "_id", "left").drop("_id"))


def validate_alert_feed(alerts: DataFrame, stations: DataFrame, sources: DataFrame) -> DataFrame:
    """Every delivery with ``reason``: NULL when valid, else the first failed check.

    Checks in order: no target id, unknown station, unknown source, status not
    one of the four exact codes, received before raised.  The id tables are
    reduced to their distinct keys before the left joins, so deliveries are
    never multiplied.  Adaptive execution splits a station or source with many.
    """
    j = with_known_id(with_known_id(alerts, stations, "station_id", "_st"), sources, "source_id", "_so")
    status_ok = F.coalesce(F.col("alert_status").isin(*ALERT_STATUSES), F.lit(False))
    reason = (F.when(F.col("station_id").isNull() & F.col("source_id").isNull(), F.lit("no_target"))
              .when(F.col("station_id").isNotNull() & F.col("_st").isNull(), F.lit("unknown_station"))
              .when(F.col("source_id").isNotNull() & F.col("_so").isNull(), F.lit("unknown_source"))
              .when(~status_ok, F.lit("bad_status"))
              .when(F.col("received_at") < F.col("raised_at"), F.lit("clock_skew")))
    return j.select(*alerts.columns, reason.alias("reason"))


def low_storage_alert_check(alerts: DataFrame, sources_prepared: DataFrame) -> DataFrame:
    """Latest LOW_STORAGE alerts beside their source's capacity and risk band.

    Adaptive execution splits a source that draws a large share of the alerts.
    """
    low = latest_deliveries(alerts.where(F.col("alert_type") == "LOW_STORAGE"),
                            ["source_id", "alert_status"]).where(F.col("source_id").isNotNull())
    src = sources_prepared.select("source_id", "capacity_percent", "risk_level")
    return low.join(src, "source_id").select(
        "alert_id", "source_id", "alert_status", "capacity_percent", "risk_level",
        F.coalesce((F.col("alert_status") == "CRITICAL")
                   & ~F.coalesce(F.col("risk_level") == "Critical", F.lit(False)), F.lit(False)).alias("mismatch"))


def alert_status_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per current status (status of the latest delivery, exact text)."""
    return latest_deliveries(alerts, ["alert_status"]).groupBy("alert_status").agg(F.count(F.lit(1)).alias("n_alerts"))


def state_scorecard(sources_raw: DataFrame, stations_raw: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per state: source storage, station quality and current critical alerts.

    Each side is aggregated to one row per state (or per station for alerts,
    before mapping stations to states), and the per-state rows are then
    joined, so the joins are bounded by the number of states.
    """
    cap = coerce_measure(sources_raw, "capacity_percent")
    src = (sources_raw.where(F.col("state").isNotNull()).groupBy(F.col("state"))
           .agg(F.count(F.lit(1)).alias("n_sources"), F.avg(cap).alias("avg_capacity"),
                F.count_if(cap < 30.0).cast(T.LongType()).alias("critical_sources")))
    ph = coerce_measure(stations_raw, "ph_level")
    st = (stations_raw.where(F.col("state_name").isNotNull()).groupBy(F.col("state_name").alias("state"))
          .agg(F.count(F.lit(1)).alias("n_stations"),
               F.count_if(F.col("status") == "Active").cast(T.LongType()).alias("active_stations"),
               F.avg(ph).alias("avg_ph")))
    crit_by_station = (latest_deliveries(alerts, ["station_id", "alert_status"])
                       .where((F.col("alert_status") == "CRITICAL") & F.col("station_id").isNotNull())
                       .groupBy("station_id").agg(F.count(F.lit(1)).alias("c")))
    station_state = stations_raw.where(F.col("state_name").isNotNull()).select("station_id", "state_name")
    al = (crit_by_station.join(station_state, "station_id")
          .groupBy(F.col("state_name").alias("state")).agg(F.sum("c").alias("critical_alerts")))
    joined = src.join(st, "state", "full").join(al, "state", "left")
    return joined.select(
        "state",
        F.coalesce("n_sources", F.lit(0)).cast(T.LongType()).alias("n_sources"),
        "avg_capacity",
        F.coalesce("critical_sources", F.lit(0)).cast(T.LongType()).alias("critical_sources"),
        F.coalesce("n_stations", F.lit(0)).cast(T.LongType()).alias("n_stations"),
        F.coalesce("active_stations", F.lit(0)).cast(T.LongType()).alias("active_stations"),
        "avg_ph",
        F.coalesce("critical_alerts", F.lit(0)).cast(T.LongType()).alias("critical_alerts"),
    )


def open_alerts_by_type(alerts: DataFrame) -> DataFrame:
    """Alerts still open (latest status not exactly 'RESOLVED') per type.

    Counts open alerts, those among them currently 'CRITICAL', and the oldest
    raise time still open, from each alert's latest delivery.
    """
    latest = latest_deliveries(alerts, ["alert_type", "alert_status", "raised_at"])
    open_ = latest.where(~F.coalesce(F.col("alert_status") == "RESOLVED", F.lit(False)))
    return open_.groupBy("alert_type").agg(
        F.count(F.lit(1)).alias("n_open"),
        F.count_if(F.col("alert_status") == "CRITICAL").cast(T.LongType()).alias("n_open_critical"),
        F.min("raised_at").alias("oldest_open_raised_at"))


def alert_resolution_times(alerts: DataFrame) -> DataFrame:
    """Per alert type: alerts, those resolved, the unresolved share and time to resolve.

    An alert is resolved once any delivery says exactly 'RESOLVED'; the time
    to resolve runs from its raise time (first delivery) to the earliest such
    delivery, in minutes.  Both steps are keyed aggregates, per alert then per
    type, so a busy alert type never gathers raw deliveries in one task.
    """
    per_alert = alerts.groupBy("alert_id").agg(
        F.min(F.struct("received_at", "alert_type", "raised_at")).alias("_first"),
        F.min(F.when(F.col("alert_status") == "RESOLVED", F.col("received_at"))).alias("resolved_at"),
    )
    minutes = (F.unix_micros("resolved_at") - F.unix_micros("_first.raised_at")) / F.lit(60_000_000.0)
    return (per_alert.groupBy(F.col("_first.alert_type").alias("alert_type"))
            .agg(F.count(F.lit(1)).alias("n_alerts"),
                 F.count("resolved_at").alias("n_resolved"),
                 F.avg(minutes).alias("avg_minutes_to_resolve"),
                 F.max(minutes).alias("max_minutes_to_resolve"))
            .select("alert_type", "n_alerts", "n_resolved",
                    (1.0 - F.col("n_resolved") / F.col("n_alerts")).alias("unresolved_share"),
                    "avg_minutes_to_resolve", "max_minutes_to_resolve"))


def alert_incidents(alerts: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Alerts of one station or source, grouped while each is raised at most ``gap_hours`` after the one before.

    An alert is raised at the least ``raised_at`` of its deliveries; deliveries
    with neither a station nor a source are left out.  Alerts of one target
    within one period of ``gap_hours`` always belong together, so they are added up
    per period first.  The window then holds a row per period, however many
    alerts a target has.
    """
    gap = gap_hours * 3600 * _MICROS_PER_SECOND
    on_station = F.col("station_id").isNotNull()
    target = ["target_type", "target_id"]
    per_alert = (alerts.where(on_station | F.col("source_id").isNotNull())
                 .select(F.when(on_station, "station").otherwise("source").alias("target_type"),
                         F.coalesce("station_id", "source_id").alias("target_id"),
                         "alert_id", "alert_type", "alert_status", "raised_at")
                 .groupBy(*target, "alert_id")
                 .agg(F.min("raised_at").alias("at"), F.collect_set("alert_type").alias("types"),
                      F.coalesce(F.bool_or(F.col("alert_status") == "CRITICAL"), F.lit(False)).alias("critical")))
    all_types = F.array_distinct(F.flatten(F.collect_set("types")))
    periods = (per_alert.groupBy(*target, F.floor(F.unix_micros("at") / F.lit(gap)).alias("period"))
               .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count(F.lit(1)).alias("alerts"),
                    F.count_if("critical").alias("criticals"), all_types.alias("types")))
    by_time = Window.partitionBy(*target).orderBy("period")
    apart = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(by_time)) > gap
    return (periods.withColumn("starts", F.coalesce(apart, F.lit(True)))
            .withColumn("incident", F.count_if("starts").over(by_time))
            .groupBy(*target, "incident")
            .agg(F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at"),
                 F.sum("alerts").alias("n_alerts"), F.size(all_types).cast(T.LongType()).alias("n_types"),
                 F.sum("criticals").alias("n_critical"))
            .drop("incident"))


def alert_survival_curve(alerts: DataFrame) -> DataFrame:
    """Share of alerts still open after each number of hours, per alert type (Kaplan-Meier estimate).

    An alert runs from its least ``raised_at`` to its first RESOLVED delivery,
    or, if it has none, to the newest delivery of the table, when it counts as
    still open.  Alerts are counted per type and hour first, so the windows hold
    a row per hour, however many alerts a type has.
    """
    newest = alerts.agg(F.max("received_at").alias("newest_at"))
    resolved_at = F.min(F.when(F.col("alert_status") == "RESOLVED", F.col("received_at")))
    per_alert = alerts.groupBy("alert_id", "alert_type").agg(F.min("raised_at").alias("raised_at"), resolved_at.alias("resolved_at"))
    micros = F.unix_micros(F.coalesce("resolved_at", "newest_at")) - F.unix_micros("raised_at")
    per_hour = (per_alert.crossJoin(F.broadcast(newest))
                .groupBy("alert_type", F.greatest(F.floor(micros / F.lit(3600 * _MICROS_PER_SECOND)), F.lit(0)).alias("hours"))
                .agg(F.count(F.lit(1)).alias("n"), F.count("resolved_at").alias("n_resolved")))
    from_here_on = Window.partitionBy("alert_type").orderBy(F.desc("hours"))
    so_far = Window.partitionBy("alert_type").orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    return (per_hour.withColumn("n_at_risk", F.sum("n").over(from_here_on)).where("n_resolved > 0")
            .select("alert_type", "hours", "n_at_risk", "n_resolved",
                    F.product(1 - F.col("n_resolved") / F.col("n_at_risk")).over(so_far).alias("share_open")))
