"""Groundwater and rainfall history: de-duplication, trends, balances, pivots.

Corrections and double loads are collapsed with a keyed aggregate
(``max``/``min`` over a struct led by the ordering timestamp or id), which is
a hash-partitioned shuffle on a fine-grained key, never a window over a hot
district.  District-level windows run only after aggregation to one row per
district and year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroframe import schemas
from hydroframe.functions import coerce_measure, nan_to_null, parse_decimal_text, stress_level


# Column order of the de-duplicated tables.
GROUNDWATER_LATEST_COLUMNS = ("well_code", "assessment_year", "district_name", "avg_depth_meters", "extraction_pct",
                              "recharge_rate_mcm", "loaded_at")
RAINFALL_DEDUP_COLUMNS = ("rainfall_id", "district_name", "record_year", "season", "rainfall_cm", "updated_at",
                          "copies")


def latest_by(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col``.

    Ties on ``order_col`` resolve deterministically by the remaining columns.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    picked = df.groupBy(*keys).agg(F.max(F.struct(order_col, *rest)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [order_col, *rest]]).select(*df.columns)


def groundwater_latest(gw_raw: DataFrame) -> DataFrame:
    """One assessment per well and year (NULL year is its own key), latest load.

    Exact repeats count once.  Depth is coerced and NaN extraction or recharge
    becomes NULL; text is untouched.
    """
    latest = latest_by(gw_raw, ["well_code", "assessment_year"], "loaded_at")
    return latest.select(
        "well_code", "assessment_year", "district_name",
        coerce_measure(latest, "avg_depth_meters").alias("avg_depth_meters"),
        nan_to_null("extraction_pct").alias("extraction_pct"),
        nan_to_null("recharge_rate_mcm").alias("recharge_rate_mcm"),
        "loaded_at",
    )


def merge_groundwater_loads(current: DataFrame, new_loads: DataFrame) -> DataFrame:
    """Fold a new batch of raw loads into a de-duplicated table.

    ``current`` is a previous :func:`groundwater_latest` result; ``new_loads``
    are raw rows.  The later load of a well and year wins.
    """
    incoming = groundwater_latest(new_loads)
    return latest_by(current.unionByName(incoming), ["well_code", "assessment_year"], "loaded_at")


def rainfall_dedupe(rain_raw: DataFrame) -> DataFrame:
    """One report per group of copies (same district, year, season, rainfall text).

    Keeps the smallest ``rainfall_id`` with its ``updated_at``; ``copies`` is the
    group size.  NULLs group together; case and blanks matter.
    """
    keys = ["district_name", "record_year", "season", "rainfall_cm"]
    grouped = rain_raw.groupBy(*keys).agg(F.min(F.struct("rainfall_id", "updated_at")).alias("_f"),
                                          F.count(F.lit(1)).alias("copies"))
    return grouped.select(F.col("_f.rainfall_id").alias("rainfall_id"), *keys,
                          F.col("_f.updated_at").alias("updated_at"), "copies")


def _depth_in_range(df: DataFrame) -> DataFrame:
    d = F.col("avg_depth_meters")
    return df.where((d >= 0.0) & (d <= 100.0))


def well_depth_slope(latest: DataFrame) -> DataFrame:
    """Least-squares slope of depth on year per well, in metres per year.

    Uses the de-duplicated rows with a year and a depth in [0, 100]; the slope
    is NULL with fewer than two distinct years.
    """
    rows = _depth_in_range(latest.where(F.col("assessment_year").isNotNull()))
    y, x = F.col("avg_depth_meters"), F.col("assessment_year").cast(T.DoubleType())
    return rows.groupBy("well_code").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("assessment_year").alias("first_year"),
        F.max("assessment_year").alias("last_year"),
        F.regr_slope(y, x).alias("slope_m_per_year"),
    )


def district_year_depth(latest: DataFrame) -> DataFrame:
    """Mean depth per (district, year) over de-duplicated rows in range."""
    rows = _depth_in_range(latest.where(F.col("district_name").isNotNull() & F.col("assessment_year").isNotNull()))
    return rows.groupBy("district_name", "assessment_year").agg(F.avg("avg_depth_meters").alias("avg_depth_m"))


def groundwater_year_change(latest: DataFrame) -> DataFrame:
    """Change in mean depth against the district's previous assessed year."""
    yearly = district_year_depth(latest)
    w = Window.partitionBy("district_name").orderBy("assessment_year")
    return yearly.select(
        "district_name", "assessment_year", "avg_depth_m",
        F.lag("assessment_year").over(w).alias("prev_year"),
        F.lag("avg_depth_m").over(w).alias("prev_avg_depth_m"),
    ).withColumn("change_m", F.col("avg_depth_m") - F.col("prev_avg_depth_m"))


def district_year_water_balance(latest: DataFrame, rain_dedup: DataFrame) -> DataFrame:
    """Groundwater means beside rainfall totals per (district, year).

    Both sides are aggregated to one row per key before the full outer join,
    so the join never sees a hot district's raw rows.
    """
    gw = (latest.where(F.col("district_name").isNotNull() & F.col("assessment_year").isNotNull())
          .groupBy("district_name", F.col("assessment_year").alias("year"))
          .agg(F.count(F.lit(1)).alias("n_wells"),
               F.avg("avg_depth_meters").alias("avg_depth_m"),
               F.avg("extraction_pct").alias("avg_extraction_pct"),
               F.avg("recharge_rate_mcm").alias("avg_recharge_mcm")))
    rain = (rain_dedup.where(F.col("district_name").isNotNull() & F.col("record_year").isNotNull())
            .groupBy("district_name", F.col("record_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.sum(parse_decimal_text("rainfall_cm")).alias("total_rainfall_cm")))
    joined = gw.join(rain, ["district_name", "year"], "full")
    return joined.select(
        "district_name", F.col("year").cast(T.IntegerType()).alias("year"),
        F.coalesce("n_wells", F.lit(0)).cast(T.LongType()).alias("n_wells"),
        "avg_depth_m", "avg_extraction_pct", "avg_recharge_mcm",
        F.coalesce("n_reports", F.lit(0)).cast(T.LongType()).alias("n_reports"),
        "total_rainfall_cm",
    )


def rainfall_anomaly(rain_dedup: DataFrame) -> DataFrame:
    """Seasonal rainfall per district and year against the long-term seasonal mean.

    The long-term mean is over all reports of the district and season, so it
    is built from per-year sums and counts rather than a mean of means.
    Reports without a year count for it too, but form no group of their own.
    """
    r = parse_decimal_text("rainfall_cm")
    rows = (rain_dedup.select("district_name", "record_year", "season", r.alias("cm"))
            .where(F.col("district_name").isNotNull() & F.col("season").isNotNull() & (F.col("cm") >= 0.0) & (F.col("cm") <= 500.0)))
    g = rows.groupBy("district_name", "record_year", "season").agg(F.sum("cm").alias("s"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("district_name", "season")
    out = g.select("district_name", "record_year", "season", (F.col("s") / F.col("n")).alias("avg_cm"),
                   (F.sum("s").over(w) / F.sum("n").over(w)).alias("long_term_cm"))
    lt = F.col("long_term_cm")
    return out.where(F.col("record_year").isNotNull()).withColumn("anomaly_pct", F.when(lt != 0.0, 100.0 * (F.col("avg_cm") - lt) / lt))


def rainfall_season_pivot(rain_raw: DataFrame) -> DataFrame:
    """Mean rainfall per district and year, one column per canonical season."""
    r = parse_decimal_text("rainfall_cm")
    s = F.col("season")
    cols = dict(zip(schemas.SEASONS, ("winter_cm", "summer_cm", "monsoon_cm", "post_monsoon_cm")))
    return (rain_raw.where(F.col("district_name").isNotNull() & F.col("record_year").isNotNull())
            .groupBy("district_name", "record_year")
            .agg(*[F.avg(F.when(s == season, r)).alias(name) for season, name in cols.items()]))


def stress_by_district_year(gw_raw: DataFrame) -> DataFrame:
    """Stress band counts per district and year over all stored rows."""
    band = stress_level(coerce_measure(gw_raw, "avg_depth_meters"))
    return (gw_raw.where(F.col("district_name").isNotNull() & F.col("assessment_year").isNotNull())
            .groupBy("district_name", "assessment_year")
            .agg(F.count_if(band == "Low").cast(T.LongType()).alias("n_low"),
                 F.count_if(band == "Moderate").cast(T.LongType()).alias("n_moderate"),
                 F.count_if(band == "High").cast(T.LongType()).alias("n_high"),
                 F.count_if(band.isNull()).cast(T.LongType()).alias("n_unbanded")))


#: Keeps the sums of a fit above zero where years or rainfall do not vary.
LEAST_PULL = 1e-9


def _slopes(year_pull: Column, rain_pull: Column) -> tuple[Column, Column, Column, Column]:
    """Slopes of depth by year and by rainfall, pulled towards zero, and how uncertain each is for a noise of one."""
    xx, rr, xr = F.col("xx") + year_pull, F.col("rr") + rain_pull, F.col("xr")
    det = F.greatest(xx * rr - xr * xr, F.lit(LEAST_PULL ** 2))
    return ((F.col("xy") * rr - F.col("ry") * xr) / det, (F.col("ry") * xx - F.col("xy") * xr) / det, rr / det, xx / det)


def _pulls(fit: DataFrame) -> DataFrame:
    """One row with how strongly slopes are pulled towards zero: the noise of a year over the spread of true slopes.

    Both are estimated over the districts whose years leave some over after a
    fit.  Without such a district no slope can be told from noise.
    """
    by_year, by_rain, year_error, rain_error = _slopes(F.lit(LEAST_PULL), F.lit(LEAST_PULL))
    left = F.col("yy") - by_year * F.col("xy") - by_rain * F.col("ry")
    rainy = F.col("rr") > 0
    sums = fit.where("n_years > 3").agg(
        F.greatest(F.try_divide(F.sum(left), F.sum(F.col("n_years") - 3)), F.lit(0.0)).alias("noise"),
        F.sum(by_year * by_year / year_error).alias("year_squares"), F.sum(1 / year_error).alias("year_weight"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(rainy, by_rain * by_rain / rain_error)).alias("rain_squares"),
        F.sum(F.when(rainy, 1 / rain_error)).alias("rain_weight"), F.count_if(rainy).alias("n_rainy"))

    def pull(squares: str, weight: str, n: str) -> Column:
        spread = F.try_divide(F.col(squares) - F.col("noise") * F.col(n), F.col(weight))
        return F.when(F.col("n") > 0, F.col("noise") / F.greatest(spread, F.lit(1e-12))).otherwise(1e12) + LEAST_PULL

    return sums.select(pull("year_squares", "year_weight", "n").alias("year_pull"),
                       pull("rain_squares", "rain_weight", "n_rainy").alias("rain_pull"))


def depth_forecast(latest: DataFrame, rain_dedup: DataFrame) -> DataFrame:
    """Next year's mean depth per district from its yearly history.

    Fits depth = a + b * year + c * rainfall over the district's years (yearly
    mean depth of de-duplicated wells in range, yearly rainfall total), and
    forecasts the year after the last one with the district's mean yearly
    rainfall.  All districts are fitted alike: b and c are pulled towards zero,
    the more so the fewer years there are, so a short history gives about its
    mean.  A year without rainfall reports counts as one of mean rainfall.
    """
    depth = district_year_depth(latest)
    rain = (rain_dedup.where(F.col("district_name").isNotNull() & F.col("record_year").isNotNull())
            .groupBy("district_name", F.col("record_year").alias("assessment_year"))
            .agg(F.sum(parse_decimal_text("rainfall_cm")).alias("rain_cm")))
    mean_rain = F.avg("rain_cm").over(Window.partitionBy("district_name"))
    yearly = (depth.join(rain, ["district_name", "assessment_year"], "left")
              .withColumn("rain", F.coalesce("rain_cm", mean_rain, F.lit(0.0))))
    x, y, n = F.col("assessment_year").cast(T.DoubleType()), F.col("avg_depth_m"), F.count(F.lit(1))
    fit = yearly.groupBy("district_name").agg(
        n.alias("n_years"),
        F.max("assessment_year").alias("last_year"),
        F.max_by("avg_depth_m", "assessment_year").alias("last_avg_depth_m"),
        F.avg("rain_cm").alias("mean_rain_cm"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        # sums of products about the means
        (n * F.var_pop(x)).alias("xx"), (n * F.var_pop("rain")).alias("rr"), (n * F.var_pop(y)).alias("yy"),
        (n * F.covar_pop(x, "rain")).alias("xr"), (n * F.covar_pop(x, y)).alias("xy"), (n * F.covar_pop("rain", y)).alias("ry"),
    )
    slope = _slopes(F.col("year_pull"), F.col("rain_pull"))[0]
    return fit.crossJoin(F.broadcast(_pulls(fit))).select(
        "district_name", "n_years", "last_year",
        (F.col("last_year") + 1).cast(T.IntegerType()).alias("forecast_year"),
        "last_avg_depth_m", slope.alias("slope_m_per_year"),
        F.col("mean_rain_cm").alias("assumed_rainfall_cm"),
        (F.col("my") + slope * (F.col("last_year") + 1 - F.col("mx"))).alias("forecast_depth_m"),
        F.lit("year+rainfall").alias("method"),
    )


# Departure classes of seasonal rainfall from its long-term mean, in percent:
# 60 or more Large excess, 20 to 60 Excess, above -20 Normal, above -60
# Deficient, above -100 Large deficient, -100 (no rain at all) No rain.
DEPARTURE_CLASSES = ((60.0, "Large excess"), (20.0, "Excess"), (-20.0, "Normal"), (-60.0, "Deficient"),
                     (-100.0, "Large deficient"))


def monsoon_departure(rain_dedup: DataFrame) -> DataFrame:
    """Each district's monsoon rainfall per year against its long-term monsoon mean.

    Uses de-duplicated reports whose season is exactly 'Monsoon' with a
    coerced rainfall in [0, 500].  The departure is the percentage difference
    of the year's mean from the district's mean over all its monsoon reports,
    classed by :data:`DEPARTURE_CLASSES` (the lower edges are inclusive except
    Normal's, which is exclusive); a year with no monsoon rain at all is No rain.
    """
    anomaly = rainfall_anomaly(rain_dedup.where(F.col("season") == "Monsoon"))
    avg, lt = F.col("avg_cm"), F.col("long_term_cm")
    # written so that a dry year (mean 0) departs by exactly -100 %
    d = F.when(lt != 0.0, 100.0 * avg / lt - 100.0)
    cls = (F.when(d.isNull(), None).when(avg == 0.0, "No rain").when(d >= 60.0, "Large excess")
           .when(d >= 20.0, "Excess").when(d > -20.0, "Normal").when(d > -60.0, "Deficient")
           .otherwise("Large deficient"))
    return anomaly.select("district_name", "record_year", avg.alias("monsoon_cm"), lt.alias("long_term_monsoon_cm"),
                          d.alias("departure_pct"), cls.alias("departure_class"))


def rainfall_depth_response(groundwater: DataFrame, rainfall: DataFrame) -> DataFrame:
    """How each district's yearly change in depth to water goes with the year's rainfall.

    Takes prepared and filtered rows.  A year counts if the district has
    rainfall for it, and depths for it and the year before.  With fewer than
    three such years, or the same rainfall in all, there is no correlation or slope.
    """
    district = F.col("district_name").isNotNull()
    depth = (groundwater.where(district & F.col("assessment_year").isNotNull())
             .groupBy("district_name", F.col("assessment_year").alias("year")).agg(F.avg("avg_depth_meters").alias("depth")))
    rain = (rainfall.where(district & F.col("record_year").isNotNull())
            .groupBy("district_name", F.col("record_year").alias("year")).agg(F.avg("rainfall_cm").alias("rain")))
    by_year = Window.partitionBy("district_name").orderBy("year")
    change = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.col("depth") - F.lag("depth").over(by_year))
    years = depth.withColumn("change", change).where(F.col("change").isNotNull()).join(rain, ["district_name", "year"])
    varied_rain = (F.count(F.lit(1)) >= 3) & (F.min("rain") < F.max("rain"))
    return years.groupBy("district_name").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.when(varied_rain & (F.min("change") < F.max("change")), F.corr("rain", "change")).alias("correlation"),
        F.when(varied_rain, F.regr_slope("change", "rain")).alias("slope_m_per_cm"))


def depth_series_filled(groundwater: DataFrame) -> DataFrame:
    """A yearly depth series per district without gaps.

    Takes prepared and filtered rows.  A year without rows gets the depth on the
    straight line between the nearest years with rows on both sides.
    """
    yearly = (groundwater.where(F.col("district_name").isNotNull() & F.col("assessment_year").isNotNull())
              .groupBy("district_name", "assessment_year")
              .agg(F.count(F.lit(1)).alias("n"), F.avg("avg_depth_meters").alias("depth")))
    by_year = Window.partitionBy("district_name").orderBy("assessment_year")
    years = (yearly.withColumn("next_year", F.lead("assessment_year").over(by_year))
             .withColumn("next_depth", F.lead("depth").over(by_year))
             .withColumn("year", F.explode(F.sequence("assessment_year", F.coalesce(F.col("next_year") - 1, "assessment_year")))))
    own, part = F.col("year") == F.col("assessment_year"), F.col("year") - F.col("assessment_year")
    line = F.col("depth") + (F.col("next_depth") - F.col("depth")) * part / (F.col("next_year") - F.col("assessment_year"))
    return years.select("district_name", F.col("year").alias("assessment_year"),
                        F.when(own, F.col("n")).otherwise(0).cast(T.LongType()).alias("n_rows"),
                        F.when(own, F.col("depth")).otherwise(line).alias("avg_depth_m"))
