"""Standardised precipitation index: how dry or wet a season was by its district's own standards.

A gamma distribution is fitted to the yearly rainfall of each district and
season, and each year's place in it becomes a normal quantile.  Sums for the fit
are Spark aggregates; Python only solves for the shape and evaluates the
distribution, for whole columns at a time.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEWEST_WET_YEARS = 10
MOST_DEVIATIONS = 3.0
#: Stirling's series of ln Gamma(x): the coefficients of 1/x, 1/x**3 and so on.
STIRLING = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188, -691 / 360360, 1 / 156)
#: From here on the series is exact to the last digits of a double.
STIRLING_FROM = 12


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shifted, product = x, np.ones_like(x)
    for _ in range(STIRLING_FROM):
        small = shifted < STIRLING_FROM
        product, shifted = np.where(small, product * shifted, product), np.where(small, shifted + 1, shifted)
    tail = sum(c / shifted ** (2 * i + 1) for i, c in enumerate(STIRLING))
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + tail - np.log(product)


def _log_less_digamma(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ln x - digamma(x), which falls from infinity to 0, and its slope."""
    shifted, value, slope = x, np.log(x), 1 / x
    for _ in range(STIRLING_FROM):
        small = shifted < STIRLING_FROM
        value, slope = np.where(small, value + 1 / shifted, value), np.where(small, slope - 1 / shifted ** 2, slope)
        shifted = np.where(small, shifted + 1, shifted)
    odd = [2 * i + 1 for i in range(len(STIRLING))]
    value = value - np.log(shifted) + 0.5 / shifted + sum(c * k / shifted ** (k + 1) for c, k in zip(STIRLING, odd))
    slope = (slope - 1 / shifted - 0.5 / shifted ** 2 - sum(c * k * (k + 1) / shifted ** (k + 2) for c, k in zip(STIRLING, odd)))
    return value, slope


def gamma_shape(spread: np.ndarray) -> np.ndarray:
    """Maximum-likelihood shape, where ``spread`` is the log of the mean less the mean of the logs."""
    shape = (3 - spread + np.sqrt((spread - 3) ** 2 + 24 * spread)) / (12 * spread)
    for _ in range(20):
        value, slope = _log_less_digamma(shape)
        # Newton's step for 1 / shape keeps the shape positive.
        shape = 1 / np.maximum(1 / shape + (value - spread) / (slope * shape ** 2), 0.1 / shape)
    return shape


def gamma_share(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Share of a gamma distribution of scale 1 that lies below ``x``, which is positive."""
    front = np.exp(shape * np.log(x) - x - _log_gamma(shape))
    low = x < shape + 1
    # Below the middle: a series of rising powers.
    a, b = np.where(low, shape, 1.0), np.where(low, x, 0.5)
    term = total = 1 / a
    i = 0
    while (term > total * 1e-17).any():
        i += 1
        term = term * b / (a + i)
        total = total + term
    # Above: the other end's continued fraction, from its head on.
    a, b = np.where(low, 0.5, shape), np.where(low, 3.0, x)
    tiny = 1e-300
    c, d = np.full_like(b, 1 / tiny), 1 / (b + 1 - a)
    fraction, change, i = d, np.full_like(b, 2.0), 0
    while (np.abs(change - 1) > 1e-14).any() and i < 100_000:
        i += 1
        step, head = -i * (i - a), b + 2 * i + 1 - a
        d, c = 1 / (head + step * d), head + step / c
        change = c * d
        fraction = fraction * change
    return np.clip(np.where(low, front * total, 1 - front * fraction), 0.0, 1.0)


def drought_index(yearly: DataFrame) -> DataFrame:
    """The index of each district, season and year of ``yearly`` (columns district_name, season, record_year, avg_cm).

    q is the share of years without rain.  A wet year's rank is q plus its share
    of the fitted distribution times the rest; a dry one's is q.  The index is
    the normal quantile of the rank, within three standard deviations.  It is
    NULL with fewer than ten wet years, or if they are all equal.
    """

    @F.pandas_udf("double")
    def quantile(cm: pd.Series, dry: pd.Series, mean: pd.Series, spread: pd.Series) -> pd.Series:
        shape = gamma_shape(spread.to_numpy())
        wet = np.maximum(cm.to_numpy(), np.finfo(float).tiny)
        below = np.where(cm > 0, gamma_share(shape, wet / mean.to_numpy() * shape), 0.0)
        rank, normal = dry + (1 - dry) * below, NormalDist()
        least, most = normal.cdf(-MOST_DEVIATIONS), normal.cdf(MOST_DEVIATIONS)
        return rank.map(lambda h: -MOST_DEVIATIONS if h <= least else MOST_DEVIATIONS if h >= most else normal.inv_cdf(h))

    own = Window.partitionBy("district_name", "season")
    wet = F.when(F.col("avg_cm") > 0, F.col("avg_cm"))
    fitted = (yearly.withColumn("n_years", F.count(F.lit(1)).over(own))
              .withColumn("dry", F.avg((F.col("avg_cm") == 0).cast("double")).over(own))
              .withColumn("mean", F.avg(wet).over(own))
              .withColumn("spread", F.log("mean") - F.avg(F.log(wet)).over(own))
              .withColumn("fits", (F.count(wet).over(own) >= FEWEST_WET_YEARS) & (F.min(wet).over(own) < F.max(wet).over(own))))
    # Rows without a fit pass through with harmless values.
    fit = [F.when(F.col("fits"), F.col(c)).otherwise(0.5) for c in ("avg_cm", "dry", "mean", "spread")]
    return fitted.select("district_name", "season", "record_year", "avg_cm", "n_years",
                         F.when(F.col("fits"), quantile(*fit)).alias("spi"))
