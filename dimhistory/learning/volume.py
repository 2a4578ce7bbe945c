"""Forecast a week of hourly arrivals as a weekly level times an hour-of-week seasonal profile.

Spark counts past arrivals per hour and aggregates them into a few sums per hour of the week. The
model is fitted on those aggregates, about a thousand values regardless of the size of the log.
"""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    pmod,
    posexplode,
)

from dimhistory.functions.times import instant, seconds, time_bucket
from dimhistory.workspace import materialize

DAYS, DAY_HOURS = 7, 24
HOURS_PER_WEEK = DAYS * DAY_HOURS

# A week's weight in the profile decays exponentially with a half-life of three weeks.
DECAY_FACTOR = 2 ** (-1 / 3)

# Exponent that damps the recent weekly growth factor when it is extrapolated.
DAMPING = 0.8

# Growth is estimated from three weeks, and the backtest holds out one more.
_RECENT_WEEKS = 4


@dataclass(frozen=True)
class _History:
    """Arrival counts over the ``hours`` between the first arrival and a cutoff.

    ``recent`` holds the counts of the latest weeks, newest first, and ``earlier`` the exponentially
    decayed sum of all older weeks. Both have one column per hour of the week.
    """

    hours: int
    recent: np.ndarray
    earlier: np.ndarray

    def a_week_ago(self) -> "_History":
        return _History(self.hours - HOURS_PER_WEEK, self.recent[1:], self.earlier)


def forecast_arrivals(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return actual and forecast hourly counts for the week starting at ``cutoff``.

    The model uses only earlier rows and is first backtested on the last week before the cutoff. It
    must predict that week's hourly distribution better than a seasonal naive baseline, or equally
    well if the volume has a trend. Otherwise the forecast falls back to repeating the last week.
    """
    hour_bucket = time_bucket("arrived_at", 3600, origin=cutoff).alias("hour_no")
    counts = materialize(log.groupBy(hour_bucket).agg(count("*").alias("actual_rows")))
    history = _build_history(counts)
    forecast = (
        _forecast(history) if _model_passes_backtest(history) else history.recent[0]
    )
    forecast_df = log.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(forecast.round(3).tolist())).alias("hour_no", "forecast_rows")
    )
    return forecast_df.join(counts, "hour_no", "left").select(
        (instant(cutoff) + seconds(3600) * col("hour_no")).alias("hour_start"),
        coalesce("actual_rows", lit(0)).alias("actual_rows"),
        "forecast_rows",
    )


def _build_history(counts: DataFrame) -> _History:
    hour_no = col("hour_no")
    age = floor((-1 - hour_no) / HOURS_PER_WEEK)
    age_bucket = least(age, lit(_RECENT_WEEKS))
    sums = (
        counts.filter(hour_no < 0)
        .groupBy(age_bucket, pmod(hour_no, lit(HOURS_PER_WEEK)))
        .agg(
            F.sum(col("actual_rows") * F.pow(DECAY_FACTOR, age - age_bucket)),
            F.max(-hour_no),
        )
    )
    weekly_counts = np.zeros((_RECENT_WEEKS + 1, HOURS_PER_WEEK))
    hours = 0
    for week, hour, total, hours_ago in sums.collect():
        weekly_counts[week, hour], hours = total, max(hours, hours_ago)
    return _History(hours, weekly_counts[:-1], weekly_counts[-1])


def _model_passes_backtest(history: _History) -> bool:
    if history.hours <= HOURS_PER_WEEK:
        return True
    actual, baseline = history.recent[:2]

    def rescaled_mae(predicted: np.ndarray) -> float:
        return (
            np.abs(predicted * actual.sum() / (predicted.sum() or 1) - actual)
            .mean()
            .round(3)
        )

    gain = rescaled_mae(baseline) - rescaled_mae(_forecast(history.a_week_ago()))
    return gain > 0 or (
        gain == 0 and _weekly_growth(*history.recent[:3].sum(axis=1)) != 1
    )


def _forecast(history: _History) -> np.ndarray:
    ages = np.arange(len(history.recent))
    # The first week may be incomplete, so some hours of the week have one extra observation.
    observations = (history.hours + np.arange(HOURS_PER_WEEK)) // HOURS_PER_WEEK
    decayed_sums = (
        DECAY_FACTOR**ages @ history.recent
        + DECAY_FACTOR ** len(ages) * history.earlier
    )
    means = np.ma.divide(
        decayed_sums, (1 - DECAY_FACTOR**observations) / (1 - DECAY_FACTOR)
    )
    profile = _smooth_hourly_means(means.filled(means.mean()))

    expected = (ages[:, None] < observations) @ profile
    levels = np.ma.divide(history.recent.sum(axis=1), expected).filled(0)
    return profile * levels[0] * _weekly_growth(*levels[:3]) ** DAMPING


def _smooth_hourly_means(means: np.ndarray) -> np.ndarray:
    """Smooth the hourly means to the product of a day-of-week and an hour-of-day factor.

    Outliers, such as the hour of a weekly bulk load, keep their original value. A square-root
    transform stabilizes the variance of the counts.
    """
    sqrt_means = np.sqrt(means).reshape(DAYS, DAY_HOURS)
    hour_factors = np.median(sqrt_means, axis=0)
    day_factors = np.ma.median(np.ma.divide(sqrt_means, hour_factors), axis=1).filled(0)
    residuals = sqrt_means - np.outer(day_factors, hour_factors)
    # For normal data, the median absolute deviation is about two thirds of the standard deviation.
    outliers = np.where(
        np.abs(residuals) > 3 * 1.5 * np.median(np.abs(residuals)), residuals, 0
    )
    baseline = (sqrt_means - outliers) ** 2
    smoothed = np.outer(baseline.sum(axis=1), baseline.sum(axis=0)) / (
        baseline.sum() or 1
    )
    return np.where(outliers, sqrt_means**2, smoothed).ravel()


def _weekly_growth(latest: float, previous: float, oldest: float) -> float:
    """Return the median of 1 and the last two growth ratios, so a single jump is not a trend."""
    if not (previous and oldest):
        return 1.0
    return float(np.median([1.0, latest / previous, previous / oldest]))
