"""Forecast next week's hourly clickstream volume per site."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from tillstream.functions.times import (
    HOUR,
    timestamp_literal,
    time_bucket_start,
    time_bucket,
)
from tillstream.session import materialise

_HOURS_PER_WEEK = 7 * 24

# Prior strength, in events, for smoothing a site's hour-of-day share towards its overall share.
_PRIOR_EVENTS = 2000


def forecast_week(
    events: DataFrame, cutoff: datetime, training_weeks: int = 3
) -> DataFrame:
    """Forecast the 168 hours from ``cutoff`` for every site in the training window, alongside the ``actual`` counts.

    Weekly seasonality is estimated across all sites to reduce noise, then scaled by each site's
    historical share of that hour of the day.
    """
    hour = col("hour")
    cutoff_hour = time_bucket(timestamp_literal(cutoff), HOUR)
    event_hours = events.select(
        "site",
        (time_bucket(col("event_time"), HOUR) - cutoff_hour).cast("int").alias("hour"),
    )
    counts = materialise(
        event_hours.where(
            hour.between(-training_weeks * _HOURS_PER_WEEK, _HOURS_PER_WEEK - 1)
        )
        .groupBy("site", "hour")
        .count()
    )
    training_counts = counts.where(hour < 0)
    hourly_totals = np.zeros(training_weeks * _HOURS_PER_WEEK)
    for offset, total in training_counts.groupBy("hour").sum("count").collect():
        hourly_totals[offset] = total

    hour_of_day = pmod(hour, lit(24))
    site_profiles = (
        training_counts.groupBy("site", hour_of_day.alias("hour_of_day"))
        .agg(F.sum("count").alias("events"))
        .groupBy("site")
        .agg(
            map_from_entries(collect_list(struct("hour_of_day", "events"))).alias(
                "by_hour"
            ),
            F.sum("events").alias("events"),
        )
    )
    prior = _PRIOR_EVENTS * try_divide("events", lit(float(hourly_totals.sum())))
    hour_of_day_total = get(lit(hourly_totals.reshape(-1, 24).sum(axis=0)), hour_of_day)
    share = (zeroifnull(try_element_at("by_hour", hour_of_day)) + prior) / (
        hour_of_day_total + _PRIOR_EVENTS
    )
    return (
        site_profiles.withColumn(
            "hour", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
        )
        .select(
            "site",
            hour,
            (share * get(lit(_weekly_seasonality(hourly_totals)), hour)).alias(
                "forecast"
            ),
        )
        .join(counts, ["site", "hour"], "left")
        .select(
            "site",
            time_bucket_start(cutoff_hour + hour, HOUR).alias("hour_start"),
            zeroifnull("count").alias("actual"),
            "forecast",
        )
    )


def _weekly_seasonality(hourly_totals: np.ndarray) -> np.ndarray:
    """Scale the median daily profile by each weekday's median volume; medians are robust to sales and outages."""
    days = hourly_totals.reshape(-1, 24)
    daily_profile = np.median(days, axis=0) + days.mean(axis=0) / len(days)
    weekday_volumes = np.median(days.sum(axis=1).reshape(-1, 7), axis=0)
    return np.outer(weekday_volumes, daily_profile / (daily_profile.sum() or 1)).ravel()
