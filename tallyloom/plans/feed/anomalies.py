"""Anomaly detection on daily feed metrics by user segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.periods import day_of
from tallyloom.operators.distinct import count_distinct_events
from tallyloom.operators.series import fill_calendar, get_period_bounds, with_iqr_bounds
from tallyloom.sources.scratch import store

METRICS = ["users", "views", "likes"]


def metric_anomalies(
    feed: DataFrame,
    profiles: DataFrame,
    by: str = "os",
    lookback_days: int = 7,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Compare each segment's daily users, views and likes to IQR bounds from the preceding days.

    Segments are the values of the profile column ``by``; users with no value count as ``unknown``.
    Days with no rows are filled with 0 so that outages are detected.
    """
    user_events = feed.filter("user_id IS NOT NULL").withColumn(
        "metric_date", day_of("ts")
    )
    action_filters = {"views": "action = 'view'", "likes": "action = 'like'"}
    daily = store(
        count_distinct_events(
            user_events, "event_id", ["user_id", "metric_date"], action_filters
        )
        .join(profiles, "user_id", "left")
        .groupBy(F.coalesce(by, F.lit("unknown")).alias(by), "metric_date")
        .agg(
            F.count("*").alias("users"),
            *(F.sum(name).alias(name) for name in action_filters)
        )
    )
    series = fill_calendar(
        daily, "metric_date", "day", [by], *get_period_bounds(daily, "metric_date")
    )
    observed = series.unpivot([by, "metric_date"], METRICS, "metric", "observed")
    observed = observed.select("metric", by, "metric_date", "observed")
    return with_iqr_bounds(
        observed,
        "observed",
        "metric_date",
        ["metric", by],
        lookback_days,
        iqr_multiplier,
    )
