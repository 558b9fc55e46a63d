"""User stickiness, retention, lifecycle and session metrics.

``activity`` is any event log with ``event_id``, ``user_id`` and ``ts``, so these functions work
for both messenger and feed data. Rows with a null user are ignored. The log is first deduplicated
to one row per user and period, which limits skew from the shared logged-out account.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio
from tallyloom.functions.periods import (
    Grain,
    micros_between,
    period_start,
    periods_between,
)
from tallyloom.operators.intervals import aggregate_bursts, sessionize_spans
from tallyloom.operators.series import fill_calendar, latest_period


def stickiness(activity: DataFrame, days: int = 7) -> DataFrame:
    """Divide daily active users by active users in the trailing ``days``, for full windows only.

    Each active day starts an interval that ends at the user's next active day or after ``days``,
    whichever is first. A running sum of interval starts and ends gives the rolling user count at
    a cost independent of the window length.
    """
    next_active_day = F.lead("period").over(
        Window.partitionBy("user_id").orderBy("period")
    )
    intervals = _user_periods(activity, "day").select(
        "period", F.least(next_active_day, F.date_add("period", days)).alias("until")
    )
    daily_deltas = (
        intervals.selectExpr(
            "stack(2, period, 1, 1, until, 0, -1) AS (activity_date, visits, change)"
        )
        .groupBy("activity_date")
        .agg(F.sum("visits").alias("daily_users"), F.sum("change").alias("change"))
    )
    date_window = Window.orderBy("activity_date")
    daily = fill_calendar(daily_deltas, "activity_date", "day").withColumns(
        {
            "window_users": F.sum("change").over(date_window),
            "days_so_far": F.row_number().over(date_window),
            "last_day": latest_period(
                F.expr("if(daily_users > 0, activity_date, NULL)")
            ),
        }
    )
    return daily.filter(f"days_so_far >= {days} AND activity_date <= last_day").select(
        "activity_date",
        "daily_users",
        "window_users",
        ratio("daily_users", "window_users").alias("stickiness"),
    )


def retention(activity: DataFrame, grain: Grain = "week") -> DataFrame:
    """Compute the share of each first-seen ``cohort`` active exactly ``periods_since`` later.

    Periods with no activity are filled with 0. Periods after the end of the log are omitted, as
    their retention is unknown.
    """
    cohort = F.min("period").over(Window.partitionBy("user_id"))
    active_counts = (
        _user_periods(activity, grain)
        .withColumn("cohort", cohort)
        .groupBy("cohort", "period")
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = F.first("active_users").over(
        Window.partitionBy("cohort").orderBy("period")
    )
    return fill_calendar(
        active_counts, "period", grain, ["cohort"], last=latest_period("period")
    ).select(
        "cohort",
        periods_between("cohort", "period", grain).alias("periods_since"),
        cohort_size.alias("cohort_size"),
        "active_users",
        ratio("active_users", cohort_size).alias("retention"),
    )


def lifecycle(activity: DataFrame, grain: Grain = "week") -> DataFrame:
    """Count new, retained, returning (reactivated) and lost (churned) users per ``period``."""
    previous_period = F.lag("period").over(
        Window.partitionBy("user_id").orderBy("period")
    )
    counts = (
        _user_periods(activity, grain)
        .withColumn("gap", periods_between(previous_period, "period", grain))
        .groupBy("period")
        .agg(
            F.expr("count_if(gap IS NULL) AS new_users"),
            F.expr("count_if(gap = 1) AS retained_users"),
            F.expr("count_if(gap > 1) AS returning_users"),
        )
    )
    active_users = F.expr("new_users + retained_users + returning_users")
    lost_users = F.lag(active_users, default=0).over(Window.orderBy("period")) - F.col(
        "retained_users"
    )
    return fill_calendar(counts, "period", grain).withColumn("lost_users", lost_users)


def sessions(activity: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Return one row per session. A gap strictly longer than ``gap_minutes`` starts a new one."""
    user_events = activity.filter("user_id IS NOT NULL")
    spans = aggregate_bursts(
        user_events, "user_id", gap_minutes, {"event_count": "true"}
    )
    return sessionize_spans(spans, "user_id", gap_minutes).select(
        "user_id",
        "session_number",
        "first_ts",
        "last_ts",
        micros_between("first_ts", "last_ts").alias("duration_us"),
        "event_count",
    )


def _user_periods(activity: DataFrame, grain: Grain) -> DataFrame:
    user_events = activity.filter("user_id IS NOT NULL")
    return user_events.select(
        "user_id", period_start("ts", grain).alias("period")
    ).distinct()
