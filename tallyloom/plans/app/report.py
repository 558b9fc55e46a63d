"""The app-wide daily report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import relative_change
from tallyloom.operators.distinct import count_distinct_ids
from tallyloom.operators.series import lag_by_periods
from tallyloom.plans.app.activity import app_events

COMPARISON_LAG_DAYS = (1, 7)


def daily_report(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily users, views, likes and messages, with day-over-day and week-over-week changes.

    Late-arriving rows are assigned to their event date, and duplicates are counted once.
    """
    metrics = {"users": F.col("user_id")} | {
        f"{kind}s": F.expr(f"if(kind = '{kind}', event_id, NULL)")
        for kind in ("view", "like", "message")
    }
    day_number = F.unix_date("activity_date")
    changes = {
        f"{metric}_change_{days}d": relative_change(
            metric, lag_by_periods(metric, days, day_number)
        )
        for metric in metrics
        for days in COMPARISON_LAG_DAYS
    }
    daily_counts = count_distinct_ids(
        app_events(feed, messages), ["activity_date"], **metrics
    )
    return daily_counts.withColumns(changes).withColumnRenamed(
        "activity_date", "report_date"
    )
