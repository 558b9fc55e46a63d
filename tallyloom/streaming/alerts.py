"""Streaming anomaly alerts on the feed's hourly views and likes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.periods import day_of, period_start
from tallyloom.operators.series import fill_calendar, with_iqr_bounds
from tallyloom.plans.app.activity import FEED_KIND
from tallyloom.sources.versioned import Batch, VersionedTable
from tallyloom.streaming.queries import AVAILABLE_NOW, Trigger, start_foreach_batch
from tallyloom.streaming.tallies import SeenIds, merge_totals

METRICS = {"views": "view", "likes": "like"}
HOURLY_SCHEMA = "day date, window_start timestamp_ntz, views bigint, likes bigint"
ALERTS_SCHEMA = """metric string, window_start timestamp_ntz, observed bigint, lower_bound double,
    upper_bound double, direction string, day date"""


class MetricAlerts:
    """Detects outliers in hourly views and likes against the same hour of the previous ``days``.

    Each micro-batch replaces the affected day partitions of ``alerts`` under ``path``, so late data
    corrects or retracts alerts without duplicating them. The hourly counts are stored in ``hours``.
    """

    def __init__(self, spark: SparkSession, path: str, days: int = 7, k: float = 3.0):
        self._path, self._days, self._k = path, days, k
        self._seen = SeenIds(spark, f"{path}/seen")
        self._hours = VersionedTable(
            spark, f"{path}/hours", HOURLY_SCHEMA, "day", gather=True
        )
        self._alerts = VersionedTable(
            spark, f"{path}/alerts", ALERTS_SCHEMA, "day", gather=True
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("day")

    def start(
        self, feed: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        # Other actions aren't counted, but they show which hours the log covers.
        events = feed.select(
            period_start("ts", "hour").alias("window_start"),
            F.expr(FEED_KIND).alias("kind"),
            F.col("event_id").alias("id"),
        )
        return [
            start_foreach_batch(
                events, f"{self._path}/checkpoint", self._update, trigger
            )
        ]

    def _update(self, events: DataFrame, batch: Batch) -> None:
        new_ids = self._seen.add(events, batch)
        hourly_counts = merge_totals(
            self._hours.read(new_ids.days),
            new_ids.counts(**METRICS),
            ["day", "window_start"],
        )
        self._hours.replace_partitions(hourly_counts, batch)
        if new_ids.days:
            self._judge_from(min(new_ids.days), batch)

    def _judge_from(self, first_changed_day: date, batch: Batch) -> None:
        # Recompute from the previous day with data, as the gap after it may be new to the series.
        stored_days = self._hours.partitions()
        start_day = max(
            (day for day in stored_days if day < first_changed_day),
            default=first_changed_day,
        )
        lookback_start = start_day - timedelta(self._days)
        series_start = (
            F.lit(lookback_start).cast("timestamp_ntz")
            if min(stored_days) < lookback_start
            else None
        )
        hourly_counts = self._hours.read(
            day for day in stored_days if day >= lookback_start
        ).drop("day")
        series = fill_calendar(
            hourly_counts, "window_start", "hour", first=series_start
        )
        alerts = hourly_alerts(series, self._days, self._k)
        alerts = alerts.withColumn("day", day_of("window_start"))
        stale_days = [day for day in self._alerts.partitions() if day >= start_day]
        self._alerts.replace_partitions(
            alerts.filter(F.col("day") >= start_day), batch, clear=stale_days
        )


def hourly_alerts(series: DataFrame, days: int, k: float) -> DataFrame:
    """Return counts more than ``k`` IQRs outside the trailing quartiles for their hour of day."""
    observations = series.unpivot("window_start", list(METRICS), "metric", "observed")
    group_keys = ["metric", F.hour("window_start")]
    return (
        with_iqr_bounds(
            observations, "observed", day_of("window_start"), group_keys, days, k
        )
        .filter("is_anomaly")
        .withColumn("direction", F.expr("if(observed < lower_bound, 'low', 'high')"))
        .drop("is_anomaly")
    )
