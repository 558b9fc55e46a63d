"""Entry points that run the streaming jobs over a directory of raw tables.

Each job replays the stored tables as a stream in several ``deliveries``, resuming from the
checkpoint for each one, and returns the result after the final delivery.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.scratch import job_folder
from tallyloom.sources.tables import load
from tallyloom.streaming.alerts import MetricAlerts
from tallyloom.streaming.bookings import BookingTotals
from tallyloom.streaming.engagement import FeedEngagement
from tallyloom.streaming.experiment import ExperimentMonitor
from tallyloom.streaming.messenger import MessengerActivity
from tallyloom.streaming.replay import replay
from tallyloom.streaming.sessions import AppSessions

DELIVERIES = 3


def stream_feed_engagement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Compute deduplicated 15-minute feed metrics, quarantining rows with bad timestamps."""
    folder = job_folder(spark, out_dir, "stream_feed_engagement")
    job = FeedEngagement(spark, folder.path)
    replay(_load_tables(spark, data_dir, "feed_actions"), folder, job.start, deliveries)
    return job.read()


def stream_metric_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Flag hours whose views or likes deviate from the same hour over the past week."""
    folder = job_folder(spark, out_dir, "stream_metric_alerts")
    job = MetricAlerts(spark, folder.path)
    replay(_load_tables(spark, data_dir, "feed_actions"), folder, job.start, deliveries)
    return job.read()


def stream_messenger_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Compute exact message counts and approximate distinct senders and receivers per hour."""
    folder = job_folder(spark, out_dir, "stream_messenger_activity")
    job = MessengerActivity(spark, folder.path)
    replay(_load_tables(spark, data_dir, "messages"), folder, job.start, deliveries)
    return job.read()


def stream_app_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Sessionize user activity across the feed and messenger streams."""
    folder = job_folder(spark, out_dir, "stream_app_sessions")
    job = AppSessions(spark, folder.path)
    replay(
        _load_tables(spark, data_dir, "feed_actions", "messages"),
        folder,
        job.start,
        deliveries,
    )
    return job.read()


def stream_ab_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Track the running experiment's users, conversions and revenue per variant and day."""
    folder = job_folder(spark, out_dir, "stream_ab_monitor")
    job = ExperimentMonitor(spark, folder.path)
    replay(
        _load_tables(spark, data_dir, "assignments", "site_events"),
        folder,
        job.start,
        deliveries,
    )
    return job.read()


def stream_booking_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain monthly bookings, cancellations and expected revenue per hotel from CDC events."""
    folder = job_folder(spark, out_dir, "stream_booking_totals")
    job = BookingTotals(spark, folder.path)
    job.begin_with(load(spark, data_dir, "bookings"))
    replay(
        _load_tables(spark, data_dir, "booking_changes"), folder, job.start, deliveries
    )
    return job.read()


def _load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    return {name: load(spark, data_dir, name) for name in table_names}
