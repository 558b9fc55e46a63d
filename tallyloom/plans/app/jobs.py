"""App-wide jobs that run on a directory of raw tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.app import (
    acquisition,
    audience,
    ingest,
    mart,
    refresh,
    report,
    sketches,
)
from tallyloom.sources.formats import write_table
from tallyloom.sources.scratch import job_folder
from tallyloom.sources.tables import load, load_all, load_validated
from tallyloom.sources.versioned import VersionedTable

LOGS = ("feed_actions", "messages")


def app_log_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw JSON log into feed and message tables, excluding invalid and duplicate lines.

    Returns each line's status. Rerunning with the same ``out_dir`` loads only new lines.
    """
    folder = job_folder(spark, out_dir, "app_log_ingest")
    return ingest.load_log(load(spark, data_dir, "app_log"), folder.path)


def app_daily_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report daily users, views, likes and messages, with day-over-day and week-over-week changes.

    Validates both logs and writes ``report``. Fails if it already exists.
    """
    folder = job_folder(spark, out_dir, "app_daily_report")
    folder.require_absent("report")
    feed, messages = (load_validated(spark, data_dir, name) for name in LOGS)
    return write_table(report.daily_report(feed, messages), folder / "report")


def app_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_starts: Sequence[date] = (date(2024, 2, 1), date(2024, 3, 1)),
) -> DataFrame:
    """Incrementally refresh the table of activity per user and day.

    The logs are split into loads by arrival date, with a new load beginning on each of
    ``load_starts``. A load is skipped only if an earlier run completed one with identical rows.
    """
    table = refresh.DailyActivity(
        spark, job_folder(spark, out_dir, "app_daily_refresh").path
    )
    table.apply_by_arrival(*load_all(spark, data_dir, *LOGS), load_starts)
    return table.read()


def app_audience_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Aggregate daily feed and messenger usage by OS, acquisition channel and age band.

    Maintains ``mart``, partitioned by day. If ``days`` is given, only those partitions are rebuilt.
    """
    folder = job_folder(spark, out_dir, "app_audience_mart")
    logs = (load(spark, data_dir, name, days) for name in LOGS)
    return mart.rebuild_mart(
        *logs, load(spark, data_dir, "user_profiles"), folder / "mart", days
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users of the feed, the messenger and the whole app."""
    return audience.active_users(*load_all(spark, data_dir, *LOGS))


def active_days_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly distribution of users by number of active days."""
    return audience.active_days_distribution(*load_all(spark, data_dir, *LOGS))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users of only the feed, only the messenger, and both."""
    return audience.overlap(*load_all(spark, data_dir, *LOGS))


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and actions by segment, country and OS, with all subtotals."""
    return audience.breakdown(*load_all(spark, data_dir, *LOGS, "user_profiles"))


def audience_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the country and OS slices that drive each day's week-over-week change in users."""
    return audience.top_audience_changes(
        *load_all(spark, data_dir, *LOGS, "user_profiles")
    )


def retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention after sign-up by acquisition channel."""
    return audience.retention_after_signup(
        *load_all(spark, data_dir, *LOGS, "user_profiles")
    )


def channel_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per acquired user and per retained user, by acquisition channel and campaign."""
    tables = load_all(spark, data_dir, "ad_spend", "ad_clicks", "user_profiles", *LOGS)
    return acquisition.channel_payback(*tables)


def approx_rolling_audience(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate rolling 1, 7 and 30 day active users from stored daily sketches.

    Merges the logs into the ``sketches`` table, so later runs need only the new rows.
    """
    folder = job_folder(spark, out_dir, "approx_rolling_audience")
    new_sketches = sketches.daily_sketches(*load_all(spark, data_dir, *LOGS))
    table = VersionedTable(spark, folder / "sketches", new_sketches.schema)
    table.replace(sketches.merge_sketches(table.read(), new_sketches))
    return sketches.rolling_audience(table.read())
