"""Data quality jobs that read from a directory of raw tables."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.describe import profile, union_with_labels
from tallyloom.plans.quality import audits, purge
from tallyloom.sources.formats import FORMATS, write_table
from tallyloom.sources.scratch import job_folder
from tallyloom.sources.tables import load

PROFILED_TABLES = ("feed_actions", "bookings", "purchase_items")

# Maps each log to its event id column and its nullable user column.
LOGS = {
    "feed_actions": ("event_id", "user_id"),
    "messages": ("message_id", "receiver_id"),
    "site_events": ("event_id", "user_id"),
}

FOREIGN_KEYS = {
    "feed_actions.user_id": "user_profiles.user_id",
    "messages.sender_id": "user_profiles.user_id",
    "messages.receiver_id": "user_profiles.user_id",
    "assignments.user_id": "user_profiles.user_id",
    "feed_actions.post_id": "posts.post_id",
    "purchase_items.order_id": "purchases.order_id",
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and distinct values for each column of the main raw tables."""
    profiles = {name: profile(load(spark, data_dir, name)) for name in PROFILED_TABLES}
    return union_with_labels(profiles, "table_name")


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily duplicates, late arrivals, clock skew and missing users for each event log."""
    reports = {
        name: audits.delivery_audit(load(spark, data_dir, name), *columns)
        for name, columns in LOGS.items()
    }
    return union_with_labels(reports, "log_name")


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose foreign key references a user, post or order that doesn't exist."""

    def load_keys(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return load(spark, data_dir, table).select(column)

    reports = {
        fk: audits.orphan_audit(load_keys(fk), load_keys(pk))
        for fk, pk in FOREIGN_KEYS.items()
    }
    return union_with_labels(reports, "link")


def table_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the bookings as Parquet, CSV and JSON Lines, and read all three back.

    Writes one directory per format, partitioned by arrival year. Fails if any already exists.
    """
    folder = job_folder(spark, out_dir, "table_round_trip")
    folder.require_absent(*FORMATS)
    bookings = load(spark, data_dir, "bookings").withColumn(
        "arrival_year", F.year("arrival_date")
    )
    copies = {
        fmt: write_table(bookings, folder / fmt, fmt, ["arrival_year"])
        for fmt in FORMATS
    }
    return union_with_labels(copies, "file_format").drop("arrival_year")


def erased_user_purge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge erased accounts from date-partitioned copies of the feed, messages and posts.

    Persists those three tables and the ``report``. Rerunning after more accounts are erased purges
    the same tables. Warns about superseded files from earlier runs, which their owner has to
    delete.
    """
    folder = job_folder(spark, out_dir, "erased_user_purge")
    tables = {
        name: purge.open_or_create_daily_table(
            name, load(spark, data_dir, name), folder / name
        )
        for name in purge.PERSONAL_DATA_SPECS
    }
    report = purge.purge(
        tables, load(spark, data_dir, "user_profiles"), folder / "report"
    )
    if stale_paths := [
        path for table in tables.values() for path in table.unused_folders()
    ]:
        warnings.warn(
            f"erased ids may remain in the unused folders {stale_paths}", stacklevel=2
        )
    return report
