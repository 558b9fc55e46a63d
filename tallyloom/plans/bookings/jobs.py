"""Hotel booking jobs that read from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.describe import crosstab, describe_distribution
from tallyloom.plans.bookings import changes, guests, ingest, occupancy, report, stays
from tallyloom.sources.formats import write_files, write_table
from tallyloom.sources.scratch import job_folder, store
from tallyloom.sources.tables import load, load_all, load_validated
from tallyloom.sources.versioned import VersionedTable

ROOM_TYPES = ("A", "B", "C", "D", "E", "S")


def booking_export_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw CSV exports into a typed table with each booking's latest valid record.

    Returns each record's status. Rerunning with the same ``out_dir`` loads only new lines.
    """
    folder = job_folder(spark, out_dir, "booking_export_ingest")
    return ingest.load_exports(load(spark, data_dir, "booking_export"), folder.path)


def booking_changes_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge out-of-order inserts, updates and deletes into the stored bookings.

    Maintains a ``bookings`` table, so ``out_dir`` can be another job's ``data_dir``. The change log
    is applied in ``batches`` ranges of change IDs, skipping any identical to one already merged.
    """
    folder = job_folder(spark, out_dir, "booking_changes_merge")
    bookings, change_log = load_all(spark, data_dir, "bookings", "booking_changes")
    table = changes.BookingTable(spark, folder.path)
    table.start(bookings)
    min_id, max_id = change_log.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is not None:
        ids_per_batch = (max_id - min_id) // batches + 1
        for start_id in range(min_id, max_id + 1, ids_per_batch):
            end_id = min(start_id + ids_per_batch - 1, max_id)
            table.apply(change_log.filter(F.col("change_id").between(start_id, end_id)))
    return table.read()


def booking_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 booking history, with a validity interval for each version.

    Each run atomically overwrites the ``history`` table.
    """
    folder = job_folder(spark, out_dir, "booking_version_history")
    history = changes.version_history(
        *load_all(spark, data_dir, "bookings", "booking_changes")
    )
    table = VersionedTable(spark, folder / "history", history.schema)
    table.replace(history)
    return table.read()


def hotel_booking_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report cancellations, revenue, lead time, top country and peak month per hotel and year.

    Validates the bookings, then writes invalid rows to ``quarantine`` and the result to ``report``.
    Fails if either output already exists.
    """
    folder = job_folder(spark, out_dir, "hotel_booking_report")
    folder.require_absent("quarantine", "report")
    bookings = load_validated(spark, data_dir, "bookings")
    invalid = report.with_failed_rule(bookings).filter("broken_rule IS NOT NULL")
    write_files(invalid, folder / "quarantine")
    yearly_report = report.hotel_report(bookings)
    return write_table(yearly_report, folder / "report", partition_by=["arrival_year"])


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate and lost revenue per hotel and market segment."""
    return stays.cancellation_rate(load(spark, data_dir, "bookings"))


def cancellation_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate by party type (family, single, couple, group) and deposit."""
    bookings = stays.with_party_type(load(spark, data_dir, "bookings"))
    return stays.cancellation_rate(bookings, ["party", "deposit"])


def top_origins(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each hotel's top ``k`` origin countries by stay count, with their share of stays."""
    return stays.top_origins(load(spark, data_dir, "bookings"), k)


def booking_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank arrival months by stay count within each hotel and year."""
    return stays.seasonality(load(spark, data_dir, "bookings"))


def stay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median stay length, rate and lead time per hotel and market segment."""
    return stays.stay_profile(load(spark, data_dir, "bookings"))


def room_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupied room-nights, revenue and average daily rate per hotel and month."""
    monthly = stays.room_nights(load(spark, data_dir, "bookings"), "month")
    return monthly.withColumnRenamed("period", "month_start")


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking pace and cancellation rates per hotel and month, with prior-year counts."""
    return stays.booking_pace(load(spark, data_dir, "bookings"))


def repeat_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cancellation rates for guests' first and repeat bookings."""
    return guests.repeat_guests(load(spark, data_dir, "bookings"))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible double bookings: pairs of overlapping stays by the same guest."""
    return guests.overlapping_stays(load(spark, data_dir, "bookings"))


def nightly_rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, stddev, min, max and exact quartiles of each hotel's nightly rates."""
    rate_stats = describe_distribution(
        load(spark, data_dir, "bookings"), "nightly_rate", ["hotel"]
    )
    renames = {name: f"{name}_rate" for name in ("mean", "stddev", "min", "max")}
    return rate_stats.withColumnsRenamed({"count": "rate_count", **renames})


def room_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate reserved and assigned room types to show how often guests are reassigned."""
    return crosstab(
        load(spark, data_dir, "bookings"),
        row="room_reserved",
        column="room_assigned",
        values={room: f"assigned_{room.lower()}" for room in ROOM_TYPES},
        other="assigned_other",
        missing="unassigned",
    )


def hotel_occupancy_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute monthly occupancy, revenue per available room and overbooked nights per hotel.

    Writes the overbooked nights to ``overbooked``. Fails if that output already exists.
    """
    folder = job_folder(spark, out_dir, "hotel_occupancy_rate")
    folder.require_absent("overbooked")
    nights = store(
        occupancy.hotel_nights(*load_all(spark, data_dir, "hotels", "bookings"))
    )
    write_files(occupancy.overbooked(nights), folder / "overbooked")
    return occupancy.monthly_occupancy(nights)
