"""Guest-level booking analysis. Bookings with a null ``guest_id`` are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio
from tallyloom.operators.intervals import find_overlapping_pairs
from tallyloom.plans.bookings.stays import filter_overnight_stays


def repeat_guests(bookings: DataFrame) -> DataFrame:
    """Compute cancellation rates for guests' ``first`` and ``repeat`` bookings.

    Repeat counts are each guest's totals minus their first booking, which avoids a per-guest sort.
    """
    guest_totals = (
        bookings.filter("guest_id IS NOT NULL")
        .groupBy("guest_id")
        .agg(
            F.count("*").alias("made"),
            F.count_if("is_canceled").alias("cancelled"),
            F.expr(
                "bigint(min_by(is_canceled, struct(booked_on, booking_id))) AS first_cancelled"
            ),
        )
    )
    counts_by_kind = guest_totals.selectExpr(
        """stack(2, 'first', 1L, first_cancelled, 'repeat', made - 1, cancelled - first_cancelled)
           AS (booking_kind, made, cancelled)"""
    )
    return (
        counts_by_kind.filter("made > 0")
        .groupBy("booking_kind")
        .agg(
            F.sum("made").alias("bookings"),
            F.count("*").alias("guests"),
            F.sum("cancelled").alias("cancellations"),
        )
        .withColumn("cancellation_rate", ratio("cancellations", "bookings"))
    )


def overlapping_stays(bookings: DataFrame) -> DataFrame:
    """Find pairs of stays by the same guest that overlap by at least one night, in any hotels."""
    intervals = filter_overnight_stays(
        bookings.filter("guest_id IS NOT NULL")
    ).selectExpr(
        "guest_id",
        "booking_id",
        "hotel",
        "bigint(unix_date(arrival_date)) AS start",
        "start + nights AS end",
    )
    return find_overlapping_pairs(intervals, "guest_id", "booking_id").selectExpr(
        "guest_id",
        "least(earlier.booking_id, later.booking_id) AS booking_a",
        "greatest(earlier.booking_id, later.booking_id) AS booking_b",
        "date_from_unix_date(later.start) AS first_shared_night",
        "least(earlier.end, later.end) - later.start AS shared_nights",
        "earlier.hotel = later.hotel AS same_hotel",
    )
