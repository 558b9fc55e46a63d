"""Demand and revenue metrics per hotel.

A stay is a booking that was not cancelled. It occupies a room from its arrival date for ``nights``
nights. Grouping keys are matched exactly, and null keys form their own group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_money, ratio, sum_or_zero
from tallyloom.functions.periods import (
    Grain,
    add_periods,
    month_number,
    period_start,
    periods_between,
)
from tallyloom.operators.quantiles import quantile, rank_values
from tallyloom.operators.ranking import top_per_group
from tallyloom.operators.series import lag_by_periods

PACE_DAYS = (0, 7, 14, 30, 60, 90, 180)


def stays(bookings: DataFrame) -> DataFrame:
    return bookings.filter("NOT is_canceled")


def filter_overnight_stays(bookings: DataFrame) -> DataFrame:
    """Return the stays that last at least one night."""
    return stays(bookings).filter("nights >= 1")


def with_lead_days(bookings: DataFrame) -> DataFrame:
    """Add ``lead_days``: the days from booking to arrival, negative if booked after arrival."""
    return bookings.withColumn("lead_days", F.datediff("arrival_date", "booked_on"))


def with_party_type(bookings: DataFrame) -> DataFrame:
    """Add the ``party`` type: ``family``, ``single``, ``couple``, ``group`` or ``unknown``."""
    party = """CASE WHEN children > 0 THEN 'family' WHEN adults = 1 THEN 'single'
                    WHEN adults = 2 THEN 'couple' WHEN adults > 2 THEN 'group' ELSE 'unknown' END"""
    return bookings.withColumn("party", F.expr(party))


def cancellation_rate(
    bookings: DataFrame, by: Sequence[str] = ("hotel", "segment")
) -> DataFrame:
    """Compute booking and cancellation counts, cancellation rate and cancelled value per group."""
    return bookings.groupBy(*by).agg(
        F.count("*").alias("bookings"),
        F.count_if("is_canceled").alias("cancellations"),
        ratio(F.count_if("is_canceled"), F.count("*")).alias("cancellation_rate"),
        sum_money(F.expr("if(is_canceled, nights * nightly_rate, 0)")).alias(
            "cancelled_value"
        ),
    )


def top_origins(bookings: DataFrame, k: int = 5) -> DataFrame:
    """Return each hotel's top ``k`` countries by stay count, with their share of all its stays."""
    origins = (
        stays(bookings)
        .groupBy("hotel", "country")
        .agg(F.count("*").alias("stays"))
        .withColumn(
            "stay_share",
            ratio("stays", F.sum("stays").over(Window.partitionBy("hotel"))),
        )
    )
    order = [F.desc("stays"), F.asc_nulls_last("country")]
    ranked = top_per_group(origins, ["hotel"], order, k, "origin_rank")
    return ranked.select("hotel", "origin_rank", "country", "stays", "stay_share")


def seasonality(bookings: DataFrame) -> DataFrame:
    """Count stays per hotel and arrival month, and rank the months within each hotel and year."""
    arrivals = stays(bookings).selectExpr(
        "hotel",
        "year(arrival_date) AS arrival_year",
        "month(arrival_date) AS arrival_month",
    )
    year_window = Window.partitionBy("hotel", "arrival_year")
    rank_window = year_window.orderBy(F.desc("stays"), "arrival_month")
    return (
        arrivals.groupBy(*arrivals.columns)
        .agg(F.count("*").alias("stays"))
        .withColumn("month_rank", F.row_number().over(rank_window))
        .withColumn("year_share", ratio("stays", F.sum("stays").over(year_window)))
    )


def stay_profile(
    bookings: DataFrame, by: Sequence[str] = ("hotel", "segment")
) -> DataFrame:
    """Compute the mean and exact median of stay length, nightly rate and lead time per group."""
    measures = {"nights": "nights", "rate": "nightly_rate", "lead_days": "lead_days"}
    unpivoted = with_lead_days(stays(bookings)).unpivot(
        list(by), list(measures.values()), "measure", "amount"
    )
    summaries = (
        rank_values(unpivoted, "amount", [*by, "measure"])
        .groupBy(*by, "measure")
        .agg(
            F.sum("frequency").alias("stays"),
            F.max(ratio("value_sum", "size")).alias("mean"),
            quantile(0.5).cast("double").alias("median"),
        )
    )
    pivot_columns = [
        F.expr(
            f"max(if(measure = '{column}', {statistic}, NULL)) AS {statistic}_{name}"
        )
        for name, column in measures.items()
        for statistic in ("mean", "median")
    ]
    return summaries.groupBy(*by).agg(F.max("stays").alias("stays"), *pivot_columns)


def room_nights(bookings: DataFrame, grain: Grain = "month") -> DataFrame:
    """Compute occupied room-nights, revenue and average daily rate per hotel and ``period``.

    Stays are split at period boundaries rather than exploded into individual nights. Nights with a
    null rate are excluded from the average.
    """
    intervals = (
        filter_overnight_stays(bookings)
        .withColumn("departure", F.date_add("arrival_date", "nights"))
        .withColumn("first_period", period_start("arrival_date", grain))
    )
    last_period = period_start(F.date_sub("departure", 1), grain)
    offsets = F.sequence(F.lit(0), periods_between("first_period", last_period, grain))
    period = add_periods("first_period", "offset", grain)
    period_end = add_periods("first_period", F.col("offset") + 1, grain)
    nights = F.datediff(
        F.least("departure", period_end), F.greatest("arrival_date", period)
    )
    return (
        intervals.withColumn("offset", F.explode(offsets))
        .select("hotel", "nightly_rate", period.alias("period"), nights.alias("nights"))
        .groupBy("hotel", "period")
        .agg(
            F.sum("nights").alias("room_nights"),
            sum_or_zero(F.expr("if(nightly_rate IS NULL, 0, nights)")).alias(
                "priced_nights"
            ),
            sum_money(F.expr("nights * nightly_rate")).alias("revenue"),
        )
        .withColumn("average_daily_rate", ratio("revenue", "priced_nights"))
    )


def booking_pace(
    bookings: DataFrame, days_ahead: Sequence[int] = PACE_DAYS
) -> DataFrame:
    """Count bookings made at least ``days_ahead`` days before arrival, per hotel and arrival month.

    Each threshold also gets its share of the month's bookings, its cancellation rate and the count
    for the same month of the prior year.
    """
    threshold_counts = [
        F.expr(f"""named_struct(
                'days_ahead', {days},
                'booked', count_if(lead_days >= {days}),
                'cancelled', count_if(lead_days >= {days} AND is_canceled))""")
        for days in days_ahead
    ]
    monthly = (
        with_lead_days(bookings)
        .groupBy("hotel", period_start("arrival_date", "month").alias("month_start"))
        .agg(F.count("*").alias("bookings"), F.array(*threshold_counts).alias("marks"))
    )
    last_year = lag_by_periods(
        "booked", 12, month_number("month_start"), ["hotel", "days_ahead"]
    )
    return monthly.select("*", F.inline("marks")).select(
        "hotel",
        "month_start",
        "days_ahead",
        "booked",
        ratio("booked", "bookings").alias("booked_share"),
        ratio("cancelled", "booked").alias("cancellation_rate"),
        last_year.alias("booked_last_year"),
    )
