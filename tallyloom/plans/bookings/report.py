"""Yearly report per hotel, built from the bookings that pass validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import MONEY_SUM_TYPE, ratio
from tallyloom.plans.bookings.stays import with_lead_days

# SQL predicates that a valid booking must satisfy, keyed by the rule name reported on failure.
VALIDATION_RULES = {
    "at_least_one_night": "nights >= 1",
    "rate_not_negative": "nightly_rate >= 0",
    "booked_by_arrival": "booked_on <= arrival_date",
}

_SUMS = {
    "rejected": "if(is_valid, 0, 1)",
    "bookings": "if(is_valid, 1, 0)",
    "stays": "if(is_stay, 1, 0)",
    "room_nights": "if(is_stay, nights, 0)",
    "revenue": "if(is_stay, nights * nightly_rate, 0)",
    "lead_days": "if(is_stay, lead_days, 0)",
}


def with_failed_rule(bookings: DataFrame) -> DataFrame:
    """Add ``broken_rule``: the first failed rule, or null if valid. A null value fails its rule."""
    violations = (
        F.expr(f"if({rule}, NULL, '{name}')") for name, rule in VALIDATION_RULES.items()
    )
    return bookings.withColumn("broken_rule", F.coalesce(*violations))


def hotel_report(bookings: DataFrame) -> DataFrame:
    """Report cancellations, revenue, lead time, top country and peak month per hotel and year.

    Invalid bookings count only towards ``rejected``. Each stay is attributed entirely to its
    arrival date.
    """
    flagged = with_lead_days(with_failed_rule(bookings)).selectExpr(
        "*",
        "year(arrival_date) AS arrival_year",
        "month(arrival_date) AS month",
        "broken_rule IS NULL AS is_valid",
        "is_valid AND NOT is_canceled AS is_stay",
    )
    # Aggregate by month and by country in one pass. Yearly totals come from the monthly rows.
    keys = ["hotel", "arrival_year"]
    grouped = flagged.groupingSets(
        [[*keys, "month"], [*keys, "country"]], *keys, "month", "country"
    )
    grouped = grouped.agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in _SUMS.items())
    )

    def top_by_stays(dimension: str) -> Column:
        filter_clause = f"FILTER (WHERE stays > 0 AND {dimension} IS NOT NULL)"
        return F.expr(
            f"min_by({dimension}, struct(-stays, {dimension})) {filter_clause}"
        )

    totals = grouped.groupBy(*keys).agg(
        *(
            F.expr(f"sum({name}) FILTER (WHERE month IS NOT NULL) AS {name}")
            for name in _SUMS
        ),
        top_by_stays("country").alias("top_country"),
        top_by_stays("month").alias("peak_month"),
    )
    cancellations = F.col("bookings") - F.col("stays")
    return totals.select(
        *keys,
        "rejected",
        "bookings",
        cancellations.alias("cancellations"),
        ratio(cancellations, "bookings").alias("cancellation_rate"),
        "room_nights",
        F.col("revenue").cast(MONEY_SUM_TYPE),
        ratio("revenue", "room_nights").alias("average_daily_rate"),
        ratio("lead_days", "stays").alias("mean_lead_days"),
        "top_country",
        "peak_month",
    )
