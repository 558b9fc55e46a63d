"""Hotel occupancy and overbooking metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_money, ratio
from tallyloom.functions.periods import period_start
from tallyloom.plans.bookings.stays import filter_overnight_stays

_AMOUNTS = ("offered", "occupied", "revenue")


def hotel_nights(hotels: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute rooms ``offered``, rooms ``occupied`` and ``revenue`` per hotel and ``stay_date``.

    Dates with no offered or occupied rooms are omitted. ``type_overbooked`` is true if any room
    type is over capacity. Each inventory block and stay becomes a positive delta on its start date
    and a negative delta on its end date. Deltas are aggregated before exploding into nights, so the
    exploded row count depends on the date range rather than the number of bookings.
    """
    inventory = hotels.filter("rooms > 0 AND open_from < open_until").selectExpr(
        "hotel", "room_type", "open_from", "open_until", "rooms", "0", "0"
    )
    stays = filter_overnight_stays(bookings).selectExpr(
        "hotel",
        "room_reserved",
        "arrival_date",
        "arrival_date + nights",
        "0",
        "1",
        "nightly_rate",
    )
    deltas = (
        inventory.union(stays)
        .toDF("hotel", "room_type", "first", "end", *_AMOUNTS)
        .selectExpr("*", "stack(2, first, 1, end, -1) AS (since, sign)")
        .groupBy("hotel", "room_type", "since")
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in _AMOUNTS))
    )
    window = Window.partitionBy("hotel", "room_type").orderBy("since")
    running_totals = {name: F.sum(name).over(window) for name in _AMOUNTS}
    return (
        deltas.withColumns({**running_totals, "until": F.lead("since").over(window)})
        .filter("offered > 0 OR occupied > 0")
        .withColumn("stay_date", F.expr("explode(sequence(since, until - 1))"))
        .groupBy("hotel", "stay_date")
        .agg(
            *(F.sum(name).alias(name) for name in _AMOUNTS),
            F.expr(
                "any(room_type IS NOT NULL AND occupied > offered) AS type_overbooked"
            ),
        )
    )


def overbooked(nights: DataFrame) -> DataFrame:
    return nights.filter("occupied > offered").select(
        "hotel", "stay_date", "occupied", "offered"
    )


def monthly_occupancy(nights: DataFrame) -> DataFrame:
    """Aggregate occupancy by hotel and month. The rate can exceed 1 and is null at zero capacity."""
    available = F.sum("offered")
    return nights.groupBy(
        "hotel", period_start("stay_date", "month").alias("month_start")
    ).agg(
        available.alias("available_nights"),
        F.sum("occupied").alias("occupied_nights"),
        sum_money("revenue").alias("revenue"),
        ratio(F.sum("occupied"), available).alias("occupancy_rate"),
        ratio(F.sum("revenue"), available).alias("revenue_per_available_room"),
        F.expr("count_if(occupied > offered) AS overbooked_dates"),
        F.expr("sum(greatest(occupied - offered, 0)) AS excess_nights"),
        F.count_if("type_overbooked").alias("type_overbooked_dates"),
    )
