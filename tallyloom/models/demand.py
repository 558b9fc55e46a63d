"""Forecast occupied rooms for each hotel from its daily occupancy history.

History is split into horizon-length blocks. Each night's features use only data available at the
start of its block, so every past block simulates a real forecast. One regression pooled across
hotels learns weights for recent occupancy, in-house guests, weekday and yearly seasonality, because
a small hotel has far too little history to fit its own model.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio
from tallyloom.models.linear import LinearModel
from tallyloom.operators.series import fill_calendar
from tallyloom.plans.bookings.stays import filter_overnight_stays
from tallyloom.session import shuffle_partitions
from tallyloom.sources.scratch import store

YEAR_LAG_DAYS = 364
WEEKDAY_WEEKS = 12

DEMAND_MODEL = LinearModel(
    "gaussian",
    numbers={
        "recent": "recent",
        "usual": "usual",
        "short_stays": "(last_night - recent) * pow(0.6, nights_ahead)",
        "long_stays": "(last_night - recent) * pow(0.9, nights_ahead)",
        "weekday": "weekday_lift",
        "season": "last_year - usual",
        "season_change": "last_year - recent_last_year",
    },
)


def compute_occupancy(bookings: DataFrame, last_night: date) -> DataFrame:
    """Count occupied ``rooms`` per hotel and ``stay_date``, from its first stay to ``last_night``.

    Uses a running sum of arrivals minus departures, so the cost is independent of stay length.
    """
    stays = filter_overnight_stays(bookings).filter(F.col("arrival_date") <= last_night)
    nights = F.least("nights", F.datediff(F.lit(last_night), "arrival_date") + 1)
    changes = (
        stays.withColumn("departure", F.date_add("arrival_date", nights))
        .selectExpr(
            "hotel", "stack(2, arrival_date, 1, departure, -1) AS (stay_date, change)"
        )
        .filter(F.col("stay_date") <= last_night)
        .groupBy("hotel", "stay_date")
        .agg(F.sum("change").alias("change"))
    )
    # This small input expands to a row per hotel and night, so repartition to avoid a single task.
    repartitioned = changes.repartition(
        shuffle_partitions(bookings.sparkSession), "hotel"
    )
    daily = fill_calendar(
        repartitioned, "stay_date", "day", ["hotel"], last=F.lit(last_night)
    )
    rooms = F.sum("change").over(Window.partitionBy("hotel").orderBy("stay_date"))
    return daily.select("hotel", "stay_date", rooms.alias("rooms"))


def forecast_rooms(
    bookings: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual rooms per night from ``start``, for hotels with prior history."""
    if not 1 <= horizon_days <= YEAR_LAG_DAYS - 14:
        raise ValueError(
            "the horizon must be at least a day and two weeks short of a year"
        )
    daily = compute_occupancy(bookings, start + timedelta(days=horizon_days - 1))
    features = store(
        _build_features(daily, start, horizon_days).filter("last_night IS NOT NULL")
    )
    is_training = F.col("stay_date") < start
    model = DEMAND_MODEL.fit(features.filter(is_training), "rooms")
    return DEMAND_MODEL.predict(
        model, features.filter(~is_training), "forecast"
    ).selectExpr(
        "hotel",
        "stay_date",
        "rooms AS actual_rooms",
        "greatest(forecast, 0D) AS forecast_rooms",
    )


def _build_features(daily: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Add features for each night, using only occupancy from before the start of its block."""
    window = Window.partitionBy("hotel").orderBy("stay_date")
    running_totals = {
        "all_rooms": F.sum("rooms").over(window),
        "all_nights": F.count("*").over(window),
    }

    def rolling_mean(max_lag: int, min_lag: int) -> Column:
        """Average using running totals, because Spark recomputes a sliding frame for every row."""
        rooms, count = (
            F.lag(total, min_lag, 0).over(window)
            - F.lag(total, max_lag + 1, 0).over(window)
            for total in running_totals
        )
        return ratio(rooms, count)

    min_lag_weeks = -(-horizon_days // 7)
    weekday_lags = [7 * (min_lag_weeks + week) for week in range(WEEKDAY_WEEKS)]
    weekday_mean = (
        sum(F.lag("rooms", lag).over(window) for lag in weekday_lags) / WEEKDAY_WEEKS
    )
    block_start_features = {
        "last_night": rolling_mean(1, 1),
        "recent": rolling_mean(28, 1),
        "usual": rolling_mean(YEAR_LAG_DAYS, 1),
        "recent_last_year": rolling_mean(YEAR_LAG_DAYS + 28, YEAR_LAG_DAYS + 1),
    }
    day_offset = F.datediff("stay_date", F.lit(start))
    features = daily.withColumns(running_totals).withColumns(
        {
            **block_start_features,
            "block": F.floor(day_offset / horizon_days),
            "nights_ahead": F.pmod(day_offset, horizon_days) + 1,
            "last_year": rolling_mean(YEAR_LAG_DAYS + 10, YEAR_LAG_DAYS - 10),
            "weekday_lift": weekday_mean
            - rolling_mean(weekday_lags[-1] + 6, weekday_lags[0]),
        }
    )
    block_window = Window.partitionBy("hotel", "block").orderBy("stay_date")
    return features.withColumns(
        {name: F.first(name).over(block_window) for name in block_start_features}
    )
