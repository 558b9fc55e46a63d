"""Predict cancellation probability from features available at booking time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.models.linear import LinearModel, save_and_load

# The assigned room is excluded: it is set at check-in, so it would leak the label.
CANCELLATION_MODEL = LinearModel(
    "binomial",
    numbers={
        "lead": "ln(1 + greatest(datediff(arrival_date, booked_on), 0))",
        "nights": "ln(1 + greatest(nights, 0))",
        "rate": "ln(1 + greatest(nightly_rate, 0))",
        "no_rate": "nightly_rate IS NULL",
        "alone": "adults = 1",
        "children": "children > 0",
        "wishes": "remarks != ''",
        "no_remarks": "remarks IS NULL",
        "anonymous": "guest_id IS NULL",
    },
    categories={
        "segment": "lower(trim(segment))",
        "deposit": "lower(trim(deposit))",
        "hotel_kind": "substring_index(hotel, '_', 1)",
        "room": "upper(trim(room_reserved))",
    },
    ridge=4.0,
)


def score_later_bookings(
    bookings: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on arrivals before ``cutoff``, save the model, and score arrivals from then on."""
    is_training = F.col("arrival_date") < cutoff
    model = save_and_load(
        CANCELLATION_MODEL.fit(bookings.filter(is_training), "is_canceled"), model_path
    )
    scored = CANCELLATION_MODEL.predict(
        model, bookings.filter(~is_training), "cancel_probability"
    )
    return scored.select("booking_id", "is_canceled", "cancel_probability")
