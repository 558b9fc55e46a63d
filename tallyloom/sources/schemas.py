"""The declared schemas of the raw tables.

Timestamps carry no zone and share one clock. In the event logs, ``booking_changes`` and
``purchases``, a row may be delivered more than once: rows with the same id are copies.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(required: str = "", **columns: DataType) -> StructType:
    """Build a schema in which the space-separated ``required`` columns are non-nullable."""
    required_columns = set(required.split())
    if unknown_columns := required_columns - set(columns):
        raise ValueError(
            f"required columns are not declared: {sorted(unknown_columns)}"
        )
    return StructType(
        [
            StructField(name, dtype, name not in required_columns)
            for name, dtype in columns.items()
        ]
    )


# Columns shared by the bookings table, its change log and the agents' exports.
BOOKING_FIELDS = {
    "guest_id": ID,
    "hotel": TEXT,
    "country": TEXT,
    "segment": TEXT,
    "booked_on": DATE,
    "arrival_date": DATE,
    "nights": INTEGER,
    "nightly_rate": MONEY,
    "is_canceled": BOOLEAN,
}

SCHEMAS = {
    "user_profiles": build_schema(
        required="user_id registered_at",
        user_id=ID,
        segment=TEXT,
        country=TEXT,
        os=TEXT,
        channel=TEXT,
        age=INTEGER,
        registered_at=TIMESTAMP,
    ),
    "posts": build_schema(
        required="post_id published_at",
        post_id=ID,
        author_id=ID,
        topic=TEXT,
        published_at=TIMESTAMP,
        body=TEXT,
    ),
    "feed_actions": build_schema(
        required="event_id ts received_at",
        event_id=ID,
        user_id=ID,
        post_id=ID,
        action=TEXT,
        ts=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    "messages": build_schema(
        required="message_id sender_id ts received_at",
        message_id=ID,
        sender_id=ID,
        receiver_id=ID,
        ts=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    "app_log": build_schema(
        required="line_id received_at",
        line_id=ID,
        received_at=TIMESTAMP,
        raw_line=TEXT,
    ),
    "bookings": build_schema(
        required="booking_id hotel booked_on arrival_date is_canceled",
        booking_id=ID,
        **BOOKING_FIELDS,
        adults=INTEGER,
        children=INTEGER,
        deposit=TEXT,
        room_reserved=TEXT,
        room_assigned=TEXT,
        remarks=TEXT,
    ),
    "booking_changes": build_schema(
        required="change_id booking_id change_kind changed_at",
        change_id=ID,
        booking_id=ID,
        change_kind=TEXT,
        changed_at=TIMESTAMP,
        **BOOKING_FIELDS,
    ),
    "booking_export": build_schema(
        required="line_id file_name",
        line_id=ID,
        file_name=TEXT,
        raw_line=TEXT,
    ),
    "purchases": build_schema(
        required="order_id order_date",
        order_id=ID,
        customer_id=ID,
        order_date=DATE,
        amount=MONEY,
    ),
    "purchase_items": build_schema(
        required="order_id",
        order_id=ID,
        product_id=ID,
        brand=TEXT,
        category=TEXT,
        quantity=INTEGER,
        amount=MONEY,
        is_returned=BOOLEAN,
    ),
    "site_events": build_schema(
        required="event_id ts received_at",
        event_id=ID,
        user_id=ID,
        step=TEXT,
        revenue=MONEY,
        ts=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    "assignments": build_schema(
        required="user_id variant assigned_at",
        user_id=ID,
        variant=TEXT,
        assigned_at=TIMESTAMP,
    ),
    "retest_events": build_schema(
        required="event_id ts received_at",
        event_id=ID,
        user_id=ID,
        step=TEXT,
        variant=TEXT,
        revenue=MONEY,
        ts=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    "hotels": build_schema(
        required="block_id hotel open_from open_until",
        block_id=ID,
        hotel=TEXT,
        room_type=TEXT,
        rooms=INTEGER,
        open_from=DATE,
        open_until=DATE,
    ),
    "ad_spend": build_schema(
        required="spend_id spend_date",
        spend_id=ID,
        channel=TEXT,
        campaign_id=ID,
        spend_date=DATE,
        cost=MONEY,
    ),
    "ad_clicks": build_schema(
        required="click_id ts received_at",
        click_id=ID,
        user_id=ID,
        channel=TEXT,
        campaign_id=ID,
        ts=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
}
