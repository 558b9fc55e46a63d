"""Small synthetic raw tables covering the edge cases that the schemas allow.

Values are drawn from short lists, so ties, duplicates, nulls and boundary values are common. Each
table has a hot key, ids may be negative or very large, and entire days and weeks have no data.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

MICROSECOND = timedelta(microseconds=1)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)

USERS = [1] * 12 + [-5, 0, 63, 64, 2**40, 2**63 - 1, *range(2, 22)]
LABELS = [
    None,
    "",
    "a",
    "a",
    "A",
    "a ",
    "unknown",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f642",
]
AMOUNTS = [
    None,
    "0",
    "-12.50",
    "9.99",
    "10",
    "10",
    "33.33",
    "199.99",
    "200",
    "123456.78",
]
# Includes March 10, when 02:30 does not exist in New York because of the DST transition.
DAYS = [
    datetime(2024, 1, 29) + n * DAY
    for n in (0, 1, 2, 3, 8, 9, 11, 12, 31, 32, 41, 42, 48, 57)
]
TIMES = [timedelta(minutes=m) for m in (0, 30, 60, 135, 150, 1425)] + [
    DAY - MICROSECOND
]
TIMES += [1.5 * HOUR + MICROSECOND]
DELAYS = [timedelta(0)] * 6 + [HOUR, -HOUR, HOUR + MICROSECOND]
DELAYS += [DAY, -DAY, DAY + MICROSECOND, 5 * DAY]
ORDER_DAYS = [date(2022, 1, 31), date(2022, 3, 1), date(2022, 12, 31), date(2023, 1, 1)]
ORDER_DAYS += [
    date(2023, 10, 2),
    date(2023, 10, 3),
    date(2023, 12, 31),
    date(2024, 2, 29),
]
ORDER_DAYS += [date(2024, 3, 31), date(2024, 4, 1)]
ARRIVALS = [date(2023, 1, 31), date(2023, 2, 2), date(2023, 12, 30), date(2024, 2, 28)]
REMARKS = [None, "", " ", ' "quoted", \\ \t', "two\r\nlines\n", "\r"]
REMARKS += ["\\N", "null", '""', "#\u0000"]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    return (
        _make_app_tables(rng)
        | _make_booking_tables(rng)
        | _make_purchase_tables(rng)
        | _make_experiment_tables(rng)
        | _make_hotel_and_ad_tables(rng)
    )


def _random_rows(
    rng: Random, count: int, id_column: str | None = None, **choices
) -> list[dict]:
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]
    return [
        row | {id_column: n - 3} if id_column else row for n, row in enumerate(rows)
    ]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 3)
    )
    rng.shuffle(with_duplicates)
    return with_duplicates


def _make_event_log(rng: Random, rows: list[dict], days=DAYS) -> list[dict]:
    for row in rows:
        row["ts"] = rng.choice(days) + rng.choice(TIMES)
        row["received_at"] = row["ts"] + rng.choice(DELAYS)
    return _add_duplicates(rng, rows)


def _make_app_tables(rng: Random) -> dict[str, list[dict]]:
    profiles = _random_rows(
        rng,
        40,
        "user_id",
        segment=[None, "free", "free", "plus"],
        country=LABELS,
        os=[None, "ios", "android", "unknown"],
        channel=[None, "ads", "organic"],
        age=[None, -1, 13, 14, 24, 25, 49, 50, 100, 101],
        registered_at=[datetime(2020, 1, 1), datetime(2025, 1, 1), *DAYS],
    )
    posts = _random_rows(
        rng, 9, "post_id", author_id=[None, 1, 2], topic=LABELS, published_at=DAYS[:6]
    )
    actions = [None, "share", "VIEW", "like ", *["view"] * 6, *["like"] * 4]
    post_ids = [None, 1, 1, 2, 3, 99]
    feed = _random_rows(
        rng, 500, "event_id", user_id=[None, *USERS], post_id=post_ids, action=actions
    )
    sender_ids = USERS[8:22]
    messages = _random_rows(
        rng,
        150,
        "message_id",
        sender_id=sender_ids,
        receiver_id=[None, 77, *sender_ids],
    )
    return {
        "user_profiles": profiles,
        "posts": posts,
        "feed_actions": _make_event_log(rng, feed),
        "messages": _make_event_log(rng, messages),
        "app_log": _make_app_log(rng),
    }


def _make_app_log(rng: Random) -> list[dict]:
    """Generate synthetic JSON log lines, including deliberately malformed ones."""
    ids = [
        *[7] * 9,
        "7",
        "007",
        -1,
        2**63 - 1,
        2**63,
        1.0,
        " 7",
        "",
        None,
        True,
        *range(20),
    ]
    events = _random_rows(
        rng,
        250,
        event_id=ids,
        kind=["view", "view", "like", "message", "message", "Like", None, 3],
        user_id=ids,
        target_id=ids,
        ts=["2024-03-10T02:30:00", "2024-04-01T23:59:59.999999"] * 6
        + ["2024-02-30T00:00:00", "2024-04-01T24:00:00", "2024-04-01 10:00:00", 5, None]
        + [
            "2024-04-01T10:00:00.1234567",
            "2024-04-01T10:00:00Z",
            "2024-04-01T10:00:00\n",
        ],
        client=[
            {"os": "ios"},
            {"os": ""},
            {"os": 5},
            {"os": None},
            {},
            None,
            '{"os":"web"}',
            [1],
        ],
    )
    lines = [json.dumps(event, indent=rng.choice([None, 1])) for event in events]
    suffixes = ["x", "}", "]", "]}", ",", ",{}", "{}", " \n"]
    lines += [line + suffix for line, suffix in zip(lines, suffixes)]
    lines += [
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        "7",
        f"[{lines[0]}]",
        lines[1][:-3],
        "{'kind': 1}",
    ]
    return [
        {"line_id": n, "received_at": DAYS[0], "raw_line": line}
        for n, line in enumerate(lines)
    ]


def _make_booking_tables(rng: Random) -> dict[str, list[dict]]:
    booking_choices = {
        "guest_id": [None, *USERS],
        "hotel": ["city_1", "city_1", "City_1", "resort_2", ""],
        "country": LABELS,
        "segment": [None, "direct", "groups"],
        "booked_on": [
            date(2022, 8, 4),
            date(2023, 1, 24),
            date(2023, 1, 31),
            date(2024, 2, 28),
        ],
        "arrival_date": ARRIVALS,
        "nights": [None, -1, 0, 1, 2, 2, 3, 400],
        "nightly_rate": AMOUNTS,
        "is_canceled": [False, False, True],
    }
    room_types = [None, "", "A", "A", "a", "B", "S"]
    bookings = _random_rows(
        rng,
        200,
        "booking_id",
        **booking_choices,
        adults=[None, 0, 1, 2, 3],
        children=[None, 0, 1],
        deposit=[None, "none", "prepaid"],
        room_reserved=room_types,
        room_assigned=room_types,
        remarks=REMARKS,
    )
    bookings[0] |= {"hotel": "without rates", "nightly_rate": None}
    change_overrides = {
        "arrival_date": [None, date(2024, 2, 28)],
        "nights": [2],
        "nightly_rate": ["10"],
    }
    change_overrides |= {
        "hotel": [None, "city_1"],
        "is_canceled": [None, False, False, True],
    }
    changes = _random_rows(
        rng,
        150,
        "change_id",
        booking_id=[*USERS, 900, 901],
        change_kind=["insert", "update", "update", "delete", "DELETE"],
        changed_at=DAYS[:5],
        **booking_choices | change_overrides,
    )
    return {
        "bookings": bookings,
        "booking_changes": _add_duplicates(rng, changes),
        "booking_export": _make_booking_export(rng),
    }


def _make_booking_export(rng: Random) -> list[dict]:
    """Generate synthetic CSV export lines, including deliberately malformed ones."""
    days = ["2023-01-31", "2024-02-29"] * 12 + [
        "2023-02-29",
        "2023-1-1",
        "",
        " 2023-01-31 ",
    ]
    records = _random_rows(
        rng,
        250,
        booking_id=["1"] * 9
        + ["", "x", "+1", '"2"', "-3", str(2**63), *map(str, range(20))],
        guest_id=["5"] * 12 + ["", '""', "1.0"],
        hotel=["city_1"] * 5
        + ['"a ""b"", c"', '" padded "', "", 'stray"', '"open', "tab\t"],
        country=["", " ", "é", '"two\nlines"'],
        segment=["", "direct"],
        booked_on=days,
        arrival_date=days,
        nights=["2"] * 12 + ["", "-1", str(2**31), "two"],
        nightly_rate=["10", "10.5", "-0.01"] * 5
        + ["", "1.", ".5", "1.234", '"1,5"', "9" * 17],
        is_canceled=["0", "1"] * 9 + ["", "true", "2", "1,extra"],
    )
    lines = [",".join(record.values()) for record in records]
    lines += [None, "", " ", "Booking ID,Guest ID", "1,2,3", "," * 9]
    return [
        {"line_id": n, "file_name": f"{n // 100}.csv", "raw_line": line}
        for n, line in enumerate(lines)
    ]


def _make_purchase_tables(rng: Random) -> dict[str, list[dict]]:
    customer_ids = [None, *USERS, *range(100, 130)]
    orders = _random_rows(
        rng,
        130,
        "order_id",
        customer_id=customer_ids,
        order_date=ORDER_DAYS,
        amount=AMOUNTS,
    )
    items = _random_rows(
        rng,
        450,
        order_id=[1] * 40 + list(range(140)),
        product_id=[None, *USERS],
        brand=LABELS,
        category=[None, "", "toys"],
        quantity=[None, -1, 0, 1, 2**31 - 1],
        amount=AMOUNTS,
        is_returned=[None, False, True],
    )
    items += [
        {"order_id": 200 + n, "product_id": 200 + n, "amount": "10"} for n in range(3)
    ]
    return {"purchases": _add_duplicates(rng, orders), "purchase_items": items}


def _make_experiment_tables(rng: Random) -> dict[str, list[dict]]:
    timestamps = [day + time for day in DAYS[8:11] for time in TIMES[:5]]
    assignments = _random_rows(
        rng, 70, user_id=[*USERS, 98, 99], assigned_at=timestamps
    )
    for row in assignments:
        default_variant = "treatment" if row["user_id"] % 2 else "control"
        use_random_variant = row["user_id"] != 1 and rng.random() < 0.1
        row["variant"] = (
            rng.choice(["control", "CONTROL", "preview"])
            if use_random_variant
            else default_variant
        )
    steps = [None, "View", "signup", *["view", "click"] * 4, *["purchase"] * 3]
    events = _random_rows(
        rng, 700, "event_id", user_id=[None, *USERS], step=steps, revenue=AMOUNTS
    )
    return {
        "assignments": assignments + assignments[:5],
        "site_events": _make_event_log(rng, events, [DAYS[3], *DAYS[8:12]]),
    }


def _make_hotel_and_ad_tables(rng: Random) -> dict[str, list[dict]]:
    room_blocks = _random_rows(
        rng,
        40,
        "block_id",
        hotel=["city_1", "city_1", "City_1", "", "never booked"],
        room_type=[None, "", "A", "B"],
        rooms=[None, -1, 0, 1, 3, 2**31 - 1],
        open_from=ARRIVALS,
        open_until=ARRIVALS,
    )
    campaign_choices = {"channel": [None, "ads", "Ads"], "campaign_id": [None, 1, 1, 2]}
    days = [date(2024, 1, 28), DAYS[0].date(), DAYS[-1].date(), date(2025, 1, 1)]
    spend = _random_rows(
        rng, 40, "spend_id", **campaign_choices, spend_date=days, cost=AMOUNTS
    )
    clicks = _random_rows(
        rng, 300, "click_id", user_id=[None, *USERS], **campaign_choices
    )
    return {
        "hotels": room_blocks,
        "ad_spend": _add_duplicates(rng, spend),
        "ad_clicks": _make_event_log(rng, clicks),
    }
