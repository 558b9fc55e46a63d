"""Hand-computed test cases for ties, boundaries and nulls that also validate the jobs' SQL."""

from decimal import Decimal

import pytest

from tallyloom import catalog
from tests.support import assert_rows, at, day, write_data

JOBS = catalog.jobs()
NOON = "2024-03-04 12:00"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](spark, write_data(tmp_path, **tables))


def make_rows(columns: str, *rows, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row)) | constants for row in rows]


def orders(*rows) -> list[dict]:
    return make_rows(
        "order_id customer_id order_date amount", *((n, *r) for n, r in enumerate(rows))
    )


def make_site_events(*rows) -> list[dict]:
    return make_rows(
        "event_id user_id step ts revenue", *((n, *row) for n, row in enumerate(rows))
    )


def arms(control, treatment=()) -> list[dict]:
    assignments = [(user, "control") for user in control] + [
        (user, "treatment") for user in treatment
    ]
    return make_rows("user_id variant", *assignments, assigned_at=NOON)


def test_revenue_bridge_decomposes_monthly_change_and_ignores_future_orders(run):
    purchases = orders(
        *[(1, "2024-01-31", 10), (1, "2024-02-01", 15), (1, "2024-03-31", 12)],
        *[(2, "2024-01-01", 7), (2, "2024-03-01", 4), (None, "2024-02-02", 99)],
        (3, "2024-04-01", 50),
    )
    assert_rows(
        run("revenue_bridge", purchases=purchases + purchases[:1]),
        [
            (day("2024-01-01"), 17, 17, 17, 0, 0, 0, 0),
            (day("2024-02-01"), 15, -2, 0, 0, 5, 0, -7),
            (day("2024-03-01"), 16, 1, 0, 4, 0, -3, 0),
        ],
    )


def test_abc_classes_change_at_exact_thresholds_and_give_ties_the_same_class(run):
    line_items = make_rows(
        "product_id amount", (1, 40), (2, 40), (3, 15), (4, 5), (5, None), (None, 9)
    )
    expected = [
        (1, 40, 0.0, "A"),
        (2, 40, 0.0, "A"),
        (3, 15, 0.8, "B"),
        (4, 5, 0.95, "C"),
    ]
    assert_rows(
        run("abc_classes", purchase_items=line_items), [*expected, (5, 0, 1.0, "C")]
    )


def test_empty_input_returns_grand_total_row(run):
    assert_rows(run("sales_breakdown"), [(3, None, None, 0, 0, 0, None)])
    assert_rows(run("approx_line_quantiles"), [(True, None, 0, None, None, None)])


def test_booking_pace_lead_time_boundary_is_inclusive(run):
    bookings = make_rows(
        "booked_on arrival_date is_canceled",
        ("2024-03-03", "2024-03-10", True),
        ("2024-03-04", "2024-03-10", False),
        ("2024-03-11", "2024-03-10", False),
        ("2023-03-01", "2023-03-31", False),
        hotel="h",
    )
    pace_df = run("booking_pace", bookings=bookings).filter(
        "month_start > '2024' AND days_ahead < 90"
    )
    expected = [(0, 2, 2 / 3, 0.5, 1), (7, 1, 1 / 3, 1.0, 1), (14, 0, 0.0, None, 1)]
    expected += [(30, 0, 0.0, None, 1), (60, 0, 0.0, None, 0)]
    assert_rows(pace_df.drop("hotel", "month_start"), expected)


def test_survival_keeps_censored_customers_at_risk_on_their_last_day(run):
    purchases = orders(
        *[(1, "2024-01-01"), (1, "2024-01-01"), (1, "2024-01-11")],
        *[(2, "2024-03-21"), (2, "2024-04-01")],
        *[(3, "2024-02-01"), (3, "2024-02-21"), (4, "2024-03-01")],
    )
    expected = [
        (2024, 10, 4, 1, 1, 0.75),
        (2024, 20, 2, 1, 0, 0.375),
        (2024, 30, 1, 0, 1, 0.375),
    ]
    assert_rows(run("repurchase_survival", purchases=purchases), expected)


def test_like_is_attributed_to_latest_view_at_or_before_its_timestamp(run):
    feed = make_rows(
        "event_id user_id action ts",
        *[
            (1, 1, "like", "2024-03-04 11:00"),
            (2, 1, "like", NOON),
            (3, 1, "view", NOON),
        ],
        *[(4, 1, "view", NOON), (5, 1, "like", "2024-03-04 12:00:01.5")],
        *[(6, None, "view", NOON), (7, None, "like", NOON)],
        post_id=1,
    )
    result_df = run("like_attribution", feed_actions=feed * 2).select(
        "like_id", "view_id", "delay_us"
    )
    assert_rows(
        result_df, [(1, None, None), (2, 4, 0), (5, 4, 1_500_000), (7, None, None)]
    )


def test_reply_with_same_timestamp_requires_higher_message_id(run):
    messages = make_rows(
        "message_id sender_id receiver_id ts",
        *[
            (1, 1, 2, NOON),
            (2, 1, 2, NOON),
            (3, 2, 1, NOON),
            (4, 1, 1, NOON),
            (5, 1, None, NOON),
        ],
        (0, 1, 2, "2024-03-04 12:01"),
    )
    result_df = run("reply_latency", messages=messages).select(
        "message_id", "reply_id", "latency_us"
    )
    assert_rows(result_df, [(1, 3, 0), (2, 3, 0), (3, 0, 60_000_000), (0, None, None)])


def test_funnel_steps_must_be_strictly_ordered_and_within_one_day(run):
    events = make_site_events(
        *[(user, "view", NOON) for user in (1, 2, 3)],
        *[
            (1, "click", NOON),
            (2, "click", "2024-03-04 13:00"),
            (3, "click", "2024-03-04 13:00"),
        ],
        *[
            (2, "purchase", "2024-03-05 12:00"),
            (3, "purchase", "2024-03-05 11:59:59.999999"),
        ],
    )
    result_df = run(
        "ab_funnel", assignments=arms([1, 2, 3, 4]), site_events=events
    ).drop("step")
    expected_control = [(1, 3, 0.75, 0.75), (2, 2, 0.5, 2 / 3), (3, 1, 0.25, 0.5)]
    expected_treatment = [("treatment", step, 0, None, None) for step in (1, 2, 3)]
    assert_rows(
        result_df, [("control", *row) for row in expected_control] + expected_treatment
    )


def test_multiple_testing_correction_counts_only_testable_segments(run):
    revenues = {1: 0, 2: 2, 3: 4, 4: 6, 5: 0, 6: 2, 7: 1, 8: 3}
    result_df = run(
        "ab_segment_effects",
        assignments=arms([1, 2, 5, 6, 9], [3, 4, 7, 8]),
        site_events=make_site_events(
            *[(user, "purchase", NOON, amount) for user, amount in revenues.items()]
        ),
        user_profiles=make_rows(
            "user_id segment", *[(user, "ab"[user > 4]) for user in revenues]
        ),
    )
    # With two degrees of freedom, the two-sided p-value of t is 1 - t / sqrt(2 + t * t).
    p_a, p_b = 1 - 0.8**0.5, 1 - 0.2**0.5
    assert_rows(
        result_df,
        [
            ("a", 2, 2, 4.0, 8**0.5, p_a, 2 * p_a, False),
            ("b", 2, 2, 1.0, 0.5**0.5, p_b, p_b, False),
            (None, 1, 0, None, None, None, None, None),
        ],
    )


def test_power_analysis_matches_standard_sample_size_formula(run):
    events = make_site_events((1, "purchase", NOON, 1), (2, "purchase", NOON, 3))
    result_df = run("ab_power_analysis", assignments=arms([1, 2]), site_events=events)
    # n = 2 * (1.959964 + 0.841621)**2 * variance / (0.05 * mean)**2 = 3139.55
    revenue_row = ("revenue", 2, 2.0, 2**0.5, 2.801585 / 2**0.5, 3140, 1570)
    clicks_row = ("clicks", 2, 0.0, 0.0, None, None, None)
    assert_rows(
        result_df.filter("metric IN ('revenue', 'clicks')"), [revenue_row, clicks_row]
    )


def test_session_ends_only_when_inactivity_exceeds_30_minutes(run):
    events = make_site_events(
        *[(1, "view", NOON), (1, "click", NOON), (1, "view", "2024-03-04 12:30")],
        *[(1, "click", "2024-03-04 13:00:01"), (None, "view", NOON)],
    )
    result_df = run("site_step_transitions", site_events=events)
    expected = [("view", "click", 1, 0.0, 0.5), ("click", "view", 1, 1800.0, 0.5)]
    assert_rows(
        result_df,
        expected + [(step, "exit", 1, None, 0.5) for step in ("view", "click")],
    )


def test_occupancy_across_month_boundary_with_overbooked_night(spark, tmp_path):
    room_blocks = make_rows("room_type rooms", ("A", 1), ("B", 1), ("B", -5), hotel="h")
    room_blocks = [
        block | {"open_from": "2024-01-31", "open_until": "2024-02-02"}
        for block in room_blocks
    ]
    bookings = make_rows(
        "room_reserved nights nightly_rate is_canceled",
        *[
            ("A", 3, 10, False),
            ("A", 1, None, False),
            ("A", 9, 99, True),
            ("A", 0, 99, False),
        ],
        hotel="h",
        arrival_date="2024-01-31",
    )
    data_dir = write_data(tmp_path, hotels=room_blocks, bookings=bookings)
    assert_rows(
        JOBS["hotel_occupancy_rate"](spark, data_dir, str(tmp_path)),
        [
            ("h", day("2024-01-01"), 2, 2, 10, 1.0, 5.0, 0, 0, 1),
            ("h", day("2024-02-01"), 2, 2, 20, 1.0, 10.0, 1, 1, 1),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/overbooked"), [("h", day("2024-02-02"), 1, 0)]
    )


def test_payback_attributes_registration_to_last_click_in_seven_day_lookback(run):
    profiles = make_rows(
        "user_id", (1,), (2,), (3,), channel="organic", registered_at=NOON
    )
    clicks = make_rows(
        "click_id user_id campaign_id ts",
        *[(1, 1, 7, "2024-02-26 12:00"), (2, 2, 8, NOON), (3, 2, 7, NOON)],
        *[(4, 3, 8, "2024-02-26 11:59:59"), (5, 3, 8, "2024-03-04 12:00:01")],
        channel="ads",
    )
    spend = make_rows(
        "spend_id spend_date", (1, "2024-03-04"), (1, "2024-03-04"), (2, "2024-03-03")
    )
    result_df = run(
        "channel_payback",
        user_profiles=profiles,
        ad_clicks=clicks,
        ad_spend=[
            row | {"channel": "ads", "campaign_id": 7, "cost": 9} for row in spend
        ],
        feed_actions=make_rows(
            "user_id ts", (None, NOON), (1, "2024-03-17"), (2, "2024-03-10 23:59")
        ),
    )
    paid = (Decimal(9), 2, 2, 1, 4.5, 0.5, 9.0)
    organic = (0, 1, 1, 0, 0.0, 0.0, None)
    expected = [("ads", 7, False, *paid), ("ads", None, True, *paid)]
    assert_rows(
        result_df,
        expected
        + [("organic", None, is_total, *organic) for is_total in (False, True)],
    )


@pytest.mark.parametrize("later_views", [0, 2000])
def test_first_actions_keep_null_keys_and_count_duplicates_once(run, later_views):
    noon, later = at(NOON), at("2024-03-05")
    feed = make_rows(
        "user_id post_id action event_id ts",
        *[(1, 1, "view", 2, noon), (1, 1, "view", 3, noon), (1, 1, "view", 1, later)],
        *[
            (1, 1, "VIEW", 4, noon),
            (1, None, "view", 5, noon),
            (None, None, None, 6, noon),
        ],
        # Rows with the same event_id but different values are not duplicates, so both count.
        *[(2, 2, "like", 7, noon), (2, 2, "like", 7, None)],
        (None, 1, "view", 8, noon),
        *((None, 1, "view", 10 + n, later) for n in range(later_views)),
        received_at=later,
    )
    assert_rows(
        run("feed_first_actions", feed_actions=feed + feed),
        [
            (1, 1, "view", 2, noon, later, 3),
            (1, 1, "VIEW", 4, noon, later, 1),
            (1, None, "view", 5, noon, later, 1),
            (None, None, None, 6, noon, later, 1),
            (2, 2, "like", 7, None, later, 2),
            (None, 1, "view", 8, noon, later, 1 + later_views),
        ],
    )


def test_empty_feed_has_no_first_actions(run):
    assert_rows(run("feed_first_actions"), [])
