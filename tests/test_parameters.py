"""Test analyses with non-default parameters against reference SQL adjusted to match."""

import pytest

from tallyloom import catalog
from tallyloom.plans.app import audience
from tallyloom.plans.bookings import stays
from tallyloom.plans.experiments import outcomes
from tallyloom.plans.feed import habits
from tallyloom.plans.messenger.suggestions import suggest_contacts as suggest
from tallyloom.plans.purchases import sales
from tallyloom.sources.tables import load_all
from tests.support import assert_rows, sample_data, sql_rows

SQL = catalog.get_reference_sql()
FEED = ["feed_actions"]
APP = ["feed_actions", "messages"]
SITE = ["assignments", "site_events"]
DAYS_FOR_WEEKS = {"'week'": "'day'", "7": "1"}


@pytest.mark.parametrize(
    "job, replacements, analysis, tables, parameters",
    [
        ("cohort_retention", DAYS_FOR_WEEKS, habits.retention, FEED, {"grain": "day"}),
        ("user_lifecycle", DAYS_FOR_WEEKS, habits.lifecycle, FEED, {"grain": "day"}),
        ("stickiness", {"6": "29"}, habits.stickiness, FEED, {"days": 30}),
        ("feed_sessions", {"30": "77"}, habits.sessions, FEED, {"gap_minutes": 77}),
        ("feed_sessions", {"30": "3000"}, habits.sessions, FEED, {"gap_minutes": 3000}),
        (
            "room_nights",
            {"'month'": "'week'"},
            stays.room_nights,
            ["bookings"],
            {"grain": "week"},
        ),
        ("ab_unit_metrics", {"24": "73"}, outcomes.unit_metrics, SITE, {"hours": 73}),
        (
            "contact_suggestions",
            {"10": "2"},
            suggest,
            ["messages"],
            {"k": 2, "hub_contacts": 3},
        ),
        ("ab_funnel", {"24": "2"}, outcomes.funnel, SITE, {"hours": 2}),
        (
            "audience_overlap",
            {"ts::": "date_trunc('month', ts)::"},
            audience.overlap,
            APP,
            {"grain": "month"},
        ),
        (
            "revenue_trend",
            {"'month'": "'week'", "1 MONTH": "7 DAY"},
            sales.revenue_trend,
            ["purchases"],
            {"grain": "week"},
        ),
    ],
)
def test_custom_parameters(
    spark, awkward_data, job, replacements, analysis, tables, parameters
):
    sql = SQL[job]
    for old, new in replacements.items():
        assert old in sql
        sql = sql.replace(old, new)
    result = analysis(*load_all(spark, awkward_data, *tables), **parameters)
    assert_rows(result, sql_rows(awkward_data, sql))


def test_contact_suggestions_are_exact_with_low_hub_threshold(spark):
    data_dir = sample_data("sf0.01")
    result = suggest(*load_all(spark, data_dir, "messages"), hub_contacts=4)
    assert_rows(result, sql_rows(data_dir, SQL["contact_suggestions"]))
