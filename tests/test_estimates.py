"""Tests that compare the approximate jobs with exact results."""

from datetime import timedelta

import pytest

from tallyloom.plans.app import jobs as app_jobs
from tallyloom.plans.app.sketches import daily_sketches, rolling_audience
from tallyloom.plans.purchases import jobs as purchase_jobs
from tests.awkward import make_edge_case_tables
from tests.support import assert_rows, raw_table, sample_data, sql_rows, write_data


def test_rolling_audience_across_two_runs_with_inactive_weeks(spark, tmp_path):
    tables = make_edge_case_tables()
    for name in ("feed_actions", "messages"):
        data_dir = write_data(tmp_path / name, **{name: tables[name]})
        actual = app_jobs.approx_rolling_audience(spark, data_dir, f"{tmp_path}/out")

    visits = [(row["ts"].date(), row["user_id"]) for row in tables["feed_actions"]]
    visits += [(row["ts"].date(), row["sender_id"]) for row in tables["messages"]]
    visits = [(day, user) for day, user in visits if user is not None]
    (first_day, _), (last_day, _) = min(visits), max(visits)
    expected = []
    for offset in range((last_day - first_day).days + 1):
        window_end = first_day + timedelta(offset)
        for window_days in (1, 7, 30):
            users = {
                user
                for day, user in visits
                if 0 <= (window_end - day).days < window_days
            }
            expected.append(
                (window_end, window_days, offset + 1 >= window_days, len(users))
            )
    assert_rows(actual, expected)


def test_large_audience_estimates_are_accurate_with_bounded_sketch_size(spark):
    feed = spark.range(600_000).selectExpr(
        "id AS event_id",
        "id % 200000 + id DIV 200000 * 50000 AS user_id",
        "'view' AS action",
        "make_timestamp_ntz(2024, 1, 1 + id DIV 200000, 0, 0, 0) AS ts",
        "ts AS received_at",
    )
    sketches = daily_sketches(feed, raw_table(spark, "messages", []))
    assert max(len(row.sketch) for row in sketches.collect()) < 66_000
    user_counts = [
        row.users
        for row in rolling_audience(sketches, [7]).orderBy("activity_date").collect()
    ]
    assert user_counts == pytest.approx([200_000, 250_000, 300_000], rel=0.02)


@pytest.mark.parametrize("scale", [None, "sf0.1"])
def test_line_quantiles_are_within_rank_error_bound(spark, awkward_data, scale):
    data_dir = sample_data(scale) if scale else awkward_data
    groups = sql_rows(
        data_dir,
        """SELECT grouping(category) = 1, category, list(amount ORDER BY amount)
           FROM purchase_items WHERE amount IS NOT NULL GROUP BY ROLLUP (category)""",
    )
    actual = {
        row[:2]: row
        for row in purchase_jobs.approx_line_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for is_total, category, amounts in groups:
        row, count = actual[is_total, category], len(amounts)
        assert row.line_count == count
        for q, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            allowed = [
                x
                for i, x in enumerate(amounts, 1)
                if abs(i - q * count) <= count / 1000 + 1
            ]
            assert estimate in allowed
