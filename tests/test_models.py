"""Tests for model accuracy on held-out data and for target leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallyloom.models import customers, jobs
from tallyloom.models.cancellation import CANCELLATION_MODEL
from tallyloom.sources.tables import load
from tests.awkward import make_edge_case_tables
from tests.support import assert_rows, raw_table, sample_data, sql_rows, write_data

LAST_KNOWN_ORDER = date(2023, 12, 31)


def area_under_curve(labels, scores) -> float:
    positives = scores[labels].to_numpy()[:, None]
    negatives = scores[~labels].to_numpy()
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


@pytest.mark.parametrize(
    "job, least_area, most_bias",
    [
        (jobs.cancellation_model, 0.75, 0.05),
        (jobs.customer_churn_model, 0.8, 0.05),
        (jobs.like_model, 0.6, 0.07),
    ],
)
def test_classifiers_meet_auc_and_bias_thresholds(spark, job, least_area, most_bias):
    scored = job(spark, sample_data("sf0.01")).toPandas()
    labels = scored.iloc[:, -2]
    probabilities = scored.iloc[:, -1]
    assert len(scored) > 500 and probabilities.between(0, 1).all()
    assert area_under_curve(labels, probabilities) > least_area
    assert abs(probabilities.mean() - labels.mean()) < most_bias


@pytest.mark.parametrize(
    "scale, lowest, highest", [("sf0.1", 0.75, 1.25), ("sf0.01", 0.5, 2)]
)
def test_spend_forecast_meets_rank_correlation_and_bias_thresholds(
    spark, scale, lowest, highest
):
    scored = (
        jobs.customer_value_forecast(spark, sample_data(scale)).toPandas().astype(float)
    )
    assert scored.expected_spend.rank().corr(scored.actual_spend.rank()) > 0.5
    assert lowest < scored.expected_spend.sum() / scored.actual_spend.sum() < highest


def test_snapshots_go_back_to_the_first_order(spark):
    order = {
        "order_id": 1,
        "customer_id": 1,
        "order_date": LAST_KNOWN_ORDER - timedelta(900),
    }
    actual = customers.build_snapshots(
        raw_table(spark, "purchases", [order]), LAST_KNOWN_ORDER, 90
    )
    assert_rows(
        actual.select("horizons_back", "silent_days"), enumerate(range(900, -1, -90))
    )


def other_cancellations(tables):
    for booking in tables["bookings"]:
        booking["is_canceled"] ^= booking["arrival_date"] >= date(2023, 10, 1)
        booking["room_assigned"] = None if booking["is_canceled"] else "A"


def empty_hotels(tables):
    for booking in tables["bookings"]:
        nights_until_cutoff = (date(2024, 3, 4) - booking["arrival_date"]).days
        booking["nights"] = min(booking["nights"] or 0, nights_until_cutoff)


def no_more_orders(tables):
    tables["purchases"] = [
        o for o in tables["purchases"] if o["order_date"] <= LAST_KNOWN_ORDER
    ]


def other_likes(tables):
    for action in tables["feed_actions"]:
        if action["ts"] >= datetime(2024, 3, 25) and action["action"] != "view":
            action["action"] = "share" if action["action"] == "like" else "like"


@pytest.mark.parametrize(
    "job, change_the_future",
    [
        (jobs.cancellation_model, other_cancellations),
        (jobs.room_demand_forecast, empty_hotels),
        (jobs.customer_churn_model, no_more_orders),
        (jobs.customer_value_forecast, no_more_orders),
        (jobs.product_recommendations, no_more_orders),
        (jobs.like_model, other_likes),
    ],
)
def test_predictions_are_independent_of_future_data_and_row_order(
    spark, awkward_data, tmp_path, job, change_the_future
):
    tables = {
        name: [dict(row) for row in rows[::-1]]
        for name, rows in make_edge_case_tables().items()
    }
    change_the_future(tables)
    label_cols = ["is_canceled", "actual_rooms", "churned", "actual_spend", "liked"]
    predictions = job(spark, awkward_data).drop(*label_cols).collect()
    assert predictions and all(0 <= row[-1] < float("inf") for row in predictions)
    assert_rows(
        job(spark, write_data(tmp_path, **tables)).drop(*label_cols),
        predictions,
        tolerance=0,
    )


def test_saved_model_scores_new_bookings_with_unseen_categories(
    spark, awkward_data, tmp_path
):
    scored = jobs.cancellation_model(spark, awkward_data, str(tmp_path))
    unseen = raw_table(
        spark, "bookings", [{"booking_id": 10**6, "hotel": "new", "segment": "new"}]
    )
    bookings = load(spark, awkward_data, "bookings").union(unseen)
    rescored = CANCELLATION_MODEL.predict(
        PipelineModel.load(f"{tmp_path}/model"), bookings, "chance"
    )
    probabilities = dict(rescored.select("booking_id", "chance").collect())
    assert all(
        probabilities[row.booking_id] == row.cancel_probability
        for row in scored.collect()
    )
    assert 0 < probabilities[10**6] < 1


def test_probability_defaults_to_one_half_without_training_data(spark, awkward_data):
    scored = jobs.cancellation_model(spark, awkward_data, cutoff=date(2000, 1, 1))
    assert_rows(scored.select("cancel_probability").distinct(), [(0.5,)])


def test_room_forecast_beats_seasonal_naive_baseline(spark):
    data_dir = sample_data("sf0.01")
    stays = sql_rows(
        data_dir,
        "SELECT hotel, arrival_date, nights FROM bookings WHERE NOT is_canceled AND nights > 0",
    )
    rooms = Counter(
        (hotel, day + timedelta(n))
        for hotel, day, nights in stays
        for n in range(nights)
    )
    rows = jobs.room_demand_forecast(spark, data_dir).collect()

    assert len(rows) == 28 * len(
        {hotel for hotel, day in rooms if day < date(2024, 3, 4)}
    )
    assert all(row.actual_rooms == rooms[row.hotel, row.stay_date] for row in rows)
    model_sse = sum((row.actual_rooms - row.forecast_rooms) ** 2 for row in rows)
    naive_sse = sum(
        (r.actual_rooms - rooms[r.hotel, r.stay_date - timedelta(364)]) ** 2
        for r in rows
    )
    assert model_sse < 0.7 * naive_sse


def test_clusters_are_compact_and_reproducible_from_saved_artifacts(spark, tmp_path):
    clusters = jobs.customer_clusters(spark, sample_data("sf0.01"), str(tmp_path))
    actual = clusters.toPandas().sort_values("customer_id")
    scaling = spark.read.parquet(f"{tmp_path}/scaling").toPandas().set_index("measure")
    centroids = (
        spark.read.parquet(f"{tmp_path}/centres").orderBy("cluster_id").toPandas()
    )
    log_features = np.log1p(actual[scaling.index].astype(float).clip(lower=0))
    points = ((log_features - scaling["mean"]) / scaling["stddev"]).to_numpy()
    distances = ((points[:, None] - centroids[scaling.index].to_numpy()) ** 2).sum(
        axis=2
    )

    assert actual.cluster_id.unique().tolist() == [1, 2, 3, 4, 5]
    assert np.allclose(points.mean(axis=0), 0) and np.allclose(points.var(axis=0), 1)
    assert (distances.argmin(axis=1) + 1 == actual.cluster_id).mean() > 0.98
    assert (
        distances[np.arange(len(actual)), actual.cluster_id - 1].sum()
        < 0.3 * (points**2).sum()
    )
    assert_rows(
        jobs.customer_clusters(spark, sample_data("sf0.01")), clusters.collect()
    )


@pytest.mark.parametrize(
    "amounts, expected",
    [([], []), ([None, "-5", "0"], [1, 1, 1]), (["9", None, "9"], [1, 2, 1])],
)
def test_customers_with_identical_features_share_a_cluster(
    spark, tmp_path, amounts, expected
):
    orders = [
        {"order_id": n, "customer_id": n, "order_date": "2024-01-01", "amount": amount}
        for n, amount in enumerate(amounts)
    ]
    actual = jobs.customer_clusters(spark, write_data(tmp_path, purchases=orders))
    assert_rows(actual.select("customer_id", "cluster_id"), enumerate(expected))


def products_by_customer(data_dir: str, date_operator: str) -> dict[int, set[int]]:
    rows = sql_rows(
        data_dir,
        f"""SELECT customer_id, list(product_id) FROM purchases JOIN purchase_items USING (order_id)
            WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
              AND order_date {date_operator} '{LAST_KNOWN_ORDER}' GROUP BY 1""",
    )
    return {customer: set(products) for customer, products in rows}


def validate_recommendations(spark, data_dir: str) -> dict[int, set[int]]:
    history = products_by_customer(data_dir, "<=")
    recommendations = defaultdict(list)
    for row in (
        jobs.product_recommendations(spark, data_dir).orderBy("list_rank").collect()
    ):
        recommendations[row.customer_id].append(row)
    assert set(recommendations) <= set(history)
    known_products = set().union(*history.values())
    for customer, products in history.items():
        rows, candidates = recommendations[customer], known_products - products
        assert [row.list_rank for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        customer: {row.product_id for row in rows}
        for customer, rows in recommendations.items()
    }


def test_recommendation_lists_contain_up_to_ten_candidates(spark, awkward_data):
    lengths = {
        len(products)
        for products in validate_recommendations(spark, awkward_data).values()
    }
    assert min(lengths) < max(lengths) == 10


def test_recommendations_beat_popularity_baseline(spark):
    data_dir = sample_data("sf0.01")
    history = products_by_customer(data_dir, "<=")
    holdout = products_by_customer(data_dir, ">")
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    bestsellers = {
        c: set([p for p in ranking if p not in history[c]][:10]) for c in history
    }

    def count_hits(recommendations):
        return sum(
            len(products & holdout.get(c, set()))
            for c, products in recommendations.items()
        )

    assert count_hits(validate_recommendations(spark, data_dir)) > 1.3 * count_hits(
        bestsellers
    )


def test_uplift_model_separates_positive_and_negative_treatment_effects(
    spark, tmp_path
):
    rng, ts = Random(6), "2024-03-04"
    rates = {("ios", "treatment"): 0.6, ("web", "treatment"): 0.2}
    users = [
        {
            "user_id": n,
            "event_id": n,
            "step": "purchase",
            "os": rng.choice(["ios", "web"]),
        }
        | {"variant": rng.choice(["control", "treatment"])}
        | dict.fromkeys(["registered_at", "assigned_at", "ts", "received_at"], ts)
        for n in range(30_000)
    ]
    conversions = [
        user
        for user in users
        if rng.random() < rates.get((user["os"], user["variant"]), 0.4)
    ]
    data_dir = write_data(
        tmp_path,
        user_profiles=users[10:],
        assignments=users[:-10],
        site_events=conversions,
    )
    scores = jobs.ab_uplift_model(spark, data_dir)

    recommended = dict(scores.select("user_id", "recommended_variant").collect())
    assert len(recommended) == len(users)
    pairs = {(user["os"], recommended[user["user_id"]]) for user in users[10:]}
    assert pairs == {("ios", "treatment"), ("web", "control")}
    # Expect one uplift value per OS, plus one for the ten users without a profile.
    assert scores.select("uplift").distinct().count() == 3
    low, high = (
        jobs.ab_uplift_validation(spark, data_dir, bands=2).orderBy("band").collect()
    )
    assert (low.observed_uplift, high.observed_uplift) == pytest.approx(
        (-0.2, 0.2), abs=0.03
    )


def test_uplift_validation_covers_every_unit_in_edge_case_data(spark, awkward_data):
    bands = jobs.ab_uplift_validation(spark, awkward_data).collect()
    units = sql_rows(
        awkward_data,
        """SELECT user_id FROM assignments GROUP BY 1
           HAVING count(DISTINCT variant) = 1 AND min(variant) IN ('control', 'treatment')""",
    )
    assert sum(band.control_users + band.treatment_users for band in bands) == len(
        units
    )
    assert sorted(band.band for band in bands) == [1, 2, 3, 4]


def test_retest_shows_heterogeneous_uplift_on_held_out_users(spark):
    actual = jobs.retest_uplift_validation(spark, sample_data("sf0.1"), bands=2)
    low, high = sorted(actual.collect())
    assert high.observed_uplift - low.observed_uplift > 2 * (
        low.std_error + high.std_error
    )


def test_campaign_impact_recovers_injected_lift_when_growth_plateaus(spark, tmp_path):
    """Users sign up steadily and stay 30 days, so channel activity plateaus after launch."""
    start = datetime(2024, 2, 9)
    daily_lift = {0: 40, 1: 10, 2: 5}
    outage = 3
    cohorts = [(signup_day, 30) for signup_day in range(-22, 50) for _ in range(6)]
    cohorts += [
        (0, sum(n < users for users in daily_lift.values()))
        for n in range(daily_lift[0])
    ]
    profiles = [
        {
            "user_id": user,
            "channel": "ads",
            "registered_at": start + timedelta(signup_day),
        }
        for user, (signup_day, _) in enumerate(cohorts)
    ]
    visits = [
        (u, d)
        for u, (first, days) in enumerate(cohorts)
        for d in range(first, first + days)
    ]
    visits += [
        (user, offset) for user in [None, *range(-300, 0)] for offset in range(-22, 50)
    ]
    visits = [
        (user, start + timedelta(offset))
        for user, offset in visits
        if outage != offset < 50
    ]
    feed = [
        {"event_id": n, "user_id": user, "ts": ts, "received_at": ts}
        for n, (user, ts) in enumerate(visits * 3)
    ]
    data_dir = write_data(
        tmp_path, feed_actions=feed + feed[::5], user_profiles=profiles
    )

    actual = jobs.campaign_impact(spark, data_dir).orderBy("activity_date").toPandas()
    for metric, count_per_user in [("users", 1), ("actions", 3)]:
        added = actual.added[actual.metric == metric] / count_per_user
        assert added.tolist() == pytest.approx(
            [daily_lift.get(n, 0) for n in range(50)], abs=1.1
        )
        assert added.sum() == pytest.approx(sum(daily_lift.values()), rel=0.05)


def test_campaign_impact_approximates_observed_cohort_activity(spark):
    data_dir = sample_data("sf0.1")
    ((cohort_user_days, last_day),) = sql_rows(
        data_dir,
        """SELECT count(*) FILTER (channel = 'ads' AND registered_at::DATE = '2024-02-09'), max(day)
           FROM (SELECT user_id, ts::DATE AS day FROM feed_actions
                 UNION SELECT sender_id, ts::DATE FROM messages)
                 JOIN user_profiles USING (user_id)""",
    )
    days = sorted(
        jobs.campaign_impact(spark, data_dir).where("metric = 'users'").collect()
    )
    assert days[-1].activity_date == last_day
    assert days[-1].cumulative_added == pytest.approx(cohort_user_days, rel=0.25)
    assert max(abs(day.added) for day in days[28:]) < 0.03 * days[0].added


def test_campaign_impact_detects_no_effect_before_the_campaign(spark):
    actual = jobs.campaign_impact(spark, sample_data("sf0.1"), start=date(2024, 1, 29))
    days = actual.where("activity_date < '2024-02-09'").collect()
    assert (
        sum(day.added_low < 0 < day.added_high for day in days) >= 0.85 * len(days) > 0
    )
