"""Model jobs over a folder of raw tables. Those that save something fail if it already exists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.models import (
    campaign,
    cancellation,
    clusters,
    customers,
    demand,
    likes,
    recommendations,
    uplift,
)
from tallyloom.plans.purchases import rfm
from tallyloom.plans.purchases.jobs import AS_OF
from tallyloom.sources.formats import write_files
from tallyloom.sources.scratch import job_folder
from tallyloom.sources.tables import load, load_all

# Inclusive training cutoff for the purchase models. It leaves one quarter's orders for testing.
LAST_KNOWN_ORDER = date(2023, 12, 31)


def cancellation_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2023, 10, 1),
) -> DataFrame:
    """Predict cancellation probability for arrivals on or after the cutoff. Saves ``model``."""
    path = _new_model_path(spark, out_dir, "cancellation_model")
    return cancellation.score_later_bookings(
        load(spark, data_dir, "bookings"), cutoff, path
    )


def room_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 3, 4),
    horizon_days: int = 28,
) -> DataFrame:
    """Return each hotel's forecast and actual occupied rooms for every night in the horizon."""
    return demand.forecast_rooms(load(spark, data_dir, "bookings"), start, horizon_days)


def customer_churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = LAST_KNOWN_ORDER,
) -> DataFrame:
    """Predict each customer's probability of not ordering again within 90 days. Saves ``model``."""
    path = _new_model_path(spark, out_dir, "customer_churn_model")
    return customers.predict_churn(load(spark, data_dir, "purchases"), cutoff, path)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_KNOWN_ORDER
) -> DataFrame:
    """Return each customer's expected and actual spend in the 90 days after the cutoff."""
    return customers.expected_spend(load(spark, data_dir, "purchases"), cutoff)


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    k: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and spend.

    Writes the ``centres`` and ``scaling`` needed to assign new customers to clusters.
    """
    folder = job_folder(spark, out_dir, "customer_clusters")
    folder.require_absent("centres", "scaling")
    clustering = clusters.cluster_customers(
        rfm.compute_rfm_measures(load(spark, data_dir, "purchases"), as_of), k
    )
    write_files(clustering.centres, folder / "centres")
    write_files(clustering.scaling, folder / "scaling")
    return clustering.members


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = LAST_KNOWN_ORDER, k: int = 10
) -> DataFrame:
    """Recommend products each customer hasn't bought, based on co-purchase patterns."""
    tables = load_all(spark, data_dir, "purchases", "purchase_items")
    return recommendations.recommend(*tables, as_of, k)


def like_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 3, 25),
    training_days: int = 14,
) -> DataFrame:
    """Predict like probability for user-post pairs first viewed since the cutoff. Saves ``model``.

    Like rates use all earlier history; their weights are fitted on the last ``training_days``.
    """
    path = _new_model_path(spark, out_dir, "like_model")
    tables = load_all(spark, data_dir, "feed_actions", "posts", "user_profiles")
    return likes.score_new_views(*tables, cutoff, path, training_days)


def ab_uplift_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each user's conversion uplift from the new website. Saves ``model``."""
    path = _new_model_path(spark, out_dir, "ab_uplift_model")
    tables = load_all(spark, data_dir, "assignments", "site_events", "user_profiles")
    return uplift.score_rollout(uplift.build_user_features(*tables), path)


def ab_uplift_validation(
    spark: SparkSession, data_dir: str, bands: int = 4
) -> DataFrame:
    """Compare predicted and observed uplift across bands of held-out users."""
    tables = load_all(spark, data_dir, "assignments", "site_events", "user_profiles")
    return uplift.validate_uplift(uplift.build_user_features(*tables), bands)


def retest_uplift_validation(
    spark: SparkSession, data_dir: str, bands: int = 4
) -> DataFrame:
    """Validate uplift on the second experiment, reading assignments from its event log."""
    events, profiles = load_all(spark, data_dir, "retest_events", "user_profiles")
    assignments = (
        events.filter("step = 'assign'").select("user_id", "variant", "ts").dropna()
    )
    assignments = assignments.withColumnRenamed("ts", "assigned_at")
    return uplift.validate_uplift(
        uplift.build_user_features(assignments, events, profiles), bands
    )


def campaign_impact(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 2, 9),
    channel: str = "ads",
    campaign_days: int = 1,
) -> DataFrame:
    """Estimate a campaign's incremental daily users and actions against a no-campaign baseline."""
    tables = load_all(spark, data_dir, "feed_actions", "messages", "user_profiles")
    return campaign.estimate_campaign_impact(*tables, start, channel, campaign_days)


def _new_model_path(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    folder = job_folder(spark, out_dir, job_name)
    folder.require_absent("model")
    return folder / "model"
