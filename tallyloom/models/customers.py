"""Predict customer churn and future spend.

Both models train on historical snapshots. Customer features are computed as of one, two and more
horizons before the cutoff, and the horizon following each snapshot provides the label.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_money, zero_if_null, ratio
from tallyloom.models.linear import DECIMALS, LinearModel, save_and_load
from tallyloom.plans.purchases.orders import customer_orders
from tallyloom.sources.scratch import store

# Smooth each customer's average order value with this many pseudo-orders at the global average.
PRIOR_ORDERS = 3

_CUSTOMER_FEATURES = {
    "orders": "ln(orders)",
    "single_order": "orders = 1",
    "silence": "ln(1 + silent_days / 30)",
    "tenure": "ln(1 + tenure_days / 30)",
    "missed_orders": "ln(1 + silent_days * orders / (30 + tenure_days - silent_days))",
    "last_quarter": "ln(1 + orders_last_quarter)",
    "last_year": "ln(1 + orders_last_year)",
}
CHURN_MODEL = LinearModel("binomial", _CUSTOMER_FEATURES, ridge=4.0)
NEXT_ORDERS_MODEL = LinearModel("poisson", _CUSTOMER_FEATURES, ridge=4.0)


def build_snapshots(purchases: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Build point-in-time features and next-horizon labels for each customer.

    Each snapshot is taken ``horizons_back`` horizons before the cutoff, going back to the first
    order. Only ``next_orders`` and ``next_spend`` in snapshot 0 use data from after the cutoff.
    """
    days_ago = F.datediff(F.lit(cutoff), "order_date")
    horizons_back = F.explode(
        F.sequence(F.lit(0), (F.floor(days_ago / horizon_days) + 1).cast("int"))
    )
    order_age = days_ago - F.col("horizons_back") * horizon_days
    return (
        customer_orders(purchases, cutoff + timedelta(days=horizon_days))
        .withColumn("horizons_back", horizons_back)
        .withColumn("age", order_age)
        .groupBy("customer_id", "horizons_back")
        .agg(
            F.expr("count_if(age >= 0) AS orders"),
            F.expr("count_if(age BETWEEN 0 AND 90) AS orders_last_quarter"),
            F.expr("count_if(age BETWEEN 0 AND 365) AS orders_last_year"),
            F.expr("min(age) FILTER (WHERE age >= 0) AS silent_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr("count_if(age >= 0 AND amount > 0) AS paid_orders"),
            sum_money(F.expr("if(age >= 0 AND amount > 0, amount, 0)")).alias("paid"),
            F.expr("count_if(age < 0) AS next_orders"),
            sum_money(F.expr("if(age < 0, amount, 0)")).alias("next_spend"),
        )
        .filter("orders > 0")
    )


def predict_churn(
    purchases: DataFrame, cutoff: date, model_path: str, horizon_days: int = 90
) -> DataFrame:
    """Return each customer's churn probability and actual outcome.

    A customer churns by placing no order in the horizon after ``cutoff``.
    """
    snapshots = store(build_snapshots(purchases, cutoff, horizon_days))
    snapshots = snapshots.withColumn("churned", F.col("next_orders") == 0)
    model = save_and_load(
        CHURN_MODEL.fit(snapshots.filter("horizons_back > 0"), "churned"), model_path
    )
    scored = CHURN_MODEL.predict(
        model, snapshots.filter("horizons_back = 0"), "churn_probability"
    )
    return scored.select("customer_id", "churned", "churn_probability")


def expected_spend(
    purchases: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return each customer's expected and actual spend in the horizon after ``cutoff``.

    Expected spend is the predicted order count times the smoothed average order value (AOV).
    """
    snapshots = store(build_snapshots(purchases, cutoff, horizon_days))
    model = NEXT_ORDERS_MODEL.fit(snapshots.filter("horizons_back > 0"), "next_orders")
    current = snapshots.filter("horizons_back = 0")
    global_aov = zero_if_null(
        current.agg(ratio(F.sum("paid"), F.sum("paid_orders"))).scalar()
    )
    smoothed_aov = ratio(
        F.col("paid") + PRIOR_ORDERS * global_aov, F.col("paid_orders") + PRIOR_ORDERS
    )
    return NEXT_ORDERS_MODEL.predict(model, current, "expected_orders").select(
        "customer_id",
        F.col("next_spend").alias("actual_spend"),
        F.round(F.col("expected_orders") * smoothed_aov, DECIMALS).alias(
            "expected_spend"
        ),
    )
