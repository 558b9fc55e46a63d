"""Customer summary and retention metrics. Anonymous orders are excluded.

``as_of`` is the inclusive cutoff date. Advance orders dated after it are ignored.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import exact_mean, sum_money, ratio
from tallyloom.functions.periods import period_start, periods_between
from tallyloom.operators.ranking import top_per_group
from tallyloom.operators.series import fill_calendar, latest_period
from tallyloom.plans.purchases.orders import customer_orders


def summary(purchases: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's order count, spend, first and last order dates, and recency."""
    return (
        customer_orders(purchases, as_of)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            sum_money("amount").alias("spend"),
            exact_mean("amount").alias("average_order"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn("days_since_last", _days_until(as_of, "last_order_date"))
    )


def lapsed(purchases: DataFrame, as_of: date, days: int = 180) -> DataFrame:
    """Return customers inactive for more than ``days``, with their last order and total spend."""
    last_order = F.max(F.struct("order_date", "order_id", "amount"))
    return (
        customer_orders(purchases, as_of)
        .groupBy("customer_id")
        .agg(last_order.alias("last"), sum_money("amount").alias("spend"))
        .select(
            "customer_id",
            F.col("last.order_date").alias("last_order_date"),
            _days_until(as_of, "last.order_date").alias("days_since_last"),
            F.col("last.order_id").alias("last_order_id"),
            F.col("last.amount").alias("last_amount"),
            "spend",
        )
        .filter(F.col("days_since_last") > days)
    )


def cohort_revenue(purchases: DataFrame) -> DataFrame:
    """Compute revenue by first-order month and cohort age, up to the last month with an order."""
    cohort_months = (
        customer_orders(purchases)
        .groupBy("customer_id", period_start("order_date", "month").alias("month"))
        .agg(F.sum("amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("buyers"), sum_money("spend").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    return (
        fill_calendar(
            cohort_months,
            "month",
            "month",
            ["cohort_month"],
            last=latest_period("month"),
        )
        .select(
            "cohort_month",
            periods_between("cohort_month", "month", "month").alias("months_since"),
            F.first("buyers").over(cohort_window).alias("cohort_size"),
            "buyers",
            "revenue",
            F.sum("revenue").over(cohort_window).alias("cumulative_revenue"),
        )
        .withColumn("revenue_per_member", ratio("cumulative_revenue", "cohort_size"))
    )


def repurchase_survival(purchases: DataFrame, as_of: date) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days to repurchase, by year of first order.

    A repurchase is an order on a later day. Customers without one are right-censored at ``as_of``:
    they count as at risk only for the time they were observed.
    """
    order_days = (
        customer_orders(purchases, as_of).select("customer_id", "order_date").distinct()
    )
    customers = (
        top_per_group(order_days, ["customer_id"], ["order_date"], 2)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_day"),
            F.expr("max(if(rank = 2, order_date, NULL)) AS second_day"),
        )
    )
    duration = F.datediff(F.coalesce("second_day", F.lit(as_of)), "first_day").cast(
        "long"
    )
    durations = customers.groupBy(
        F.year("first_day").alias("cohort_year"), duration.alias("duration_days")
    ).agg(F.count("*").alias("ended"), F.count("second_day").alias("repurchased"))

    cohort_window = Window.partitionBy("cohort_year")
    at_risk = F.sum("ended").over(cohort_window.orderBy(F.desc("duration_days")))
    survival = F.product(1 - ratio("repurchased", "at_risk")).over(
        cohort_window.orderBy("duration_days")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "cohort_year",
        "duration_days",
        "at_risk",
        "repurchased",
        F.expr("ended - repurchased AS censored"),
        survival.alias("not_yet_share"),
    )


def brand_loyalty(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Return each customer's most purchased brand and its share of their branded order lines."""
    order_brands = (
        items.filter("brand IS NOT NULL").groupBy("order_id", "brand").count()
    )
    order_customers = (
        customer_orders(purchases).select("order_id", "customer_id").distinct()
    )
    return (
        order_brands.join(order_customers, "order_id")
        .groupBy("customer_id", "brand")
        .agg(F.sum("count").alias("lines"))
        .groupBy("customer_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("brand_count"),
            F.expr("min_by(brand, struct(-lines, brand)) AS top_brand"),
            F.max("lines").alias("top_brand_lines"),
        )
        .withColumn("loyalty", ratio("top_brand_lines", "line_count"))
    )


def _days_until(as_of: date, date_col: str) -> Column:
    return F.datediff(F.lit(as_of), date_col).cast("long")
