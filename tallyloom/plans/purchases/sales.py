"""Revenue over time and by product. Revenue is gross of returns and includes negative amounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import (
    exact_mean,
    sum_money,
    ratio,
    relative_change,
    sum_or_zero,
)
from tallyloom.functions.periods import (
    Grain,
    add_periods,
    period_number,
    period_start,
    periods_between,
)
from tallyloom.operators.ordered import fold_ordered, total
from tallyloom.operators.series import lag_by_periods
from tallyloom.operators.skew import salted_join
from tallyloom.plans.purchases.orders import customer_orders, distinct_orders
from tallyloom.sources.scratch import store

# A product gets the first class whose limit exceeds higher-ranked products' percentage of revenue.
ABC_LIMITS = {"A": 80, "B": 95}
LAST_CLASS = "C"


def revenue_trend(purchases: DataFrame, grain: Grain = "month") -> DataFrame:
    """Compute orders, buyers and revenue per ``period``, with growth over the prior period.

    The prior period is the preceding calendar period, not the last one with orders.
    """
    previous_revenue = lag_by_periods("revenue", 1, period_number("period", grain))
    return (
        distinct_orders(purchases)
        .groupBy(period_start("order_date", grain).alias("period"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("buyers"),
            sum_money("amount").alias("revenue"),
            exact_mean("amount").alias("average_order"),
        )
        .withColumn("revenue_growth", relative_change("revenue", previous_revenue))
    )


def revenue_bridge(
    purchases: DataFrame, as_of: date, grain: Grain = "month"
) -> DataFrame:
    """Decompose the period-over-period change in revenue from known customers.

    Revenue is ``new`` for first-time buyers and ``won_back`` for those reactivated after a gap.
    Customers active in both periods contribute their change to ``expanded`` or ``shrunk``, and
    churned customers to ``lost``. The five components sum to ``revenue_change``. Only periods that
    have ended by ``as_of`` are reported, as churn can't be determined for an incomplete period.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    customer_spend = (
        customer_orders(purchases, as_of)
        .groupBy("customer_id", period_start("order_date", grain).alias("period"))
        .agg(sum_money("amount").alias("spend"))
        .withColumns(
            {
                "gap": periods_between(
                    F.lag("period").over(customer_window), "period", grain
                ),
                "rise": F.col("spend") - F.lag("spend").over(customer_window),
                "following": add_periods("period", F.lit(1), grain),
                "next_seen": F.lead("period").over(customer_window),
            }
        )
    )
    # Also emit a row for the next period, to record churn if the customer doesn't order in it.
    movements = customer_spend.selectExpr("""stack(2,
            period, spend, if(gap = 1, rise, spend),
            CASE WHEN gap IS NULL THEN 'new' WHEN gap > 1 THEN 'won_back'
                 WHEN rise > 0 THEN 'expanded' ELSE 'shrunk' END,
            following, NULL, if(next_seen = following, NULL, -spend), 'lost'
        ) AS (period, spend, change, part)""")
    components = ["new", "won_back", "expanded", "shrunk", "lost"]
    period_totals = movements.groupBy("period").agg(
        sum_money("spend").alias("revenue"),
        sum_money("change").alias("revenue_change"),
        *(
            sum_money(F.expr(f"if(part = '{c}', change, 0)")).alias(f"{c}_revenue")
            for c in components
        ),
    )
    return period_totals.filter(
        F.date_sub(add_periods("period", F.lit(1), grain), 1) <= as_of
    )


def breakdown(
    items: DataFrame, dims: Sequence[str] = ("category", "brand")
) -> DataFrame:
    """Roll up line count, units, revenue and return rate over ``dims``, from right to left.

    ``grouping_level`` is a bitmask of the dimensions that the row aggregates over.
    """
    base_totals = items.groupBy(*dims).agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("revenue"),
        F.count_if("is_returned").alias("returned"),
        F.count("is_returned").alias("flagged"),
    )
    measures = [
        sum_or_zero("lines").alias("line_count"),
        sum_or_zero("units").alias("units"),
        sum_money("revenue").alias("revenue"),
        ratio(F.sum("returned"), F.sum("flagged")).alias("return_share"),
    ]
    level_col = "grouping_level"
    max_level = 2 ** len(dims) - 1
    subtotals = base_totals.rollup(*dims).agg(
        F.grouping_id().cast("int").alias(level_col), *measures
    )
    # Unlike a rollup, a global aggregate returns a row even for empty input.
    grand_total = base_totals.agg(F.lit(max_level).alias(level_col), *measures)
    totals = subtotals.filter(F.col(level_col) < max_level).unionByName(
        grand_total, allowMissingColumns=True
    )
    return totals.select(level_col, *dims, *grand_total.columns[1:])


def abc_classes(items: DataFrame) -> DataFrame:
    """Classify each product by the cumulative share of products with strictly higher revenue.

    Products with equal revenue share a class. The class is null unless total revenue is positive.
    """
    by_product = items.filter("product_id IS NOT NULL").groupBy("product_id")
    products = store(by_product.agg(sum_money("amount").alias("revenue")))
    cumulative_revenue = fold_ordered(
        products.groupBy("revenue").agg(F.sum("revenue").alias("earned")),
        keys=[],
        order=["revenue"],
        after={"above": total("earned")},
        overall={"everything": total("earned")},
    )
    class_exprs = [
        F.when(F.expr(f"above * 100 < everything * {percent}"), name)
        for name, percent in ABC_LIMITS.items()
    ]
    class_lookup = cumulative_revenue.filter("everything > 0").select(
        "revenue",
        ratio("above", "everything").alias("share_above"),
        F.coalesce(*class_exprs, F.lit(LAST_CLASS)).alias("abc_class"),
    )
    classified = salted_join(products, class_lookup, ["revenue"], "product_id", "left")
    return classified.select("product_id", *class_lookup.columns)


def line_quantiles(
    items: DataFrame,
    by: str = "category",
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of line amounts, per group and overall (``is_total``).

    Each result is an actual amount, with a rank error of at most about line count / ``accuracy``.
    Only bounded-size sketches are shuffled.
    """
    estimates = F.percentile_approx("amount", [p / 100 for p in percentiles], accuracy)
    percentile_cols = {
        f"p{p}": F.col("estimates")[i] for i, p in enumerate(percentiles)
    }
    # A placeholder row with a null amount ensures a grand total row even for empty input.
    placeholder = items.sparkSession.range(1, numPartitions=1)
    return (
        items.filter("amount IS NOT NULL")
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(by)
        .agg(
            (F.grouping(by) == 1).alias("is_total"),
            F.count("amount").alias("line_count"),
            estimates.alias("estimates"),
        )
        .filter("is_total OR line_count > 0")
        .withColumns(percentile_cols)
        .select("is_total", by, "line_count", *percentile_cols)
    )
