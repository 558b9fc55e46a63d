"""Purchase jobs that read from a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.periods import period_start
from tallyloom.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tallyloom.operators.dedupe import drop_duplicates_by_id
from tallyloom.operators.describe import histogram
from tallyloom.plans.purchases import customers, orders, products, rfm, sales
from tallyloom.sources.formats import write_files, write_table
from tallyloom.sources.schemas import MONEY
from tallyloom.sources.scratch import cached, job_folder, store
from tallyloom.sources.tables import load, load_all, load_validated

AS_OF = date(2024, 3, 31)


def purchase_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each order against its lines and quarantine those that don't match.

    Validates both tables, then writes matched orders to ``orders``, partitioned by month, and the
    rest to ``quarantine``. Fails if either output already exists.
    """
    folder = job_folder(spark, out_dir, "purchase_reconciliation")
    folder.require_absent("orders", "quarantine")
    sources = (
        load_validated(spark, data_dir, name)
        for name in ("purchases", "purchase_items")
    )
    with cached(orders.reconcile(*sources)) as reconciled:
        month = period_start("order_date", "month")
        matched = reconciled.filter("status = 'matched'").withColumn(
            "order_month", month
        )
        matched = write_table(
            matched, folder / "orders", partition_by=["order_month"], gather=True
        )
        quarantined = write_table(
            reconciled.filter("status != 'matched'"), folder / "quarantine"
        )
    return matched.drop("order_month").unionByName(quarantined)


def purchase_rfm_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM).

    Validates the purchases, then writes the quintile boundaries to ``cuts`` and the scores to
    ``customers``. Fails if either output already exists.
    """
    folder = job_folder(spark, out_dir, "purchase_rfm_segments")
    folder.require_absent("cuts", "customers")
    measures = store(
        rfm.compute_rfm_measures(load_validated(spark, data_dir, "purchases"), as_of)
    )
    boundaries = write_table(rfm.quintile_boundaries(measures), folder / "cuts")
    return write_table(rfm.score(measures, boundaries), folder / "customers")


def product_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each product a canonical brand and category, and correct the order lines to match.

    Writes ``catalogue`` and ``purchase_items.parquet``. Fails if either output already exists.
    """
    folder = job_folder(spark, out_dir, "product_catalog")
    folder.require_absent("catalogue", "purchase_items.parquet")
    items = load(spark, data_dir, "purchase_items")
    catalogue = write_table(products.catalogue(items), folder / "catalogue")
    write_files(
        products.corrected_lines(items, catalogue), folder / "purchase_items.parquet"
    )
    return catalogue


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, orders, buyers, average order value and month-over-month growth."""
    monthly = sales.revenue_trend(load(spark, data_dir, "purchases"), "month")
    return monthly.withColumnRenamed("period", "month_start")


def revenue_bridge(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Split monthly revenue change into new, reactivation, expansion, contraction and churn."""
    monthly = sales.revenue_bridge(load(spark, data_dir, "purchases"), as_of, "month")
    return monthly.withColumnRenamed("period", "month_start")


def order_amount_histogram(
    spark: SparkSession, data_dir: str, low: int = 0, high: int = 200, bins: int = 20
) -> DataFrame:
    """Count orders by amount in equal-width bins, plus underflow and overflow bins."""
    amounts = drop_duplicates_by_id(
        load(spark, data_dir, "purchases"), "order_id", "amount"
    )
    return histogram(amounts, "amount", low, high, bins).select(
        "bin_number",
        F.col("lower_edge").cast(MONEY),
        F.col("upper_edge").cast(MONEY),
        F.col("count").alias("order_count"),
    )


def sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, revenue and returns by category and brand, with subtotals and grand total."""
    return sales.breakdown(load(spark, data_dir, "purchase_items"))


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return sales.abc_classes(load(spark, data_dir, "purchase_items"))


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line amounts, per category and overall."""
    return sales.line_quantiles(load(spark, data_dir, "purchase_items"))


def customer_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's order count, spend, first and last order dates, and recency."""
    return customers.summary(load(spark, data_dir, "purchases"), as_of)


def lapsed_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 180
) -> DataFrame:
    """Find customers whose last order is more than ``days`` old, for win-back campaigns."""
    return customers.lapsed(load(spark, data_dir, "purchases"), as_of, days)


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per customer by first-order month and cohort age."""
    return customers.cohort_revenue(load(spark, data_dir, "purchases"))


def repurchase_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate new customers' time to repurchase, accounting for right-censoring."""
    return customers.repurchase_survival(load(spark, data_dir, "purchases"), as_of)


def brand_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most purchased brand and its share of their branded order lines."""
    return customers.brand_loyalty(
        *load_all(spark, data_dir, "purchases", "purchase_items")
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Find product pairs frequently bought together, with support, confidence and lift."""
    items = load(spark, data_dir, "purchase_items")
    pairs = find_frequent_pairs(
        items.selectExpr("order_id AS basket", "product_id AS item"), min_orders
    )
    return pairs.withColumnsRenamed(
        {"a": "product_a", "b": "product_b", "together": "pair_orders"}
    )


def frequent_brand_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 5, min_support: float = 0.005
) -> DataFrame:
    """Find frequent itemsets of brands, of any size, treating each order as a basket."""
    items = load(spark, data_dir, "purchase_items")
    basket_items = items.selectExpr("order_id AS basket", "brand AS item")
    return find_frequent_itemsets(basket_items, min_orders, min_support).selectExpr(
        "array_join(items, '|') AS brands",
        "size(items) AS set_size",
        "baskets",
        "support",
    )
