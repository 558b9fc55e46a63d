"""Deduplication of the order export, and its reconciliation against the order lines.

Order lines have no key: identical lines are separate scans, so they are not deduplicated.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import MONEY_SUM_TYPE, sum_money
from tallyloom.operators.dedupe import drop_duplicates_by_id


def distinct_orders(purchases: DataFrame) -> DataFrame:
    return drop_duplicates_by_id(
        purchases, "order_id", "customer_id", "order_date", "amount"
    )


def customer_orders(purchases: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return deduplicated orders with a customer id, up to and including ``as_of`` if given."""
    orders = distinct_orders(purchases).filter("customer_id IS NOT NULL")
    return orders.filter(F.col("order_date") <= as_of) if as_of else orders


def reconcile(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Return every order in either source with its reconciliation ``status``.

    The status is the first that applies of ``no_order``, ``no_lines``, ``missing_amount``,
    ``mismatch`` and ``matched``. Aggregating the union of both sources takes one shuffle, whereas
    deduplicating orders, summing lines and joining would take three.
    """
    headers = purchases.withColumnRenamed("amount", "order_amount")
    lines = items.selectExpr("order_id", "amount", "is_returned", "true AS is_line")
    orders = (
        headers.unionByName(lines, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("customer_id", "order_date", "order_amount")
            ),
            F.count("is_line").alias("line_count"),
            sum_money("amount").alias("line_amount"),
            sum_money(F.expr("if(is_returned, amount, 0)")).alias("returned_amount"),
            F.count("amount").alias("priced_lines"),
        )
    )
    status = """CASE WHEN order_date IS NULL THEN 'no_order'
                     WHEN line_count = 0 THEN 'no_lines'
                     WHEN order_amount IS NULL OR priced_lines < line_count THEN 'missing_amount'
                     WHEN order_amount != line_amount THEN 'mismatch'
                     ELSE 'matched' END"""
    difference = (
        "if(status IN ('mismatch', 'matched'), order_amount - line_amount, NULL)"
    )
    return (
        orders.withColumn("status", F.expr(status))
        .withColumn("difference", F.expr(difference).cast(MONEY_SUM_TYPE))
        .drop("priced_lines")
    )
