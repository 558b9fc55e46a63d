"""Customer segmentation by recency, frequency and monetary value (RFM), each scored from 1 to 5."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.quantiles import exact_quantiles
from tallyloom.plans.purchases.customers import summary

MEASURES = ["recency_days", "order_count", "spend"]
QUINTILES = [0.2, 0.4, 0.6, 0.8]


def compute_rfm_measures(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days since last order, order count and spend."""
    customers = summary(purchases, as_of).withColumnRenamed(
        "days_since_last", "recency_days"
    )
    return customers.select("customer_id", *MEASURES)


def quintile_boundaries(customers: DataFrame) -> DataFrame:
    """Return exact quintile boundaries as twelve rows of ``measure``, ``q`` and ``value``."""
    unpivoted = customers.unpivot([], MEASURES, "measure", "amount")
    return exact_quantiles(unpivoted, "amount", QUINTILES, ["measure"])


def score(customers: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Score customers against quintile boundaries, which may come from an earlier run. 5 is best.

    A value's quintile is 1 plus the number of boundaries strictly below it, so equal values get
    the same score.
    """
    boundary_rows = boundaries.collect()

    def assign_quintile(measure: str) -> Column:
        # Without this cast, Spark would round the boundary to whole cents for the comparison.
        value = F.col(measure).cast(boundaries.schema["value"].dataType)
        comparisons = (
            value > row.value for row in boundary_rows if row.measure == measure
        )
        return sum((is_above.cast("int") for is_above in comparisons), F.lit(1))

    scores = {
        "r_score": 6 - assign_quintile("recency_days"),
        "f_score": assign_quintile("order_count"),
        "m_score": assign_quintile("spend"),
    }
    return customers.withColumns(scores).withColumn("rfm_segment", F.concat(*scores))
