"""Exact quantiles for groups of any size.

``percentile`` holds all of a group's values in one task's memory. This module instead counts the
frequency of each value, derives its positions from a cumulative sum, and selects only the one or
two values at the quantile's position.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ordered import fold_ordered, total
from tallyloom.sources.scratch import store


def rank_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct ``value``, to be aggregated with ``quantile``.

    ``frequency`` is the value's row count and ``below`` counts the group's rows with a smaller
    value. ``size`` and ``value_sum`` are the count and sum of the group's non-null values. Null
    also gets a row, so that all-null groups are preserved, but it does not occupy a position.
    """
    value_counts = df.groupBy(*by, F.col(column).alias("value")).agg(
        F.count("*").alias("frequency")
    )
    non_null_count = total(F.expr("if(value IS NULL, 0, frequency)"))
    group_totals = {
        "size": non_null_count,
        "value_sum": total(F.expr("value * frequency")),
    }
    return fold_ordered(
        store(value_counts),
        by,
        ["value"],
        before={"below": non_null_count},
        overall=group_totals,
    )


def quantile(q: float) -> Column:
    """Aggregate ``rank_values`` output to the value at zero-based position ``q * (size - 1)``.

    Fractional positions use linear interpolation, which is exact for integers and decimals.
    """
    if not 0 <= q <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {q}")
    position = f"({Decimal(str(q)):f}BD * (size - 1))"

    def value_at(index: str) -> str:
        return f"max(if(below <= {index} AND {index} < below + frequency, value, NULL))"

    lower = value_at(f"floor({position})")
    upper = value_at(f"ceil({position})")
    return F.expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and quantile, with columns ``q`` and ``value``."""
    quantile_structs = [
        F.struct(F.lit(float(q)).alias("q"), quantile(q).alias("value"))
        for q in probabilities
    ]
    per_group = (
        rank_values(df, column, by)
        .groupBy(*by)
        .agg(F.array(*quantile_structs).alias("found"))
    )
    return per_group.select(*by, F.inline("found"))
