"""Arithmetic helpers that keep monetary amounts exact and return null for undefined results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName, as_column

MONEY_SUM_TYPE = "decimal(38,2)"


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def relative_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the change as a fraction of ``previous``, or null if ``previous`` is null or zero."""
    return ratio(current, previous) - 1


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate: return the sum of the non-null values, or 0 if there are none."""
    return zero_if_null(F.sum(value))


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact sum of the non-null amounts, or 0 if there are none."""
    return sum_or_zero(amount).cast(MONEY_SUM_TYPE)


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate: divide the exact sum by the count. ``avg`` adds only four decimal places."""
    return ratio(F.sum(value), F.count(value))


def log1p_clipped(value: ColumnOrName) -> Column:
    """Return ``ln(1 + value)``, treating null and negative values as 0."""
    return F.log1p(F.greatest(as_column(value).cast("double"), F.lit(0.0)))
