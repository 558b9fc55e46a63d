"""Operators on time series that are already aggregated to one row per series and period.

Series length is bounded by the calendar regardless of log size, so window functions are safe here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName
from tallyloom.functions.periods import Grain, add_periods, periods_between


def get_period_bounds(df: DataFrame, period: ColumnOrName) -> tuple[Column, Column]:
    """Return the first and last period as scalar subqueries, usable in any other DataFrame."""
    return df.agg(F.min(period)).scalar(), df.agg(F.max(period)).scalar()


def latest_period(period: ColumnOrName) -> Column:
    """Return the latest period across all rows.

    Uses an unpartitioned window, so the table's size must be bounded by the calendar.
    """
    return F.max(period).over(Window.partitionBy())


def fill_calendar(
    series: DataFrame,
    period: str,
    grain: Grain,
    by: Sequence[str] = (),
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add the missing periods of each series, with 0 in all columns but ``by`` and ``period``.

    Each series is filled from ``first`` to ``last``, which must cover all of its rows. The bounds
    default to the series' own first and last period.
    """
    series_window = Window.partitionBy(*by).orderBy(period)
    start = F.col(period) if first is None else first
    end = F.col(period) if last is None else last
    with_adjacent_periods = series.withColumns(
        {
            "_previous": F.lag(period).over(series_window),
            "_next": F.lead(period).over(series_window),
        }
    ).withColumns({"_first": start, "_last": end})
    # Each row generates the missing periods after it; the first row also fills the leading gap.
    offsets = F.sequence(
        F.when(
            F.col("_previous").isNull(), periods_between(period, "_first", grain)
        ).otherwise(0),
        F.coalesce(
            periods_between(period, "_next", grain) - 1,
            periods_between(period, "_last", grain),
        ),
    )
    value_columns = [name for name in series.columns if name not in (*by, period)]
    zero_fill_exprs = {
        name: F.expr(f"if(_offset = 0, `{name}`, 0)") for name in value_columns
    }
    return (
        with_adjacent_periods.withColumn("_offset", F.explode(offsets))
        .withColumns({period: add_periods(period, "_offset", grain), **zero_fill_exprs})
        .select(*series.columns)
    )


def lag_by_periods(
    value: ColumnOrName, periods: int, period_number: Column, by: Sequence[str] = ()
) -> Column:
    """Return the value ``periods`` calendar periods earlier, or null if that period has no row."""
    lag_window = (
        Window.partitionBy(*by).orderBy(period_number).rangeBetween(-periods, -periods)
    )
    return F.max(value).over(lag_window)


def with_iqr_bounds(
    series: DataFrame,
    column: str,
    date_column: ColumnOrName,
    by: Sequence[ColumnOrName] = (),
    days: int = 7,
    k: float = 1.5,
) -> DataFrame:
    """Flag daily outliers using the exact quartiles of the preceding ``days`` days.

    Adds ``lower_bound`` (Q1 - ``k`` * IQR), ``upper_bound`` (Q3 + ``k`` * IQR) and ``is_anomaly``.
    All three are null unless every day in the trailing window has a value.
    """
    trailing_window = (
        Window.partitionBy(*by)
        .orderBy(F.unix_date(date_column))
        .rangeBetween(-days, -1)
    )
    history = F.sort_array(
        F.collect_list(F.col(column).cast("double")).over(trailing_window)
    )

    def quartile(q: float) -> Column:
        index, fraction = divmod(q * (days - 1), 1)
        lower, upper = (
            F.get("_history", int(i)) for i in (index, min(index + 1, days - 1))
        )
        return F.when(F.size("_history") == days, lower + (upper - lower) * fraction)

    return (
        series.withColumn("_history", history)
        .withColumns({"_q1": quartile(0.25), "_q3": quartile(0.75)})
        .withColumn("lower_bound", F.expr(f"_q1 - {k}D * (_q3 - _q1)"))
        .withColumn("upper_bound", F.expr(f"_q3 + {k}D * (_q3 - _q1)"))
        .withColumn(
            "is_anomaly", F.expr(f"`{column}` NOT BETWEEN lower_bound AND upper_bound")
        )
        .drop("_history", "_q1", "_q3")
    )
