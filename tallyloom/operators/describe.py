"""Exploratory statistics: column profiles, distributions, histograms and cross-tabulations."""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio, sum_or_zero
from tallyloom.operators.quantiles import quantile, rank_values
from tallyloom.session import shuffle_partitions, using_settings
from tallyloom.sources.scratch import store

# A profiling task uses about 100 bytes per distinct value, and every cell may be distinct.
_CELLS_PER_TASK = 2**21
# Repartitioning is worth the shuffle once a partition exceeds this multiple of _CELLS_PER_TASK.
_MAX_SKEW_FACTOR = 4


def union_with_labels(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union tables with the same columns, prepending a column with each table's name."""
    labelled = (
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Eagerly compute and materialize exact row, null and distinct counts for each column.

    Rows are counted first so that the number of tasks scales with the table and task size stays
    bounded, both before and after the shuffle. The values are then read in a single scan.
    """
    spark = df.sparkSession
    dtypes = {name: dict(df.dtypes)[name] for name in columns or df.columns}
    num_tasks = max(
        math.ceil(df.count() * len(dtypes) / _CELLS_PER_TASK), shuffle_partitions(spark)
    )
    # Unlike repartitioning by value, these settings preserve map-side aggregation.
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_tasks),
        # AQE coalesces partitions by compressed size, about a tenth of their in-memory size.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    with using_settings(spark, settings):
        # Some inputs aren't splittable, such as a file with a single huge row group.
        if _max_partition_rows(df) * len(dtypes) > _MAX_SKEW_FACTOR * _CELLS_PER_TASK:
            df = df.repartition(num_tasks)
        return store(_profile_columns(df, dtypes))


def _max_partition_rows(df: DataFrame) -> int:
    return (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] or 0
    )


def _profile_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Profile the columns listed in ``dtypes``.

    The columns are unpivoted into one slot column per data type, so values are compared without
    casting and the shuffled rows stay narrow regardless of the table's width.
    """
    slot_types = list(dict.fromkeys(dtypes.values()))
    stack_args = [
        arg
        for index, (name, dtype) in enumerate(dtypes.items())
        for arg in [
            str(index),
            *(
                f"`{name}`" if slot_type == dtype else "NULL"
                for slot_type in slot_types
            ),
        ]
    ]
    slot_names = [f"slot_{index}" for index in range(len(slot_types))]
    stacked = df.selectExpr(f"stack({len(dtypes)}, {', '.join(stack_args)})")
    value_counts = stacked.toDF("id", *slot_names).groupBy("id", *slot_names).count()

    # Add a placeholder row per column so that an empty table reports zero counts.
    column_ids = df.sparkSession.range(len(dtypes), numPartitions=1)
    is_null = F.expr(" AND ".join(f"{slot} IS NULL" for slot in slot_names))
    return (
        value_counts.unionByName(column_ids, allowMissingColumns=True)
        .groupBy(F.lit(list(dtypes))[F.col("id").cast("int")].alias("column_name"))
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )


def describe_distribution(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, exact quartiles and max per group."""
    ranked = rank_values(df, column, by).withColumn("mean", ratio("value_sum", "size"))
    sum_of_squares = F.expr("sum(frequency * pow(double(value) - mean, 2))")
    count = F.coalesce(F.max("size"), F.lit(0))
    return ranked.groupBy(*by).agg(
        count.alias("count"),
        F.max("mean").alias("mean"),
        F.sqrt(ratio(sum_of_squares, count - 1)).alias("stddev"),
        F.min("value").alias("min"),
        *(quantile(n / 4).cast("double").alias(f"q{n}") for n in (1, 2, 3)),
        F.max("value").alias("max"),
    )


def histogram(
    df: DataFrame, column: str, low: int | Decimal, high: int | Decimal, num_bins: int
) -> DataFrame:
    """Count the non-null values in each of ``num_bins`` equal-width bins, including empty bins.

    ``lower_edge`` is inclusive and ``upper_edge`` is exclusive. Bin 0 holds values below ``low``
    and bin ``num_bins + 1`` holds values at or above ``high``; their unbounded edges are null.
    """
    if num_bins < 1 or high <= low:
        raise ValueError(
            "a histogram needs at least one bin and a high edge above its low one"
        )
    value = F.col(column)
    bin_number = F.col("bin_number")
    # Decimal arithmetic keeps a value that lies exactly on an edge in the upper bin.
    decimal_sql = f"cast(`{column}` AS decimal(30, 10))"
    in_range_bin = F.expr(
        f"(({decimal_sql} - {low}) * {num_bins}) DIV {high - low} + 1"
    )
    bin_expr = (
        F.when(value < low, 0).when(value >= high, num_bins + 1).otherwise(in_range_bin)
    )
    binned = df.filter(value.isNotNull()).select(
        bin_expr.alias("id"), value.alias("value")
    )
    all_bins = df.sparkSession.range(num_bins + 2, numPartitions=1)

    def bin_edge(index: Column) -> Column:
        return F.lit(Decimal(low)) + index * F.lit(Decimal(high - low)) / num_bins

    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(F.col("id").cast("int").alias("bin_number"))
        .agg(F.count("value").alias("count"))
        .select(
            bin_number,
            F.when(bin_number > 0, bin_edge(bin_number - 1)).alias("lower_edge"),
            F.when(bin_number <= num_bins, bin_edge(bin_number)).alias("upper_edge"),
            "count",
        )
    )


def crosstab(
    df: DataFrame,
    row: str,
    column: str,
    values: Mapping[object, str],
    other: str = "other",
    missing: str = "missing",
) -> DataFrame:
    """Build a contingency table. ``values`` maps expected ``column`` values to output column names.

    Unexpected values are counted under ``other`` and nulls under ``missing``, so the cells sum to
    the input row count.
    """
    pivot_col = F.col(column)
    return df.groupBy(row).agg(
        *(F.count_if(pivot_col == value).alias(name) for value, name in values.items()),
        F.count_if(pivot_col.isNotNull() & ~pivot_col.isin(list(values))).alias(other),
        F.count_if(pivot_col.isNull()).alias(missing),
    )
