"""Deduplication operators. Both collapse duplicates on the map side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName


def drop_duplicates_by_id(
    df: DataFrame, id_column: str, *columns: ColumnOrName, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per id with the given columns. Rows that share an id must be identical.

    Pass a subset of the columns as ``sort_by`` to deduplicate by sorting instead of hashing.
    This saves memory when the next step in the same task already needs that sort order.
    """
    selected = df.select(id_column, *columns)
    if not sort_by:
        return selected.distinct()
    window = Window.partitionBy(*sort_by, *selected.drop(*sort_by).columns).orderBy(
        id_column
    )
    return (
        selected.withColumn("_copy", F.row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def dedupe(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    last: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key ordered by ``order_by``, or the last if ``last`` is set.

    Null is a valid key. The remaining columns break ties, so the result is independent of input
    order. ``count_as`` names an optional column holding the number of input rows per key.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    agg_func = F.max if last else F.min
    count_columns = [count_as] if count_as else []
    deduped = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_row"),
        *(F.count("*").alias(name) for name in count_columns),
    )
    return deduped.select(*keys, "_row.*", *count_columns).select(
        *df.columns, *count_columns
    )
