"""Exact distinct counts of integer ids, using bitmaps to reduce shuffle volume.

Event ids are almost all unique, so ``count_distinct`` gains nothing from map-side aggregation and
shuffles the whole log. However, ids are assigned sequentially and logs are stored roughly in id
order. Packing 64 consecutive ids into one bitmap word lets a task merge up to 64 rows into one
before the shuffle. Sparse ids cost about the same as with ``count_distinct``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName
from tallyloom.functions.numbers import sum_or_zero

# An aggregate that can merge its own partial results, such as ``min`` or ``sum``, and its input.
MergeableAggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]

TIME_SPAN_AGGREGATES: Mapping[str, MergeableAggregate] = {
    "first_ts": (F.min, "ts"),
    "last_ts": (F.max, "ts"),
}


def bitmap_word_index(id_column: str) -> Column:
    """Return the index of the 64-bit word that holds the id."""
    return F.shiftright(id_column, 6)


def bitmap_bit_mask(id_column: str) -> Column:
    """Return the id's bit mask within its word, to be merged with ``bit_or``."""
    return F.expr(f"shiftleft(1L, cast({id_column} & 63 AS int))")


def count_bits(bitmap: ColumnOrName) -> Column:
    """Return an aggregate that counts the set bits (ids) in merged bitmap words."""
    return sum_or_zero(F.bit_count(bitmap))


def count_distinct_events(
    events: DataFrame,
    id_column: str,
    by: Sequence[str],
    conditions: Mapping[str, str],
    also: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Count the distinct ids per group among the rows that match each SQL condition.

    The aggregates in ``also`` run over all input rows, including duplicates.
    """
    also = also or {}
    bitmaps = (
        events.withColumn("_bit", bitmap_bit_mask(id_column))
        .groupBy(*by, bitmap_word_index(id_column))
        .agg(
            *(
                F.expr(f"bit_or(if({sql}, _bit, 0)) AS {name}")
                for name, sql in conditions.items()
            ),
            *(agg_func(value).alias(name) for name, (agg_func, value) in also.items()),
        )
    )
    return bitmaps.groupBy(*by).agg(
        *(count_bits(name).alias(name) for name in conditions),
        *(agg_func(name).alias(name) for name, (agg_func, _) in also.items()),
    )


def count_distinct_ids(
    df: DataFrame, by: Sequence[ColumnOrName], **ids: ColumnOrName
) -> DataFrame:
    """Count the distinct non-null values of each of ``ids`` per group, in a single scan.

    This is ``count_distinct_events`` for multiple id columns. For a conditional count, pass
    ``when(condition, id)``.
    """
    stacked = df.select(
        *by, F.posexplode(F.array(*ids.values())).alias("_measure", "_id")
    )
    group_columns = stacked.columns[: len(by)]
    bitmaps = stacked.groupBy(*group_columns, "_measure", bitmap_word_index("_id")).agg(
        F.bit_or(bitmap_bit_mask("_id")).alias("_bits")
    )
    counts = [
        count_bits(F.expr(f"if(_measure = {index}, _bits, NULL)")).alias(name)
        for index, name in enumerate(ids)
    ]
    return bitmaps.groupBy(*group_columns).agg(*counts)
