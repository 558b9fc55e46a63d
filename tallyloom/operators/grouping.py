"""Run multiple aggregations over the same keys with a single shuffle."""

from collections.abc import Callable, Sequence
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import shuffle_partitions

_BUCKETS_PER_PARTITION = 16
# As in Spark's skew join rule, a hot bucket must exceed a multiple of the median and a minimum size.
_HOT_FACTOR = 5
_MIN_HOT_ROWS = 1000


def aggregate_with_single_shuffle(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, whose steps each group by ``keys`` and optionally by other columns.

    When most groups are tiny, each step would reshuffle nearly all rows, so the input is
    repartitioned by key once instead. To avoid sending a hot key to a single task, rows are first
    counted per hash bucket. Hot buckets use each step's own shuffle, with map-side aggregation.

    The count runs eagerly, reads only the keys and affects only partitioning. Hot buckets require
    an extra scan, so the input must be deterministic.
    """
    num_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(num_buckets)
    )
    threshold = max(_HOT_FACTOR * median_size, _MIN_HOT_ROWS)
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
    return aggregate(df.filter(~is_hot).repartition(*keys)).unionByName(
        aggregate(df.filter(is_hot))
    )
