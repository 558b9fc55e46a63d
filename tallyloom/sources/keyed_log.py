"""An append-only log, bucketed and sorted so that key lookups skip most of the data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.sources.schemas import INTEGER, build_schema
from tallyloom.sources.versioned import Batch, VersionedTable

# IDs are sequential, so most of a batch's keys fall into a few ranges of 2**_RUN_BITS values.
_RUN_BITS = 16
_BUCKETS = 1024


def bucket_of(key: str) -> Column:
    """Return the bucket for an integer key. Keys in the same range share a bucket."""
    return F.pmod(F.hash(F.shiftright(key, _RUN_BITS)), F.lit(_BUCKETS))


class KeyedLog:
    """A versioned table, partitioned by the bucket of an integer ``key`` and sorted by that key.

    ``deduplicate`` drops redundant rows from any subset of the log. It runs on every write,
    including compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        deduplicate: Callable[[DataFrame], DataFrame],
        compact_every: int,
    ):
        bucketed_schema = StructType([*schema, *build_schema(bucket=INTEGER)])
        self._table = VersionedTable(
            spark, path, bucketed_schema, partition_by="bucket"
        )
        self._key = key
        self._merge = deduplicate
        self._compact_every = compact_every

    def matching(self, df: DataFrame) -> DataFrame:
        """Return stored rows whose key is in ``df``, pruning the scan by bucket and key range."""
        key = self._key
        buckets, min_key, max_key = df.agg(
            F.collect_set(bucket_of(key)), F.min(key), F.max(key)
        ).first()
        pruned_df = (
            self._table.read(buckets)
            .filter(F.col(key).between(min_key, max_key))
            .drop("bucket")
        )
        return pruned_df.join(df.select(key).distinct(), key, "semi")

    def start_with(self, df: DataFrame) -> None:
        self._table.start_with(self._arranged(df))

    def add(self, df: DataFrame, batch: Batch | None = None) -> None:
        self._table.append(self._arranged(df), batch)
        self._table.compact(self._arranged, self._compact_every)

    def _arranged(self, df: DataFrame) -> DataFrame:
        bucketed_df = self._merge(df.drop("bucket")).withColumn(
            "bucket", bucket_of(self._key)
        )
        return bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", self._key
        )
