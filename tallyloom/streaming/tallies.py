"""Persistent counts that stay exact with late or duplicate rows.

A watermark bounds a query's state by dropping late data. When no data may be dropped, the state is
stored in tables instead. Each batch reads only the state it affects and writes only its own
changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.periods import day_of, epoch, seconds_between
from tallyloom.operators.distinct import count_bits, bitmap_bit_mask, bitmap_word_index
from tallyloom.session import using_settings
from tallyloom.sources.scratch import MaterializedTable, cached_on_disk
from tallyloom.sources.versioned import Batch, VersionedTable

# Filters on timestamp_ntz aren't pushed down to Parquet, so the window start is also stored as
# epoch seconds in ``second``.
_SEEN_SCHEMA = "day date, window_start timestamp_ntz, second bigint, kind string, word bigint, bits bigint"
_WORD_GROUP_KEYS = ["day", "window_start", "second", "kind", "word"]
_WORD_JOIN_KEYS = ["window_start", "kind", "word"]
# Lets adaptive query execution coalesce the partitions of a small batch's cached bitmap words.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


class SeenIds:
    """Deduplication state: the ids seen in each window, stored as 64-bit bitmap words.

    Events must have ``window_start``, ``kind`` and ``id`` columns, which together form the
    deduplication key.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, _SEEN_SCHEMA, partition_by="day", gather=True
        )

    def add(self, events: DataFrame, batch: Batch) -> "NewIds":
        """Record and return previously unseen ids. Retrying a batch returns the same result."""
        if not self._table.has(batch):
            # Compact first so that this batch's append is the table's latest version.
            self._table.compact(_merge_bitmaps)
            with (
                using_settings(events.sparkSession, _CACHE_SETTINGS),
                cached_on_disk(_pack_bitmaps(events)) as words,
            ):
                self._table.append(self._unseen_words(words), batch)
        return NewIds(self._table)

    def _unseen_words(self, words: DataFrame) -> DataFrame:
        """Clear the bits of ids already stored. Only days with a partition need comparing."""
        bounds = (
            agg_fn(column) for column in ("second", "word") for agg_fn in (F.min, F.max)
        )
        days, min_second, max_second, min_word, max_word = words.agg(
            F.collect_set("day"), *bounds
        ).first()
        stored_days = self._table.partitions().intersection(days)
        if not stored_days:
            return words
        in_range = F.col("second").between(min_second, max_second) & F.col(
            "word"
        ).between(min_word, max_word)
        seen = (
            self._table.read(stored_days)
            .filter(in_range)
            .withColumnRenamed("bits", "seen")
        )
        on_stored_day = F.col("day").isNotNull() & F.col("day").isin(stored_days)
        return (
            seen.unionByName(words.filter(on_stored_day), allowMissingColumns=True)
            .groupBy(*_WORD_GROUP_KEYS)
            .agg(F.expr("bit_or(bits) & ~coalesce(bit_or(seen), 0) AS bits"))
            .filter("bits != 0")
            .unionByName(words.filter(~on_stored_day))
        )


class NewIds:
    """The ids first seen in one batch, and the ``days`` their windows fall on."""

    def __init__(self, table: VersionedTable):
        self._words = table.written_in(table.version)
        self.days = table.partitions(written_in=table.version)

    def counts(self, **kinds: str) -> DataFrame:
        """Count new ids of each given kind, per ``day`` and ``window_start`` with any new id."""
        bits_by_name = {
            name: F.when(F.col("kind") == kind, F.col("bits"))
            for name, kind in kinds.items()
        }
        windows = self._words.groupBy("day", "window_start")
        return windows.agg(
            *(count_bits(bits).alias(name) for name, bits in bits_by_name.items())
        )

    def among(self, events: DataFrame) -> DataFrame:
        """Return the distinct events whose ids were first seen in this batch."""
        new_words = self._words.withColumnRenamed("bits", "new")
        joined = new_words.join(_with_bit_position(events.distinct()), _WORD_JOIN_KEYS)
        return joined.filter("bits & new != 0").select(*events.columns)


def _merge_bitmaps(words: DataFrame) -> DataFrame:
    return words.groupBy(*_WORD_GROUP_KEYS).agg(F.bit_or("bits").alias("bits"))


def _pack_bitmaps(events: DataFrame) -> DataFrame:
    """Pack ids into one row per bitmap word. Day and second are derived per word, not per event."""
    indexed = _with_bit_position(events.filter("id IS NOT NULL"))
    words = indexed.groupBy(*_WORD_JOIN_KEYS).agg(F.bit_or("bits").alias("bits"))
    window_cols = {
        "day": day_of("window_start"),
        "second": seconds_between(epoch(), "window_start"),
    }
    return words.withColumns(window_cols)


def _with_bit_position(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {"word": bitmap_word_index("id"), "bits": bitmap_bit_mask("id")}
    )


def union_with_sign(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union both DataFrames, with a ``sign`` of -1 for old rows and 1 for new rows."""
    return old_df.withColumn("sign", F.lit(-1)).unionByName(
        new_df.withColumn("sign", F.lit(1))
    )


def adjust_totals(
    totals: VersionedTable, keys: Sequence[str], changelog: DataFrame, batch: Batch
) -> None:
    """Add each changelog row to the totals or subtract it, according to its ``sign``.

    Only partitions whose totals change are rewritten. The first non-key column is the group's row
    count, and groups with no remaining rows are deleted.
    """
    if totals.has(batch):
        return
    measures = [name for name in totals.schema.names if name not in keys]
    signed_sums = (
        F.expr(f"sum(if(sign < 0, -{name}, {name})) AS {name}") for name in measures
    )
    has_changed = " OR ".join(f"{name} != 0" for name in measures)
    with MaterializedTable(
        changelog.groupBy(*keys).agg(*signed_sums).filter(has_changed)
    ) as changes:
        affected_partitions = totals.partitions_of(changes)
        merged = merge_totals(totals.read(affected_partitions), changes, keys)
        totals.replace_partitions(
            merged.filter(F.col(measures[0]) > 0), batch, clear=affected_partitions
        )


def merge_totals(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum each non-key column of ``changes`` across both DataFrames, grouped by ``keys``."""
    sums = (F.sum(name).alias(name) for name in changes.columns if name not in keys)
    return stored.select(*changes.columns).union(changes).groupBy(*keys).agg(*sums)
