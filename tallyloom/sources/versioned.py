"""Versioned Parquet tables with atomic commits for batch and streaming writes.

An in-place overwrite loses rows if the job fails midway, and an append duplicates them if the job
is rerun. Instead, each write goes to a new directory and only becomes visible once a small
manifest, written last, lists that directory as part of the table::

    data/write=<level>-<id>/[<partition>=<value>/]part-*.parquet
    versions/<number>.json

The level is the number of times a directory's rows have been compacted. Files are never
overwritten. A table supports one writer at a time and any number of concurrent readers.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallyloom.functions.hashing import fingerprint
from tallyloom.sources.folders import Folder, NewFolder
from tallyloom.sources.formats import write_files

PartitionValue = date | int | None
COMPACT_EVERY = 16


class Batch(NamedTuple):
    """An idempotency key for a write. Batch numbers must increase monotonically per source."""

    source: str
    number: int = 0


class VersionedTable:
    """A table with atomic commits, optionally partitioned by one date or integer column.

    ``schema`` and ``partition_by`` only apply to new tables; existing ones use their manifest.
    ``gather`` is passed to ``write_files``, and ``version`` is the number of commits so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
        gather: bool = False,
    ):
        self._spark, self._gather = spark, gather
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        self._own_writes: list[NewFolder] = []
        self.version = self._latest_version()
        if self.version:
            self._state = self._state_at(self.version)
        elif schema is None:
            raise FileNotFoundError(f"there is no table at {path}")
        else:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            metadata = {"schema": schema.jsonValue(), "partition_by": partition_by}
            self._state = {**metadata, "folders": [], "batches": {}}
        self.schema = StructType.fromJson(self._state["schema"])
        self.partition_by = self._state["partition_by"]

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        folders = self._state["folders"]
        if partitions is not None:
            partition_names = set(map(_partition_name, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_names
            ]
        return self._scan(folders)

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written in the given version."""
        return self._scan(self._folders_written_in(version))

    def has(self, batch: Batch) -> bool:
        """Return whether the batch has already been committed."""
        last_committed = self._state["batches"]
        return (
            batch.source in last_committed
            and batch.number <= last_committed[batch.source]
        )

    def finished_batches(self) -> list[Batch]:
        """Return the last committed batch for each source."""
        return [Batch(*entry) for entry in self._state["batches"].items()]

    def partitions(self, written_in: int | None = None) -> set[PartitionValue]:
        """Return the non-empty partitions, or those written in version ``written_in``."""
        folders = (
            self._folders_written_in(written_in)
            if written_in
            else self._state["folders"]
        )
        is_date_partitioned = self.schema[self.partition_by].dataType == DateType()
        parse = date.fromisoformat if is_date_partitioned else int
        names = set(map(_parse_partition_value, folders))
        return {
            None if name == _partition_name(None) else parse(name) for name in names
        }

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def start_with(self, df: DataFrame) -> None:
        """Seed the table once. Raises ``FileExistsError`` if it was initialized with other data."""
        batch = Batch(f"start {df.agg(fingerprint(df.columns)).first()[0]}")
        if self.version and not self.has(batch):
            raise FileExistsError(f"{self._data.path} was started from other rows")
        self.append(df, batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self._change(df, batch, lambda new_folders: self._state["folders"])

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Replace the entire table with ``df``."""
        self._change(df, batch, lambda new_folders: [])

    def replace_partitions(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        clear: Iterable[PartitionValue] = (),
    ) -> None:
        """Replace only the partitions that are present in ``df`` or listed in ``clear``."""

        def get_retained_folders(new_folders: list[str]) -> list[str]:
            replaced = {
                *map(_parse_partition_value, new_folders),
                *map(_partition_name, clear),
            }
            return [
                f
                for f in self._state["folders"]
                if _parse_partition_value(f) not in replaced
            ]

        self._change(df, batch, get_retained_folders)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Update the rows that match on non-null ``keys`` and insert the rest.

        Only the partitions present in ``df`` are rewritten, so a key must not change partition.
        ``df`` is evaluated more than once; cache it if it is expensive to compute.
        """
        existing_df = self.read(self.partitions_of(df) if self.partition_by else None)
        unchanged_df = existing_df.join(df, list(keys), "left_anti")
        self.replace_partitions(unchanged_df.unionByName(df), batch)

    def compact(
        self, merge: Callable[[DataFrame], DataFrame], threshold: int = COMPACT_EVERY
    ) -> None:
        """Compact a partition's same-level directories with ``merge`` once there are ``threshold``.

        A row is therefore only rewritten each time its partition grows by that factor.
        """
        for level in sorted(set(map(_parse_compaction_level, self._state["folders"]))):
            level_folders = [
                folder
                for folder in self._state["folders"]
                if _parse_compaction_level(folder) == level
            ]
            counts = Counter(map(_parse_partition_value, level_folders))
            if to_compact := [
                folder
                for folder in level_folders
                if counts[_parse_partition_value(folder)] >= threshold
            ]:
                retained_folders = sorted(set(self._state["folders"]) - set(to_compact))
                self._publish(
                    retained_folders
                    + self._write(merge(self._scan(to_compact)), level + 1),
                    None,
                )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by superseded or aborted writes, for retention cleanup.

        They are safe to delete when no writer is active and no reader is using an older version.
        """
        all_folders = (
            f
            for write_name in self._data.names_in("")
            for f in self._folders_in(write_name)
        )
        active_folders = set(self._state["folders"])
        return [
            self._data / folder
            for folder in all_folders
            if folder not in active_folders
        ]

    def remove_own_unused(self) -> None:
        """Delete only the orphaned directories written by this instance."""
        active_folders = set(self._state["folders"])
        for write_folder in self._own_writes:
            for folder in set(self._folders_in(write_folder.name)) - active_folders:
                write_folder.remove(folder.partition("/")[2])

    def _change(
        self,
        df: DataFrame,
        batch: Batch | None,
        get_retained_folders: Callable[[list[str]], list[str]],
    ) -> None:
        """Write ``df`` and commit it with the retained directories, skipping committed batches."""
        if not (batch and self.has(batch)):
            new_folders = self._write(df, level=0)
            self._publish(get_retained_folders(new_folders) + new_folders, batch)

    def _write(self, df: DataFrame, level: int) -> list[str]:
        self._own_writes.append(
            write_folder := NewFolder(self._spark, self._data.path, f"write={level}")
        )
        partition_by = [self.partition_by] if self.partition_by else []
        df = df.select(*self.schema.names).to(self.schema.toNullable())
        write_files(
            df, write_folder.path, partition_by=partition_by, gather=self._gather
        )
        return self._folders_in(write_folder.name)

    def _publish(self, folders: list[str], batch: Batch | None) -> None:
        batches = self._state["batches"] | dict([batch] if batch else [])
        state = {**self._state, "folders": folders, "batches": batches}
        self._versions.publish_text(
            f"{self.version + 1}.json", json.dumps(state, indent=1)
        )
        self.version, self._state = self.version + 1, state

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self._spark.range(1).select(*null_columns).limit(0)
        schema = StructType([*self.schema, StructField("write", StringType())])
        reader = self._spark.read.schema(schema).option("basePath", self._data.path)
        return reader.parquet(*(self._data / f for f in folders)).select(
            *self.schema.names
        )

    def _folders_in(self, write_name: str) -> list[str]:
        if not self.partition_by:
            return [write_name]
        return [
            f"{write_name}/{partition}" for partition in self._data.names_in(write_name)
        ]

    def _folders_written_in(self, version: int) -> list[str]:
        previous_folders = (
            set(self._state_at(version - 1)["folders"]) if version > 1 else set()
        )
        return [
            folder
            for folder in self._state_at(version)["folders"]
            if folder not in previous_folders
        ]

    def _state_at(self, version: int) -> dict:
        return json.loads(self._versions.read_text(f"{version}.json"))

    def _latest_version(self) -> int:
        """Find the latest version. Versions are consecutive, so exponential search avoids a listing."""
        version, step = 0, 1
        while step:
            if self._versions.has(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _partition_name(value: PartitionValue) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def _parse_partition_value(folder: str) -> str:
    """Return the partition value in a directory path, or an empty string if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


def _parse_compaction_level(folder: str) -> int:
    level, separator, _ = folder.partition("/")[0].removeprefix("write=").partition("-")
    return int(level) if separator else 0
