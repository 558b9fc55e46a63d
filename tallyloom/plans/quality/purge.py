"""Purge erased accounts from stored tables. A user id counts as erased if it has no profile."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.hashing import fingerprint
from tallyloom.functions.periods import day_of
from tallyloom.operators.lookup import join_lookup
from tallyloom.sources.scratch import MaterializedTable
from tallyloom.sources.tables import EVENT_DATE
from tallyloom.sources.versioned import Batch, VersionedTable


@dataclass(frozen=True)
class PersonalDataSpec:
    """The timestamp column (``moment``) and user id columns of a table to purge.

    A row is deleted if its ``owner`` is erased. An erased ``mentioned`` id is only set to null.
    """

    moment: str
    owner: str
    mentioned: str | None = None

    def people(self) -> dict[str, str]:
        return {"owner": self.owner} | (
            {"mentioned": self.mentioned} if self.mentioned else {}
        )


PERSONAL_DATA_SPECS = {
    "feed_actions": PersonalDataSpec("ts", "user_id"),
    "messages": PersonalDataSpec("ts", "sender_id", "receiver_id"),
    "posts": PersonalDataSpec("published_at", "author_id"),
}
REPORT_SCHEMA = """table_name string, row_date date, rows_before bigint, rows_deleted bigint,
    rows_masked bigint, rows_after bigint, erased_users bigint"""


def open_or_create_daily_table(name: str, df: DataFrame, path: str) -> VersionedTable:
    """Open the date-partitioned table at ``path``, initializing it from ``df`` if it is new."""
    dated = df.withColumn(EVENT_DATE, day_of(PERSONAL_DATA_SPECS[name].moment))
    table = VersionedTable(df.sparkSession, path, dated.schema, EVENT_DATE, gather=True)
    table.start_with(dated)
    return table


def purge(
    tables: Mapping[str, VersionedTable], profiles: DataFrame, report_path: str
) -> DataFrame:
    """Rewrite only the date partitions containing erased ids, and report counts per table and day.

    The report is written first, so an interrupted run resumes the same purge with the same counts.
    Superseded files are deleted if this run wrote them; ``unused_folders`` lists any others.
    """
    batch = Batch(f"purge {profiles.agg(fingerprint(['user_id'])).first()[0]}")
    report = VersionedTable(profiles.sparkSession, report_path, REPORT_SCHEMA)
    ids_per_table = (
        table.read().select(
            F.explode(F.array(*PERSONAL_DATA_SPECS[name].people().values())).alias(
                "user_id"
            )
        )
        for name, table in tables.items()
    )
    referenced_ids = reduce(DataFrame.union, ids_per_table).dropna().distinct()
    with MaterializedTable(
        referenced_ids.join(profiles, "user_id", "anti")
    ) as erased_ids:
        counts = (
            _count_purged_rows(name, _mark_erased_ids(name, t.read(), erased_ids))
            for name, t in tables.items()
        )
        report.replace(reduce(DataFrame.union, counts), batch)
        affected_partitions = report.read().filter("erased_users > 0").collect()
        for name, table in tables.items():
            dates = [
                row.row_date for row in affected_partitions if row.table_name == name
            ]
            retained = _mark_erased_ids(name, table.read(dates), erased_ids).filter(
                "erased_owner IS NULL"
            )
            if mentioned_col := PERSONAL_DATA_SPECS[name].mentioned:
                retained = retained.withColumn(
                    mentioned_col, F.nullif(mentioned_col, "erased_mentioned")
                )
            table.replace_partitions(retained, batch, clear=dates)
            table.remove_own_unused()
    return report.read()


def _mark_erased_ids(name: str, df: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Add ``erased_owner`` and ``erased_mentioned``: the user id if erased, otherwise null."""
    if not PERSONAL_DATA_SPECS[name].mentioned:
        df = df.withColumn("erased_mentioned", F.lit(None).cast("long"))
    for role, user_col in PERSONAL_DATA_SPECS[name].people().items():
        lookup = erased_ids.selectExpr(
            f"user_id AS {role}", f"user_id AS erased_{role}"
        )
        keyed = df.withColumn(role, F.col(user_col))
        df = join_lookup(keyed, lookup, role, PERSONAL_DATA_SPECS[name].moment, "left")
    return df


def _count_purged_rows(name: str, marked: DataFrame) -> DataFrame:
    """Count deleted, masked and remaining rows, and distinct erased users, per day.

    Rows are counted once, under their owner. Mentioned ids are stacked with a zero count, so they
    contribute only to ``erased_users``.
    """
    counts = marked.groupBy(EVENT_DATE, "erased_owner", "erased_mentioned").count()
    is_masked = F.expr("erased_owner IS NULL AND erased_mentioned IS NOT NULL")
    return (
        counts.selectExpr(
            "*", "stack(2, erased_owner, count, erased_mentioned, 0L) AS (erased, n)"
        )
        .groupBy(F.lit(name).alias("table_name"), F.col(EVENT_DATE).alias("row_date"))
        .agg(
            F.expr("sum(n) AS rows_before"),
            F.expr("sum(if(erased_owner IS NULL, 0, n)) AS rows_deleted"),
            F.sum(F.when(is_masked, F.col("n")).otherwise(0)).alias("rows_masked"),
            F.expr("sum(if(erased_owner IS NULL, n, 0)) AS rows_after"),
            F.count_distinct("erased").alias("erased_users"),
        )
    )
