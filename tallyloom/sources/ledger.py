"""Exactly-once loading of raw lines into multiple tables.

There are no atomic commits across tables, so a load first records the outcome for each new line in
a single ledger table. Each target table then applies the pending ledger versions independently.
If a run is interrupted at any point, the next run completes it.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.versioned import Batch, VersionedTable


def filter_new_lines(lines: DataFrame, ledger: VersionedTable) -> DataFrame:
    """Return the lines whose ``line_id`` is not yet in the ledger.

    Line IDs increase in arrival order, so the lower bound lets the scan skip older ledger files.
    """
    recent_entries = ledger.read().filter(
        F.col("line_id") >= lines.agg(F.min("line_id")).scalar()
    )
    return lines.join(recent_entries, "line_id", "left_anti")


def iter_pending_batches(
    ledger: VersionedTable, target: VersionedTable
) -> Iterator[tuple[DataFrame, Batch]]:
    """Yield ``(df, batch)`` for each ledger version not yet applied to ``target``, oldest first."""
    for version in range(1, ledger.version + 1):
        if not target.has(batch := Batch("ledger", version)):
            yield ledger.written_in(version), batch
