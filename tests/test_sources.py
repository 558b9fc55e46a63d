from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tallyloom.session import using_settings
from tallyloom.sources import scratch
from tallyloom.sources.formats import FORMATS, read_table, write_table
from tallyloom.sources.tables import SchemaMismatch, load_validated
from tallyloom.sources.versioned import Batch, VersionedTable
from tests.support import (
    arrow_table,
    assert_rows,
    frame,
    collect_sorted_rows,
    write_data,
)

SPECIAL_CHARS = ' ",\\\t\r\n#N\u0000\ufeff\u2028'
TEXTS = st.none() | st.text(SPECIAL_CHARS, max_size=6) | st.text(max_size=9)
RECORDS = st.tuples(
    TEXTS,
    st.none() | st.decimals(-(10**15), 10**15, places=2),
    st.none() | st.dates(date(1700, 1, 1)),
    st.none() | st.datetimes(datetime(1700, 1, 1)),
    TEXTS,
)


@pytest.mark.parametrize("fmt", FORMATS)
@settings(max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate])
@given(records=st.lists(RECORDS, min_size=40, max_size=60))
def test_formats_round_trip(spark, tmp_path_factory, fmt, records):
    df = frame(
        spark, "a string, b decimal(18,2), c date, d timestamp_ntz, e string", records
    )
    assert_rows(write_table(df, f"{tmp_path_factory.mktemp(fmt)}/out", fmt), records)


def test_csv_round_trips_special_characters(spark, tmp_path):
    texts = [
        None,
        *(
            "".join(chars)
            for n in range(4)
            for chars in product(SPECIAL_CHARS, repeat=n)
        ),
    ]
    records = [(text, text, text) for text in texts]
    df = frame(spark, "first string, middle string, last string", records)
    assert_rows(write_table(df, f"{tmp_path}/out", "csv"), records)


def test_write_table_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(1), str(tmp_path))


def test_text_formats_require_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="declared schema"):
        read_table(spark, str(tmp_path), "csv")


@pytest.mark.parametrize("statistics", [True, False])
def test_validation_rejects_nulls_in_non_nullable_columns(spark, tmp_path, statistics):
    orders = arrow_table(
        "purchases", [{"order_id": 1}, {"order_id": 2, "order_date": "2024-01-01"}]
    )
    pq.write_table(orders, tmp_path / "purchases.parquet", write_statistics=statistics)
    with pytest.raises(
        SchemaMismatch, match="^purchases: order_date is null in 1 rows$"
    ):
        load_validated(spark, str(tmp_path), "purchases")


def test_validation_detects_missing_columns_and_type_mismatches(spark, tmp_path):
    orders = arrow_table("purchases", []).rename_columns(
        ["order_id", "amount", "order_date", "x"]
    )
    pq.write_table(orders, tmp_path / "purchases.parquet")
    with pytest.raises(
        SchemaMismatch, match="customer_id is missing.*amount is bigint"
    ):
        load_validated(spark, str(tmp_path), "purchases")


def test_validation_detects_missing_column_in_versioned_table(spark, tmp_path):
    orders = frame(spark, "order_id long, order_date date, amount decimal(18,2)", [])
    VersionedTable(spark, f"{tmp_path}/purchases", orders.schema).append(orders)
    with pytest.raises(SchemaMismatch, match="customer_id is missing"):
        load_validated(spark, str(tmp_path), "purchases")


def test_validation_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    load_validated(spark, write_data(tmp_path), "purchases")
    assert spark.conf.getAll == original_conf


def test_settings_are_restored_after_error(spark):
    with pytest.raises(KeyError), using_settings(
        spark, {"spark.sql.shuffle.partitions": "99"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") != "99"


def test_materialized_table_stays_in_checkpoint_dir_until_released(spark):
    table = scratch.MaterializedTable(spark.range(5))
    files = [Path(uri.removeprefix("file://")) for uri in table.rows.inputFiles()]
    assert table.rows.count() == 5
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )
    table.release()
    assert files and not any(file.exists() for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=context))


class TestVersionedTable:
    SCHEMA = "id int, part int, text string"

    @pytest.fixture
    def rows(self, spark):
        return lambda *records: frame(spark, self.SCHEMA, records)

    @pytest.fixture
    def table(self, spark, tmp_path, rows):
        table = VersionedTable(spark, str(tmp_path), self.SCHEMA, partition_by="part")
        table.append(rows((1, 1, "a"), (2, -2, "b"), (3, None, "c")), Batch("load", 5))
        return table

    def test_reopen_restores_layout_and_committed_batches(
        self, spark, tmp_path, table, rows
    ):
        for i in range(4):
            table.append(rows((10 + i, 1, "d")))
        reopened = VersionedTable(spark, str(tmp_path))
        assert (reopened.version, reopened.finished_batches()) == (
            5,
            [Batch("load", 5)],
        )
        assert reopened.partitions() == {1, -2, None}
        assert collect_sorted_rows(reopened.read()) == collect_sorted_rows(table.read())
        assert collect_sorted_rows(reopened.written_in(3)) == [(11, 1, "d")]

    def test_skips_already_committed_batches(self, table, rows):
        table.append(rows((4, 1, "d")), Batch("load", 5))
        table.replace(rows(), Batch("load", 4))
        assert table.read().count() == 3

    def test_upsert_rewrites_only_affected_partitions(self, table, rows):
        files = table.read([-2]).inputFiles()
        table.upsert(rows((3, None, "changed"), (4, 1, "new")), ["id"])
        assert_rows(
            table.read(),
            [(1, 1, "a"), (2, -2, "b"), (3, None, "changed"), (4, 1, "new")],
        )
        assert table.read([-2]).inputFiles() == files

    def test_readers_have_snapshot_isolation(self, table, rows):
        snapshot = table.read()
        table.replace_partitions(rows((9, 1, "z")), clear=[None])
        assert_rows(table.read(), [(9, 1, "z"), (2, -2, "b")])
        assert snapshot.count() == 3
        assert len(table.unused_folders()) == 2

    def test_failed_write_leaves_table_unchanged(self, spark, tmp_path, table):
        failing_df = spark.range(9).selectExpr(
            "id", "1 AS part", "string(1 DIV (id - 5)) AS text"
        )
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            table.replace(failing_df)
        assert VersionedTable(spark, str(tmp_path)).read().count() == 3

    def test_rejects_concurrent_write(self, spark, tmp_path, table, rows):
        VersionedTable(spark, str(tmp_path)).append(rows((4, 1, "d")))
        with pytest.raises(FileExistsError):
            table.append(rows((5, 1, "e")))
