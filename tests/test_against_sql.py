"""Compare every job that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tallyloom import catalog
from tallyloom.operators.lookup import BROADCAST_BYTES_KEY
from tallyloom.operators.skew import ROWS_PER_SAMPLE_KEY
from tests.support import assert_matches_sql, sample_data

JOBS = catalog.jobs()
SQL = catalog.get_reference_sql()

# Jobs that return rows for empty input or handle it in a separate code path.
NOTABLE_WHEN_EMPTY = [
    "column_profile",
    "orphan_key_audit",
    "table_round_trip",
    "order_amount_histogram",
    "sales_breakdown",
    "product_catalog",
    "channel_payback",
    "erased_user_purge",
    "contact_components",
    "basket_pairs",
    "app_log_ingest",
    "site_ab_readout",
    "ab_sample_ratio_check",
    "ab_funnel",
    "ab_rank_test",
    "ab_independence_test",
    "ab_cuped_test",
    "ab_quantile_effects",
    "ab_aa_check",
    "stream_feed_engagement",
]
CASES = [(dataset, name) for dataset in ("awkward", "sample") for name in SQL]
CASES += [("empty", name) for name in NOTABLE_WHEN_EMPTY]


def assert_plan_excludes(df: DataFrame, *nodes: str) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in nodes if node in plan]


@pytest.fixture(scope="module")
def checked_writes():
    """Check the physical plan of every write, since a job's final plan may be just a scan."""
    original_save = DataFrameWriter.save

    def check_and_save(writer: DataFrameWriter, path: str) -> None:
        assert_plan_excludes(writer._df, "Cartesian", "NestedLoop", "BatchEvalPython")
        original_save(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "save", check_and_save)
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_data, empty_data, checked_writes):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""
    data_dirs = {
        "awkward": awkward_data,
        "sample": sample_data("sf0.01"),
        "empty": empty_data,
    }

    def compare(tables: str, name: str) -> None:
        session = spark.newSession()
        if tables == "awkward":
            # Force this small dataset through the code paths meant for large tables.
            session.conf.set(ROWS_PER_SAMPLE_KEY, "2")
            session.conf.set(BROADCAST_BYTES_KEY, "0")
        result = JOBS[name](session, data_dirs[tables])
        assert_plan_excludes(result, "Cartesian", "NestedLoop", "EvalPython")
        assert_matches_sql(result, data_dirs[tables], SQL[name])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, name", CASES)
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
