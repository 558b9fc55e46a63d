import pytest

from tallyloom import catalog, cli
from tests.llm.corpus import corpus_sql
from tests.support import assert_rows, sample_data

JOBS = catalog.get_package_jobs("tallyloom.llm")
SQL = catalog.get_reference_sql(JOBS)


@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(spark, name):
    data_dir = sample_data("sf0.01")
    assert_rows(JOBS[name](spark, data_dir), corpus_sql(data_dir, SQL[name]))


def test_cli_runs_corpus_job(spark, tmp_path):
    options = [
        "--data-dir",
        sample_data("sf0.001"),
        "--k",
        "2",
        "--save",
        f"{tmp_path}/found",
    ]
    cli.main(["nearest_vectors", *options], JOBS)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/found").select("rank").distinct(), [(1,), (2,)]
    )
