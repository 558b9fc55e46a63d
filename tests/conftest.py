import pytest

from tallyloom.operators.skew import ROWS_PER_SAMPLE_KEY
from tallyloom.session import build_session, using_settings
from tests.awkward import make_edge_case_tables
from tests.support import write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Disable compression so shuffle bytes reflect rows per task, even for identical rows.
        "spark.shuffle.compress": "false",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.ui.showConsoleProgress": "false",
        # This zone has a DST transition within the logs' date range, which must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tallyloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def finely_sliced(spark):
    """Raise the sampling rate so that even tiny groups are treated as hot keys."""
    with using_settings(spark, {ROWS_PER_SAMPLE_KEY: "2"}):
        yield


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("empty"))
