import pytest

from tallyloom.llm.shipping import ship_library
from tallyloom.operators.lookup import BROADCAST_BYTES_KEY
from tallyloom.operators.skew import ROWS_PER_SAMPLE_KEY
from tallyloom.session import using_settings


@pytest.fixture(scope="session")
def spark(spark):
    ship_library(spark)
    return spark


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the code paths used for large tables."""
    settings = {
        BROADCAST_BYTES_KEY: "0",
        ROWS_PER_SAMPLE_KEY: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with using_settings(spark, settings):
        yield
