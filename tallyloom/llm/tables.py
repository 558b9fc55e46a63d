"""Load corpus tables. Each is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.llm.shipping import ship_library
from tallyloom.sources.formats import read_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "url_labels": "url string, blocked boolean",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """A table under its declared schema, in a session made ready to run the operators on it."""
    ship_library(spark)
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return read_table(spark, f"{data_dir}/{table_name}.parquet", schema=schema)
