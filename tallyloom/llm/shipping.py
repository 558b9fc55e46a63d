"""Make the library importable on executors in sessions started without ``--py-files``."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from tallyloom.sources.folders import TemporaryFolder
from tallyloom.sources.scratch import shared_root


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to current and future executors via the shared folder."""
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = TemporaryFolder(spark, shared_root(spark))
    archive_name = f"{folder.name}.zip"
    folder.publish_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.uri_of(archive_name))
