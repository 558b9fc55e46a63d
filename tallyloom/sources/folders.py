"""Directory operations on any Spark-supported file system, using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. ``folder / name`` returns the path of a child."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri_of(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._files.makeQualified(self._entry(name)).toUri().toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted, non-hidden entry names, or ``[]`` if it doesn't exist."""
        if not self.has(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        )
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def require_absent(self, *names: str) -> None:
        """Raise ``FileExistsError`` if any of the outputs exists, so that a job can fail fast."""
        if existing_paths := [self / name for name in names if self.has(name)]:
            raise FileExistsError(f"will not overwrite {', '.join(existing_paths)}")

    def make(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination exists."""
        self.require_absent(new_name)
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def _entry(self, name: str):
        return self._hadoop_path(self / name)


class NewFolder(Folder):
    """A uniquely named directory under ``parent``, owned exclusively by the current run.

    This is the only kind of directory that the library deletes from.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, name: str = "") -> None:
        """Recursively delete an entry, or the whole directory if no name is given."""
        self._files.cancelDeleteOnExit(self._entry(name))
        self._files.delete(self._entry(name), True)


class TemporaryFolder(NewFolder):
    """A temporary directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "temporary")
        self.make("")
        self._files.deleteOnExit(self._entry(""))
