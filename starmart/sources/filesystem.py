"""Small-file access to any file system that Spark can read, using the session's Hadoop configuration."""

from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _resolve(self, name: str):
        return self._path_class(self.path(name))

    def create(self) -> None:
        self._fs.mkdirs(self._resolve(""))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self, subfolder: str) -> list[str]:
        statuses = (
            self._fs.listStatus(self._resolve(subfolder))
            if self.exists(subfolder)
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder to its final name, which must not already exist."""
        if self.exists(name) or not self._fs.rename(
            self._resolve(temp_name), self._resolve(name)
        ):
            raise FileExistsError(self.path(name))

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)


class FreshFolder(Folder):
    """A uniquely named folder owned by this run. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._resolve(""))
        self._fs.delete(self._resolve(""), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._resolve(""))


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the path format used by ``Folder.location`` and Spark's readers."""
    parts = urlsplit(uri)
    host = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{host}{unquote(parts.path)}"
