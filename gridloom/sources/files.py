"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A path on the cluster's storage. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._locate()
        return file_system.getContentSummary(path).getLength()

    def create(self) -> None:
        file_system, path = self._locate()
        file_system.mkdirs(path)

    def add_file(self, name: str, text: str = "") -> None:
        """Create a small text file. Fails instead of overwriting if the file already exists."""
        file_system, path = (self / name)._locate()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
