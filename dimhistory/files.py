"""Small-file operations on any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. File names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._to_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._to_path(f"{self.root}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._to_path(self.root)).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path(name)) if self.exists(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._to_path(self.root)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._path(name)
        temp_path = self._to_path(target_path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.root}/{name}")


class ScratchFolder(Folder):
    """A randomly named temporary folder, the only kind that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._to_path(self.root), True)
