"""File operations that the DataFrame API lacks, for any file system that Spark can access."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def is_folder(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.getFileStatus(path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        filesystem, path = self._resolve()
        return filesystem.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(path)
        )

    def read_text(self) -> str:
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, content: str | bytes) -> None:
        """Create or overwrite this file."""
        filesystem, path = self._resolve()
        stream = filesystem.create(path, True)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def create(self, content: str | bytes) -> bool:
        """Create this file atomically by renaming a temporary file. Return False if it already exists."""
        filesystem, path = self._resolve()
        temp_suffix = f".{uuid.uuid4().hex}.draft"
        Location(self.spark, self.path + temp_suffix).write(content)
        return not filesystem.exists(path) and filesystem.rename(
            path.suffix(temp_suffix), path
        )

    def new_subfolder(self, prefix: str) -> "OwnedFolder":
        """Return a uniquely named subfolder without creating it."""
        return OwnedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)


class OwnedFolder(Location):
    """A folder that the current run created and populated, and can therefore safely delete."""

    def remove(self) -> None:
        filesystem, path = self._resolve()
        filesystem.delete(path, True)

    def remove_at_exit(self) -> None:
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)
