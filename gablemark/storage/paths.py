"""Path utilities for any Hadoop-compatible file system, used for the few small files that jobs manage directly."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or directory path, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know the session's default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def children(self) -> list[str]:
        """Return sorted entry names, excluding hidden and marker files. Empty if the directory does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file, which must not exist yet. Readers never see a partial write."""
        file_system, path = self._resolve()
        _, temp_path = SharedPath(
            self.spark, f"{self.uri.rpartition('/')[0]}/_{uuid4().hex}"
        )._resolve()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(self.uri)

    def create_temporary_folder(self) -> Callable[[], None]:
        """Create this directory, which must not exist yet, and return a cleanup callback that deletes it.

        If the callback is never called, the directory is deleted on application exit.
        """
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(self.uri)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

        def cleanup() -> None:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)

        return cleanup

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
