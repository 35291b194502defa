"""Hadoop file system helpers for the few operations that the DataFrame API does not cover."""

import re
import uuid

from pyspark.sql import SparkSession

# Value for a file stream's maxFileAge. By default, files over a week older than the newest file are ignored.
UNLIMITED_FILE_AGE = "36500d"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or folder, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def qualified(self) -> str:
        """The absolute path, with its scheme."""
        return self._system.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The absolute path as a percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def matches(self) -> list[str]:
        """Expand the path as a glob and return the matching files and folders."""
        return [
            entry.getPath().toString()
            for entry in self._system.globStatus(self._path) or []
        ]

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_prefix, other_prefix = (
            location.qualified.rstrip("/") + "/" for location in (self, other)
        )
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def subfolders(self) -> list[str]:
        """Return the sorted subfolder names, or an empty list if this folder does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A uniquely named folder created under ``parent``. This is the only ``Location`` that supports deletion.

    As a context manager, it returns its path on entry and deletes the folder on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)
        self.make_folder()

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
