"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )

    def make_folder(self, directory: str) -> None:
        if not self._system.mkdirs(self._path(directory)):
            raise OSError(f"Could not create {directory}")

    def make_temporary_folder(self, directory: str) -> None:
        """Create a directory that is deleted on application exit. Raise if it already exists."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self.make_folder(directory)
        self._system.deleteOnExit(self._path(directory))

    def remove_temporary_folder(self, directory: str) -> None:
        """Immediately delete a directory created by ``make_temporary_folder``. Raise for any other path."""
        if not self._system.cancelDeleteOnExit(self._path(directory)):
            raise PermissionError(
                f"{directory} is not a temporary folder of this application"
            )
        self._system.delete(self._path(directory), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def commit_text(self, path: str, text: str) -> None:
        """Atomically create a text file for use as a commit marker."""
        temp_path = f"{path}.draft"
        self.write_text(temp_path, text)
        self.move(temp_path, path)
