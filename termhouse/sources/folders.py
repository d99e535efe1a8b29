"""Small-file I/O and directory listings on the session's configured file system."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry, for Spark readers and writers."""
        return f"{self.location}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, for non-Hadoop clients."""
        return (
            self._files.makeQualified(self._hadoop_path(name)).toUri().toASCIIString()
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._hadoop_path(name))

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, in sorted order."""
        statuses = self._files.listStatus(self._hadoop_path(name))
        return sorted(status.getPath().getName() for status in statuses)

    def subfolders(self, name: str) -> list[str]:
        """List the subdirectories of ``name`` as paths relative to this directory.

        Returns an empty list if ``name`` does not exist.
        """
        statuses = (
            self._files.listStatus(self._hadoop_path(name)) if self.exists(name) else []
        )
        subdirs = (
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        return sorted(f"{name}/{subdir}" for subdir in subdirs)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._hadoop_path(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new UTF-8 file atomically."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._hadoop_path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``FileExistsError`` if the target exists or the rename fails."""
        source = self._hadoop_path(name)
        target = self._hadoop_path(new_name)
        if self.exists(new_name) or not self._files.rename(source, target):
            raise FileExistsError(self.path(new_name))

    def remove(self, name: str) -> None:
        """Delete a file or directory recursively."""
        self._files.delete(self._hadoop_path(name), True)

    def _hadoop_path(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))
