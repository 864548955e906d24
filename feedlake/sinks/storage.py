"""File operations that DataFrame writers do not provide, for any file system Spark is configured to access."""

from collections.abc import Iterator
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def glob_as_regex(spark: SparkSession, glob: str) -> str:
    """Convert ``glob`` to an anchored regular expression that matches the same names as Spark's file sources."""
    pattern = (
        getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern").compile(glob).pattern()
    )
    return rf"(?s)\A(?:{pattern})\z"


class Location:
    """A path on a Hadoop-compatible file system: HDFS, an object store or a shared mount."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, with its scheme and no relative segments."""
        return self._files.makeQualified(self._path).toString()

    def size_and_time(self) -> tuple[int | None, int | None]:
        """Return the file's size in bytes and modification time in epoch milliseconds; both None if unavailable."""
        try:
            status = self._files.getFileStatus(self._path)
        except Py4JJavaError:
            return None, None
        return status.getLen(), status.getModificationTime()

    def can_be_read(self) -> bool:
        """Check whether the file is readable by opening it and attempting to read the first byte."""
        try:
            with closing(self._files.open(self._path)) as stream:
                stream.read()
        except Py4JJavaError:
            return False
        return True

    def matches(self) -> Iterator[str]:
        """Return the paths matching this glob pattern in descending name order, fetched lazily from the JVM."""
        statuses = self._files.globStatus(self._path) or []
        return (
            statuses[index].getPath().toString()
            for index in reversed(range(len(statuses)))
        )

    def files(self) -> Iterator[str]:
        """Recursively list the files under this folder, including empty files."""
        statuses = self._files.listFiles(self._path, True)
        while statuses.hasNext():
            yield statuses.next().getPath().toString()

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(".draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not publish {self._path}")

    def create_temporary_folder(
        self, outlives_application: bool = False
    ) -> "TemporaryFolder":
        """Create this folder, which must not exist. It is deleted on exit unless ``outlives_application`` is set."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self._path} as a new folder")
        if not outlives_application:
            self._files.deleteOnExit(self._path)
        return TemporaryFolder(self._files, self._path)


class TemporaryFolder:
    """A folder created by this application. The library never deletes any other folders."""

    def __init__(self, file_system, path):
        self._files, self._path = file_system, path
        self.uri = path.toString()

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
