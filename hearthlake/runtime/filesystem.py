"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can access."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in `glob(pattern)`, if any, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def files_under(self, directory: str) -> list[str]:
        """List all files under a directory recursively, sorted by path."""
        iterator = self._fs.listFiles(self._path(directory), True)
        paths = []
        while iterator.hasNext():
            paths.append(iterator.next().getPath().toString())
        return sorted(paths)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode("utf-8"))

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if the path already exists."""
        final_path = self._path(path)
        temp_path = self._path(final_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(path)

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Only used on scratch directories, by the run that created them."""
        self._fs.delete(self._path(directory), True)
