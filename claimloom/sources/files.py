"""File operations that the DataFrame API lacks, for any Hadoop file system available to the session."""

from urllib.parse import unquote

from pyspark.sql import SparkSession


def path_of(uri: str) -> str:
    """Normalize a file URI reported by Spark to the form that ``SharedPath.uri`` returns and readers accept."""
    return unquote(uri).replace(":///", ":/", 1)


class SharedPath:
    """A path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_unused(self) -> bool:
        """Return whether the path is missing or an empty directory."""
        return (
            not self.exists()
            or not self._files.listStatusIterator(self._path).hasNext()
        )

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def discard(self) -> None:
        """Delete the path recursively. Use only on paths created by this run."""
        self._files.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Delete the path when the application exits. Use only on paths just created by this run."""
        self._files.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
