"""Directory operations that Spark's readers and writers lack, for any Hadoop file system."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._file_system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        if not self._file_system.exists(self._path):
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def contains(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return self._file_system.exists(self._path.suffix(f"/{relative_path}"))

    def size_of(self, relative_path: str) -> int:
        """Return the total size in bytes of the files under ``relative_path``."""
        return self._file_system.getContentSummary(
            self._path.suffix(f"/{relative_path}")
        ).getLength()
