"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the directory's fully qualified URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        statuses = (
            self._files.listStatus(self._path) if self._files.exists(self._path) else []
        )
        if not statuses:
            return []
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Serialize the listing as "{dir/a,dir/b}" to fetch it in one Py4J call instead of several per entry.
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)
        return [entry[:-1] for entry in listing.split(f"{paths[0].getParent()}/")[1:]]

    def create_empty(self, name: str) -> None:
        """Create an empty file, creating the directory if needed. Fails if the file already exists."""
        self._files.create(self._apache.hadoop.fs.Path(self._path, name), False).close()
