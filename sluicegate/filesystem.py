"""File operations used by tables and sources, on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def count(self, folder: str) -> int:
        """Return the number of entries in ``folder``."""
        return len(self._fs.listStatus(self._path(folder)))

    def qualified(self, path: str) -> str:
        """Return ``path`` qualified with its scheme and authority, as file scans report it."""
        return self._fs.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> str:
        """Create a folder if it is missing, and return its full URI."""
        folder = self._fs.makeQualified(self._path(path))
        self._fs.mkdirs(folder)
        return folder.toUri().toString()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file. Fails if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, source: str, destination: str) -> None:
        """Move a file or folder. Fails if the destination already exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._fs.rename(self._path(source), self._path(destination)):
            raise OSError(f"Could not rename {source} to {destination}")

    def delete(self, path: str) -> None:
        """Recursively delete a temporary file or folder created by this run."""
        self._fs.delete(self._path(path), True)
