"""Directory operations on any file system that Spark supports: local, HDFS or an object store."""

from pyspark.sql import SparkSession


class Storage:
    """Hadoop FileSystem wrapper for metadata operations. All data I/O goes through Spark."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(root).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory, or 0 if it does not exist."""
        if not self.exists(path):
            return 0
        return self._files.getContentSummary(self._path(path)).getLength()

    def subfolders(self, folder: str) -> list[str]:
        """List the names of direct, non-hidden subdirectories. Empty if ``folder`` is missing."""
        if not self.exists(folder):
            return []
        entries = self._files.listStatus(self._path(folder))
        names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
        return sorted(filter(_is_visible, names))

    def any_entry(self, folder: str) -> str | None:
        """Return the path of any non-hidden entry, or ``None``, without a full directory listing."""
        if not self.exists(folder):
            return None
        entries = self._files.listStatusIterator(self._path(folder))
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if _is_visible(name):
                return f"{folder}/{name}"
        return None

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory."""
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def write_marker(self, path: str, text: str = "") -> None:
        """Write a marker file to record that a step has completed."""
        stream = self._files.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_marker(self, path: str) -> str | None:
        """Return the contents of a marker file, or ``None`` if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
