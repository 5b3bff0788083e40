"""Directory operations on Spark's configured file system: HDFS, an object store or local disk."""

from pyspark.sql import SparkSession


class Folder:
    """Wrapper around Hadoop ``FileSystem`` for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._root = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._created = False

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        ]

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._root)

    def modified_at(self) -> int | None:
        """Return when an entry was last added or removed (epoch ms); None for a missing folder."""
        status = self._files.getFileStatus(self._root) if self.exists() else None
        return status and status.getModificationTime()

    def n_bytes(self) -> int:
        """Return the total size of the folder's contents in bytes."""
        return self._files.getContentSummary(self._root).getLength()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._root.suffix(f"/{name}"))

    def mark(self, name: str) -> None:
        """Write an empty marker file, creating the folder if needed."""
        self._files.create(self._root.suffix(f"/{name}")).close()

    def create(self, temporary: bool = False) -> None:
        """Create the folder, which must not exist. If temporary, delete it on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._root)
        self._created = True
        if temporary:
            self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder recursively. Only the instance that created it may do so."""
        if not self._created:
            raise PermissionError(f"{self.path} was not created by this run")
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
        self._created = False
