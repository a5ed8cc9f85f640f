"""A minimal wrapper around the Hadoop FileSystem API, for any storage that Spark supports."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves consistently across machines and libraries."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )

    def touch(self, name: str) -> None:
        """Write an empty file to the folder, creating the folder if needed."""
        self._file_system.create(self._path.suffix(f"/{name}"), True).close()

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
