"""File operations using the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._storage.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._storage.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._storage.listStatus(self._location)
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._storage.createNewFile((self / name)._location)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return (self / name).exists()

    def move_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not exist."""
        if target.exists() or not self._storage.rename(
            self._location, target._location
        ):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created in this run."""
        self._storage.delete(self._location, True)

    @cached_property
    def _location(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _storage(self):
        return self._location.getFileSystem(self._spark._jsc.hadoopConfiguration())
