"""Hadoop FileSystem helpers for small files and folders. Nothing in this module deletes data."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark supports. All names are relative to ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names of the entries in a subfolder."""
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        self._files.mkdirs(self._at(new_name).getParent())
        if self.has(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise RuntimeError(
                f"another writer changed {self.path}; {new_name} was not written"
            )
