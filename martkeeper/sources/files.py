"""Basic file operations on any file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._to_path(self.path)).toString()

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it doesn't exist."""
        hadoop_path = self._to_path(self.path)
        if not self._system.exists(hadoop_path):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(hadoop_path)
        ]

    def holds(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")


class TempFolderManager(Folder):
    """Allocates unique subdirectories and, on cleanup, deletes only those it allocated."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._made: list[str] = []

    def new(self) -> str:
        name = uuid4().hex
        self._made.append(name)
        return f"{self.uri()}/{name}"

    def remove_own(self) -> None:
        while self._made:
            self._system.delete(self._child(self._made.pop()), True)
