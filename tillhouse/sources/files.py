"""Folder operations on the cluster's configured file system: local, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. ``folder / "name"`` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _locate(self, name: str = ""):
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(f"{self.path}/{name}")
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def qualified_path(self) -> str:
        """Return the fully qualified URI, which resolves to the same folder from any application."""
        file_system, hadoop_path = self._locate()
        return file_system.makeQualified(hadoop_path).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        file_system, hadoop_path = self._locate(name)
        return file_system.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, hadoop_path = self._locate()
        if not file_system.exists(hadoop_path):
            return []
        # Fetch one string to avoid a Py4J call per path, since a streaming table gains thousands of entries a day.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(hadoop_path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, hadoop_path = self._locate()
        file_system.mkdirs(hadoop_path)

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. It must not already exist."""
        file_system, hadoop_path = self._locate()
        if file_system.exists(hadoop_path):
            raise FileExistsError(self.path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        file_system, hadoop_path = self._locate(name)
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        file_system, temp_path = self._locate(f"{name}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not file_system.rename(temp_path, self._locate(name)[1]):
            raise OSError(f"could not write {self.path}/{name}")
