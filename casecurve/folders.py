"""Lightweight file operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the session's Hadoop configuration. Intended for metadata, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI. Needed for catalogs, which resolve relative paths against the warehouse."""
        return self._fs.makeQualified(self._root).toString()

    @property
    def local_path(self) -> str | None:
        """The local path for use outside Spark, or ``None`` if the folder is not on the local file system."""
        return (
            self._root.toUri().getPath()
            if self._fs.getUri().getScheme() == "file"
            else None
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``year=*/month=*``."""
        return sorted(
            _relative_path(status, pattern)
            for status in self._fs.globStatus(self._child(pattern)) or []
        )

    def find_last(self, pattern: str) -> str | None:
        """Return the last path that ``find`` would return, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._child(pattern))
        return (
            _relative_path(statuses[len(statuses) - 1], pattern) if statuses else None
        )

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file that matches a glob pattern."""
        return [
            status.getLen()
            for status in self._fs.globStatus(self._child(pattern)) or []
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Write a UTF-8 file with the same guarantees as ``create``."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Never overwrites an existing file."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        with closing(self._fs.create(self._child(temp_name), False)) as stream:
            stream.write(content)
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Never overwrites an existing target."""
        source = self._child(name)
        target = self._child(new_name)
        if self._fs.exists(target) or not self._fs.rename(source, target):
            error_type = FileExistsError if self._fs.exists(target) else OSError
            raise error_type(f"Could not move {name} to {new_name} in {self.path}")

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")


class RunFolder(HadoopFolder):
    """A uniquely named folder that this run creates under ``parent``. Deletes are limited to these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._root)

    def remove_part(self, name: str) -> None:
        """Delete a file or subfolder of this folder."""
        self._fs.delete(self._child(name), True)


class TemporaryFolder(RunFolder):
    """A ``RunFolder`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder immediately, for long-running applications that cannot wait until exit."""
        self._fs.cancelDeleteOnExit(self._root)
        self._fs.delete(self._root, True)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given a URI from ``DataFrame.inputFiles``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )


def parquet_rows(spark: SparkSession, uri: str) -> int:
    """Return the row count from a Parquet file's footer, given a URI from ``DataFrame.inputFiles``.

    Returns 0 if the footer is unreadable, leaving the scan to decide whether that is an error.
    """
    parquet = spark._jvm.org.apache.parquet
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    input_file = parquet.hadoop.util.HadoopInputFile.fromPath(path, hadoop_conf)
    try:
        reader = parquet.hadoop.ParquetFileReader.open(
            input_file, parquet.HadoopReadOptions.builder(hadoop_conf).build()
        )
    except Py4JJavaError:
        return 0
    with closing(reader):
        return reader.getRecordCount()


def _relative_path(status: JavaObject, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(status.getPath().toString().split("/")[-depth:])
