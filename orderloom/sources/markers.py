"""Marker files and directory inspection for tables on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. PySpark has no file API of its own."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in the directory at ``path``, or an empty list if it does not exist."""
    fs, directory = resolve_hadoop_path(spark, path)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(directory)]
        if fs.exists(directory)
        else []
    )


def discover_partition_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Infer the partition columns of the table at ``path`` from one branch of its directory tree."""
    fs, directory = resolve_hadoop_path(spark, path)
    for entry in fs.listStatus(directory):
        name, is_partition, _ = entry.getPath().getName().partition("=")
        if is_partition:
            return (
                name,
                *discover_partition_columns(spark, entry.getPath().toString()),
            )
        if not name.startswith(("_", ".")):
            break
    return ()


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the directory at ``path`` contains any entry that is not hidden from Spark's readers."""
    fs, directory = resolve_hadoop_path(spark, path)
    if not fs.exists(directory):
        return False
    return any(
        not entry.getPath().getName().startswith(("_", "."))
        for entry in fs.listStatus(directory)
    )


class MarkerFile:
    """A small text file at ``path``. Spark's readers skip it if its name starts with an underscore."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files, self._path = resolve_hadoop_path(spark, path)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def read(self) -> str:
        """Return the file's contents, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, text: str) -> None:
        """Create or overwrite the file with ``text``."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
