"""Intermediate tables in the shared scratch directory. They truncate lineage and survive executor loss."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.markers import resolve_hadoop_path
from orderloom.workspace import configured, new_scratch_path

# Delete an action's shuffle files as soon as it finishes, instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialise_parquet(
    df: DataFrame, path: str, *partition_by: str, **options: object
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    spark = df.sparkSession
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(compression="zstd", **options).parquet(
            path, partitionBy=list(partition_by) or None
        )
    return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` for downstream reads. It is retained until it expires from the shared scratch directory."""
    return materialise_parquet(df, new_scratch_path(df.sparkSession, label))


class Scratch:
    """A temporary directory for one job's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def path(self) -> str:
        """Return an unused path in the directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` once and return a DataFrame backed by the written files."""
        return materialise_parquet(df, self.path())
