"""Path-based tables in any format that the Spark session can read and write."""

import json
import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import LongType, StringType, StructType

from orderloom.functions.columns import named
from orderloom.schemas import build_schema
from orderloom.sources.markers import MarkerFile, has_data, discover_partition_columns

# Formats whose tables are plain directories of files. Others, such as Delta, manage their own schema.
FILE_FORMATS = ("parquet", "orc")


class SchemaMismatchError(ValueError):
    """Raised when appended rows are incompatible with the target table's schema or partitioning."""


@dataclass(frozen=True)
class Table:
    """A table's location, schema, partitioning and format.

    An explicit ``schema`` fixes the column order (partition columns would otherwise move to the end),
    skips schema inference, and allows reading an empty table. The full schema of a partitioned table cannot
    be inferred from its data files, so it is also saved in a marker file for :func:`open_table`.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    fmt: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return MarkerFile(self.spark, self.path).exists()

    def is_stream_sink(self) -> bool:
        """Return whether the table is a streaming file sink, whose readers see only files in its metadata log."""
        return MarkerFile(self.spark, f"{self.path}/_spark_metadata").exists()

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        read_schema = (
            self.schema if self.fmt in (*FILE_FORMATS, "json", "csv") else None
        )
        return self._conform(self.spark.read.load(self.path, self.fmt, read_schema))

    def overwrite(self, rows: DataFrame) -> "Table":
        """Overwrite the whole table, including partitions not present in ``rows``."""
        return self.write(rows, "overwrite")

    def overwrite_partitions(self, rows: DataFrame, gather: bool = True) -> "Table":
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        return self.write(rows, "overwrite", dynamic=True, gather=gather)

    def append(self, rows: DataFrame) -> "Table":
        """Append ``rows`` to the table."""
        return self.write(rows, "append")

    def write(
        self, rows: DataFrame, mode: str, dynamic: bool = False, gather: bool = True
    ) -> "Table":
        """Write ``rows`` using the given Spark save mode.

        Rows are rebalanced by the partition columns to avoid small files while splitting skewed partitions
        across tasks. Pass ``gather=False`` to skip the shuffle if they are already clustered by partition.
        """
        if mode == "ignore" and self.exists():
            return self
        rows = self._conform(rows)
        if mode == "append":
            self._check_fit(rows)
        rows = self._guard_partition_values(rows)
        if self.partition_by and gather:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.option(
            "partitionOverwriteMode", "dynamic" if dynamic else "static"
        )
        if mode == "append":
            # With the default attempt ID, the commit would also publish files left by a killed append.
            writer = writer.option(
                "mapreduce.job.application.attempt.id", secrets.randbits(30) + 1
            )
        writer.save(self.path, self.fmt, mode, list(self.partition_by) or None)
        if self.partition_by and self.fmt in FILE_FORMATS:
            self._note_layout(rows.schema)
        return self

    def _note_layout(self, schema: StructType) -> None:
        marker = _get_layout_marker(self.spark, self.path)
        if not marker.read():
            marker.write(
                json.dumps(
                    {"schema": schema.jsonValue(), "partition_by": self.partition_by}
                )
            )

    def _check_fit(self, rows: DataFrame) -> None:
        """Raise :class:`SchemaMismatchError` if the append is incompatible with the existing table."""
        if (
            self.fmt not in FILE_FORMATS
            or (existing := open_table(self.spark, self.path, self.fmt)).schema is None
        ):
            return
        if self.is_stream_sink():
            raise SchemaMismatchError(
                f"{self.path} is written by a streaming job, whose readers would not see other rows"
            )
        if existing.partition_by != self.partition_by:
            raise SchemaMismatchError(
                f"{self.path} is partitioned by {existing.partition_by}, not {self.partition_by}"
            )
        _check_columns(existing, rows)

    def _guard_partition_values(self, rows: DataFrame) -> DataFrame:
        for name in self.partition_by:
            if isinstance(rows.schema[name].dataType, StringType):
                error = raise_error(
                    f"empty text in the partition column {name} would read back as null"
                )
                rows = rows.withColumn(
                    name, when(named(name) == "", error).otherwise(named(name))
                )
        return rows

    def _conform(self, rows: DataFrame) -> DataFrame:
        if self.schema is None or rows.columns == self.schema.names:
            return rows
        return rows.select(*map(named, self.schema.names))


class BatchTable:
    """A table partitioned by batch ID. Rerunning a batch overwrites its partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: tuple[str, ...] = (),
    ) -> None:
        self._schema = schema
        self._partition_by = partition_by
        self._table = Table(
            spark,
            path,
            build_schema(schema, batch=LongType()),
            ("batch", *partition_by),
        )

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return self._table.exists()

    def has(self, batch: int) -> bool:
        """Return whether a write of ``batch`` has started, even if it did not complete."""
        return self._folder(batch).exists()

    def store(self, rows: DataFrame, batch: int) -> None:
        """Overwrite the partition for ``batch`` with ``rows``."""
        self._folder(batch).overwrite(rows)

    def read(self, before: int | None = None, only: int | None = None) -> DataFrame:
        """Read all batches, those with an ID less than ``before``, or the single batch with ID ``only``."""
        if only is not None:
            return self._folder(only).read()
        df = self._table.read()
        return (df if before is None else df.filter(col("batch") < before)).drop(
            "batch"
        )

    def _folder(self, batch: int) -> Table:
        return Table(
            self._table.spark,
            f"{self._table.path}/batch={batch}",
            self._schema,
            self._partition_by,
        )


def _get_layout_marker(spark: SparkSession, path: str) -> MarkerFile:
    return MarkerFile(spark, f"{path}/_layout")


def _check_columns(table: Table, rows: DataFrame) -> None:
    expected_dtypes = {
        (field.name, field.dataType.simpleString()) for field in table.schema
    }
    if mismatches := expected_dtypes ^ set(rows.dtypes):
        raise SchemaMismatchError(
            f"the rows and {table.path} differ in {', '.join(map(' '.join, sorted(mismatches)))}"
        )


def open_table(spark: SparkSession, path: str, fmt: str = "parquet") -> Table:
    """Return the table at ``path`` with its stored schema and partitioning. Both are unset for a new table."""
    if fmt in FILE_FORMATS and (layout_json := _get_layout_marker(spark, path).read()):
        layout = json.loads(layout_json)
        return Table(
            spark,
            path,
            StructType.fromJson(layout["schema"]),
            tuple(layout["partition_by"]),
            fmt,
        )
    if fmt in FILE_FORMATS and has_data(spark, path):
        return Table(
            spark,
            path,
            spark.read.load(path, fmt).schema,
            discover_partition_columns(spark, path),
            fmt,
        )
    return Table(spark, path, fmt=fmt)


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read the table at ``path`` using ``schema`` if given, or its stored schema otherwise."""
    return (
        Table(spark, path, schema, fmt=fmt) if schema else open_table(spark, path, fmt)
    ).read()


def write_table(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> Table:
    """Overwrite or append to the table at ``path``, and return it.

    An append resolves columns by name and preserves the table's partitioning. A mismatch in column names,
    types or ``partition_by`` raises :class:`SchemaMismatchError` before anything is written.
    """
    schema = rows.schema
    if (
        mode == "append"
        and (existing := open_table(rows.sparkSession, path, fmt)).schema
    ):
        _check_columns(existing, rows)
        schema = existing.schema
        partition_by = partition_by or existing.partition_by
    return Table(rows.sparkSession, path, schema, tuple(partition_by), fmt).write(
        rows, mode
    )
