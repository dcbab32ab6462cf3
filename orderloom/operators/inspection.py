"""Schemas, row counts and null counts for logging and monitoring."""

import logging
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode
from pyspark.sql.types import StructType

from orderloom.functions.columns import named

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FrameInfo:
    """The schema and row count of a DataFrame at one step of a job."""

    label: str
    schema: StructType
    row_count: int

    def logged(self) -> "FrameInfo":
        """Log this record and return it."""
        log.info(
            "%s: %d rows, %s", self.label, self.row_count, self.schema.simpleString()
        )
        return self


class RowCountObserver:
    """Collects a row count and any additional ``metrics`` as a job runs, without an extra scan.

    Build the job on :attr:`rows` and run an action before reading the metrics. They are exact if there is
    no downstream shuffle. Otherwise, tasks recomputed after an executor loss are counted again, so use
    the metrics for logging only.
    """

    def __init__(self, rows: DataFrame, **metrics: Column) -> None:
        self._source = rows
        self._measures = [
            expr.alias(name)
            for name, expr in {"rows": F.count(lit(1)), **metrics}.items()
        ]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._measures)

    @cached_property
    def measured(self) -> dict:
        """The observed metrics, keyed by name."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Spark discards an observation when it prunes plan nodes whose output is empty.
            return self._source.agg(*self._measures).first().asDict()

    def count(self) -> int:
        """Return the observed row count."""
        return self.measured["rows"]

    def report(self, label: str) -> FrameInfo:
        """Log and return the schema and observed row count."""
        return FrameInfo(label, self._source.schema, self.count()).logged()


def get_row_count(rows: DataFrame) -> int:
    """Return the row count. This triggers a Spark job."""
    return rows.count()


def log_dataframe_info(rows: DataFrame, label: str = "DataFrame") -> FrameInfo:
    """Log and return the schema and row count. Triggers a job; use :class:`RowCountObserver` within an existing one."""
    return FrameInfo(label, rows.schema, get_row_count(rows)).logged()


def profile(rows: DataFrame, label: str) -> DataFrame:
    """Return one row per column with its position, type, row count and null count, from a single scan."""
    counts_df = rows.agg(
        F.count(lit(1)).alias("row_count"),
        array(*(F.count(named(name)) for name in rows.columns)).alias("filled"),
    )
    index = col("index")
    return counts_df.select(
        "row_count", posexplode("filled").alias("index", "filled")
    ).select(
        lit(label).alias("label"),
        lit(rows.columns)[index].alias("column_name"),
        (index + 1).alias("position"),
        lit([data_type for _, data_type in rows.dtypes])[index].alias("data_type"),
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
    )
