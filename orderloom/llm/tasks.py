"""Helpers for running NumPy code in Spark tasks, chunking Arrow batches to bound memory usage."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import orderloom
from orderloom.sources.markers import resolve_hadoop_path
from orderloom.workspace import new_scratch_path

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2 << 20
_CHUNK_ROWS = 4096
_sessions_with_package = weakref.WeakSet()


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that tasks can import it."""
    if spark.sparkContext in _sessions_with_package:
        return
    package_root = Path(orderloom.__file__).parent
    zip_buffer = io.BytesIO()
    # If the package was imported from an archive, it was already distributed via --py-files.
    if package_root.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_root.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_root.parent).as_posix(),
                    module.read_bytes(),
                )
        fs, path = resolve_hadoop_path(
            spark, f"{new_scratch_path(spark, 'library')}.zip"
        )
        stream = fs.create(path)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _sessions_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of every partition."""
    _distribute_package(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def make_array_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF with the given ``return_type``."""
    _distribute_package(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    # Mark the UDF as nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Like :func:`make_array_udf`, but for non-null texts, which are passed to ``func`` one chunk at a time."""
    return make_array_udf(
        spark,
        lambda texts: pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in _iter_chunk_slices(texts, CHUNK_BYTES)
            ]
        ),
        return_type,
    )


def _iter_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop_by_size = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = int(np.clip(stop_by_size, start + 1, start + _CHUNK_ROWS))
        yield slice(start, stop)
        start = stop


def chunks(batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks with at most ``max_bytes`` of ``text``; an oversized row forms its own chunk."""
    for batch in batches:
        for row_slice in _iter_chunk_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def groups(batches: Iterable[pa.RecordBatch], key_col: str) -> Batches:
    """Group consecutive rows by the integer column ``key_col``, yielding one batch per group.

    The caller is responsible for bounding the group size.
    """
    pending, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        boundaries = [
            0,
            *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(),
            len(keys),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            if pending and keys[start] != current_key:
                yield pending[0] if len(pending) == 1 else pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, stop - start))
            current_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)


def gathered(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Coalesce small batches to avoid the overhead of sending each one to Spark separately."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch)
        if num_rows >= _CHUNK_ROWS:
            yield pa.concat_batches(pending)
            pending, num_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)
