"""Start streaming jobs and replay historical data through them."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.sources.tables import write_table
from orderloom.workspace import configured, run_concurrently

# State never expires, so keep it on disk and upload a changelog per batch instead of a full snapshot.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Serialize query startup so that one job cannot unset session defaults while another is reading them.
_QUERY_START_LOCK = Lock()


def start(
    spark: SparkSession, job: DataStreamWriter, checkpoint_path: str, **trigger: object
) -> StreamingQuery:
    """Start ``job`` or resume it from ``checkpoint_path``. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
    if trigger:
        job = job.trigger(**trigger)
    with _QUERY_START_LOCK:
        missing_defaults = {
            key: value
            for key, value in _STATE_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        with configured(spark, missing_defaults):
            return job.option("checkpointLocation", checkpoint_path).start()


def catch_up(spark: SparkSession, job: DataStreamWriter, checkpoint_path: str) -> None:
    """Process everything that has arrived since the last run, then stop."""
    query = start(spark, job, checkpoint_path, availableNow=True)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def split_by_time(
    rows: DataFrame, column: str, boundaries: Sequence[date]
) -> list[DataFrame]:
    """Split ``rows`` into consecutive batches at ascending ``boundaries``. Null timestamps go in the first batch."""
    timestamp = col(column)
    lower_bounds = [lit(True), *(timestamp >= boundary for boundary in boundaries)]
    upper_bounds = [
        *(timestamp.isNull() | (timestamp < boundary) for boundary in boundaries),
        lit(True),
    ]
    return [
        rows.filter(lower_bound & upper_bound)
        for lower_bound, upper_bound in zip(lower_bounds, upper_bounds)
    ]


def replay(
    build_job: Callable[..., DataStreamWriter],
    folder: str,
    *sources: Sequence[DataFrame],
) -> None:
    """Run a streaming job over historical data, for a backfill or a test run.

    Each source is a list of batches and becomes one stream argument of ``build_job``. After each batch
    lands, the job resumes from its checkpoint in ``folder``, processes the available data and stops, as
    it would on a schedule.
    """
    spark = sources[0][0].sparkSession
    landing_paths = [f"{folder}/inbox-{index}" for index in range(len(sources))]
    for batches in zip(*sources, strict=True):
        inputs = list(zip(batches, landing_paths))
        run_concurrently(
            spark, *(partial(write_table, df, path, "append") for df, path in inputs)
        )
        streams = [
            spark.readStream.schema(df.schema).parquet(path) for df, path in inputs
        ]
        catch_up(spark, build_job(*streams), f"{folder}/checkpoint")
