"""A merge-on-read table with one row per key. Upsert cost scales with the changed rows, not their key distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, lit
from pyspark.sql.types import LongType, StructType

from orderloom.operators.dedup import top_n_per_key
from orderloom.operators.joins import null_safe_join
from orderloom.operators.lookups import estimate_broadcast_bytes, can_broadcast
from orderloom.schemas import build_schema
from orderloom.sources.markers import MarkerFile, list_directory
from orderloom.sources.tables import BatchTable

SNAPSHOT_INTERVAL = 32


class KeyedLog:
    """A changelog in which each numbered batch stores only changed rows and reads return the latest row per key.

    Every ``snapshot_every`` batches, a full snapshot is written instead. Reads start from the latest snapshot, so
    earlier batch directories can safely expire. A batch is committed by writing an empty marker file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        self.path = path
        self._spark = spark
        self._schema = schema
        self._keys = keys
        self._snapshot_every = snapshot_every

    def _live_batches(self) -> list[int]:
        """Return the committed batch IDs from the latest snapshot onwards."""
        markers = [
            name.split(".")
            for name in list_directory(self._spark, f"{self.path}/_stored")
        ]
        snapshot_id = max(
            (
                int(batch_id)
                for batch_id, batch_type in markers
                if batch_type == "snapshot"
            ),
            default=0,
        )
        return sorted(
            int(batch_id) for batch_id, _ in markers if int(batch_id) >= snapshot_id
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_n_per_key(df, self._keys, [desc("batch")])

    def has(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` or a later batch has been committed."""
        return any(committed_id >= batch_id for committed_id in self._live_batches())

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the keys in the checkpointed DataFrame ``only``."""
        batch_paths = [
            f"{self.path}/batch={batch_id}" for batch_id in self._live_batches()
        ]
        if not batch_paths:
            return self._spark.createDataFrame([], self._schema)
        reader = self._spark.read.schema(
            build_schema(self._schema, batch=LongType())
        ).option("basePath", self.path)
        df = reader.parquet(*batch_paths)
        if only is not None:
            keys_df = only.select(*self._keys)
            use_broadcast = can_broadcast(
                self._spark, keys_df.agg(estimate_broadcast_bytes(keys_df)).first()[0]
            )
            df = null_safe_join(
                df,
                broadcast(keys_df) if use_broadcast else keys_df,
                self._keys,
                "left_semi",
            )
        return (self._newest(df) if len(batch_paths) > 1 else df).drop("batch")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key. Batch IDs must increase; replaying a batch is a no-op."""
        if self.has(batch_id):
            return
        live_batch_count = len(self._live_batches())
        df = changes.select(*self._schema.names)
        if live_batch_count >= self._snapshot_every:
            df = self._newest(
                df.withColumn("batch", lit(1)).union(
                    self.read().withColumn("batch", lit(0))
                )
            )
        BatchTable(self._spark, self.path, self._schema).store(df, batch_id)
        batch_type = (
            "changes" if 0 < live_batch_count < self._snapshot_every else "snapshot"
        )
        MarkerFile(self._spark, f"{self.path}/_stored/{batch_id}.{batch_type}").write(
            ""
        )
