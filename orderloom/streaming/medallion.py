"""A single streaming job that updates bronze, silver and both rollup tables from orders and cancellations."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from orderloom.operators.cleaning import cast_and_clean, validate_not_null
from orderloom.operators.dedup import deduplicate
from orderloom.operators.enrich import add_ingestion_timestamp, enrich
from orderloom.operators.lookups import (
    BUCKET_COLUMN,
    prune_by_bucket,
    with_order_bucket,
)
from orderloom.operators.totals import CATEGORY_KEY, sales_cells
from orderloom.plans.corrections import (
    DELETED_COLUMN,
    STORED_COLUMN,
    match_orders,
    get_affected_partitions,
    store_changes,
)
from orderloom.plans.lake import Lake
from orderloom.plans.silver import store_rollups
from orderloom.schemas import CANCEL, LIVE_SALES, ORDER_FEED, build_schema
from orderloom.settings import Settings
from orderloom.sources.merging import build_partition_path
from orderloom.sources.tables import BatchTable
from orderloom.streaming.silver import VERSION_COLUMNS, is_new_or_supersedes_stored
from orderloom.workspace import checkpoint

_BRONZE_SCHEMA = build_schema(ORDER_FEED, ingestion_timestamp=TimestampType())
_CANCELLED_SCHEMA = build_schema(
    order_id=StringType(), **{BUCKET_COLUMN: IntegerType()}
)
_DAILY_TOTALS_SCHEMA = build_schema(
    StructType([LIVE_SALES[name] for name in (*CATEGORY_KEY, "region", "day")]),
    total_net_revenue=DoubleType(),
    total_orders=LongType(),
    priced_orders=LongType(),
)


class StreamingLake:
    """Maintains the medallion layers configured in ``settings``. No other job may write to them.

    Silver and its rollups are exposed through ``lake``. Silver is partitioned by day within each month.
    A batch rewrites only the partitions it removes rows from, and re-aggregates only the days it changes.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.lake = Lake(
            spark, replace(settings, partition_by_day=True), silver_schema=LIVE_SALES
        )
        self.bronze = BatchTable(spark, self.lake.bronze.path, _BRONZE_SCHEMA)
        self._cancelled = BatchTable(
            spark,
            f"{settings.bronze_path}/cancelled_orders",
            _CANCELLED_SCHEMA,
            (BUCKET_COLUMN,),
        )
        self._cells = BatchTable(
            spark, f"{settings.silver_path}/daily_cells", _DAILY_TOTALS_SCHEMA
        )

    def track(self, feed: DataFrame, notices: DataFrame) -> DataStreamWriter:
        """Return the stream writer. A cancellation permanently deletes its order, regardless of which arrives first."""
        orders_df = validate_not_null(feed).withColumn(DELETED_COLUMN, lit(False))
        cancellations_df = validate_not_null(notices, ["order_id"]).filter(
            col("kind") == CANCEL
        )
        cancellations_df = cancellations_df.select(
            "order_id", lit(True).alias(DELETED_COLUMN)
        )
        return orders_df.unionByName(
            cancellations_df, allowMissingColumns=True
        ).writeStream.foreachBatch(self._add_batch)

    def _add_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Recompute all totals on a retry: changes already applied by the failed attempt won't be detected again.
        needs_full_refresh = batch_id == 0 or self.bronze.has(batch_id)
        self.bronze.store(
            add_ingestion_timestamp(batch.filter(~col(DELETED_COLUMN))), batch_id
        )
        self._cancelled.store(
            with_order_bucket(
                batch.filter(DELETED_COLUMN).select("order_id").distinct()
            ),
            batch_id,
        )
        changes_df = checkpoint(self._changes(batch_id))
        store_changes(self.lake.silver, changes_df)
        self._store_totals(None if needs_full_refresh else changes_df, batch_id)

    def _changes(self, batch_id: int) -> DataFrame:
        """Return a stored batch's changes to silver. A cancellation is a tombstone that supersedes all versions."""
        orders_df = cast_and_clean(self.bronze.read(only=batch_id)).withColumn(
            DELETED_COLUMN, lit(False)
        )
        prior_cancelled_df = prune_by_bucket(
            self._cancelled.read(before=batch_id), orders_df
        )
        cancelled_df = (
            self._cancelled.read(only=batch_id)
            .drop(BUCKET_COLUMN)
            .union(prior_cancelled_df)
        )
        versions_df = orders_df.unionByName(
            cancelled_df.withColumn(DELETED_COLUMN, lit(True)), allowMissingColumns=True
        )
        latest_df = enrich(
            deduplicate(
                versions_df, ["order_id"], [desc(DELETED_COLUMN), desc("received_at")]
            )
        )
        should_apply = when(
            col(DELETED_COLUMN), col(STORED_COLUMN).isNotNull()
        ).otherwise(is_new_or_supersedes_stored())
        return match_orders(self.lake.silver, latest_df, VERSION_COLUMNS).filter(
            should_apply
        )

    def _store_totals(self, changes_df: DataFrame | None, batch_id: int) -> None:
        """Re-aggregate the days affected by ``changes_df``, or all days if it is None.

        Batches alternate between two copies of the daily totals.
        """
        lake = self.lake
        partition_path = build_partition_path(self.lake.silver)
        daily_totals_df = sales_cells(
            lake.sales().drop("order_id"), "day", money_scale=lake.settings.money_scale
        )
        if changes_df is not None:
            # Safe to collect: the date range bounds the partition count.
            [affected_paths] = (
                get_affected_partitions(lake.silver, changes_df)
                .agg(collect_set(partition_path))
                .first()
            )
            unchanged_df = self._cells.read(only=(batch_id - 1) % 2).filter(
                ~partition_path.isin(affected_paths)
            )
            daily_totals_df = daily_totals_df.filter(
                partition_path.isin(affected_paths)
            ).unionByName(unchanged_df)
        self._cells.store(daily_totals_df, batch_id % 2)
        store_rollups(lake, self._cells.read(only=batch_id % 2))
