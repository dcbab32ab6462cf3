"""Incrementally update the sales table and category totals from the order stream.

Versions can be processed out of ``received_at`` order, so both jobs compare each incoming order with
its stored version.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StructType, TimestampType

from orderloom.operators.dedup import latest_versions
from orderloom.operators.enrich import enrich
from orderloom.operators.lookups import (
    BUCKET_COLUMN,
    prune_by_bucket,
    with_order_bucket,
)
from orderloom.plans.corrections import (
    STORED_COLUMN,
    join_stored_rows,
    get_latest_sales,
    match_orders,
    store_changes,
)
from orderloom.plans.running_tables import POSTED_COLUMNS, IncrementalCategoryTotals
from orderloom.schemas import (
    CATEGORY_TOTALS,
    CLEAN_ORDERS,
    LIVE_SALES,
    MONTH_COLUMNS,
    ORDER_COLUMNS,
    build_schema,
)
from orderloom.sources.tables import BatchTable, Table
from orderloom.workspace import checkpoint

VERSION_COLUMNS = (*ORDER_COLUMNS, "received_at")
_REPLACED_SCHEMA = StructType([LIVE_SALES[name] for name in POSTED_COLUMNS])
_JOURNAL_SCHEMA = build_schema(
    CLEAN_ORDERS,
    received_at=TimestampType(),
    **{STORED_COLUMN: _REPLACED_SCHEMA, BUCKET_COLUMN: IntegerType()},
)


def _version_sort_key(version: Column) -> Column:
    """Return a sort key that is smallest for the version ``latest_versions`` would keep."""
    nulls_last_fields = (
        field
        for name in ORDER_COLUMNS
        for field in (version[name].isNull(), version[name])
    )
    sort_fields = [-unix_micros(version["received_at"]), *nulls_last_fields]
    return struct(
        *(field.alias(f"part_{index}") for index, field in enumerate(sort_fields))
    )


def is_new_or_supersedes_stored() -> Column:
    """Return a condition that is true when an order is new or supersedes its stored version."""
    stored = col(STORED_COLUMN)
    return stored.isNull() | (
        _version_sort_key(struct(*VERSION_COLUMNS)) < _version_sort_key(stored)
    )


def get_live_sales_table(spark: SparkSession, path: str) -> Table:
    """Return a sales table that retains ``received_at`` for comparison with late-arriving versions.

    Each month is partitioned by day, so the few corrections in a batch rewrite single days rather than whole months.
    """
    return Table(spark, path, LIVE_SALES, (*MONTH_COLUMNS, "day"))


def merge_batch(batch_df: DataFrame, sales: Table) -> None:
    """Upsert the orders in ``batch_df`` that are new or supersede their stored version. Replays are idempotent."""
    latest_df = get_latest_sales(batch_df)
    if sales.exists():
        changes_df = match_orders(sales, latest_df, VERSION_COLUMNS).filter(
            is_new_or_supersedes_stored()
        )
        store_changes(sales, checkpoint(changes_df))
    else:
        sales.overwrite(latest_df)


def keep_sales_current(feed: DataFrame, sales: Table) -> DataStreamWriter:
    """Upsert the latest valid version of every order into a table from :func:`get_live_sales_table`."""
    return feed.writeStream.foreachBatch(
        lambda batch_df, _: merge_batch(batch_df, sales)
    )


class CategoryTracker:
    """Maintains the monthly category totals and their change journal under ``folder``.

    The journal has a row for every version ever applied to the totals, along with the amounts it replaced.
    It is append-only, so a correction writes a single row regardless of the order's age.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._journal = BatchTable(
            spark, f"{folder}/journal", _JOURNAL_SCHEMA, (BUCKET_COLUMN,)
        )
        self._ledger = IncrementalCategoryTotals(spark, f"{folder}/totals")

    def track(self, feed: DataFrame) -> DataStreamWriter:
        """Return a stream writer that adds each batch's orders to the totals and retracts superseded versions."""
        return feed.writeStream.foreachBatch(self.add_batch)

    def totals(self) -> DataFrame:
        """Return the totals for each month and category that currently has orders."""
        return self._ledger.totals().select(*CATEGORY_TOTALS.names)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. A replay writes the same journal rows, and its batch ID prevents double counting."""
        self._journal.store(
            with_order_bucket(self._changes(batch_df, batch_id)), batch_id
        )
        self._ledger.post(
            enrich(self._journal.read(only=batch_id)), load_no=batch_id + 1
        )

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        incoming_df = get_latest_sales(batch_df)
        if not self._journal.exists():
            return incoming_df.withColumn(
                STORED_COLUMN, lit(None).cast(_REPLACED_SCHEMA)
            )
        history_df = prune_by_bucket(
            self._journal.read(before=batch_id).drop(STORED_COLUMN), batch_df
        )
        current_df = enrich(latest_versions(history_df))
        changes_df = join_stored_rows(
            incoming_df, current_df, current_df.columns
        ).filter(is_new_or_supersedes_stored())
        stored = col(STORED_COLUMN)
        previous_values = struct(*(stored[name].alias(name) for name in POSTED_COLUMNS))
        return changes_df.withColumn(
            STORED_COLUMN, when(stored.isNotNull(), previous_values)
        )
