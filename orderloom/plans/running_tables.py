"""Aggregate tables that are updated incrementally on each load, without re-aggregating the full history."""

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    isnan,
    lit,
    log2,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from orderloom.functions.money import finite_or_null
from orderloom.operators.cleaning import valid_orders
from orderloom.operators.dedup import deduplicate
from orderloom.operators.enrich import add_revenue_columns
from orderloom.operators.lookups import prune_to_batch
from orderloom.operators.totals import CATEGORY_KEY, customer_summary
from orderloom.plans.corrections import (
    STORED_COLUMN,
    join_stored_rows,
    get_latest_sales,
)
from orderloom.schemas import CUSTOMER_SUMMARY, ORDER_COLUMNS, build_schema
from orderloom.sources.keyed_log import SNAPSHOT_INTERVAL, KeyedLog
from orderloom.sources.merging import LOAD_NO, merge_increments
from orderloom.sources.tables import Table
from orderloom.workspace import checkpoint

# Order columns needed to update the category totals.
POSTED_COLUMNS = (*CATEGORY_KEY, "net_revenue")

_ORDER_AMOUNT = DecimalType(27, 12)
_TOTAL_AMOUNT = DecimalType(37, 12)
# Amounts above 2 ** 49 are divided by 2 ** _MAGNITUDE_BITS per magnitude step until they fit the decimal type.
_FITTING_BITS, _MAGNITUDE_BITS = 49, 32
_LEDGER_KEY = (*CATEGORY_KEY, "magnitude")


def _magnitude_scale() -> Column:
    return F.pow(lit(2.0), col("magnitude") * _MAGNITUDE_BITS)


class IncrementalCategoryTotals:
    """Incremental totals per month and category that support retracting orders.

    Floating-point sums are not reversible: rounding errors accumulate and NaN is permanent. Revenue is therefore
    stored as a decimal, with very large amounts scaled down in separate rows. Positive and negative infinities
    have separate counters. A NaN increments both, since the sum of two opposite infinities is NaN.
    """

    _MEASURES = {
        "net": _TOTAL_AMOUNT,
        "orders": LongType(),
        "opening_orders": LongType(),
        "pulling_up": LongType(),
        "pulling_down": LongType(),
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_schema = build_schema(
            year=IntegerType(),
            month=IntegerType(),
            category=StringType(),
            magnitude=IntegerType(),
        )
        self.table = Table(
            spark,
            path,
            build_schema(key_schema, **self._MEASURES, **{LOAD_NO: LongType()}),
            ("year",),
        )

    def open(self, sales: DataFrame) -> None:
        """Initialise the totals from ``sales`` as load 0, overwriting any existing data."""
        totals = self._sum_up(sales.withColumn("sign", lit(1)))
        self.table.overwrite(
            totals.withColumns(
                {"opening_orders": col("orders"), LOAD_NO: lit(0).cast("long")}
            )
        )

    def post(self, changes: DataFrame, load_no: int) -> None:
        """Add the sales rows in ``changes`` to the totals and retract the stored versions they replace."""
        old_row = col(STORED_COLUMN)
        addition = struct(*POSTED_COLUMNS, lit(1).alias("sign"))
        old_values = (old_row[name].alias(name) for name in POSTED_COLUMNS)
        retraction = struct(*old_values, when(old_row.isNotNull(), -1).alias("sign"))
        deltas = changes.select(inline(array(addition, retraction))).filter(
            col("sign").isNotNull()
        )
        merge_funcs = dict.fromkeys(self._MEASURES, operator.add)
        merge_increments(
            self.table, self._sum_up(deltas), _LEDGER_KEY, merge_funcs, load_no
        )

    def post_feed(self, feed: DataFrame, counted: DataFrame, load_no: int) -> None:
        """Apply the feed's latest order versions; ``counted`` holds the sales rows already included in the totals."""
        self.post(
            join_stored_rows(
                get_latest_sales(feed), prune_to_batch(counted, feed), POSTED_COLUMNS
            ),
            load_no,
        )

    def totals(self) -> DataFrame:
        """Return the totals of the groups that have orders, with ``order_change`` since the initial load."""
        pos_inf, neg_inf = (
            when(F.sum(name) > 0, float("inf")).otherwise(0.0)
            for name in ("pulling_up", "pulling_down")
        )
        revenue = (
            F.sum(col("net").cast("double") * _magnitude_scale()) + pos_inf - neg_inf
        )
        order_count = F.sum("orders")
        totals = (
            self.table.read()
            .groupBy(*CATEGORY_KEY)
            .agg(
                revenue.alias("total_net_revenue"),
                order_count.alias("total_orders"),
                try_divide(revenue, order_count).alias("avg_net_revenue"),
                (order_count - F.sum("opening_orders")).alias("order_change"),
            )
        )
        return totals.filter(col("total_orders") > 0)

    @staticmethod
    def _sum_up(deltas: DataFrame) -> DataFrame:
        revenue = col("net_revenue")
        sign = col("sign")
        amount = col("amount")
        magnitude = ceil(
            (log2(F.abs(finite_or_null(revenue))) - _FITTING_BITS) / _MAGNITUDE_BITS
        ).cast("int")
        scaled = deltas.withColumn("magnitude", greatest(magnitude, lit(0)))
        scaled = scaled.withColumn(
            "amount", (sign * revenue / _magnitude_scale()).try_cast(_ORDER_AMOUNT)
        )

        def count_non_finite(condition: Column) -> Column:
            return F.sum(
                when(amount.isNull() & (condition | isnan(revenue)), sign).otherwise(0)
            )

        return scaled.groupBy(*_LEDGER_KEY).agg(
            coalesce(F.sum(amount), lit(0)).alias("net"),
            F.sum(sign).alias("orders"),
            lit(0).cast("long").alias("opening_orders"),
            count_non_finite(revenue > 0).alias("pulling_up"),
            count_non_finite(revenue < 0).alias("pulling_down"),
        )


class IncrementalCustomerSummary:
    """A customer summary updated incrementally from new orders. Each load writes only the changed customers."""

    _COMBINE = {
        "total_orders": F.sum,
        "total_net_revenue": F.sum,
        "first_order_date": F.min,
        "last_order_date": F.max,
        "added_orders": F.sum,
    }

    def __init__(
        self, spark: SparkSession, path: str, snapshot_every: int = SNAPSHOT_INTERVAL
    ) -> None:
        column_types = {
            field.name: field.dataType
            for field in CUSTOMER_SUMMARY
            if field.name != "avg_order_value"
        }
        self.table = KeyedLog(
            spark,
            path,
            build_schema(**column_types, added_orders=LongType()),
            ["customer_id"],
            snapshot_every,
        )

    def open(self, sales: DataFrame) -> None:
        """Initialise the summary from ``sales`` as load 0. An already initialised summary is left unchanged."""
        initial_summary = customer_summary(sales.drop("order_id"))
        self.table.upsert(
            initial_summary.withColumn("added_orders", lit(0).cast("long")), 0
        )

    def post_feed(self, feed: DataFrame, counted: DataFrame, load_no: int) -> None:
        """Add the feed's valid orders whose ``order_id`` is not in ``counted``. Idempotent per ``load_no``."""
        if self.table.has(load_no):
            return
        orders = deduplicate(valid_orders(feed.select(*ORDER_COLUMNS)), ["order_id"])
        # Avoid an anti join: Spark would push it below the deduplication, sending an order's duplicates to one task.
        new_orders = join_stored_rows(
            orders, prune_to_batch(counted, feed), ["order_id"]
        ).filter(col(STORED_COLUMN).isNull())
        increments = customer_summary(
            add_revenue_columns(new_orders).drop("order_id")
        ).drop("avg_order_value")
        increments = checkpoint(
            increments.withColumn("added_orders", col("total_orders"))
        )
        grouped = increments.unionByName(self.table.read(only=increments)).groupBy(
            "customer_id"
        )
        self.table.upsert(
            grouped.agg(
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in self._COMBINE.items()
                )
            ),
            load_no,
        )

    def summary(self) -> DataFrame:
        """Return the customer summary, with ``added_orders`` since the initial load."""
        avg_order_value = col("total_net_revenue") / col("total_orders")
        return (
            self.table.read()
            .withColumn("avg_order_value", avg_order_value)
            .select(*CUSTOMER_SUMMARY.names, "added_orders")
        )
