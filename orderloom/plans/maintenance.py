"""Sales table maintenance: small-file compaction and customer anonymisation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    lit,
    sort_array,
    split,
)

from orderloom.operators.cleaning import filter_known_customer_orders
from orderloom.operators.skew import lookup_join
from orderloom.schemas import WALK_IN_ACCOUNT
from orderloom.sources.merging import (
    build_partition_path,
    replace_partitions,
    recover_and_read,
    upsert,
)
from orderloom.sources.tables import Table
from orderloom.workspace import checkpoint


def compact(table: Table, small_file_bytes: int = 4 * 1024 * 1024) -> list[str]:
    """Compact the partitions that consist mostly of small files (at least three) and return their paths.

    Every merge appends a few files, and the overhead of opening them eventually dominates read time.
    Partitions are selected from the file listing alone.
    """
    stored = recover_and_read(table)
    if stored is None:
        return []
    files = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table.path)
    )
    depth = len(table.partition_by)
    partition_path = array_join(
        F.slice(split("path", "/"), -depth - 1, depth), "/"
    ).alias("folder")
    small_file_count = count_if(col("length") < small_file_bytes)
    is_fragmented = (small_file_count >= 3) & (small_file_count * 2 > count(lit(1)))
    fragmented = (
        files.groupBy(partition_path)
        .agg(is_fragmented.alias("is_scattered"))
        .filter("is_scattered")
    )
    paths_to_compact = fragmented.agg(sort_array(collect_list("folder"))).first()[0]
    if paths_to_compact:
        replace_partitions(
            table,
            stored.filter(build_partition_path(table).isin(paths_to_compact)),
            paths_to_compact,
        )
    return paths_to_compact


def find_idle_customers(orders: DataFrame, days: int, as_of: date) -> DataFrame:
    """Return the customers whose last order date is more than ``days`` before ``as_of``.

    ``as_of`` is never derived from the orders, because one mistyped year would make every customer look idle.
    """
    last_orders = (
        filter_known_customer_orders(orders)
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order"))
    )
    return last_orders.filter(datediff(lit(as_of), "last_order") > days).select(
        "customer_id"
    )


def get_customer_orders(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Checkpoint and return the ``sales`` rows of the known customers in ``customers``."""
    known_customers = filter_known_customer_orders(customers.select("customer_id"))
    return checkpoint(lookup_join(sales, known_customers, ["customer_id"], "left_semi"))


def anonymise_orders(table: Table, orders: DataFrame) -> None:
    """Reassign stored ``orders`` to the walk-in account. Only the affected partitions are rewritten."""
    upsert(table, orders.withColumn("customer_id", lit(WALK_IN_ACCOUNT)), ["order_id"])


def anonymise_customers(table: Table, customers: DataFrame) -> None:
    """Reassign the orders of ``customers`` to the walk-in account, on request or when their retention period ends.

    Revenue and order totals are unchanged. In a lake, use ``amendments.erase_customers`` so this survives rebuilds.
    """
    stored = recover_and_read(table)
    if stored is not None:
        anonymise_orders(table, get_customer_orders(stored, customers))


def anonymise_idle_customers(table: Table, days: int, as_of: date) -> None:
    """Complete any interrupted merge, then anonymise the table's idle customers (see :func:`find_idle_customers`)."""
    stored = recover_and_read(table)
    if stored is not None:
        anonymise_customers(table, find_idle_customers(stored, days, as_of))
