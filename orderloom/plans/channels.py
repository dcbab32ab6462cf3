"""Consolidates orders from other channels, such as a reseller's feed, with the internal order feed."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from orderloom.operators.cleaning import rename_columns, valid_orders
from orderloom.operators.dedup import deduplicate
from orderloom.operators.enrich import enrich
from orderloom.schemas import MONTH_COLUMNS, ORDER_FEED
from orderloom.sources.tables import Table, write_table

# The partner's column mapping and date format. Some batches have no memo column.
PARTNER_COLUMNS = {
    "ord_no": "order_id",
    "ord_day": "order_date",
    "buyer": "customer_id",
    "sku": "product_id",
    "sku_title": "product_name",
    "dept": "category",
    "qty": "quantity",
    "price_each": "unit_price",
    "rebate": "discount",
    "territory": "region",
    "memo": "note",
}
PARTNER_DATE_FORMAT = "dd.MM.yyyy"


def rename_partner_columns(partner_orders: DataFrame) -> DataFrame:
    """Rename the partner's columns to match the order feed. Dates stay in the partner's format."""
    return rename_columns(partner_orders, PARTNER_COLUMNS | {"sent_at": "received_at"})


def clean_partner_orders(partner_orders: DataFrame) -> DataFrame:
    """Return the partner's valid orders, cleaned and with the order feed's column names."""
    return valid_orders(rename_partner_columns(partner_orders), PARTNER_DATE_FORMAT)


def consolidate(channels: Mapping[str, DataFrame], path: str) -> Table:
    """Write one row per order across the cleaned ``channels``, partitioned by month and tagged with its ``source``.

    Channels listed first take priority, and within a channel the latest version is kept. Both
    rules are applied in a single shuffle.
    """
    ranked_dfs = (
        df.select(*ORDER_FEED.names, lit(rank).alias("rank"))
        for rank, df in enumerate(channels.values())
    )
    deduplicated = deduplicate(
        reduce(DataFrame.union, ranked_dfs), ["order_id"], ["rank", desc("received_at")]
    )
    sales = (
        enrich(deduplicated)
        .withColumn("source", lit(list(channels))[col("rank")])
        .drop("rank")
    )
    return write_table(sales, path, partition_by=MONTH_COLUMNS)
