"""Entity resolution for customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from orderloom.operators.cleaning import filter_known_customer_orders, validate_not_null
from orderloom.operators.components import find_connected_components
from orderloom.operators.skew import HotKeys, with_group_aggregates
from orderloom.operators.totals import customer_summary


def find_linked_accounts(feed: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared order ids, using the smallest account id as ``group_id``.

    Each account on an order is linked only to that order's smallest account id, so the edge count stays linear
    in the feed size even if an order appears under many accounts. Unlinked accounts skip the iterative step.
    """
    order_accounts = filter_known_customer_orders(
        validate_not_null(feed, ["order_id"])
    ).select("order_id", "customer_id")
    hot_orders = HotKeys.find(order_accounts, ["order_id"])
    edges = with_group_aggregates(
        order_accounts, hot_orders, anchor=F.min("customer_id")
    ).select("customer_id", "anchor")
    members = find_connected_components(edges).toDF("customer_id", "group_id")

    roots = members.select(col("group_id").alias("customer_id"), "group_id").distinct()
    groups = with_group_aggregates(
        members.union(roots), HotKeys.find(members, ["group_id"]), size=count(lit(1))
    )
    return (
        order_accounts.select("customer_id")
        .distinct()
        .join(groups, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def summarise_linked_accounts(sales: DataFrame, groups: DataFrame) -> DataFrame:
    """Summarise ``sales`` per customer, treating each group from :func:`find_linked_accounts` as one customer.

    Sales are pre-aggregated by account, so the join processes one row per account rather than per order.
    """
    accounts = customer_summary(sales.drop("order_id")).join(
        groups, "customer_id", "left"
    )
    total_orders = F.sum("total_orders")
    total_revenue = F.sum("total_net_revenue")
    return accounts.groupBy(
        coalesce("group_id", "customer_id").alias("customer_id")
    ).agg(
        count(lit(1)).alias("ordering_accounts"),
        total_orders.alias("total_orders"),
        total_revenue.alias("total_net_revenue"),
        (total_revenue / total_orders).alias("avg_order_value"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )
