"""Rankings by net revenue. Totals that are equal to four decimal places are tied."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, lit, rank, row_number

from orderloom.functions.money import round_revenue
from orderloom.operators.totals import aggregate_sales_by_product


def _revenue_desc() -> Column:
    return round_revenue(col("total_net_revenue")).desc()


def rank_by_revenue(
    totals_df: DataFrame, *partition_by: str, top_n: int | None = None
) -> DataFrame:
    """Add ``rank`` by ``total_net_revenue`` within each ``partition_by`` group; ties share a rank and leave gaps.

    If ``top_n`` is set, only ranks up to it are kept, and each partition shuffles only its local top rows.
    """
    window = Window.partitionBy(*partition_by).orderBy(_revenue_desc())
    ranked_df = totals_df.withColumn("rank", rank().over(window))
    return ranked_df if top_n is None else ranked_df.filter(col("rank") <= top_n)


def _prefilter_top_n(totals_df: DataFrame, top_n: int) -> DataFrame:
    """Drop totals below the ``top_n``-th largest when ``top_n`` exceeds Spark's window group limit threshold."""
    if top_n <= int(
        totals_df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return totals_df
    revenue = coalesce(round_revenue(col("total_net_revenue")), lit(float("-inf")))
    cutoff = totals_df.orderBy(revenue.desc()).limit(top_n).agg(F.min(revenue)).scalar()
    return totals_df.filter(revenue >= cutoff)


def top_products_by_revenue(
    sales: DataFrame, top_n: int = 10, money_scale: int | None = None
) -> DataFrame:
    """Return the ``top_n`` products by revenue in rank order, including ties at the cutoff."""
    products_df = _prefilter_top_n(
        aggregate_sales_by_product(sales, money_scale), top_n
    )
    return rank_by_revenue(products_df, top_n=top_n).orderBy("rank")


def rank_regions(region_totals_df: DataFrame) -> DataFrame:
    """Return the region totals with their rank, highest revenue first."""
    return rank_by_revenue(region_totals_df).orderBy("rank")


def top_customers(summary: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` customer summaries by revenue with their ``position``, breaking ties by id."""
    order_by = [_revenue_desc(), asc("customer_id")]
    top_df = summary.orderBy(*order_by).limit(max(top_n, 0))
    return top_df.withColumn("position", row_number().over(Window.orderBy(*order_by)))
