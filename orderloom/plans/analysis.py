"""Analysis: builds the four standard reports from the silver layer."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from orderloom.functions.dates import month_label
from orderloom.operators.inspection import FrameInfo
from orderloom.operators.ranking import (
    rank_regions,
    top_customers,
    top_products_by_revenue,
)
from orderloom.operators.totals import customer_summary, monthly_trend
from orderloom.plans.lake import Lake
from orderloom.plans.silver import store_counted
from orderloom.schemas import MONTH_COLUMNS
from orderloom.workspace import run_concurrently


def store_customer_summary(lake: Lake) -> FrameInfo:
    """Recompute the customer summary from silver and overwrite its table."""
    summary = customer_summary(lake.sales().drop("order_id"), lake.settings.money_scale)
    return store_counted(lake.customer_summary, summary, "customer_summary")


def build_standard_reports(lake: Lake) -> dict[str, DataFrame]:
    """Return the reports keyed by name. Only the product ranking scans orders; the rest use stored aggregates."""
    settings = lake.settings
    sales = lake.sales().drop("order_id")
    return {
        "monthly_trend": monthly_trend(
            lake.sales_by_category.read(), settings.money_scale
        ),
        "top_products": top_products_by_revenue(
            sales, settings.top_products, settings.money_scale
        ),
        "region_ranking": rank_regions(lake.sales_by_region.read()),
        "top_customers": top_customers(
            lake.customer_summary.read(), settings.top_customers
        ),
    }


def analyse(lake: Lake) -> list[FrameInfo]:
    """Write the customer summary and the standard reports to the gold layer."""
    summary_info = store_customer_summary(lake)
    reports = build_standard_reports(lake).items()
    write_tasks = (
        partial(store_counted, lake.gold(name), df, name) for name, df in reports
    )
    return [summary_info, *run_concurrently(lake.spark, *write_tasks)]


def combine_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the output of :func:`build_standard_reports` into one long-format table with a section per report."""
    null_name = lit(None).cast("string")
    month = month_label(col("year"), col("month"))
    month_position = row_number().over(Window.orderBy(*MONTH_COLUMNS))
    revenue_col = "total_net_revenue"
    sections = [
        reports["monthly_trend"].select(
            lit("month"), month, null_name, month_position, "monthly_net_revenue"
        ),
        reports["top_products"].select(
            lit("product"), "product_id", "product_name", "rank", revenue_col
        ),
        reports["region_ranking"].select(
            lit("region"), "region", null_name, "rank", revenue_col
        ),
        reports["top_customers"].select(
            lit("customer"), "customer_id", null_name, "position", revenue_col
        ),
    ]
    return reduce(DataFrame.union, sections).toDF(
        "section", "label", "product_name", "position", "net_revenue"
    )
