"""Registry of named streaming jobs that read from a lake's landing directories.

Each job stores its tables and checkpoint together in :meth:`Lake.live_folder`, since neither is usable
without the other.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from orderloom.plans.lake import Lake
from orderloom.schemas import CLEAN_ORDERS, ORDER_FEED, ORDER_RETURNS, PARTNER_ORDERS
from orderloom.sources.csv_files import stream_csv
from orderloom.sources.tables import Table
from orderloom.streaming import intake, monitors, runner, silver
from orderloom.streaming.matching import PartnerMatcher
from orderloom.streaming.medallion import StreamingLake
from orderloom.streaming.sessions import SessionTracker


def _read_feed_stream(lake: Lake) -> DataFrame:
    return lake.spark.readStream.schema(ORDER_FEED).parquet(lake.feed_landing)


def _read_booked_stream(lake: Lake) -> DataFrame:
    return lake.spark.readStream.schema(CLEAN_ORDERS).parquet(lake.booked_landing)


def _build_bronze_job(lake: Lake, _: str) -> DataStreamWriter:
    return intake.append_to_bronze(
        stream_csv(lake.spark, lake.csv_landing), lake.bronze
    )


def _build_versions_job(lake: Lake, folder: str) -> DataStreamWriter:
    return intake.append_new_versions(
        _read_feed_stream(lake),
        intake.get_versions_table(lake.spark, f"{folder}/versions"),
    )


def _build_sales_job(lake: Lake, folder: str) -> DataStreamWriter:
    return silver.keep_sales_current(
        _read_feed_stream(lake),
        silver.get_live_sales_table(lake.spark, f"{folder}/sales"),
    )


def _totals(lake: Lake, folder: str) -> DataStreamWriter:
    return silver.CategoryTracker(lake.spark, folder).track(_read_feed_stream(lake))


def _build_medallion_job(lake: Lake, folder: str) -> DataStreamWriter:
    settings = replace(
        lake.settings, bronze_path=f"{folder}/bronze", silver_path=f"{folder}/silver"
    )
    returns_df = lake.spark.readStream.schema(ORDER_RETURNS).parquet(
        lake.returns_landing
    )
    return StreamingLake(lake.spark, settings).track(
        _read_feed_stream(lake), returns_df
    )


def _build_windows_job(lake: Lake, folder: str) -> DataStreamWriter:
    return monitors.keep_region_windows(
        _read_feed_stream(lake),
        monitors.get_region_windows_table(lake.spark, f"{folder}/windows"),
    )


def _build_quality_job(lake: Lake, folder: str) -> DataStreamWriter:
    return monitors.keep_rule_failures(
        _read_feed_stream(lake),
        monitors.get_rule_failures_table(lake.spark, f"{folder}/quality"),
    )


def _sessions(lake: Lake, folder: str) -> DataStreamWriter:
    return SessionTracker(lake.spark, folder).track(_read_feed_stream(lake))


def _matches(lake: Lake, folder: str) -> DataStreamWriter:
    partner_df = lake.spark.readStream.schema(PARTNER_ORDERS).parquet(
        lake.partner_landing
    )
    return PartnerMatcher(lake.spark, folder).track(_read_feed_stream(lake), partner_df)


def _customers(lake: Lake, folder: str) -> DataStreamWriter:
    summary_table = monitors.get_live_customers_table(lake.spark, f"{folder}/customers")
    return monitors.keep_customer_summary(_read_booked_stream(lake), summary_table)


def _build_products_job(lake: Lake, folder: str) -> DataStreamWriter:
    top_products_table = Table(lake.spark, f"{folder}/products")
    return monitors.keep_top_products(
        _read_booked_stream(lake), top_products_table, lake.settings.top_products
    )


JOBS: dict[str, Callable[[Lake, str], DataStreamWriter]] = {
    "bronze": _build_bronze_job,
    "versions": _build_versions_job,
    "sales": _build_sales_job,
    "totals": _totals,
    "medallion": _build_medallion_job,
    "windows": _build_windows_job,
    "quality": _build_quality_job,
    "sessions": _sessions,
    "matches": _matches,
    "customers": _customers,
    "products": _build_products_job,
}


def run_job(lake: Lake, name: str, trigger_interval: str | None = None) -> None:
    """Run job ``name`` on the available data and stop, or keep it running at ``trigger_interval`` (e.g. ``5 minutes``)."""
    folder = lake.live_folder(name)
    job = JOBS[name](lake, folder)
    checkpoint_path = f"{folder}/checkpoint"
    if trigger_interval:
        runner.start(
            lake.spark, job, checkpoint_path, processingTime=trigger_interval
        ).awaitTermination()
    else:
        runner.catch_up(lake.spark, job, checkpoint_path)
