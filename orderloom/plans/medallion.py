"""The end-to-end batch pipeline, from landing files to reports, restartable after any failure."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from orderloom.operators.inspection import FrameInfo
from orderloom.plans.analysis import analyse
from orderloom.plans.bronze import ingest_csv
from orderloom.plans.lake import Lake
from orderloom.plans.silver import store_silver, store_totals
from orderloom.sources.markers import MarkerFile

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "totals", "analysis")


def run_medallion(
    lake: Lake,
    run_id: str | None = None,
    until: str = STAGES[-1],
    ingest: Callable[[Lake], list[FrameInfo]] = ingest_csv,
) -> list[FrameInfo]:
    """Run the stages up to and including ``until``, and return the row counts of those that ran.

    Each stage overwrites its tables from the previous stage's output, so a rerun replaces any partial
    output from a failed attempt. A marker file records the last completed stage; restarting with
    the same ``run_id`` resumes after it. Without a ``run_id`` everything is rebuilt.
    """
    jobs = {
        "bronze": ingest,
        "silver": store_silver,
        "totals": store_totals,
        "analysis": analyse,
    }
    progress_marker = MarkerFile(
        lake.spark, f"{lake.settings.silver_path}/_last_finished_stage"
    )
    last_stage, _, last_run_id = progress_marker.read().partition(" ")
    start_index = (
        STAGES.index(last_stage) + 1 if run_id and last_run_id == run_id else 0
    )
    stages = STAGES[start_index : STAGES.index(until) + 1]
    if start_index:
        log.info("run %s resumes after stage %s", run_id, last_stage)
    else:
        progress_marker.write("")
    counts = []
    for stage in stages:
        counts += jobs[stage](lake)
        progress_marker.write(f"{stage} {run_id or ''}")
    return counts


def layer_totals(lake: Lake) -> DataFrame:
    """Return each table's row count and net revenue for reconciliation; revenues match after a successful run."""
    tables = {
        "bronze": (lake.bronze.read(), lit(None).cast("double")),
        "silver": (lake.sales(), F.sum("net_revenue")),
        "sales_by_category": (
            lake.sales_by_category.read(),
            F.sum("total_net_revenue"),
        ),
        "sales_by_region": (lake.sales_by_region.read(), F.sum("total_net_revenue")),
    }
    table_totals = (
        df.agg(lit(name), count(lit(1)), revenue)
        for name, (df, revenue) in tables.items()
    )
    return reduce(DataFrame.union, table_totals).toDF(
        "table_name", "row_count", "total_net_revenue"
    )
