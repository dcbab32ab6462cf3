"""Tests for the batch pipeline, from file ingestion to reports. The CSV data is synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from orderloom import (
    Lake,
    Settings,
    aggregate_sales_by_category,
    aggregate_sales_by_region,
    run_medallion,
)
from orderloom.plans import silver
from orderloom.plans.bronze import (
    BatchRejectedError,
    ingest_json,
    ingest_with_quarantine,
)
from orderloom.plans.medallion import STAGES, layer_totals
from orderloom.queries.ingestion import BRONZE_INGEST_UNSTAMPED_SQL, bronze_append
from orderloom.sources.archive import is_data_line
from orderloom.sources.datasets import load
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import HEADER, order, write_file

CSV_LINES = [
    HEADER,
    "1,2024-01-31,ann,kettle,Kettle,Kitchen,3,10,0.5,Coast",
    "1,2024-01-31,ann,kettle,Kettle,Kitchen,3,10,0.5,Coast",
    "2,2024-02-01,bo,mug,Mug,Kitchen,1,25,,Hills",
    "3,someday,ann,mug,Mug,Kitchen,2,1,0,Coast",
    "4,2024-02-02,cy,mug,Mug,Kitchen,0,25,0,Hills",
    "5,2024-02-03,,mug,Mug,Kitchen,1,25,0,Hills",
]
EXPECTED_LAYER_STATS = [
    ("bronze", 5, None),
    ("silver", 3, 42.0),
    ("sales_by_category", 3, 42.0),
    ("sales_by_region", 2, 42.0),
]


@pytest.fixture
def lake(lake):
    write_file(f"{lake.csv_landing}/orders.csv", *CSV_LINES)
    return lake


def test_pipeline_writes_all_layers_and_reports_row_counts(lake):
    counts = {info.label: info.row_count for info in run_medallion(lake)}
    assert counts == {
        "delivered": 6,
        "validated": 5,
        "bronze": 5,
        "silver": 3,
        "sales_by_category": 3,
        "sales_by_region": 2,
        "customer_summary": 2,
        "monthly_trend": 3,
        "top_products": 2,
        "region_ranking": 2,
        "top_customers": 2,
    }
    assert_same_rows(layer_totals(lake), EXPECTED_LAYER_STATS)
    assert_same_rows(
        lake.sales_by_category.read(), aggregate_sales_by_category(lake.silver.read())
    )
    assert_same_rows(
        lake.sales_by_region.read(), aggregate_sales_by_region(lake.silver.read())
    )
    assert_same_rows(
        lake.gold("top_products").read(),
        [("mug", "Mug", 27.0, 2, 1), ("kettle", "Kettle", 15.0, 1, 2)],
    )
    assert_same_rows(
        lake.gold("monthly_trend").read(),
        [(None, None, 2.0), (2024, 1, 15.0), (2024, 2, 25.0)],
    )


def test_rerun_is_idempotent(lake):
    assert run_medallion(lake, until="totals") == run_medallion(lake, until="totals")
    assert_same_rows(layer_totals(lake), EXPECTED_LAYER_STATS)
    assert lake.bronze.read().select("ingestion_timestamp").distinct().count() == 1


@pytest.mark.parametrize("stop", STAGES)
def test_restart_resumes_after_last_completed_stage(lake, stop):
    initial_steps = {info.label for info in run_medallion(lake, "monday", until=stop)}
    resumed_steps = {info.label for info in run_medallion(lake, "monday")}
    assert not initial_steps & resumed_steps
    assert "top_customers" in initial_steps | resumed_steps
    assert_same_rows(layer_totals(lake), EXPECTED_LAYER_STATS)


def test_run_does_not_resume_after_another_run_overwrites_tables(lake):
    run_medallion(lake, "monday", until="bronze")
    run_medallion(lake, "tuesday", until="bronze")
    assert run_medallion(lake, "monday", until="bronze")


def test_restart_recovers_from_partial_silver_write(lake, monkeypatch):
    real_silver_rows = silver.silver_rows
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        failing_predicate = assert_true(col("order_id") != "2", "disk full").isNull()
        patch.setattr(
            silver,
            "silver_rows",
            lambda *args: real_silver_rows(*args).filter(failing_predicate),
        )
        run_medallion(lake, "monday")
    lake.silver.write(
        real_silver_rows(lake.bronze.read()).filter("month = 1"), "append"
    )

    assert "delivered" not in {info.label for info in run_medallion(lake, "monday")}
    assert_same_rows(layer_totals(lake), EXPECTED_LAYER_STATS)


@pytest.mark.parametrize(
    "next_delivery", [[HEADER], [*CSV_LINES, "junk"]], ids=["empty", "too many rejects"]
)
def test_rejected_batch_aborts_run_and_leaves_tables_unchanged(
    spark, lake, next_delivery
):
    strict_lake = Lake(spark, replace(lake.settings, max_rejected_share=0.2))
    run_medallion(strict_lake, "monday", until="silver")
    write_file(f"{lake.csv_landing}/orders.csv", *next_delivery)
    for _ in range(2):
        with pytest.raises(BatchRejectedError):
            run_medallion(strict_lake, "tuesday")
    assert (lake.bronze.read().count(), lake.silver.read().count()) == (5, 3)


def test_jobs_apply_custom_settings(spark, tmp_path):
    overrides = {
        "table_format": "orc",
        "date_format": "dd/MM/yyyy",
        "top_products": 1,
        "money_scale": 2,
    }
    lake = Lake(spark, Settings.under(str(tmp_path), **overrides))
    write_file(
        f"{lake.csv_landing}/a.csv",
        HEADER,
        "1,02/03/2024,a,p,n,k,3,0.1,0,r",
        "2,09/03/2024,a,q,n,k,1,0.6,0,r",
    )
    run_medallion(lake)
    assert lake.gold("monthly_trend").read().collect() == [(2024, 3, 0.9)]
    assert lake.gold("top_products").read().count() == 1
    assert list(Path(lake.silver.path).rglob("*.orc"))


def test_json_ingestion_tolerates_malformed_files(lake):
    def make_json_document(*order_ids):
        orders = [order(order_id) for order_id in order_ids]
        return json.dumps(
            orders if len(orders) > 1 else orders[0], indent=2, default=str
        )

    files = {
        "one": make_json_document("a"),
        "many": make_json_document("b", None, "c"),
        "cut": make_json_document("d", "e")[:-9],
        "blank": "",
    }
    for name, text in files.items():
        write_file(f"{lake.json_landing}/{name}.json", text)
    assert [info.row_count for info in ingest_json(lake)] == [4, 3]
    assert_same_rows(lake.bronze.read().select("order_id"), [("a",), ("b",), ("c",)])


def test_every_line_is_either_accepted_or_quarantined(spark, lake, awkward_dir):
    lines_df = load(spark, awkward_dir, "order_csv_lines")
    ingest_with_quarantine(lake, lines_df)
    assert_matches_sql(
        lake.bronze.read().drop("ingestion_timestamp"),
        BRONZE_INGEST_UNSTAMPED_SQL,
        awkward_dir,
    )
    assert (
        lake.bronze.read().count() + lake.quarantine.read().count()
        == lines_df.filter(is_data_line()).count()
    )


def test_each_appended_load_has_a_single_increasing_timestamp(spark, awkward_dir):
    timestamps_df = (
        bronze_append(spark, awkward_dir)
        .select("ingestion_timestamp", "load_no")
        .distinct()
    )
    assert [row.load_no for row in sorted(timestamps_df.collect())] == [1, 2]
