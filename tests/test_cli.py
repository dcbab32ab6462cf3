"""Test the CLI commands against a lake in a temporary directory, using synthetic CSV data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom import read_table
from orderloom.cli import main
from orderloom.plans.medallion import layer_totals
from orderloom.schemas import ORDER_COLUMNS, PARTNER_ORDERS, WALK_IN_ACCOUNT
from orderloom.streaming.jobs import JOBS, run_job
from tests.comparing import assert_same_rows
from tests.samples import feed, make_return_row, notices, order, sales, write_file
from tests.test_medallion import CSV_LINES, EXPECTED_LAYER_STATS


@pytest.fixture
def lake(lake):
    write_file(f"{lake.csv_landing}/orders.csv", *CSV_LINES)
    return lake


@pytest.fixture
def root(tmp_path):
    return ["--root", str(tmp_path / "lake")]


def test_ingest_transform_and_analyse_build_all_layers(lake, root):
    for command in ("ingest", "transform", "analyse"):
        main([command, *root])
    assert_same_rows(layer_totals(lake), EXPECTED_LAYER_STATS)
    assert lake.gold("top_customers").read().count() == 2


def test_merge_upserts_into_silver_and_updates_totals(spark, lake, root, tmp_path):
    main(["run", *root, "--until", "totals"])
    feed(spark, order("2", region="Hills"), order("6")).write.parquet(
        str(tmp_path / "feed")
    )
    main(["merge", *root, str(tmp_path / "feed")])
    main(["compact", *root])
    region_totals_df = lake.sales_by_region.read().select("region", "total_net_revenue")
    assert_same_rows(region_totals_df, [("Coast", 27.0), ("Hills", 10.0)])


def test_backfill_and_anonymise_modify_only_targeted_rows(spark, lake, root, tmp_path):
    main(["run", *root, "--until", "silver"])
    feed(
        spark, order("6", customer_id="di"), order("7", order_date="2024-04-01")
    ).write.parquet(str(tmp_path / "feed"))
    main(["backfill", *root, str(tmp_path / "feed"), "2024-03"])
    main(["anonymise", *root, "--idle-days", "33", "--as-of", "2024-03-05"])
    expected = [
        ("1", WALK_IN_ACCOUNT),
        ("2", "bo"),
        ("3", WALK_IN_ACCOUNT),
        ("6", "di"),
    ]
    assert_same_rows(lake.silver.read().select("order_id", "customer_id"), expected)


def test_merge_and_rebuild_preserve_corrections_and_anonymisation(
    spark, lake, root, tmp_path
):
    main(["run", *root, "--until", "silver"])
    main(["anonymise", *root, "--idle-days", "33", "--as-of", "2024-03-05"])
    feed(
        spark, order("1", quantity=7), order("2", customer_id="bo", quantity=9)
    ).write.parquet(str(tmp_path / "feed"))
    expected = [("1", WALK_IN_ACCOUNT, 7), ("2", "bo", 9), ("3", WALK_IN_ACCOUNT, 2)]
    for command in (["merge", str(tmp_path / "feed")], ["run", "--until", "silver"]):
        main([*command, *root])
        assert_same_rows(
            lake.silver.read().select("order_id", "customer_id", "quantity"), expected
        )


def test_returns_command_writes_revenue_net_of_returns(spark, lake, root, tmp_path):
    main(["run", *root, "--until", "silver"])
    notices(spark, make_return_row(1, "2")).write.parquet(str(tmp_path / "notices"))
    main(["returns", *root, str(tmp_path / "notices")])
    net_revenue_df = (
        lake.gold("revenue_after_returns").read().select("month", "net_after_returns")
    )
    assert_same_rows(net_revenue_df, [(None, 2.0), (1, 15.0), (2, 25.0), (3, -25.0)])


def test_quality_gate_rejects_entire_bad_file_and_loads_complete_rows_of_good_file(
    lake, root
):
    write_file(
        f"{lake.csv_landing}/sound.csv", CSV_LINES[0], *[CSV_LINES[3]] * 9, CSV_LINES[4]
    )
    main(["ingest", *root, "--source", "gated-csv"])
    assert_same_rows(
        lake.deliveries.read().drop("file_id"), [(6, 4, False), (10, 9, True)]
    )
    assert_same_rows(lake.bronze.read().select("order_id"), [("2",)] * 9 + [("3",)])
    assert_same_rows(
        lake.rejected_files.read().select("line_no", "line_text"),
        list(enumerate(CSV_LINES, 1)),
    )


def test_run_exits_with_clear_message_when_rejection_threshold_is_exceeded(
    lake, root, tmp_path
):
    settings_path = write_file(tmp_path / "lake.yaml", "max_rejected_share: 0.1")
    with pytest.raises(SystemExit, match="bad delivery: 5 of 6"):
        main(["run", *root, "--settings", settings_path])
    assert not lake.silver.exists()


def test_query_command_writes_result(spark, small_dir, tmp_path):
    main(["query", "top_customers", small_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20


def test_audit_reports_reordered_columns_and_duplicate_files(lake, root, capsys):
    write_file(f"{lake.csv_landing}/resent.csv", *CSV_LINES)
    write_file(f"{lake.csv_landing}/turned.csv", ",".join(reversed(ORDER_COLUMNS)))
    main(["audit", *root])
    report_df = lake.gold("csv_file_audit").read().drop("file_id")
    expected = [
        ("orders.csv", "ok", 6, None),
        ("resent.csv", "ok", 6, 1),
        ("turned.csv", "reordered", 0, None),
    ]
    assert_same_rows(report_df, expected)
    stdout = capsys.readouterr().out
    assert (
        "resent.csv" in stdout and "turned.csv" in stdout and "orders.csv" not in stdout
    )


def test_checked_csv_maps_columns_by_header_and_records_rejected_line_locations(
    lake, root
):
    header = "quantity,unit_price,order_id,order_date,customer_id,product_id"
    write_file(
        f"{lake.csv_landing}/turned.csv",
        header,
        "2,9.5,6,2024-03-01,di,mug",
        "",
        "two,9.5,7,2024-03-01,di,mug",
    )
    main(["ingest", *root, "--source", "checked-csv"])
    assert_same_rows(
        lake.bronze.read().filter("customer_id = 'di'").select("order_id", "quantity"),
        [("6", 2)],
    )
    rejected_df = lake.quarantine.read().select(
        "file_name", "line_no", "line_text", "null_columns"
    )
    expected = [
        ("orders.csv", 7, CSV_LINES[-1], "customer_id"),
        ("turned.csv", 4, "two,9.5,7,2024-03-01,di,mug", "quantity"),
    ]
    assert_same_rows(rejected_df, expected)


def test_star_command_writes_all_orders_to_fact_table(lake, root):
    main(["run", *root, "--until", "silver"])
    main(["star", *root])
    assert lake.gold("fact_sales").read().count() == 3


@pytest.mark.parametrize(
    "commands", [("stream bronze", "ingest --append"), ("ingest", "stream bronze")]
)
def test_bronze_rejects_mixed_batch_and_streaming_writes(lake, root, commands):
    first_command, second_command = map(str.split, commands)
    main([*first_command, *root])
    with pytest.raises(ValueError, match="streaming"):
        main([*second_command, *root])
    main(["transform", *root])
    assert_same_rows(layer_totals(lake), EXPECTED_LAYER_STATS)


def test_all_streaming_jobs_ingest_landing_files(spark, lake):
    batch_df = feed(spark, order("a"))
    batch_df.write.parquet(lake.feed_landing)
    batch_df.toDF(*PARTNER_ORDERS.names).write.parquet(lake.partner_landing)
    sales(spark, order("a")).write.parquet(lake.booked_landing)
    notices(spark, make_return_row(1, "b")).write.parquet(lake.returns_landing)
    path_overrides = {
        "bronze": lake.bronze.path,
        "medallion": f"{lake.live_folder('medallion')}/silver/sales",
    }

    def run_and_count_rows(name):
        run_job(lake, name)
        return read_table(
            spark, path_overrides.get(name, f"{lake.live_folder(name)}/{name}")
        ).count()

    with ThreadPoolExecutor(5) as pool:
        row_counts = dict(zip(JOBS, pool.map(run_and_count_rows, JOBS)))
    assert row_counts == dict.fromkeys(JOBS, 1) | {
        "bronze": 5,
        "windows": 4,
        "quality": 7,
    }
