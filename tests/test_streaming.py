"""Tests for edge cases and crash recovery in streaming jobs."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from orderloom import Settings, Table
from orderloom.plans.running_tables import IncrementalCategoryTotals
from orderloom.sources import merging
from orderloom.sources.csv_files import stream_csv
from orderloom.streaming import intake, medallion, monitors, silver
from orderloom.streaming.matching import PartnerMatcher
from orderloom.streaming.runner import catch_up, replay
from orderloom.streaming.sessions import SessionTracker
from tests.comparing import assert_same_rows
from tests.samples import (
    HEADER,
    NAN,
    at,
    feed,
    make_return_row,
    notices,
    order,
    count_rows_per_file,
    write_file,
)

NOON = at("2024-03-31T12:00")


def test_run_without_new_files_adds_no_rows(spark, lake, tmp_path):
    def run_and_count_rows():
        job = intake.append_to_bronze(stream_csv(spark, lake.csv_landing), lake.bronze)
        catch_up(spark, job, str(tmp_path / "log"))
        return lake.bronze.read().count()

    csv_lines = [HEADER, "1,2024-01-31,ann,kettle,Kettle,Kitchen,3,10,0.5,Coast"]
    write_file(f"{lake.csv_landing}/monday.csv", *csv_lines)
    assert [run_and_count_rows(), run_and_count_rows()] == [1, 1]
    write_file(f"{lake.csv_landing}/monday-again.csv", *csv_lines)
    assert run_and_count_rows() == 2


def test_totals_do_not_double_count_after_crash_between_table_writes(
    spark, tmp_path, monkeypatch
):
    tracker = silver.CategoryTracker(spark, str(tmp_path))
    replay(
        tracker.track,
        str(tmp_path),
        [feed(spark, order("a", category="Garden"), order("b"))],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IncrementalCategoryTotals, "post", lambda *_, **__: 1 / 0)
        replay(
            tracker.track,
            str(tmp_path),
            [feed(spark, order("a", quantity=2, received_at=NOON))],
        )
    replay(tracker.track, str(tmp_path), [feed(spark, order("a", category="Stale"))])
    assert_same_rows(tracker.totals(), [(2024, 3, "Kitchen", 30.0, 2, 15.0)])


def test_second_correction_retracts_first_without_rewriting_earlier_batches(
    spark, tmp_path
):
    tracker = silver.CategoryTracker(spark, str(tmp_path))
    tracker.add_batch(feed(spark, order("a", unit_price=NAN)), 0)
    first_batch_files = set((tmp_path / "journal").rglob("*.parquet"))
    for batch_id, day in ((1, "2024-04-01"), (2, "2024-05-01")):
        tracker.add_batch(
            feed(spark, order("a", order_date=day, received_at=at(f"{day}T08:00"))),
            batch_id,
        )
    assert_same_rows(tracker.totals(), [(2024, 5, "Kitchen", 10.0, 1, 10.0)])
    assert first_batch_files < set((tmp_path / "journal").rglob("*.parquet"))


def test_sales_upsert_recovers_from_crash_between_insert_and_update(
    spark, tmp_path, monkeypatch
):
    sales_table = silver.get_live_sales_table(spark, str(tmp_path / "sales"))
    silver.merge_batch(feed(spark, order("a")), sales_table)
    batch_df = feed(
        spark,
        order("a", quantity=2, received_at=NOON),
        order("b", order_date="2024-05-01"),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(merging, "replace_partitions", lambda *_: 1 / 0)
        silver.merge_batch(batch_df, sales_table)
    silver.merge_batch(batch_df, sales_table)
    assert_same_rows(
        sales_table.read().select("order_id", "quantity", "month"),
        [("a", 2, 3), ("b", 1, 5)],
    )


def test_late_row_merges_sessions_across_months(spark, tmp_path):
    start = at("2024-03-31T23:30")
    timestamps = [start + timedelta(minutes=offset) for offset in (0, 30, 60)]
    after_gap = start + timedelta(minutes=90, microseconds=1)
    tracker = SessionTracker(spark, str(tmp_path))
    tracker.add_batch(
        feed(
            spark,
            *(
                order("a", received_at=ts)
                for ts in (timestamps[0], timestamps[2], after_gap)
            ),
        ),
        0,
    )
    assert tracker.sessions().count() == 3
    tracker.add_batch(feed(spark, order("b", received_at=timestamps[1])), 1)
    assert_same_rows(
        tracker.sessions(),
        [("ann", start, timestamps[2], 3, 2), ("ann", after_gap, after_gap, 1, 1)],
    )


def test_session_extended_into_new_month_recovers_from_crash_before_stale_row_is_deleted(
    spark, tmp_path, monkeypatch
):
    march = at("2024-03-31T23:50")
    april = at("2024-04-01T00:10")
    tracker = SessionTracker(spark, str(tmp_path))
    tracker.add_batch(feed(spark, order("a", received_at=march)), 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(merging, "replace_partitions", lambda *_: 1 / 0)
        tracker.add_batch(feed(spark, order("b", received_at=april)), 1)
    tracker.add_batch(feed(spark, order("b", received_at=april)), 1)
    assert_same_rows(tracker.sessions(), [("ann", march, april, 2, 2)])


def test_partner_notices_match_at_window_bounds_even_when_they_arrive_first(
    spark, tmp_path
):
    epsilon = timedelta(microseconds=1)
    window = timedelta(hours=48)
    delays = [
        -epsilon,
        timedelta(0),
        window - epsilon,
        window,
        window,
        window + epsilon,
    ]
    partner_df = feed(
        spark,
        *(
            order(order_id, received_at=NOON + delay)
            for delay in delays
            for order_id in ("a", None)
        ),
    )
    partner_df = partner_df.select("order_id", "received_at").toDF("ord_no", "sent_at")
    orders_df = feed(
        spark, *(order(order_id, received_at=NOON) for order_id in ("a", "a", None))
    )
    matcher = PartnerMatcher(spark, str(tmp_path))
    replay(
        matcher.track,
        str(tmp_path),
        [orders_df.limit(0), orders_df],
        [partner_df, partner_df],
    )
    assert_same_rows(
        matcher.matches().select("delay_seconds"), [(0,), (172_799,), (172_800,)]
    )


def test_starting_job_preserves_session_config(spark, tmp_path):
    conf_before = spark.conf.getAll
    top_products = Table(spark, str(tmp_path / "leaders"))
    replay(
        partial(monitors.keep_top_products, leaders=top_products),
        str(tmp_path),
        [feed(spark, order("a"))],
    )
    assert spark.conf.getAll == conf_before
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()


def test_correction_rewrites_only_affected_day(spark, tmp_path):
    sales_table = silver.get_live_sales_table(spark, str(tmp_path))
    silver.merge_batch(
        feed(
            spark,
            *(
                order(str(n), order_date=f"2024-03-{1 + n % 30:02}")
                for n in range(3000)
            ),
        ),
        sales_table,
    )
    files_before = count_rows_per_file(tmp_path)
    batch_df = feed(
        spark,
        order("4", quantity=2, received_at=NOON),
        order("new", order_date="2024-03-09"),
    )
    silver.merge_batch(batch_df, sales_table)
    assert (
        sum(
            count
            for file, count in count_rows_per_file(tmp_path).items()
            if file not in files_before
        )
        == 100 + 1
    )


@pytest.mark.parametrize("job", ["versions", "totals"])
def test_very_late_order_does_not_scan_intermediate_partitions(spark, tmp_path, job):
    tracker = silver.CategoryTracker(spark, str(tmp_path))
    versions = intake.get_versions_table(spark, f"{tmp_path}/v")
    add_batch = {
        "versions": lambda batch_df, _: intake.append_unseen_versions(
            batch_df.drop("received_at"), versions
        ),
        "totals": tracker.add_batch,
    }[job]
    intermediate_orders = [
        order(f"SO-{prefix}000{suffix}")
        for prefix in range(1, 9)
        for suffix in range(2)
    ]
    add_batch(
        feed(spark, order("SO-00000"), *intermediate_orders, order("SO-90000")), 0
    )
    # Corrupt the intermediate orders' files so that the batch fails if it reads any of them.
    corrupted_files = [
        file for file, count in count_rows_per_file(tmp_path).items() if count == 2
    ]
    for file in corrupted_files:
        file.write_bytes(b"unreadable")
    add_batch(feed(spark, order("SO-00000"), order("SO-90001")), 1)
    assert (
        len(corrupted_files) == 8
        and len(list(tmp_path.rglob("shelf=*/*.parquet"))) == 11
    )


def test_product_enters_top_n_when_top_product_revenue_drops(spark, tmp_path):
    top_products = Table(spark, str(tmp_path / "leaders"))

    def run_and_get_top_product(*orders):
        replay(
            partial(monitors.keep_top_products, leaders=top_products, top_n=1),
            str(tmp_path),
            [feed(spark, *orders)],
        )
        return top_products.read().first().product_id

    assert (
        run_and_get_top_product(
            order("1", product_id="a", quantity=3),
            order("2", product_id="b", quantity=2),
        )
        == "a"
    )
    assert run_and_get_top_product(order("3", product_id="b", quantity=2)) == "b"
    assert run_and_get_top_product(order("4", product_id="b", discount=4.0)) == "a"


def test_cancelled_order_remains_only_in_bronze_after_crash_recovery(
    spark, tmp_path, monkeypatch
):
    streaming_lake = medallion.StreamingLake(spark, Settings.under(str(tmp_path)))

    def process_batch(orders, cancellations):
        replay(
            streaming_lake.track,
            str(tmp_path),
            [feed(spark, *orders)],
            [notices(spark, *cancellations)],
        )

    initial_orders = [
        order("kept"),
        order("gone", order_date="2024-01-02", region="Hills"),
        order("incomplete", quantity=None),
    ]
    process_batch(
        initial_orders,
        [make_return_row(1, "early"), make_return_row(2, "kept", "return", 1)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(medallion, "sales_cells", lambda *_, **__: 1 / 0)
        process_batch([order("early")], [make_return_row(3, "gone")])
    process_batch(
        [
            order("gone", received_at=NOON),
            order("kept", order_date="2024-04-01", quantity=3, received_at=NOON),
        ],
        [],
    )

    assert streaming_lake.bronze.read().count() == 5
    assert_same_rows(
        streaming_lake.lake.sales().select("order_id", "month"), [("kept", 4)]
    )
    assert_same_rows(
        streaming_lake.lake.sales_by_region.read(), [("Coast", 30.0, 1, 30.0)]
    )
    assert_same_rows(
        streaming_lake.lake.sales_by_category.read(),
        [(2024, 4, "Kitchen", 30.0, 1, 30.0)],
    )
