"""Test that order ID lookups find all matches under every pruning strategy."""

import pytest

from orderloom.operators.dedup import find_new_rows
from orderloom.operators.lookups import BROADCAST_BYTES_SETTING, prune_to_batch
from orderloom.schemas import MONTH_COLUMNS
from orderloom.sources.tables import write_table
from tests.comparing import assert_same_rows
from tests.samples import NAN, feed, order, sales


def ids(spark, *order_ids):
    return spark.createDataFrame(
        [(order_id,) for order_id in order_ids], "order_id string"
    )


@pytest.mark.parametrize(("room", "expected"), [("1000", "bd"), ("50", "bcd")])
def test_falls_back_to_range_pruning_when_batch_exceeds_broadcast_limit(
    spark, configure, room, expected
):
    configure({BROADCAST_BYTES_SETTING: room})
    assert_same_rows(
        prune_to_batch(ids(spark, *"abcde"), ids(spark, "d", None, "b", "b")),
        ids(spark, *expected),
    )


@pytest.mark.parametrize(("room", "expected"), [("0", "abz"), ("1000", "az")])
def test_late_correction_skips_intervening_month_partitions(
    spark, configure, tmp_path, room, expected
):
    configure({BROADCAST_BYTES_SETTING: room})
    order_dates = {"a": "2021-01-01", "b": "2021-01-02", "m": "2022-06-01", "z": None}
    sales_df = sales(
        spark,
        *(order(order_id, order_date=day) for order_id, day in order_dates.items())
    )
    stored_df = write_table(sales_df, str(tmp_path), partition_by=MONTH_COLUMNS).read()
    pruned_df = prune_to_batch(
        stored_df, feed(spark, order("a"), order("z"), order("z")), MONTH_COLUMNS
    )
    assert_same_rows(
        pruned_df.select("order_id"), [(order_id,) for order_id in expected]
    )


def test_batch_with_only_null_ids_prunes_all_rows(spark):
    assert prune_to_batch(ids(spark, "a", None), ids(spark, None)).isEmpty()


def test_find_new_rows_deduplicates_with_null_and_nan_safe_equality(spark):
    schema = "`a.b` string, c double"
    batch_df = spark.createDataFrame(
        [(None, NAN), ("", None), ("", 0.0), ("", 0.0)], schema
    )
    assert_same_rows(
        find_new_rows(
            batch_df, spark.createDataFrame([(None, NAN), ("", None)], schema)
        ),
        [("", 0.0)],
    )
