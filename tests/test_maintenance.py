"""Test that compaction and anonymisation modify only the affected partitions and rows."""

from datetime import date
from pathlib import Path

import pytest

from orderloom.plans.corrections import sales_table
from orderloom.plans.maintenance import (
    anonymise_customers,
    compact,
    find_idle_customers,
)
from orderloom.schemas import WALK_IN_ACCOUNT
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import order, sales
from tests.test_merging import dying_while_publishing, list_partition_files


@pytest.fixture
def scattered(spark, tmp_path):
    table = sales_table(spark, str(tmp_path / "sales")).overwrite(
        sales(spark, order("tidy", order_date="2024-01-01"))
    )
    for order_id in "abc":
        table.append(
            sales(spark, order(order_id), order(order_id.upper(), order_date=None))
        )
    return table


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(scattered):
    original_rows = collect_rows(scattered.read())
    january_files = list_partition_files(scattered, 1)
    assert len(compact(scattered)) == 2
    assert (
        len(list_partition_files(scattered)) == 3
        and list_partition_files(scattered, 1) == january_files
    )
    assert_same_rows(scattered.read(), original_rows)
    assert compact(scattered) == []
    assert not list(Path(scattered.path, "_pending").rglob("year=*"))


def test_interrupted_compaction_recovers_without_data_loss(scattered, monkeypatch):
    original_rows = collect_rows(scattered.read())
    with dying_while_publishing(monkeypatch):
        compact(scattered)
    compact(scattered)
    assert_same_rows(scattered.read(), original_rows)


def test_anonymises_only_idle_customers_and_preserves_revenue(spark, tmp_path):
    orders = [
        ("idle", "2024-01-30"),
        ("idle", None),
        ("on the limit", "2024-01-31"),
        ("undated", None),
    ]
    orders += [
        ("back", "2024-01-01"),
        ("back", "2024-03-01"),
        ("mistyped", "2099-12-31"),
    ]
    sales_df = sales(
        spark,
        *(
            order(str(i), customer_id=customer, order_date=day)
            for i, (customer, day) in enumerate(orders)
        )
    )
    table = sales_table(spark, str(tmp_path / "sales")).overwrite(sales_df)
    march_files = list_partition_files(table, 3)
    anonymise_customers(
        table, find_idle_customers(table.read(), days=30, as_of=date(2024, 3, 1))
    )
    expected = [
        (WALK_IN_ACCOUNT, 20.0),
        ("on the limit", 10.0),
        ("undated", 10.0),
        ("back", 20.0),
    ]
    assert_same_rows(
        table.read().groupBy("customer_id").sum("net_revenue"),
        [*expected, ("mistyped", 10.0)],
    )
    assert list_partition_files(table, 3) == march_files
