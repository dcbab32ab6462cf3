"""Tests for as-of joins and price change analysis."""

import random
from datetime import date, timedelta

import pytest

from orderloom.analytics.products import compute_price_change_effects
from orderloom.operators.temporal import as_of_join
from orderloom.quality.values import compare_to_reference_prices
from tests.comparing import assert_same_rows
from tests.samples import order, sales


@pytest.mark.usefixtures("as_on_a_cluster")
def test_as_of_join_matches_brute_force_lookup(spark):
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["", "rare", None]
    days = [None, *(date(2024, 2, 25) + timedelta(days=n) for n in range(9))]
    rows = [
        (row_id, rng.choice([*keys, "unknown"]), rng.choice(days))
        for row_id in range(300)
    ]
    prices = {
        (rng.choice(keys), rng.choice(days)): rng.choice([None, 1.0, 2.0, 3.0])
        for _ in range(14)
    }

    def get_price_as_of(key, day):
        start_dates = [
            start
            for k, start in prices
            if None not in (key, day, start) and k == key and start <= day
        ]
        return prices[key, max(start_dates)] if start_dates else None

    change_rows = [(key, start, price) for (key, start), price in prices.items()]
    changes_df = spark.createDataFrame(
        change_rows, "k string, valid_from date, price double"
    )
    joined_df = as_of_join(
        spark.createDataFrame(rows, "n int, k string, day date"), changes_df, "k", "day"
    )
    assert_same_rows(
        joined_df,
        [(row_id, key, day, get_price_as_of(key, day)) for row_id, key, day in rows],
    )


def test_price_change_effects_include_boundary_days_and_require_complete_window(spark):
    daily_sales = {
        1: (100, 10.0),
        2: (1, 10.0),
        4: (2, 10.0),
        5: (10, 8.0),
        7: (20, 8.0),
        8: (100, 9.0),
        9: (1, 9.0),
    }
    orders = (
        order("o", order_date=f"2024-03-0{day}", quantity=units, unit_price=price)
        for day, (units, price) in daily_sales.items()
    )
    effects_df = compute_price_change_effects(sales(spark, *orders), span_days=3)
    assert_same_rows(effects_df, [("kettle", date(2024, 3, 5), 10.0, 8.0, 3, 30)])


def test_decimal_point_error_is_excluded_from_price_changes_and_reference_prices(spark):
    prices = enumerate([10.0, 10.0, 100.0, 10.0, 10.0, 10.0], 1)
    reference_df = sales(
        spark,
        *(
            order("o", order_date=f"2024-03-0{day}", unit_price=price)
            for day, price in prices
        ),
    )
    assert compute_price_change_effects(reference_df, span_days=1).isEmpty()
    result_df = compare_to_reference_prices(
        sales(spark, order("p", order_date="2024-03-03", unit_price=12.0)), reference_df
    )
    assert_same_rows(result_df.select("house_price", "overcharge"), [(10.0, 2.0)])
