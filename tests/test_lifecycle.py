"""Test customer lifecycle analytics: acquisition, retention, churn and reactivation."""

from datetime import date

from orderloom.analytics.lifecycle import (
    count_monthly_lifecycle_states,
    estimate_second_purchase_curve,
)
from orderloom.queries.customers import customer_lifecycle
from orderloom.schemas import WALK_IN_ACCOUNT
from tests.comparing import assert_same_rows
from tests.samples import order, sales


def make_purchases_df(spark, **days_by_customer):
    purchases = (
        (customer, day)
        for customer, days in days_by_customer.items()
        for day in days.split()
    )
    return sales(
        spark,
        *(
            order("o", customer_id=customer, order_date=f"2024-{day}")
            for customer, day in purchases
        ),
    )


def test_customer_lapses_once_and_reactivates_on_next_purchase(spark):
    report_df = count_monthly_lifecycle_states(
        make_purchases_df(
            spark, ann="01-31 02-01 02-09 05-01", **{WALK_IN_ACCOUNT: "03-03"}
        )
    )
    expected = [
        (date(2024, 1, 1), 1, 1, 0, 0, 0, 0.0),
        (date(2024, 2, 1), 1, 0, 1, 0, 0, 0.0),
        (date(2024, 3, 1), 0, 0, 0, 0, 1, 20.0),
        (date(2024, 5, 1), 1, 0, 0, 1, 0, 0.0),
    ]
    assert_same_rows(report_df, expected)


def test_cumulative_net_growth_equals_active_customers(spark, small_dir):
    monthly_pdf = customer_lifecycle(spark, small_dir).toPandas().sort_values("month")
    net_growth = (
        monthly_pdf.new_customers
        + monthly_pdf.reactivated_customers
        - monthly_pdf.lapsed_customers
    )
    assert list(net_growth.cumsum()) == list(monthly_pdf.active_customers)


def test_recent_customer_is_censored_rather_than_churned(spark):
    orders_df = make_purchases_df(
        spark,
        quick="01-01 01-01 01-03 01-04",
        slow="01-01 01-21",
        gone="01-01",
        recent="01-16",
    )
    assert_same_rows(
        estimate_second_purchase_curve(orders_df),
        [(False, 2, 4, 1, 0.25), (False, 20, 2, 1, 0.625)],
    )


def test_ignores_placeholder_dates(spark):
    orders_df = make_purchases_df(spark, ann="01-01 01-05", bo="01-01")
    with_placeholder_df = orders_df.union(
        sales(spark, order("o", customer_id="bo", order_date="1970-01-01"))
    )
    assert_same_rows(
        count_monthly_lifecycle_states(with_placeholder_df),
        [(date(2024, 1, 1), 2, 2, 0, 0, 0, 0.0)],
    )
    assert_same_rows(
        estimate_second_purchase_curve(with_placeholder_df), [(False, 4, 2, 1, 0.5)]
    )
