"""Tests for the star schema and its surrogate keys."""

from datetime import date

import pytest

from orderloom.plans.star import StarSchema
from tests.comparing import assert_same_rows
from tests.samples import order, sales


@pytest.mark.usefixtures("as_on_a_cluster")
def test_joining_facts_to_dimensions_reconstructs_orders(spark, lake):
    star = StarSchema(lake)
    renamed_product_order = order(
        "b", customer_id="", order_date="2024-12-31", product_name="Tin Kettle"
    )
    star.load(
        sales(
            spark,
            order("a"),
            renamed_product_order,
            order("c", order_date=None, product_id="mug", product_name=None),
        )
    )
    joined_df = (
        star.facts.read()
        .join(star.customers.read(), "customer_key")
        .join(star.products.read(), "product_key")
        .join(star.days.read(), "date_key", "left")
    )
    assert_same_rows(
        joined_df.select(
            "order_id",
            "customer_id",
            "product_name",
            "order_date",
            "quarter",
            "weekday",
        ),
        [
            ("a", "ann", "Tin Kettle", date(2024, 3, 5), 1, "Tue"),
            ("b", "", "Tin Kettle", date(2024, 12, 31), 4, "Tue"),
            ("c", "ann", None, None, None, None),
        ],
    )


def test_surrogate_keys_are_stable_when_customers_are_removed_and_readded(spark, lake):
    def load_and_get_keys(*customer_ids):
        star = StarSchema(lake)
        star.load(
            sales(
                spark,
                *(
                    order(customer_id, customer_id=customer_id)
                    for customer_id in customer_ids
                )
            )
        )
        return dict(
            star.customers.read().select("customer_id", "customer_key").collect()
        )

    assert load_and_get_keys("cy", "bo") == {"bo": 1, "cy": 2}
    assert load_and_get_keys("ann", "bo", None) == {"bo": 1, None: 3, "ann": 4}
    assert load_and_get_keys("ann", "bo", "cy", None) == {
        "bo": 1,
        "cy": 2,
        None: 3,
        "ann": 4,
    }
