from datetime import date

import pytest
from pyspark.sql.functions import col, lit

import orderloom
from orderloom.analytics.revenue import build_revenue_bridge
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import NAN, order, sales


@pytest.fixture(scope="module")
def shop(spark):
    return sales(
        spark,
        order("1", order_date="2024-01-31", quantity=3, discount=0.5),
        order(
            "2", order_date="2024-02-01", customer_id="bo", unit_price=25.0, region=None
        ),
        order("3", order_date="2024-02-20", product_name="Kettle II", region=""),
        order(
            "4",
            order_date=None,
            customer_id="cy",
            product_id="mug",
            category=None,
            discount=1.2,
        ),
    )


def test_totals_by_month_and_category(shop):
    expected = [
        (2024, 1, "Kitchen", 15.0, 1, 15.0),
        (2024, 2, "Kitchen", 35.0, 2, 17.5),
        (None, None, None, -2.0, 1, -2.0),
    ]
    assert_same_rows(orderloom.aggregate_sales_by_category(shop), expected)


def test_null_and_empty_regions_are_grouped_separately(shop):
    expected = [("Coast", 13.0, 2, 6.5), (None, 25.0, 1, 25.0), ("", 10.0, 1, 10.0)]
    assert_same_rows(orderloom.aggregate_sales_by_region(shop), expected)


def test_customer_summary(shop):
    expected = [
        ("ann", 2, 25.0, 12.5, date(2024, 1, 31), date(2024, 2, 20)),
        ("bo", 1, 25.0, 25.0, date(2024, 2, 1), date(2024, 2, 1)),
        ("cy", 1, -2.0, -2.0, None, None),
    ]
    assert_same_rows(orderloom.customer_summary(shop), expected)


def test_reports_are_sorted_by_month_or_rank(shop):
    trend_df = orderloom.monthly_trend(orderloom.aggregate_sales_by_category(shop))
    assert [row.month for row in trend_df.collect()] == [None, 1, 2]
    regions_df = orderloom.rank_regions(orderloom.aggregate_sales_by_region(shop))
    assert [(row.region, row.rank) for row in regions_df.collect()] == [
        (None, 1),
        ("Coast", 2),
        ("", 3),
    ]
    products = orderloom.top_products_by_revenue(shop).collect()
    assert [row[:2] for row in products] == [
        ("kettle", "Kettle"),
        ("kettle", "Kettle II"),
        ("mug", "Kettle"),
    ]


@pytest.mark.parametrize("money_scale", [None, 4])
def test_null_ids_are_not_counted_and_null_revenue_is_not_averaged(spark, money_scale):
    sales_df = sales(
        spark,
        order(None),
        order("a", unit_price=None),
        order("b", unit_price=None, region="void"),
    )
    totals_df = orderloom.aggregate_sales_by_region(sales_df, money_scale)
    assert_same_rows(totals_df, [("Coast", 10.0, 1, 10.0), ("void", None, 1, None)])


def test_exact_sums_avoid_floating_point_error_across_partition_counts(spark):
    revenue_df = spark.range(10_000).select(
        lit("r").alias("region"), (col("id") * 0.01).alias("net_revenue")
    )
    for num_partitions in (1, 7):
        total = orderloom.aggregate_sales_by_region(
            revenue_df.repartition(num_partitions), money_scale=4
        ).first()
        assert total.total_net_revenue == 499_950.0


def test_exact_sums_include_nan_and_very_large_amounts(spark):
    prices = [("nan", NAN), ("nan", 1.0), ("huge", 1e30), ("huge", 1.0)]
    sales_df = sales(
        spark,
        *(order("a", region=region, unit_price=price) for region, price in prices),
    )
    totals_df = orderloom.aggregate_sales_by_region(sales_df, money_scale=4)
    assert_same_rows(
        totals_df.select("region", "total_net_revenue"), [("nan", NAN), ("huge", 1e30)]
    )


@pytest.mark.parametrize(
    ("top_n", "expected"),
    [(0, []), (1, [1, 1]), (2, [1, 1]), (3, [1, 1, 3]), (9, [1, 1, 3, 4])],
)
@pytest.mark.parametrize("short_list", ["1000", "0"])
def test_products_tie_despite_float_error_and_null_totals_rank_last(
    spark, configure, short_list, top_n, expected
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": short_list})
    prices = [
        ("split", 0.1),
        ("split", 0.2),
        ("whole", 0.3),
        ("less", 0.2999),
        ("unpriced", None),
    ]
    sales_df = sales(
        spark,
        *(
            order("a", product_id=product, unit_price=price)
            for product, price in prices
        ),
    )
    assert [
        row.rank for row in orderloom.top_products_by_revenue(sales_df, top_n).collect()
    ] == expected


def test_top_customers_breaks_ties_by_customer_id(spark):
    summary_df = orderloom.customer_summary(
        sales(spark, *(order(name, customer_id=name) for name in "baCc"))
    )
    top_customers_df = orderloom.top_customers(summary_df, 3).select(
        "customer_id", "position"
    )
    assert collect_rows(top_customers_df) == [("C", 1), ("a", 2), ("b", 3)]


def test_revenue_bridge_decomposes_revenue_change_by_driver(spark):
    prior = [
        order("o", order_date="2023-05-01", product_id=product)
        for product in ("more", "dearer", "sale", "gone")
    ]
    current = [
        order("o", product_id="more", quantity=3),
        order("o", product_id="dearer", unit_price=17.0),
        order("o", product_id="sale", discount=0.25),
        order("o", product_id="fresh", unit_price=4.0),
    ]
    expected = [("Kitchen", 2024, 40.0, 20.0, 7.0, -2.5, 4.0, -10.0, 58.5)]
    assert_same_rows(build_revenue_bridge(sales(spark, *prior, *current)), expected)


def test_revenue_bridge_includes_new_and_lost_categories(spark):
    df = sales(
        spark,
        order("o", order_date="2023-05-01", category="Fax"),
        order("o", category="Toys", quantity=3),
    )
    bridge_df = build_revenue_bridge(df).select(
        "category", "year", "new_products", "lost_products", "net_revenue"
    )
    assert_same_rows(
        bridge_df, [("Fax", 2024, 0.0, -10.0, 0.0), ("Toys", 2024, 30.0, 0.0, 30.0)]
    )
