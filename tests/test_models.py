"""Tests that evaluate models on held-out orders and check for target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderloom.models.anomalies import build_review_queue
from orderloom.models.categories import categorise_products, compute_holdout_accuracy
from orderloom.models.discounts import fit_discount_response
from orderloom.models.forecast import forecast_revenue
from orderloom.models.recommendations import recommend_products
from orderloom.models.repeat_purchase import predict_repeat_purchases
from orderloom.models.segments import segment_customers
from orderloom.queries import models
from orderloom.queries.customers import CUSTOMER_RFM_SQL
from orderloom.queries.sql_parts import BOOKED_SALES
from orderloom.sources.datasets import read_booked_sales
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.samples import NAN, order, sales


def test_segments_are_compact_and_converged(spark, small_dir):
    customers_pdf = models.customer_segments(spark, small_dir).toPandas()
    log_features = np.log1p(
        customers_pdf[["recency_days", "total_orders", "total_net_revenue"]].clip(
            lower=0
        )
    )
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = features.groupby(customers_pdf.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[np.arange(len(features)), customers_pdf.segment].sum()
        <= 0.3 * (features**2).to_numpy().sum()
    )
    assert (distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.98


def test_segments_cover_all_customers_with_order_dates(spark, awkward_dir):
    customers_df = (
        models.customer_segments(spark, awkward_dir)
        .filter("segment BETWEEN 0 AND 4")
        .drop("segment")
    )
    assert_matches_sql(
        customers_df,
        f"SELECT {', '.join(customers_df.columns)} FROM ({CUSTOMER_RFM_SQL})",
        awkward_dir,
    )


def test_customers_with_identical_features_share_a_segment(spark):
    customers_df = segment_customers(
        sales(spark, *(order(name, customer_id=name) for name in "abc"))
    )
    assert [row.segment for row in customers_df.collect()] == [0, 0, 0]


def test_category_model_meets_holdout_accuracy_threshold(spark, large_dir):
    assert compute_holdout_accuracy(models.category_from_name(spark, large_dir)) >= 0.75


@pytest.mark.usefixtures("as_on_a_cluster")
def test_products_get_their_most_frequent_labels(spark, awkward_dir):
    def build_mode_sql(column):
        return f"""(SELECT {column} FROM booked_orders o WHERE o.product_id = p.product_id AND {column} <> ''
                    GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""

    expected_sql = f"""SELECT product_id, {build_mode_sql("product_name")} AS product_name,
                        {build_mode_sql("category")} AS known_category
                 FROM (SELECT DISTINCT product_id FROM booked_orders) p"""
    assert_matches_sql(
        models.category_from_name(spark, awkward_dir).drop("predicted_category"),
        expected_sql,
        awkward_dir,
    )


def get_predicted_categories(spark, products):
    orders = (
        order("o", product_id=key, product_name=name, category=label)
        for key, (name, label) in products.items()
    )
    return dict(
        collect_rows(
            categorise_products(sales(spark, *orders)).select(
                "product_id", "predicted_category"
            )
        )
    )


@pytest.mark.parametrize("own_category", ["Lamps", "Mugs", "Unheard of", None])
def test_own_category_does_not_leak_into_prediction(spark, own_category):
    training_products = {f"mug {n}": (f"Tin mug {n}", "Mugs") for n in range(3)}
    training_products |= {f"lamp {n}": ("Oak lamp", "Lamps") for n in range(2)}
    assert (
        get_predicted_categories(
            spark, training_products | {"it": ("Large LAMP", own_category)}
        )["it"]
        == "Lamps"
    )
    assert (
        get_predicted_categories(
            spark, training_products | {"it": ("???", own_category)}
        )["it"]
        == "Mugs"
    )


def test_predicted_category_is_null_without_name_or_training_data(spark):
    products = {
        "teacher": ("Mug", "Mugs"),
        "nameless": ("", "Lamps"),
        "pupil": ("Vase", ""),
    }
    assert get_predicted_categories(spark, products) == {
        "teacher": None,
        "nameless": None,
        "pupil": "Mugs",
    }


@pytest.mark.parametrize(
    "origin", [date(2023, 1, 9), date(2023, 6, 5), date(2023, 12, 4)]
)
def test_forecast_outperforms_yearly_mean_baseline(spark, large_dir, origin):
    pdf = models.revenue_forecast(spark, large_dir, origin).toPandas()
    assert (pdf.forecast_net - pdf.actual_net).abs().sum() < (
        pdf.baseline_net - pdf.actual_net
    ).abs().sum()


def test_forecast_is_finite_and_actuals_and_baseline_match_sql(spark, awkward_dir):
    expected_sql = f"""
        SELECT r.region, sales_day, coalesce(sum(net_revenue), 0) AS actual_net, baseline_net
        FROM (SELECT region, DATE '2023-12-04' + unnest(range(28))::INT AS sales_day,
                     coalesce(sum(net_revenue) FILTER (order_date >= DATE '2023-12-04' - 364), 0) / 364 AS baseline_net
              FROM {BOOKED_SALES} WHERE order_date < DATE '2023-12-04' GROUP BY region) r
        LEFT JOIN {BOOKED_SALES} s ON r.region IS NOT DISTINCT FROM s.region AND order_date = sales_day
        GROUP BY r.region, sales_day, baseline_net"""
    forecast_df = models.revenue_forecast(spark, awkward_dir).filter(
        "forecast_net BETWEEN 0 AND 1e9"
    )
    assert_matches_sql(forecast_df.drop("forecast_net"), expected_sql, awkward_dir)


def test_forecast_does_not_leak_future_data(spark, small_dir):
    origin = date(2023, 12, 4)
    booked_df = read_booked_sales(spark, small_dir)
    past_only_df = forecast_revenue(
        booked_df.filter(col("order_date") < origin), origin
    )
    assert_same_rows(
        past_only_df.drop("actual_net"),
        forecast_revenue(booked_df, origin).drop("actual_net"),
    )


def test_repeat_model_meets_auc_threshold(spark, small_dir):
    customers_pdf = models.repeat_purchase_model(spark, small_dir).toPandas()
    num_positive = customers_pdf.bought_again.sum()
    num_negative = (~customers_pdf.bought_again).sum()
    rank_sum = customers_pdf.probability.rank()[customers_pdf.bought_again].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.8


def test_repeat_model_scores_every_past_customer(spark, awkward_dir):
    expected_sql = """
        SELECT customer_id, count(*) FILTER (order_date < DATE '2023-07-01') AS past_orders,
               bool_or(order_date BETWEEN DATE '2023-07-01' AND DATE '2023-12-31') AS bought_again
        FROM booked_orders GROUP BY customer_id HAVING past_orders > 0"""
    customers_df = models.repeat_purchase_model(spark, awkward_dir).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(customers_df.drop("probability"), expected_sql, awkward_dir)


def test_repeat_model_does_not_leak_future_data(spark, small_dir):
    cutoff = date(2023, 7, 1)
    booked_df = read_booked_sales(spark, small_dir)
    past_only_df = predict_repeat_purchases(
        booked_df.filter(col("order_date") < cutoff), cutoff, 184
    )
    assert_same_rows(
        past_only_df.drop("bought_again"),
        predict_repeat_purchases(booked_df, cutoff, 184).drop("bought_again"),
    )


def test_repeat_model_ranks_long_inactive_customers_by_recency(spark):
    dates = {
        "five years": ["2018-01-01"],
        "ten years": ["2013-01-01"],
        "regular": ["2022-12-01", "2023-03-01"],
    }
    history_df = sales(
        spark,
        *(
            order("o", customer_id=customer, order_date=day)
            for customer in dates
            for day in dates[customer]
        ),
    )
    scored_df = predict_repeat_purchases(history_df, date(2023, 7, 1), 184)
    probabilities = dict(collect_rows(scored_df.select("customer_id", "probability")))
    assert (
        probabilities["regular"]
        > probabilities["five years"]
        > probabilities["ten years"]
    )


def get_purchases_by_customer(data_dir, comparison_op):
    sql = f"""SELECT customer_id, list(DISTINCT product_id) FROM booked_orders
              WHERE customer_id <> 'AC-WALKIN' AND order_date {comparison_op} DATE '2023-07-01' GROUP BY customer_id"""
    return {
        customer: set(products)
        for customer, products in collect_rows(run_sql(sql, data_dir))
    }


def get_validated_recommendations(spark, data_dir):
    """Return recommendations per customer, asserting that each list is complete and excludes past purchases."""
    past_purchases = get_purchases_by_customer(data_dir, "<")
    recommendations = {}
    for customer, position, product in collect_rows(
        models.product_recommendations(spark, data_dir)
    ):
        recommendations.setdefault(customer, []).append((position, product))
    catalogue = set().union(*past_purchases.values())
    assert recommendations.keys() <= past_purchases.keys()
    for customer, purchased in past_purchases.items():
        entries, expected_count = recommendations.get(customer, []), min(
            10, len(catalogue) - len(purchased)
        )
        assert sorted(position for position, _ in entries) == list(
            range(1, expected_count + 1)
        )
        assert (
            len(({product for _, product in entries} & catalogue) - purchased)
            == expected_count
        )
    return {
        customer: {product for _, product in entries}
        for customer, entries in recommendations.items()
    }


def test_recommendations_outperform_best_seller_baseline(spark, large_dir):
    past_purchases = get_purchases_by_customer(large_dir, "<")
    future_purchases = get_purchases_by_customer(large_dir, ">=")
    products, buyer_counts = np.unique(
        [product for purchased in past_purchases.values() for product in purchased],
        return_counts=True,
    )
    ranked_products = products[np.argsort(-buyer_counts, kind="stable")].tolist()
    best_sellers = {
        customer: set(
            [p for p in ranked_products[: 10 + len(purchased)] if p not in purchased][
                :10
            ]
        )
        for customer, purchased in past_purchases.items()
    }

    def count_hits(recommendations):
        return sum(
            bool(products & future_purchases.get(customer, set()))
            for customer, products in recommendations.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, large_dir)
    ) > 1.2 * count_hits(best_sellers)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_recommendation_lists_are_short_only_when_candidates_are_exhausted(
    spark, awkward_dir
):
    assert (
        min(map(len, get_validated_recommendations(spark, awkward_dir).values())) < 10
    )


def test_co_purchased_products_rank_above_best_sellers(spark):
    purchases = {
        "a": ["pot", "lid"],
        "b": ["pot", "lid"],
        "me": ["pot"],
        "c": ["hit"],
        "d": ["hit"],
        "e": ["hit"],
    }
    history_df = sales(
        spark,
        *(
            order("o", customer_id=customer, product_id=item)
            for customer in purchases
            for item in purchases[customer]
        ),
    )
    assert_same_rows(
        recommend_products(history_df).filter("customer_id = 'me'"),
        [("me", 1, "lid"), ("me", 2, "hit")],
    )


def test_discount_response_recovers_coefficients_unless_discount_is_constant(spark):
    rising = [
        order("o", category="rising", discount=step / 4, quantity=2 + step)
        for step in range(5)
    ] * 6
    flat = [
        order("o", category="flat", discount=step / 10, quantity=3)
        for step in range(10)
    ] * 3
    fixed = [
        order("o", category="fixed", discount=0.1, quantity=step) for step in range(30)
    ]
    fits_df = fit_discount_response(
        sales(
            spark, *rising, *flat, *fixed, order("o", category="rising", discount=1.5)
        )
    )
    assert_same_rows(
        fits_df,
        [("rising", 30, 4.0, 2.0), ("flat", 30, 0.0, 3.0), ("fixed", 30, None, None)],
    )


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    normal = [
        order(
            f"usual {n}",
            customer_id=f"c{n % 5}",
            quantity=1 + n % 3,
            unit_price=10.0 + n % 2,
            discount=n % 4 * 0.05,
        )
        for n in range(200)
    ]
    wholesale = [
        order(f"pallet {n}", customer_id="shop", product_id="brick", quantity=400 + n)
        for n in range(30)
    ]
    anomalies = [
        order("price", unit_price=100.0),
        order("price unknown", unit_price=NAN),
        order("quantity", customer_id="c1", quantity=400),
        order("discount", customer_id="c2", discount=0.9),
        order("region", customer_id="c3", region="Far away"),
    ]
    top_ranked_df = build_review_queue(
        sales(spark, *normal, *wholesale, *anomalies)
    ).filter(col("review_rank") <= len(anomalies))
    expected = [
        (anomaly["order_id"], anomaly["order_id"].split()[0]) for anomaly in anomalies
    ]
    assert_same_rows(top_ranked_df.select("order_id", "main_reason"), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_every_order_has_finite_score_and_unique_rank(spark, awkward_dir):
    scores_pdf = (
        models.order_anomaly_scores(spark, awkward_dir)
        .toPandas()
        .sort_values("review_rank")
    )
    assert list(scores_pdf.review_rank) == list(
        range(1, read_booked_sales(spark, awkward_dir).count() + 1)
    )
    assert (
        np.isfinite(scores_pdf.anomaly_score).all()
        and scores_pdf.anomaly_score.is_monotonic_decreasing
    )
