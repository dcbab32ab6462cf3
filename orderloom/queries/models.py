"""Models trained on booked orders. Models with a cutoff date use later orders as a holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.models import (
    anomalies,
    categories,
    discounts,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from orderloom.sources.datasets import read_booked_sales, load


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_booked_sales(spark, data_dir))


def category_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product names to impute missing values and detect miscategorised products."""
    return categories.categorise_products(load(spark, data_dir, "booked_orders"))


def revenue_forecast(
    spark: SparkSession, data_dir: str, origin: date = date(2023, 12, 4)
) -> DataFrame:
    """Forecast daily revenue per region for the four weeks from ``origin``, alongside actuals."""
    return forecast.forecast_revenue(read_booked_sales(spark, data_dir), origin)


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2023, 7, 1),
    horizon_days: int = 184,
) -> DataFrame:
    """Predict which customers repurchase within ``horizon_days`` of ``cutoff``, alongside actual outcomes."""
    return repeat_purchase.predict_repeat_purchases(
        load(spark, data_dir, "booked_orders"), cutoff, horizon_days
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 7, 1)
) -> DataFrame:
    """Recommend ten products per customer, excluding those they purchased before ``cutoff``."""
    training_orders = load(spark, data_dir, "booked_orders").filter(
        col("order_date") < cutoff
    )
    return recommendations.recommend_products(training_orders)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of order quantity on discount for each category."""
    return discounts.fit_discount_response(load(spark, data_dir, "booked_orders"))


DISCOUNT_RESPONSE_SQL = """
SELECT category, total_orders, CASE WHEN fits THEN if(abs(b) <= 1e-9, 0, b) END AS slope,
       CASE WHEN fits THEN if(abs(a) <= 1e-9, 0, a) END AS intercept
FROM (SELECT category, count(*) AS total_orders, count(*) >= 30 AND count(DISTINCT discount) > 1 AS fits,
             regr_slope(quantity, discount) AS b, regr_intercept(quantity, discount) AS a
      FROM booked_orders WHERE discount BETWEEN 0 AND 1 AND NOT isnan(discount) GROUP BY category)"""


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders for review by an anomaly score based on quantity, price, discount and region."""
    return anomalies.build_review_queue(load(spark, data_dir, "booked_orders"))
