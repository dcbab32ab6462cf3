"""Linear regression of order quantity on discount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regr_intercept, regr_slope, when

_EPSILON = 1e-9


def fit_discount_response(orders: DataFrame, min_orders: int = 30) -> DataFrame:
    """Fit ``quantity = intercept + slope * discount`` per category by least squares, in one aggregation.

    Discounts outside [0, 1] are excluded as data entry errors. A category with fewer than ``min_orders``
    orders, or with only one distinct discount, gets null coefficients.
    """
    can_fit = (count(lit(1)) >= min_orders) & (F.min("discount") < F.max("discount"))

    def clean_coefficient(coefficient: Column) -> Column:
        return when(
            can_fit, when(F.abs(coefficient) <= _EPSILON, 0.0).otherwise(coefficient)
        )

    return (
        orders.filter(col("discount").between(0, 1))
        .groupBy("category")
        .agg(
            count(lit(1)).alias("total_orders"),
            clean_coefficient(regr_slope("quantity", "discount")).alias("slope"),
            clean_coefficient(regr_intercept("quantity", "discount")).alias(
                "intercept"
            ),
        )
    )
