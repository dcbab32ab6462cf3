"""Repeat purchase probability, estimated by logistic regression on each customer's purchase cadence."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from orderloom.workspace import checkpoint

_LOOKBACK_DAYS = (91, 182, 364)


def _build_cadence_features(as_of: date) -> Column:
    """Aggregate a customer's purchase dates before ``as_of`` into features; null if there are none."""
    age = when(col("order_date") < as_of, datediff(lit(as_of), "order_date"))
    features = [
        F.min(age),
        F.max(age),
        count(age),
        *(count_if(age <= days) for days in _LOOKBACK_DAYS),
    ]
    return when(count(age) > 0, array(*map(log1p, features)))


def _fit_repeat_probability(labeled_df: DataFrame) -> Column:
    """Train on ``earlier_rhythm`` with label ``came_back`` and return a probability expression over ``rhythm``."""
    total, positives = labeled_df.agg(count(lit(1)), count_if("came_back")).first()
    if positives in (0, total):
        # A classifier needs both classes, so fall back to the smoothed base rate.
        return lit((positives + 1) / (total + 2))
    training_df = labeled_df.select(
        array_to_vector("earlier_rhythm").alias("features"),
        col("came_back").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(training_df)
    terms = (
        col("rhythm")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_repeat_purchases(
    orders_df: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict whether each customer seen before ``cutoff`` reorders within ``horizon_days`` of it.

    The result includes the actual outcome. The model is trained one horizon earlier, so all of its labels
    precede the cutoff. A single aggregation computes both the training and the scoring features.
    """
    horizon = timedelta(days=horizon_days)
    training_cutoff = cutoff - horizon
    order_date = col("order_date")
    daily_df = (
        orders_df.filter(order_date < cutoff + horizon)
        .groupBy("customer_id", order_date)
        .count()
    )
    customers_df = daily_df.groupBy("customer_id").agg(
        F.sum(when(order_date < cutoff, col("count"))).alias("past_orders"),
        bool_or(order_date >= cutoff).alias("bought_again"),
        _build_cadence_features(cutoff).alias("rhythm"),
        _build_cadence_features(training_cutoff).alias("earlier_rhythm"),
        bool_or((order_date >= training_cutoff) & (order_date < cutoff)).alias(
            "came_back"
        ),
    )
    customers_df = checkpoint(customers_df.filter(col("past_orders") > 0))
    probability = _fit_repeat_probability(
        customers_df.filter(col("earlier_rhythm").isNotNull())
    )
    return customers_df.select(
        "customer_id", "past_orders", "bought_again", probability.alias("probability")
    )
