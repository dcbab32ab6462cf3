"""Predicts a product's category from the words in its name, using leave-one-out naive Bayes.

The model is a table of counts, so a product's own contribution can simply be subtracted. Every product
is then classified by a model that has never seen it: mismatches indicate miscategorised products, and
accuracy over all labelled products is a held-out estimate.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    desc,
    explode,
    log1p,
    struct,
    when,
)

from orderloom.functions.text import words
from orderloom.operators.cleaning import validate_not_null
from orderloom.operators.dedup import top_n_per_key
from orderloom.operators.skew import HotKeys, join_with_hot_keys
from orderloom.workspace import checkpoint

log = logging.getLogger(__name__)

# Total pseudo-count added to each word's category counts, distributed according to the category prior.
_SMOOTHING = 5.0
# Sentinel added to every name, so predictions fall back to the most frequent categories when no real word matches.
_EMPTY_TOKEN = ""


def get_most_frequent_labels(orders: DataFrame) -> DataFrame:
    """Return each product's most frequent non-empty name and category, breaking ties by the smallest value."""
    pair_counts = orders.groupBy("product_id", "product_name", "category").count()
    label_counts = (
        pair_counts.unpivot(
            ["product_id", "count"], ["product_name", "category"], "field", "label"
        )
        .groupBy("product_id", "field", "label")
        .agg(F.sum("count").alias("votes"))
    )
    label = col("label")
    mode_exprs = (
        F.min(
            when((col("field") == field) & (label != ""), struct(-col("votes"), label))
        )["label"].alias(name)
        for field, name in (
            ("product_name", "product_name"),
            ("category", "known_category"),
        )
    )
    return label_counts.groupBy("product_id").agg(*mode_exprs)


def predict_categories(products: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to the output of :func:`get_most_frequent_labels`, which is read more than once."""
    product_cols = ["product_id", "known_category"]
    named_products = validate_not_null(products, ["product_name"])
    tokens = named_products.select(
        *product_cols,
        explode(array_append(words(col("product_name")), _EMPTY_TOKEN)).alias("word")
    )
    labelled_tokens = validate_not_null(tokens, ["known_category"])
    counts = checkpoint(
        labelled_tokens.groupBy("word", col("known_category").alias("category")).count()
    )

    is_word = col("word") != _EMPTY_TOKEN
    sentinel_counts = counts.filter(~is_word)
    # With one product left out, the most frequent category is still one of the top two.
    model = counts.filter(is_word).union(
        sentinel_counts.orderBy(desc("count"), "category").limit(2)
    )
    category_sizes = sentinel_counts.select("category", col("count").alias("size"))
    model = join_with_hot_keys(
        model, category_sizes, HotKeys.find(counts, ["category"])
    )

    own_count = col("category").eqNullSafe(col("known_category")).cast("int")
    training_size = sentinel_counts.agg(F.sum("count")).scalar() - col(
        "known_category"
    ).isNotNull().cast("int")
    evidence = (
        join_with_hot_keys(tokens, model, HotKeys.find(tokens, ["word"]))
        .filter(col("count") > own_count)
        .withColumn("prior", (col("size") - own_count) / training_size)
    )
    weight = when(
        is_word, log1p((col("count") - own_count) / (_SMOOTHING * col("prior")))
    ).otherwise(0.0)
    scores = evidence.groupBy("product_id", "category").agg(
        (F.log(F.max("prior")) + F.sum(weight)).alias("score")
    )
    predictions = top_n_per_key(
        scores, ["product_id"], [F.round("score", 9).desc(), "category"]
    )
    return products.join(
        predictions.select("product_id", col("category").alias("predicted_category")),
        "product_id",
        "left",
    )


def compute_holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy over products with a name and a known category, or None if there are none."""
    labelled = validate_not_null(predictions, ["product_name", "known_category"])
    return labelled.agg(
        avg(col("predicted_category").eqNullSafe(col("known_category")).cast("int"))
    ).first()[0]


def categorise_products(orders: DataFrame) -> DataFrame:
    """Return every product's most frequent name, known category and predicted category, and log the accuracy."""
    predictions = checkpoint(
        predict_categories(checkpoint(get_most_frequent_labels(orders)))
    )
    log.info(
        "category accuracy on held-out products: %s",
        compute_holdout_accuracy(predictions),
    )
    return predictions
