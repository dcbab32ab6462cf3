"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from orderloom.analytics.customers import compute_rfm_metrics
from orderloom.functions.money import round_revenue, finite_or_null
from orderloom.operators.inspection import RowCountObserver
from orderloom.workspace import checkpoint

_CELLS_PER_STDDEV = 20
_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 0.003


def _standardise_features(customers_df: DataFrame) -> list[Column] | None:
    """Return the log features scaled to zero mean and unit variance, or None if there are no customers."""
    spend = greatest(finite_or_null(round_revenue(col("total_net_revenue"))), lit(0.0))
    log_features = [log1p("recency_days"), log1p("total_orders"), log1p(spend)]
    stats = customers_df.agg(
        *(struct(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    if stats[0][0] is None:
        return None
    return [
        (value - mean) / std if std > 1e-12 else lit(0.0)
        for value, (mean, std) in zip(log_features, stats)
    ]


def _fit_centroids(
    cells_df: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Return up to ``num_clusters`` centroids of the weighted grid cells."""
    observer = RowCountObserver(cells_df)
    cells_df = checkpoint(observer.rows)
    if observer.count() <= num_clusters:
        return [cell.point for cell in cells_df.take(num_clusters)]
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="customers",
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    model = k_means.fit(cells_df.withColumn("features", array_to_vector("point")))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's RFM metrics with a ``segment``, numbered by ascending spend.

    Customers are binned into a fine grid and k-means runs on the weighted cells. Every customer
    contributes to the fit, but the cost per iteration is roughly independent of the customer count.
    """
    customers_df = compute_rfm_metrics(sales)
    features = _standardise_features(customers_df)
    if features is None:
        return customers_df.withColumn("segment", lit(0))

    cells_df = customers_df.groupBy(
        *(floor(value * _CELLS_PER_STDDEV) for value in features)
    ).agg(array(*map(avg, features)).alias("point"), count(lit(1)).alias("customers"))
    centroids = _fit_centroids(
        cells_df.select("point", "customers"), num_segments, seed
    )
    centroids.sort(key=lambda centroid: centroid[::-1])

    distances = array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return customers_df.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
