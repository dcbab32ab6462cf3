"""Corpus preparation settings and training labels shared by the built-in queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, when

from orderloom.llm.domains import MAX_TRAINING_ROWS, DomainClassifier
from orderloom.llm.fitting import bounded_sample
from orderloom.llm.mixing import MAX_RATE, Mixture
from orderloom.llm.toxicity import ToxicityModel

# Each rule is (action, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
LOW_QUALITY = "low_quality"
# Target token share per domain: high-quality text by language, plus a small share of low-quality text.
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.12, LOW_QUALITY: 0.04}
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_VOCABULARY = "byte_bpe_50k.json"
STORE_END_ID = 0


def create_url_rules_df(spark: SparkSession) -> DataFrame:
    """Return :data:`URL_RULES` as a DataFrame."""
    return spark.createDataFrame(
        list(URL_RULES), "action string, host string, path string"
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used to evaluate the toxicity model."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model on all ``docs`` and the ``labels`` outside the holdout set."""
    return ToxicityModel.fit(docs, labels.filter(~is_held_out()))


def fit_mixture(
    docs: DataFrame, labels: DataFrame, size: float = 1.0, max_rate: float = MAX_RATE
) -> Mixture:
    """Fit sampling rates for :data:`DOMAIN_WEIGHTS`.

    A labelled document's domain is its ``lang`` if its ``quality`` is positive, and :data:`LOW_QUALITY` otherwise.
    """
    quality_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    quality_labels = broadcast(
        bounded_sample(quality_labels, MAX_TRAINING_ROWS, "doc_id")
    )
    domain = (
        when(col("quality") > 0, col("lang")).otherwise(LOW_QUALITY).alias("domain")
    )
    labelled_docs = (
        docs.select("doc_id", "text", "lang")
        .join(quality_labels, "doc_id")
        .select("text", domain)
    )
    return Mixture.fit(
        docs, DomainClassifier.fit(labelled_docs), DOMAIN_WEIGHTS, size, max_rate
    )
