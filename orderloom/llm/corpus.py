"""Shared helpers for loading, keying and filtering document tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, xxhash64

from orderloom.sources.datasets import input_path

DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a data directory."""
    return spark.read.parquet(input_path(data_dir, table_name))


def text_or_empty() -> Column:
    """Return the ``text`` column, with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and :func:`text_or_empty`, to avoid name collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Return a non-null key that sorts by ``doc_id`` and distinguishes different texts with the same id.

    Its fields are nullable to match the stored schema. Otherwise a join with stored keys adds a cast and a shuffle.
    """
    return struct("doc_id", xxhash64(text_or_empty())).cast(DOCUMENT_KEY_TYPE)


def filter_documents_by_key(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each :func:`document_key` in the ``document`` column of ``keys_to_keep``.

    Duplicate rows are pruned before the single shuffle, which the join reuses.
    """
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    dedup_window = Window.partitionBy("document").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = keyed_docs.withColumn(
        "place", row_number().over(dedup_window)
    ).filter(col("place") == 1)
    return deduplicated.join(keys_to_keep, "document", "left_semi").select("row.*")
