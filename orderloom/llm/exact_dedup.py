"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame functions.

Follows Fagin et al., "Extendible Hashing" (1979). The leading bits of a text's hash key select a directory slot,
which points to a bucket: a key range stored as a partition folder. Each bucket is processed by one task, which
compares texts with the same key byte by byte and chains those that differ, so hash collisions never merge texts.

Texts are duplicates if they are identical after lower-casing A-Z. Null is treated as empty.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    posexplode,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from orderloom.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    filter_documents_by_key,
    text_or_empty,
)
from orderloom.llm.expressions import typed_literal, lower_ascii
from orderloom.llm.scratch import Scratch, store, materialise_parquet
from orderloom.operators.skew import salted_join

BUCKET_BYTES = 32 << 20
KEY_BITS = 63
# The directory is broadcast, so it is capped at about a million slots. Beyond that, the buckets grow instead.
MAX_DEPTH = 20
_ENTRY_OVERHEAD_BYTES = 64
_ENTRY_SCHEMA = f"key long, link int, text string, text_sha256 string, keeper {DOCUMENT_KEY_TYPE}, size long"


def build_hash_directory(range_bytes: list[int], capacity: int) -> list[int]:
    """Return the bucket for each directory slot, given the bytes in ``len(range_bytes)`` equal-width key ranges.

    An overfull bucket is split on its next key bit. If only one slot points to it, the directory doubles first.
    """
    offsets = [0, *accumulate(range_bytes)]
    spans = [1]  # Number of slots pointing to each bucket, in key order.
    while True:
        num_slots = sum(spans)
        edges = [
            edge * len(range_bytes) // num_slots for edge in (0, *accumulate(spans))
        ]
        overfull = [
            offsets[end] - offsets[start] > capacity and end - start > 1
            for start, end in zip(edges, edges[1:])
        ]
        if not any(overfull):
            return [bucket for bucket, span in enumerate(spans) for _ in range(span)]
        if any(must_split and span == 1 for must_split, span in zip(overfull, spans)):
            spans = [2 * span for span in spans]
        spans = [
            part
            for must_split, span in zip(overfull, spans)
            for part in ([span // 2] * 2 if must_split else [span])
        ]


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    normalised = docs.select(
        document_key().alias("document"), lower_ascii(text_or_empty()).alias("text")
    )
    key = shiftleft(
        shiftrightunsigned(xxhash64("text"), 64 - key_bits), KEY_BITS - key_bits
    )
    return normalised.withColumn("key", key)


def _compute_digests(keyed_docs: DataFrame) -> DataFrame:
    entry_bytes = octet_length("text").cast("long") + _ENTRY_OVERHEAD_BYTES
    return keyed_docs.select(
        "document",
        "key",
        sha2("text", 256).alias("text_sha256"),
        entry_bytes.alias("bytes"),
    )


def _plan_buckets(digests: DataFrame, capacity: int) -> tuple[list[int], list[int]]:
    """Return the directory and the buckets skewed by duplicates, which splitting cannot rebalance."""
    total_bytes = digests.agg(F.sum("bytes")).first()[0] or 0
    depth = min(MAX_DEPTH, math.ceil(total_bytes / capacity).bit_length() + 3)
    per_key = digests.groupBy("key").agg(
        F.max("bytes").alias("stored"), F.sum("bytes").alias("arriving")
    )
    ranges = (
        per_key.groupBy(shiftright("key", KEY_BITS - depth))
        .agg(F.sum("stored"), F.sum("arriving"))
        .collect()
    )
    range_bytes = [0] * (1 << depth)
    for range_index, stored_bytes, _ in ranges:
        range_bytes[range_index] = stored_bytes
    directory = build_hash_directory(range_bytes, capacity)
    input_bytes = [0] * (directory[-1] + 1)
    for range_index, _, num_bytes in ranges:
        input_bytes[directory[range_index * len(directory) >> depth]] += num_bytes
    baseline_bytes = max(capacity, sum(range_bytes) / len(input_bytes))
    return directory, [
        bucket
        for bucket, num_bytes in enumerate(input_bytes)
        if num_bytes > 2 * baseline_bytes
    ]


@dataclass(frozen=True)
class HashIndex:
    """A stored index: ``directory`` maps slots to buckets, and ``buckets`` holds one entry per distinct text."""

    spark: SparkSession
    path: str

    @classmethod
    def _write(
        cls, keyed_docs: DataFrame, digests: DataFrame, path: str, capacity: int
    ) -> "HashIndex":
        spark = keyed_docs.sparkSession
        buckets, skewed_buckets = _plan_buckets(digests, capacity)
        slots = spark.range(1).select(
            posexplode(typed_literal(buckets, "array<int>")).alias("slot", "bucket")
        )
        directory = materialise_parquet(slots.coalesce(1), f"{path}/directory")

        slot = shiftright("key", KEY_BITS + 1 - len(buckets).bit_length()).cast("int")
        bucketed = keyed_docs.withColumn("slot", slot).join(
            broadcast(directory), "slot", "left"
        )
        records = bucketed.select(
            "bucket",
            "key",
            "text",
            col("document").alias("keeper"),
            lit(1).alias("size"),
        )
        dedup_aggs = (F.max("keeper").alias("keeper"), F.sum("size").alias("size"))
        if skewed_buckets:
            # Pre-aggregate duplicates map-side, so that a skewed bucket's task receives each text only once.
            is_skewed = col("bucket").isin(skewed_buckets)
            pre_aggregated = (
                records.filter(is_skewed)
                .groupBy("bucket", "key", "text")
                .agg(*dedup_aggs)
            )
            records = records.filter(~is_skewed).unionByName(pre_aggregated)

        entries = (
            records.repartitionById(buckets[-1] + 1, "bucket")
            .groupBy("bucket", "key", "text")
            .agg(*dedup_aggs)
        )
        chain_pos = row_number().over(
            Window.partitionBy("bucket", "key").orderBy("text")
        )
        materialise_parquet(
            entries.withColumns({"link": chain_pos, "text_sha256": sha2("text", 256)}),
            f"{path}/buckets",
            "bucket",
        )
        return cls(spark, path)

    def entries(self) -> DataFrame:
        """Return each distinct text with its ``key``, ``link`` (collision chain position), ``keeper`` and ``size``."""
        return self.spark.read.schema(f"{_ENTRY_SCHEMA}, bucket int").parquet(
            f"{self.path}/buckets"
        )

    def _matched(self, digests: DataFrame) -> DataFrame:
        groups = self.entries().select("text_sha256", "keeper", "size")
        return salted_join(digests, groups, ["text_sha256"], "left")

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Look up new ``docs``, returning ``doc_id`` and ``keep_id`` (the indexed duplicate's id, or null if none)."""
        return self._matched(_compute_digests(_with_hash_key(docs, KEY_BITS))).select(
            "document.doc_id", col("keeper.doc_id").alias("keep_id")
        )


def _find_duplicate_groups(
    docs: DataFrame, index_path: str | None, bucket_bytes: int, key_bits: int
) -> DataFrame:
    keyed_docs = _with_hash_key(docs, key_bits)
    with Scratch(docs.sparkSession, "hash-index") as scratch:
        digests = scratch.store(_compute_digests(keyed_docs))
        index = HashIndex._write(
            keyed_docs, digests, index_path or scratch.path(), bucket_bytes
        )
        return store(
            index._matched(digests.select("document", "text_sha256")), "exact-copies"
        )


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    The largest id in each duplicate group is kept; null ids sort first. Rows with the same id and text are all
    counted and get the same result. Texts are compared in full, regardless of length. Other columns are
    ignored, and empty input produces empty output.

    If ``index_path`` is given, the index is persisted there; it must be a new folder. ``bucket_bytes`` and
    ``key_bits`` affect only the index layout, never the result.
    """
    return _find_duplicate_groups(docs, index_path, bucket_bytes, key_bits).select(
        "document.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("document") == col("keeper")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return one row, with all its columns, for each document that :func:`find_exact_duplicates` keeps."""
    groups = _find_duplicate_groups(docs, None, bucket_bytes, KEY_BITS)
    return filter_documents_by_key(
        docs, groups.filter(col("document") == col("keeper"))
    )
