"""SimHash fingerprinting and exact Hamming-distance search, using only built-in DataFrame functions.

Follows Charikar (2002) and Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    explode_outer,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    xxhash64,
)

from orderloom.functions.text import words
from orderloom.llm.corpus import document_key, text_or_empty
from orderloom.llm.expressions import typed_literal, indices
from orderloom.llm.scratch import store
from orderloom.operators.skew import salted_join

FINGERPRINT_BITS = 64
HAMMING_RADIUS = 3
_MAX_WEIGHT = 8
# Each long packs the counters for two bits into 32-bit lanes. A text's total weight is bounded by its length.
_LANE_BITS = 32
_LANE_MASK = 1 << _LANE_BITS | 1
# Approximate page size when comparing fingerprints that share a table key.
_PAGE_ROWS = 512


def fingerprints(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each text, without truncation.

    Each bit is a weighted majority vote over the hashes of the distinct lowercased words. A word's weight is its
    length, capped at 8: length is a proxy for rarity, so no corpus statistics are needed. Weights are aggregated
    map-side, so only the per-document sums are shuffled.

    Ties resolve to 0, so a text that is null or has no words gets fingerprint 0. Rows are deduplicated by id and
    text, and null ids are kept. Other columns are ignored, and empty input produces empty output.
    """
    terms = docs.select(
        document_key().alias("document"), words(text_or_empty()).alias("words")
    )
    terms = terms.select("document.*", "words").withColumn(
        "word", explode_outer("words")
    )
    weight = least(length(coalesce("word", lit(""))), lit(_MAX_WEIGHT))
    weighted_hashes = terms.select(
        "doc_id", "text_hash", xxhash64("word").alias("hash"), weight.alias("weight")
    )
    lane_sums = (
        F.sum(shiftright("hash", shift).bitwiseAND(_LANE_MASK) * col("weight"))
        for shift in range(_LANE_BITS)
    )
    bit_weights = weighted_hashes.groupBy("doc_id", "text_hash").agg(
        array(*lane_sums).alias("tallies"), F.sum("weight").alias("total")
    )

    def set_majority_bit(fingerprint: Column, bit: Column) -> Column:
        shift = bit % _LANE_BITS
        bit_weight = call_function(
            "shiftright", col("tallies")[shift], bit - shift
        ).bitwiseAND(2**_LANE_BITS - 1)
        return fingerprint.bitwiseOR(
            call_function(
                "shiftleft", (2 * bit_weight > col("total")).cast("long"), bit
            )
        )

    simhash = aggregate(
        indices(lit(FINGERPRINT_BITS)), lit(0).cast("long"), set_majority_bit
    )
    return bit_weights.select("doc_id", simhash.alias("fingerprint"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits between two fingerprints; unrelated texts score about 0.5."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def build_table_masks(radius: int, num_blocks: int) -> list[int]:
    """Return the key bitmask of each table, one per combination of ``num_blocks - radius`` blocks.

    Two fingerprints within ``radius`` differ in at most that many blocks, so they share a key in at least one table.
    Masking is equivalent to permuting the selected blocks to the front and keying on that prefix.
    """
    if not 0 <= radius < num_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"blocks must be above the radius and at most {FINGERPRINT_BITS}"
        )
    block_masks = [
        (1 << (block + 1) * FINGERPRINT_BITS // num_blocks)
        - (1 << block * FINGERPRINT_BITS // num_blocks)
        for block in range(num_blocks)
    ]
    masks = map(sum, combinations(block_masks, num_blocks - radius))
    return [mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS) for mask in masks]


def _deduplicate_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    non_null_df = fingerprints_df.select("doc_id", "fingerprint").filter(
        col("fingerprint").isNotNull()
    )
    distinct_df = non_null_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), count(lit(1)).alias("copies")
    )
    return store(distinct_df, "fingerprints")


def _build_neighbour_lists(
    distinct_df: DataFrame, radius: int, num_blocks: int | None, page_rows: int
) -> DataFrame:
    """Return fingerprints with partial neighbour lists in ``near``. Each neighbour is listed once per fingerprint."""
    masks = typed_literal(
        build_table_masks(radius, num_blocks or radius + 3), "array<long>"
    )
    fingerprint = col("fingerprint")
    bucket_keys = ["table", "key"]
    entries = distinct_df.select("*", posexplode(masks).alias(*bucket_keys))
    entries = entries.withColumn("key", fingerprint.bitwiseAND(col("key")))
    candidate_buckets = entries.groupBy(*bucket_keys).count().filter(col("count") > 1)
    page = pmod(xxhash64(fingerprint), ceil(col("count") / page_rows))
    pages = salted_join(entries, candidate_buckets, bucket_keys).groupBy(
        *bucket_keys, "count", page.alias("page")
    )
    pages = store(
        pages.agg(collect_list(struct(*distinct_df.columns)).alias("members")),
        "block-tables",
    )

    # Including the page in the join key spreads a hot key across as many tasks as it has pages.
    target_page = explode(indices(ceil(col("count") / page_rows).cast("int")))
    probes = pages.select(
        *bucket_keys, target_page.alias("page"), col("members").alias("probes")
    )
    candidates = probes.join(pages, [*bucket_keys, "page"]).select(
        "table", "members", inline("probes")
    )

    def is_new_neighbour(candidate: Column) -> Column:
        diff_bits = fingerprint.bitwiseXOR(candidate["fingerprint"])
        matched_earlier_table = exists(
            F.slice(masks, 1, col("table")),
            lambda mask: diff_bits.bitwiseAND(mask) == 0,
        )
        return bit_count(diff_bits).between(1, radius) & ~matched_earlier_table

    return candidates.select(
        "fingerprint", "doc_id", F.filter("members", is_new_neighbour).alias("near")
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    num_blocks: int | None = None,
    page_rows: int = _PAGE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``distance`` once per pair of distinct fingerprints within ``radius``.

    Rows that share a ``fingerprint`` are represented by their minimum ``doc_id``. Raising ``num_blocks`` (default
    ``radius + 3``) builds more tables with longer keys, which suits larger corpora and does not change the result.
    """
    neighbour_lists = _build_neighbour_lists(
        _deduplicate_fingerprints(fingerprints_df), radius, num_blocks, page_rows
    )
    pairs = neighbour_lists.select(
        "doc_id", "fingerprint", explode("near").alias("other")
    )
    is_ordered = struct("doc_id", "fingerprint") < struct(
        "other.doc_id", "other.fingerprint"
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("other.fingerprint")))
    return pairs.filter(is_ordered).select(
        "doc_id", col("other.doc_id").alias("other_id"), distance.alias("distance")
    )


def with_neighbours(
    fingerprints_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    num_blocks: int | None = None,
    page_rows: int = _PAGE_ROWS,
) -> DataFrame:
    """Add the neighbour statistics ``n_near`` and ``first_near_id`` without materialising pairs.

    ``n_near`` counts the other rows within ``radius``; ``first_near_id`` is the minimum id of the row and those rows.

    The input needs ``doc_id`` and ``fingerprint``, and should be persisted because it is scanned more than once.
    Duplicate rows count as neighbours, and a null fingerprint yields nulls. Existing columns with the two output
    names are replaced and all others are kept. Empty input produces empty output.
    """
    distinct_df = _deduplicate_fingerprints(fingerprints_df)
    neighbour_count = aggregate(
        "near.copies", lit(0).cast("long"), lambda acc, x: acc + x
    )
    neighbours = _build_neighbour_lists(distinct_df, radius, num_blocks, page_rows)
    neighbours = neighbours.select(
        "fingerprint",
        array_min("near.doc_id").alias("doc_id"),
        neighbour_count.alias("copies"),
    )
    neighbour_stats = distinct_df.unionByName(neighbours).groupBy("fingerprint")
    neighbour_stats = neighbour_stats.agg(
        (F.sum("copies") - 1).alias("n_near"), F.min("doc_id").alias("first_near_id")
    )
    input_rows = fingerprints_df.drop("n_near", "first_near_id").select(
        "fingerprint", struct("*").alias("row")
    )
    joined_df = salted_join(input_rows, neighbour_stats, ["fingerprint"], "left")
    return joined_df.select("row.*", "n_near", "first_near_id")
