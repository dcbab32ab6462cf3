"""Pack documents into training sequences so that similar documents share a context window.

Each document's tokens are feature-hashed into a vector and reduced to a few dimensions by a fixed random
projection. Documents are sorted along a Hilbert curve in that space to preserve locality, then concatenated and
split at sequence boundaries, so only the final sequence needs padding.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from orderloom.llm.arrays import Ragged, splitmix64
from orderloom.llm.corpus import select_texts
from orderloom.llm.hilbert import hilbert_keys
from orderloom.llm.scratch import store
from orderloom.llm.tasks import Batches, chunks, map_batches
from orderloom.llm.tokens import ENCODING_CHUNK_BYTES, encoder_for, broadcast_tokenizer
from orderloom.operators.running import with_sliced_running_totals

SEQUENCE_TOKENS = 2048
_ID_BYTES = 4
_HASH_BITS = 10
# With this slope the logistic function approximates the normal CDF, spreading points evenly over the grid.
_LOGISTIC_SLOPE = 1.702


def compute_document_hilbert_keys(token_ids: Ragged, dimensions: int) -> np.ndarray:
    """Return the Hilbert key for each row of token ids. Each key is independent of the other rows."""
    buckets = Ragged(
        token_ids.values * np.uint32(0x9E3779B1) >> 32 - _HASH_BITS, token_ids.bounds
    )
    counts = np.stack(
        [np.bincount(row, minlength=1 << _HASH_BITS) for row in buckets.rows()]
    )
    # Square roots downweight frequent tokens. Rounding makes sums order-independent, so batching cannot change a key.
    vectors = np.rint(16 * np.sqrt(counts))
    projection = np.where(
        splitmix64(np.arange(dimensions << _HASH_BITS) + 1) & 1, 1.0, -1.0
    ).reshape(-1, dimensions)
    points = vectors @ projection / np.linalg.norm(vectors, axis=1, keepdims=True)
    bits = min(63 // dimensions, 30)
    return hilbert_keys(
        ((1 << bits) - 1) / (1 + np.exp(-_LOGISTIC_SLOPE * points)), bits
    )


def _encode_batches(
    vocabulary: Broadcast, end_id: int, dimensions: int, batches: Batches
) -> Batches:
    for chunk in chunks(batches, ENCODING_CHUNK_BYTES):
        token_ids = encoder_for(vocabulary.value).encode(chunk["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "curve_key": compute_document_hilbert_keys(token_ids, dimensions),
                "doc_tokens": token_ids.lengths,
                "ids": token_ids.to_binary(),
            }
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    dimensions: int = 6,
) -> DataFrame:
    """Split documents into segments and assign each segment a position in a training sequence.

    Each segment has ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` (zero-based), ``offset`` (in the sequence), ``curve_key`` and ``ids`` (little-endian 32-bit).

    Every row is packed without truncation and terminated by ``end_id``, including duplicates and rows with a null
    id. Null or empty text yields only ``end_id``, and long text spans as many sequences as needed. Hilbert key ties
    are broken by ``doc_id``, so the sort can spread any number of duplicates across tasks. Other columns are
    ignored, and empty input produces empty output.
    """
    if sequence_tokens < 1 or not 1 <= dimensions <= 63:
        raise ValueError(
            "sequence_tokens must be positive, and dimensions from 1 to 63"
        )
    encode = partial(
        _encode_batches,
        broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        end_id,
        dimensions,
    )
    encoded = map_batches(
        select_texts(docs),
        encode,
        "doc_id long, curve_key long, doc_tokens long, ids binary",
    )
    encoded = store(
        encoded.withColumns(
            {"checksum": crc32("ids"), "row": monotonically_increasing_id()}
        ),
        "ids",
    )

    # Range-sort only the lengths, so the token ids are shuffled just once, in the join with their offsets.
    sort_cols = ["curve_key", "doc_id", "checksum", "row"]
    running_totals = with_sliced_running_totals(
        encoded.drop("ids"), [], sort_cols, ["doc_tokens"]
    )
    with_offsets = encoded.join(
        running_totals.select("row", col("running_doc_tokens").alias("end")), "row"
    )

    end = col("end")
    sequence_id = col("sequence_id")
    start = end - col("doc_tokens")
    sequence_ids = sequence(
        *(call_function("div", pos, lit(sequence_tokens)) for pos in (start, end - 1))
    )
    segment_start = greatest(start, sequence_id * sequence_tokens)
    length = least(end, (sequence_id + 1) * sequence_tokens) - segment_start
    ids = substring(
        "ids",
        ((segment_start - start) * _ID_BYTES + 1).cast("int"),
        (length * _ID_BYTES).cast("int"),
    )
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (segment_start - start).alias("start"),
        length.alias("length"),
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_id * sequence_tokens).alias("offset"),
        "curve_key",
        ids.alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids`` for each sequence.

    The offsets mark document boundaries, where attention should reset. A short sequence is padded with ``pad_id``,
    unless its length is a power of two.
    """
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, segment: concat(acc, segment))
    padded = rpad(
        ids, sequence_tokens * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )
