"""MinHash signatures of shingle sets, and compact b-bit sketches for first-pass comparison."""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, lit

from orderloom.llm.arrays import matrix_to_ragged, splitmix64
from orderloom.llm.words import build_shingle_sets

TOKENS, TOKEN_BYTES = 128, 4
# Bits kept per signature token in a sketch, stored as consecutive bit planes of 64-bit words.
SKETCH_BITS = 4
WORDS_PER_BIT_PLANE = TOKENS // 64
SET_SUMMARY_TYPE = (
    "struct<digest: binary, shingles: long, signature: binary, sketch: array<long>>"
)


def summarise(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    """Return a :data:`SET_SUMMARY_TYPE` struct for each text's shingle set.

    Two sets agree on a signature token with probability equal to their Jaccard similarity.
    """
    shingle_sets = build_shingle_sets(texts, shingle_words)
    low = shingle_sets.values.astype(np.uint32)
    high = (shingle_sets.values >> 32).astype(np.uint32)
    signatures = np.empty((len(texts), TOKENS), np.uint32)
    hashes = np.empty_like(low)
    for token_index, multiplier in enumerate(
        splitmix64(np.arange(TOKENS) + 1 + seed * TOKENS).astype(np.uint32)
    ):
        np.multiply(low, multiplier, out=hashes)
        hashes += high
        signatures[:, token_index] = np.minimum.reduceat(
            hashes, shingle_sets.bounds[:-1]
        )
    bit_planes = np.hstack(
        [np.packbits(signatures >> bit & 1, axis=1) for bit in range(SKETCH_BITS)]
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(
                [xxhash.xxh3_128_digest(row) for row in shingle_sets.rows()],
                pa.binary(),
            ),
            pa.array(shingle_sets.lengths),
            matrix_to_ragged(signatures).to_binary(),
            matrix_to_ragged(bit_planes.view(np.int64)).to_lists(),
        ],
        ["digest", "shingles", "signature", "sketch"],
    )


def mismatch_rate(similarity: float) -> float:
    """Return the probability that two sketches differ at a given token."""
    return (1 - similarity) * (1 - 0.5**SKETCH_BITS)


def binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for :data:`TOKENS` trials with success probability ``p``."""
    return np.array(
        [
            math.comb(TOKENS, n) * p**n * (1 - p) ** (TOKENS - n)
            for n in range(TOKENS + 1)
        ]
    )


def sketch_distance(left: Column, right: Column) -> Column:
    """Return the token-level Hamming distance between two sketches. It satisfies the triangle inequality."""
    distance = lit(0)
    for word_index in range(WORDS_PER_BIT_PLANE):
        mismatch_mask = lit(0)
        for index in range(
            word_index, SKETCH_BITS * WORDS_PER_BIT_PLANE, WORDS_PER_BIT_PLANE
        ):
            mismatch_mask = mismatch_mask.bitwiseOR(
                left[index].bitwiseXOR(right[index])
            )
        distance += bit_count(mismatch_mask)
    return distance
