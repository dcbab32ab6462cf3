"""A Bloom filter cascade for exact membership tests over a known universe of keys.

Follows Larisch et al., "CRLite" (2017). The first level encodes the member keys. The second encodes the first
level's false positives (non-members), the third encodes the second level's false positives (members), and so on
until a level has none. A key is a member if it passes an odd number of levels.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    md5,
    pmod,
    shiftright,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from orderloom.llm.arrays import Ragged, matrix_to_ragged, splitmix64
from orderloom.llm.scratch import Scratch
from orderloom.llm.tasks import make_array_udf
from orderloom.workspace import checkpoint

MAX_BYTES = 512 << 20
_MIN_WORDS = 2
# Each level triggers Spark jobs, so later levels use a few more bits per key than the minimum to converge sooner.
_LATER_LEVEL_FPP = 1 / 32
_MAX_LEVELS = 64
# A single-key cascade always fits in this many bytes.
_MIN_BYTES = 8 * _MIN_WORDS * _MAX_LEVELS


class CascadeTooLarge(ValueError):
    """Raised when a cascade would exceed its size limit."""


def key_digest(key: Column) -> Column:
    """Return the 128-bit MD5 digest that represents a string key in the cascade."""
    return unhex(md5(key))


def _split_digests(digests: pa.Array) -> np.ndarray:
    return Ragged.of_bytes(digests).values.view("<u8").reshape(-1, 2)


@dataclass(frozen=True)
class _Level:
    number: int
    probes: int
    size: int

    @classmethod
    def sized(cls, level_index: int, num_keys: int, fpp: float) -> "_Level":
        num_probes = math.ceil(-math.log2(fpp))
        return cls(
            level_index,
            num_probes,
            max(_MIN_WORDS, math.ceil(num_keys * num_probes / math.log(2) / 64)),
        )

    def bit(self, keys: np.ndarray, probe: int) -> np.ndarray:
        hashes = splitmix64(
            splitmix64(keys[:, 0] + (self.number << 8 | probe)) ^ keys[:, 1]
        )
        return (hashes % (64 * self.size)).astype(np.int64)

    def passing(self, bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys whose bits are all set in ``bitset``."""
        indices = np.arange(len(keys))
        for probe in range(self.probes):
            bit_positions = self.bit(keys[indices], probe)
            indices = indices[
                bitset[bit_positions >> 6] >> (bit_positions & 63) & 1 == 1
            ]
        return indices

    def fill(self, keys_df: DataFrame) -> np.ndarray:
        """Build the bitset from ``key``. Tasks pre-aggregate before the shuffle; only the filter is collected."""

        def compute_bit_positions(digests: pa.Array) -> pa.Array:
            keys = _split_digests(digests)
            return matrix_to_ragged(
                np.stack(
                    [self.bit(keys, probe) for probe in range(self.probes)], axis=1
                )
            ).to_lists()

        bit_positions = make_array_udf(
            keys_df.sparkSession, compute_bit_positions, "array<long>"
        )(col("key"))
        mask = call_function(
            "shiftleft", lit(1).cast("long"), col("bit").bitwiseAND(63).cast("int")
        )
        words_df = (
            keys_df.select(explode(bit_positions).alias("bit"))
            .groupBy(shiftright("bit", 6))
            .agg(bit_or(mask))
        )
        word_indices, word_values = (
            column.to_numpy() for column in words_df.toArrow().columns
        )
        bitset = np.zeros(self.size, np.int64)
        bitset[word_indices] = word_values
        return bitset


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels and their bitsets. Uses a few bytes per member, growing logarithmically with the universe."""

    levels: tuple[tuple[_Level, np.ndarray], ...] = ()

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        universe_size: int,
        max_bytes: int = MAX_BYTES,
    ) -> "BloomCascade":
        """Build a cascade for ``members_df`` that classifies every key in ``universe_df`` correctly.

        Both inputs have a :func:`key_digest` column ``key`` and may contain duplicates. The approximate count
        ``universe_size`` sizes the first level to yield about as many false positives as members. Only those keys are
        shuffled. Raises :class:`CascadeTooLarge` before collecting a level that would take the total over ``max_bytes``.
        """
        spark, cascade = members_df.sparkSession, cls()
        with Scratch(spark, "cascade") as scratch:
            level_keys = scratch.store(members_df.select("key").distinct())
            candidates = level_keys.withColumn("listed", lit(True))
            candidates = candidates.unionByName(
                universe_df.select("key", lit(False).alias("listed"))
            )
            while num_keys := level_keys.count():
                level_index = len(cascade.levels)
                fpp = (
                    _LATER_LEVEL_FPP
                    if level_index
                    else min(0.5, num_keys / max(universe_size, 1))
                )
                level = _Level.sized(level_index, num_keys, fpp)
                if (
                    cascade.nbytes + 8 * level.size > max_bytes
                    or level_index == _MAX_LEVELS
                ):
                    raise CascadeTooLarge(
                        f"the list needs more than {max_bytes} bytes; apply it in parts"
                    )
                cascade = cls((*cascade.levels, (level, level.fill(level_keys))))
                passes_level = (
                    cascade._levels_passed(spark, array("key"))[0] > level_index
                )
                candidates = scratch.store(
                    candidates.filter(passes_level)
                    .groupBy("key")
                    .agg(F.max("listed").alias("listed"))
                )
                level_keys = candidates.filter(col("listed") == (level_index % 2 == 1))
        return cascade

    @property
    def nbytes(self) -> int:
        """The total size of all levels, in bytes."""
        return sum(bitset.nbytes for _, bitset in self.levels)

    def _levels_passed(self, spark: SparkSession, digests: Column) -> Column:
        broadcast_levels = spark.sparkContext.broadcast(self.levels)

        def count_levels_passed(digest_lists: pa.Array) -> pa.Array:
            keys = _split_digests(digest_lists.flatten())
            pass_counts = np.zeros(len(keys), np.int32)
            active_indices = np.arange(len(keys))
            for level, bitset in broadcast_levels.value:
                active_indices = active_indices[
                    level.passing(bitset, keys[active_indices])
                ]
                pass_counts[active_indices] += 1
            offsets = digest_lists.offsets.to_numpy()
            return Ragged(pass_counts, offsets - offsets[0]).to_lists()

        return make_array_udf(spark, count_levels_passed, "array<int>")(digests)

    def contains(self, spark: SparkSession, digests: Column) -> Column:
        """Return a membership flag for each element of ``digests``. Exact only for keys in the universe."""
        return transform(
            self._levels_passed(spark, digests), lambda pass_count: pass_count % 2 == 1
        )


def build_cascades(
    members_df: DataFrame, universe_df: DataFrame, universe_size: int, max_bytes: int
) -> Iterator[BloomCascade]:
    """Yield cascades covering ``members_df``, splitting it into hash buckets until each fits in ``max_bytes``."""
    if max_bytes < _MIN_BYTES:
        raise ValueError(f"max_bytes must be at least {_MIN_BYTES}")
    pending_buckets = [(1, 0)]
    while pending_buckets:
        modulus, remainder = pending_buckets.pop()
        bucket_df = (
            members_df.filter(pmod(xxhash64("key"), modulus) == remainder)
            if modulus > 1
            else members_df
        )
        try:
            yield BloomCascade.build(bucket_df, universe_df, universe_size, max_bytes)
        except CascadeTooLarge:
            pending_buckets += [
                (2 * modulus, remainder),
                (2 * modulus, remainder + modulus),
            ]


def with_membership_flags(
    df: DataFrame,
    digests: Column,
    members_df: DataFrame,
    universe_size: int,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add ``answers``, an array of exact flags for whether each of a row's ``digests`` is a ``key`` in ``members_df``.

    Supports a member set of any size, with at most ``max_bytes`` of it held per task. If several cascades are
    needed, they are applied sequentially with a checkpoint in between. The rows of ``df`` are never shuffled.
    """
    spark = df.sparkSession
    cascades = build_cascades(
        members_df, df.select(explode(digests).alias("key")), universe_size, max_bytes
    )
    flagged_df = df.withColumn("answers", next(cascades).contains(spark, digests))
    for cascade in cascades:
        merged_flags = zip_with(
            "answers",
            cascade.contains(spark, digests),
            lambda left, right: left | right,
        )
        flagged_df = checkpoint(flagged_df).withColumn("answers", merged_flags)
    return flagged_df
