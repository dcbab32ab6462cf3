"""Cross-document substring deduplication using prefix-partitioned suffix trees.

Partitioning follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction" (2011). Each
prefix is extended one word at a time until its suffix count is small enough. The prefixes are then hashed into
groups that fit in memory, and a task builds each group's subtree. A full-depth internal node represents a repeated
window of words. Windows that are consecutive in both a document and its source are merged into maximal repeats.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    nullif,
    struct,
    xxhash64,
)

from orderloom.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    changes,
    find_sorted_indices,
    concat_ranges,
    splitmix64,
)
from orderloom.llm.corpus import select_texts
from orderloom.llm.parcels import FAN_OUT, PACKED_BLOCK_SCHEMA, RecordRouter
from orderloom.llm.scratch import Scratch
from orderloom.llm.suffix_trees import LEAF_DTYPE, POSITION_FIELDS, Subtree, Suffixes
from orderloom.llm.tasks import Batches, chunks, map_batches
from orderloom.llm.words import Words
from orderloom.workspace import new_scratch_path

_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_PREFIXES_PER_GROUP = 16
_SAMPLES_PER_PREFIX = 32
# Caps the broadcast at about 100 MB. Less frequent prefixes past this limit are not extended, so their groups grow.
_MAX_FREQUENT_PREFIXES = 1 << 22
_MATCH_DTYPE = np.dtype(
    [*POSITION_FIELDS, ("source_id", "<i8"), ("source_shift", "<i4")]
)
_DUPLICATE_SPAN_SCHEMA = "rank long, variant long, start long, n_words long, source_id long, source_start long"


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Partitioning plan for suffixes. It affects how work is distributed, never the result.

    ``frequent`` holds the prefixes to extend. A full window that is still frequent is a hot key: its node has too
    many leaves for one task. Its first occurrence is found by aggregation instead and stored in ``crowded_firsts``.
    """

    groups: int
    frequent: np.ndarray
    crowded_firsts: np.ndarray


def _matches(
    leaves: np.ndarray, sources: np.ndarray, match_router: RecordRouter
) -> pa.RecordBatch:
    """Build match records for duplicate windows and pack them for routing by document."""
    matches = np.empty(len(leaves), _MATCH_DTYPE)
    for name in ("doc_id", "variant", "start"):
        matches[name] = leaves[name]
    matches["source_id"], matches["source_shift"] = (
        sources["doc_id"],
        sources["start"] - leaves["start"],
    )
    matches["address"] = (
        splitmix64(matches["doc_id"] ^ matches["variant"]) % match_router.addresses
    )
    return match_router.pack(matches.take(np.argsort(matches["doc_id"])))


def _remove_spans(batches: Batches) -> Batches:
    for chunk in chunks(batches):
        words = Words.of(chunk["text"])
        starts = Ragged.of_lists(chunk["starts"])
        ends = Ragged.of_lists(chunk["ends"])
        doc_offsets = words.bounds[starts.owners()]
        size = len(words.starts) + 1
        coverage_deltas = np.bincount(
            doc_offsets + starts.values, minlength=size
        ) - np.bincount(doc_offsets + ends.values, minlength=size)
        retained_indices = np.flatnonzero(np.cumsum(coverage_deltas)[:-1] == 0)
        retained_bounds = np.searchsorted(retained_indices, words.bounds)
        # Include the trailing space of every retained word except the last in each text.
        byte_lengths = words.lengths[retained_indices] + 1
        byte_lengths[retained_bounds[1:][np.diff(retained_bounds) > 0] - 1] -= 1
        content = np.frombuffer(words.content, np.uint8)[
            concat_ranges(words.starts[retained_indices], byte_lengths)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(words.bounds) - np.diff(retained_bounds),
                "text": Ragged(
                    content, lengths_to_offsets(byte_lengths)[retained_bounds]
                )
                .to_binary()
                .view(pa.string()),
            }
        )


@dataclass(frozen=True)
class SubstringDedup:
    """Finds every ``window`` of consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the original
    input, and repeats within a document are ignored.

    Each subtree holds about ``group_suffixes`` suffixes. Subtrees are built over ``passes`` scans, which split the
    total shuffle of about 14 bytes per word to lower its peak size. A task sends to at most ``fan_out`` others, so
    more subtrees than that require multiple shuffles. These three settings do not affect the result.

    Texts are never truncated. A null text has no words, and a text shorter than the window keeps all of its words.
    Rows that share an id are all returned and are not deduplicated against each other. Null ids sort last. Other
    columns are ignored, and empty input produces empty output.
    """

    window: int = 13
    group_suffixes: int = 1_000_000
    passes: int = 2
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if min(self.window, self.group_suffixes, self.passes, self.fan_out - 1) < 1:
            raise ValueError(
                "window, group_suffixes and passes must be positive, and fan_out at least 2"
            )

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_words``, ``source_id`` and ``source_start`` for each duplicate span.

        A span extends while the first occurrences of its windows are consecutive in one source. Offsets are in words.
        """
        spans = self._repeats(self._ranked(docs))
        return spans.select(
            nullif("rank", lit(_NULL_ID_SENTINEL)).alias("doc_id"), *spans.columns[2:]
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans and return ``doc_id``, ``n_words``, ``n_removed`` and ``text`` for each row.

        ``text`` holds the remaining words, joined by spaces.
        """
        ranked_docs = self._ranked(docs)
        spans = self._repeats(ranked_docs).groupBy("rank", "variant")
        end = col("start") + col("n_words")
        spans = spans.agg(
            collect_list("start").alias("starts"), collect_list(end).alias("ends")
        )
        span_cols = (
            coalesce(name, array().cast("array<long>")).alias(name)
            for name in ("starts", "ends")
        )
        docs_with_spans = ranked_docs.join(spans, ["rank", "variant"], "left").select(
            "doc_id", "text", *span_cols
        )
        return map_batches(
            docs_with_spans,
            _remove_spans,
            "doc_id long, n_words long, n_removed long, text string",
        )

    @staticmethod
    def _ranked(docs: DataFrame) -> DataFrame:
        """Add ``rank``, a non-null id, and ``variant``, which is 0 if all ids are unique and a text hash otherwise."""
        ranked_docs = select_texts(docs).withColumn(
            "rank", coalesce("doc_id", lit(_NULL_ID_SENTINEL))
        )
        has_unique_ids = (
            ranked_docs.groupBy("rank").count().filter(col("count") > 1).isEmpty()
        )
        return ranked_docs.withColumn(
            "variant",
            lit(0).cast("long") if has_unique_ids else xxhash64("text").bitwiseOR(1),
        )

    def _repeats(self, ranked_docs: DataFrame) -> DataFrame:
        spark = ranked_docs.sparkSession
        has_duplicate_ids = col("variant") != 0
        docs = (
            ranked_docs.filter(~has_duplicate_ids)
            .unionByName(ranked_docs.filter(has_duplicate_ids).distinct())
            .drop("doc_id")
        )
        partitioner = self._divide(docs)
        partitioner_bc = spark.sparkContext.broadcast(partitioner)
        leaf_router = RecordRouter(
            LEAF_DTYPE, math.ceil(partitioner.groups / self.passes), self.fan_out
        )
        match_router = RecordRouter(_MATCH_DTYPE, partitioner.groups, self.fan_out)
        with Scratch(spark, "suffix-trees") as scratch:
            matches = []
            for pass_index in range(min(self.passes, partitioner.groups)):
                leaves = map_batches(
                    docs,
                    partial(self._deal, partitioner_bc, leaf_router, pass_index),
                    PACKED_BLOCK_SCHEMA,
                )
                matches.append(
                    leaf_router.deliver(
                        leaves,
                        partial(self._search, match_router),
                        PACKED_BLOCK_SCHEMA,
                        scratch.path(),
                    )
                )
            if len(partitioner.crowded_firsts):
                matches.append(
                    map_batches(
                        docs,
                        partial(self._match_crowded, partitioner_bc, match_router),
                        PACKED_BLOCK_SCHEMA,
                    )
                )
            matches = reduce(DataFrame.unionByName, matches)
            return match_router.deliver(
                matches,
                self._chain,
                _DUPLICATE_SPAN_SCHEMA,
                new_scratch_path(spark, "repeats"),
            )

    def _divide(self, docs: DataFrame) -> _SuffixPartitioner:
        """Build the partitioning plan, estimating suffix counts per prefix from a uniform sample of the corpus."""
        max_suffixes_per_prefix = max(self.group_suffixes // _PREFIXES_PER_GROUP, 1)
        stride = max(max_suffixes_per_prefix // _SAMPLES_PER_PREFIX, 1)
        samples = map_batches(
            docs, partial(self._draw, stride), "words long, prefix long, suffixes long"
        )
        prefix_counts = samples.groupBy("words", "prefix").agg(
            F.sum("suffixes").alias("suffixes")
        )
        top_prefixes = prefix_counts.filter(
            (col("suffixes") > max_suffixes_per_prefix) | (col("words") == 0)
        )
        top_prefixes = (
            top_prefixes.orderBy(col("words") > 0, desc("suffixes"), "words")
            .limit(_MAX_FREQUENT_PREFIXES)
            .toArrow()
        )
        prefix_lengths, prefixes, suffix_counts = (
            column.to_numpy() for column in top_prefixes.columns
        )
        frequent_prefixes = np.sort(prefixes[prefix_lengths > 0].view(np.uint64))

        first_leaves = np.empty(0, LEAF_DTYPE)
        if self.window in prefix_lengths:
            frequent_prefixes_bc = docs.sparkSession.sparkContext.broadcast(
                frequent_prefixes
            )
            hot_windows = map_batches(
                docs,
                partial(self._list_crowded, frequent_prefixes_bc),
                "tip long, doc_id long, start long",
            )
            first_occurrences = hot_windows.groupBy("tip").agg(
                F.min(struct("doc_id", "start")).alias("first")
            )
            first_occurrences = first_occurrences.select("tip", "first.*").toArrow()
            first_leaves = np.zeros(len(first_occurrences), LEAF_DTYPE)
            for name in first_occurrences.column_names:
                first_leaves[name] = first_occurrences[name].to_numpy()
        num_groups = max(
            math.ceil(suffix_counts[prefix_lengths == 0].sum() / self.group_suffixes), 1
        )
        return _SuffixPartitioner(
            num_groups, frequent_prefixes, first_leaves[np.argsort(first_leaves["tip"])]
        )

    def _draw(self, stride: int, batches: Batches) -> Batches:
        """Sample one in ``stride`` suffixes and yield their prefixes, plus the total count under the empty prefix."""
        for chunk in chunks(batches):
            suffixes = Suffixes.of(chunk["text"], self.window)
            position_hashes = splitmix64(
                splitmix64(chunk["rank"].to_numpy())[suffixes.rows]
                + suffixes.starts.view(np.uint64)
            )
            sample = suffixes.take(np.flatnonzero(position_hashes % stride == 0))
            prefix_lengths = np.repeat(
                np.arange(self.window + 1), [1] + [len(sample.places)] * self.window
            )
            prefixes = np.concatenate(
                [np.zeros(1, np.uint64), *sample.prefixes()]
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "words": prefix_lengths,
                    "prefix": prefixes,
                    "suffixes": np.where(prefix_lengths, stride, len(position_hashes)),
                }
            )

    def _list_crowded(
        self, frequent_prefixes_bc: Broadcast, batches: Batches
    ) -> Batches:
        for chunk in chunks(batches):
            suffixes = Suffixes.of(chunk["text"], self.window)
            hashes, hot_indices = suffixes.dividing_prefixes(frequent_prefixes_bc.value)
            hashes = hashes[hot_indices]
            starts = suffixes.starts[hot_indices]
            doc_ids = chunk["rank"].to_numpy()[suffixes.rows[hot_indices]]
            order = np.lexsort((starts, doc_ids, hashes))
            first_indices = order[changes(hashes[order])]
            yield pa.record_batch(
                {
                    "tip": hashes[first_indices].view(np.int64),
                    "doc_id": doc_ids[first_indices],
                    "start": starts[first_indices],
                }
            )

    def _match_crowded(
        self, partitioner_bc: Broadcast, match_router: RecordRouter, batches: Batches
    ) -> Batches:
        partitioner = partitioner_bc.value
        for chunk in chunks(batches):
            suffixes = Suffixes.of(chunk["text"], self.window)
            _, hot_indices = suffixes.dividing_prefixes(partitioner.frequent)
            leaves = suffixes.take(hot_indices).leaves(
                chunk["rank"].to_numpy(), chunk["variant"].to_numpy()
            )
            first_leaves = partitioner.crowded_firsts[
                find_sorted_indices(partitioner.crowded_firsts["tip"], leaves["tip"])
            ]
            is_duplicate = leaves["doc_id"] > first_leaves["doc_id"]
            yield _matches(
                leaves[is_duplicate], first_leaves[is_duplicate], match_router
            )

    def _deal(
        self,
        partitioner_bc: Broadcast,
        leaf_router: RecordRouter,
        pass_index: int,
        batches: Batches,
    ) -> Batches:
        """Route the leaves of the groups assigned to this pass to their subtrees."""
        for chunk in chunks(batches):
            suffixes = Suffixes.of(chunk["text"], self.window)
            prefixes, hot_indices = suffixes.dividing_prefixes(
                partitioner_bc.value.frequent
            )
            addresses, assigned_passes = np.divmod(
                prefixes % partitioner_bc.value.groups, self.passes
            )
            assigned_passes[hot_indices] = self.passes
            selected_indices = np.flatnonzero(assigned_passes == pass_index)
            leaves = suffixes.take(selected_indices).leaves(
                chunk["rank"].to_numpy(), chunk["variant"].to_numpy()
            )
            leaves["address"] = addresses[selected_indices]
            yield leaf_router.pack(leaves)

    def _search(self, match_router: RecordRouter, leaves: np.ndarray) -> pa.RecordBatch:
        return _matches(
            *Subtree.build(leaves, self.window).later_occurrences(self.window),
            match_router,
        )

    def _chain(self, matches: np.ndarray) -> pa.RecordBatch:
        matches = matches.take(
            np.lexsort((matches["start"], matches["variant"], matches["doc_id"]))
        )
        span_keys = (
            matches[name] for name in ("doc_id", "variant", "source_id", "source_shift")
        )
        run_starts = np.flatnonzero(
            changes(matches["start"] - np.arange(len(matches)), *span_keys)
        )
        first_matches = {
            name: matches[name][run_starts].astype(np.int64)
            for name in _MATCH_DTYPE.names
        }
        return pa.record_batch(
            {
                "rank": first_matches["doc_id"],
                "variant": first_matches["variant"],
                "start": first_matches["start"],
                "n_words": np.diff(run_starts, append=len(matches)) + self.window - 1,
                "source_id": first_matches["source_id"],
                "source_start": first_matches["start"] + first_matches["source_shift"],
            }
        )
