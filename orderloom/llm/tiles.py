"""Brute-force comparison of shingle sets within buckets, split into bounded tiles to spread a bucket across tasks.

A bucket has core sets, which are compared with all others, and may have non-core (rim) sets, which are compared
only with the core. Sets in the same clique are already known to match, so those comparisons are skipped too.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.arrays import Ragged, changes, find_sorted_indices
from orderloom.llm.expressions import indices
from orderloom.llm.set_sketches import WORDS_PER_BIT_PLANE, SKETCH_BITS
from orderloom.llm.tasks import chunks, gathered, groups, map_batches
from orderloom.llm.words import build_shingle_sets
from orderloom.operators.skew import salted_join

# Pages are also limited by shingle count so that a tile of long texts fits in memory.
_SHINGLES_PER_PAGE = 500_000
_MAX_MATRIX_CELLS = 1 << 22
# A bucket's pages are divided into these three contiguous segments.
_LOOSE_CORE, _MAIN_CLIQUE, _RIM = range(3)


def _plan_bucket_layouts(members: DataFrame, page_sets: int) -> DataFrame:
    """Return each bucket's largest clique and the number of ``pages`` in each of its three segments."""
    is_core = col("is_core")
    effective_size = greatest(
        col("shingles"), lit(max(_SHINGLES_PER_PAGE // page_sets, 1))
    )
    loads = members.groupBy("path", "is_core", "clique").agg(
        F.sum(effective_size).alias("load")
    )

    def sum_load(condition: Column) -> Column:
        return F.sum(when(condition, col("load")).otherwise(0))

    main_clique = F.max(when(is_core & isnotnull("clique"), struct("load", "clique")))
    clique_load = coalesce(main_clique["load"], lit(0))
    page_counts = (
        ceil(load / _SHINGLES_PER_PAGE).cast("int")
        for load in (sum_load(is_core) - clique_load, clique_load, sum_load(~is_core))
    )
    return loads.groupBy("path").agg(
        main_clique["clique"].alias("main_clique"), array(*page_counts).alias("pages")
    )


def assign_tiles(members: DataFrame, page_sets: int) -> DataFrame:
    """Hash each bucket's ``members`` into pages and replicate each row for every page it is compared with (``facing``).

    Each row also carries its set's clique and ``earlier`` buckets so that a pair is compared only once.
    """
    path = col("path")
    is_core = col("is_core")
    page_counts = col("pages")
    preceding_window = (
        Window.partitionBy("document")
        .orderBy(path)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_cols = {
        "earlier": concat(
            array_compact(array("clique")), collect_list(path).over(preceding_window)
        ),
        "earlier_rims": collect_list(when(~is_core, path)).over(preceding_window),
    }
    members_with_layout = salted_join(
        members, _plan_bucket_layouts(members, page_sets), ["path"]
    ).withColumns(history_cols)

    segment = (
        when(~is_core, _RIM)
        .when(col("clique") == col("main_clique"), _MAIN_CLIQUE)
        .otherwise(_LOOSE_CORE)
    )
    first_page = array(lit(0), page_counts[0], page_counts[0] + page_counts[1])[segment]
    num_skipped_pages = when(segment == _LOOSE_CORE, 0).otherwise(page_counts[segment])
    page = first_page + pmod(xxhash64("document"), page_counts[segment]).cast("int")
    replicated_df = members_with_layout.withColumn(
        "number",
        explode(
            indices(
                page_counts[0] + page_counts[1] + page_counts[2] - num_skipped_pages
            )
        ),
    )
    target_page = col("number") + when(col("number") < first_page, 0).otherwise(
        num_skipped_pages
    )
    replicated_df = replicated_df.withColumns({"page": page, "facing": target_page})
    tile_id = xxhash64(path, least("page", "facing"), greatest("page", "facing"))
    return replicated_df.select(
        tile_id.alias("tile"),
        "page",
        "facing",
        "document",
        "copies",
        "sketch",
        *history_cols,
    )


def map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each tile, sorted by document."""
    tiles = df.repartition("tile").sortWithinPartitions("tile", "document")
    return map_batches(
        tiles,
        lambda batches: gathered(filter(None, map(func, groups(batches, "tile")))),
        schema,
    )


def compute_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return the intersection size of every pair of distinct rows, computed by multiplying incidence matrices."""
    num_sets = len(sets.bounds) - 1
    order = np.argsort(sets.values)
    is_first = changes(sets.values[order])
    is_shared = ~is_first
    is_shared[:-1] |= ~is_first[1:]
    row_indices = sets.owners()[order[is_shared]]
    col_indices = np.cumsum(is_first[is_shared]) - 1
    intersection_sizes = np.zeros((num_sets, num_sets))
    num_cols = col_indices[-1] + 1 if len(col_indices) else 0
    block_width = max(_MAX_MATRIX_CELLS // num_sets, 1)
    for start in range(0, num_cols, block_width):
        block_slice = slice(*np.searchsorted(col_indices, [start, start + block_width]))
        incidence = np.zeros((num_sets, min(block_width, num_cols - start)), np.float32)
        incidence[row_indices[block_slice], col_indices[block_slice] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


@dataclass(frozen=True)
class TileComparator:
    """Compares the shingle sets in a tile, either within one page of a bucket or between two pages."""

    shingle_words: int
    threshold: float
    max_distance: int

    def with_candidates(self, tile: pa.RecordBatch) -> pa.RecordBatch | None:
        """Return the rows that belong to a candidate pair and so need their texts, or ``None`` if there are none."""
        has_candidate = self._candidates(tile).any(axis=1)
        return tile.filter(has_candidate) if has_candidate.any() else None

    def link_counts(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return each matched ``document`` with its match count (``links``) and component root (``anchor``)."""
        adjacency, _ = self._links(tile)
        component_roots = tile["document"].take(_label_connected_components(adjacency))
        summary = {
            "document": tile["document"],
            "anchor": component_roots,
            "links": adjacency @ tile["copies"].to_numpy(),
        }
        return pa.record_batch(summary).filter(adjacency.any(axis=1))

    def link_list(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return each matching pair with its exact Jaccard similarity."""
        adjacency, similarities = self._links(tile)
        left, right = np.nonzero(np.triu(adjacency))
        doc_ids = tile["document"].field("doc_id")
        pairs = {
            "doc_id": doc_ids.take(left),
            "other_id": doc_ids.take(right),
            "similarity": similarities[left, right],
        }
        return pa.record_batch(pairs)

    def clique(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return the sets within half the threshold distance of the centroid (the shingles found in most core sets).

        Jaccard distance satisfies the triangle inequality, so every pair of these sets matches. The clique id is
        a hash of the centroid.
        """
        sets = self._sets(tile)
        is_core = tile["page"].to_numpy() <= tile["facing"].to_numpy()
        shingles, counts = np.unique(
            sets.values[is_core[sets.owners()]], return_counts=True
        )
        centroid = shingles[2 * counts > is_core.sum()]
        intersection_sizes = np.bincount(
            sets.owners()[find_sorted_indices(centroid, sets.values) >= 0],
            minlength=len(tile),
        )
        in_clique = (
            intersection_sizes / (sets.lengths + len(centroid) - intersection_sizes)
            > (1 + self.threshold) / 2
        )
        clique_ids = pa.array(
            np.full(len(tile), xxhash.xxh3_64_intdigest(centroid.tobytes()) >> 1)
        )
        return (
            tile.select(["document", "copies"])
            .append_column("clique", clique_ids)
            .filter(in_clique)
        )

    def _sets(self, tile: pa.RecordBatch) -> Ragged:
        parts = (
            build_shingle_sets(chunk["text"], self.shingle_words)
            for chunk in chunks([tile])
        )
        return Ragged.of_rows([row for part in parts for row in part.rows()])

    def _candidates(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return a mask of pairs with sketches within ``max_distance`` that were not compared in an earlier bucket."""
        planes = (
            tile["sketch"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, SKETCH_BITS, WORDS_PER_BIT_PLANE)
            .T
        )
        distances = np.zeros((len(tile), len(tile)), np.uint8)
        for words in planes:
            diff_bits = words[0, :, None] ^ words[0]
            for plane in words[1:]:
                diff_bits |= plane[:, None] ^ plane
            distances += np.bitwise_count(diff_bits)
        is_candidate = (distances <= self.max_distance) & (
            tile["page"].to_numpy()[:, None] == tile["facing"].to_numpy()
        )
        np.fill_diagonal(is_candidate, False)
        if is_candidate.any():
            # An earlier bucket did not compare the pair if both sets were non-core members of it.
            is_candidate &= compute_intersection_sizes(
                Ragged.of_lists(tile["earlier"])
            ) == compute_intersection_sizes(Ragged.of_lists(tile["earlier_rims"]))
        return is_candidate

    def _links(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of candidate pairs that meet the threshold, and the exact Jaccard similarities of the texts."""
        sets = self._sets(tile)
        intersection_sizes = compute_intersection_sizes(sets)
        similarities = intersection_sizes / (
            sets.lengths[:, None] + sets.lengths - intersection_sizes
        )
        return self._candidates(tile) & (similarities >= self.threshold), similarities
