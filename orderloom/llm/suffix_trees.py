"""Word-level suffixes, prefix partitioning and per-group suffix subtree construction.

Only repeats of ``depth`` words are needed, so the tree is truncated at that depth. To avoid shuffling the words
with every suffix, edges are labelled with symbols from a running hash: a few bits for each leading word (the
``trunk``) and all 64 bits for the last (the ``tip``). Unrelated suffixes may therefore collide on part of the
trunk. The probability that a pair in the same subtree collides on a full-depth node is at most 2 ** -64.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import changes, find_sorted_indices, concat_ranges
from orderloom.llm.words import Words

_TRUNK_BITS = 24
# A window's start position and the address of the group it is routed to.
POSITION_FIELDS = [
    ("doc_id", "<i8"),
    ("variant", "<i8"),
    ("start", "<i4"),
    ("address", "<i4"),
]
LEAF_DTYPE = np.dtype([("trunk", "<u4"), ("tip", "<u8"), *POSITION_FIELDS])


def _compute_trunk_layout(depth: int) -> tuple[int, int]:
    """Return the number of words encoded in the trunk and the number of bits per word."""
    num_levels = min(depth - 1, _TRUNK_BITS)
    return num_levels, _TRUNK_BITS // max(num_levels, 1)


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of at least ``depth`` words.

    For each suffix, ``places`` holds its offset in ``words``, ``rows`` the row index of its text, and ``starts``
    its word offset within that text.
    """

    depth: int
    words: np.ndarray
    places: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, depth: int) -> "Suffixes":
        """Extract all suffixes of at least ``depth`` words from ``texts``."""
        word_hashes = Words.of(texts).hashes()
        suffix_counts = np.maximum(word_hashes.lengths - depth + 1, 0)
        offsets = concat_ranges(word_hashes.bounds[:-1], suffix_counts)
        row_indices = np.repeat(np.arange(len(texts)), suffix_counts)
        return cls(
            depth,
            word_hashes.values,
            offsets,
            row_indices,
            offsets - word_hashes.bounds[row_indices],
        )

    def take(self, indices: np.ndarray) -> "Suffixes":
        """Return the suffixes at ``indices``."""
        return Suffixes(
            self.depth,
            self.words,
            self.places[indices],
            self.rows[indices],
            self.starts[indices],
        )

    def _extended(self, prefix_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        extended_hashes = self.words[offsets]
        extended_hashes ^= prefix_hashes
        extended_hashes *= 0x9FB21C651E98DF25
        extended_hashes ^= extended_hashes >> 29
        return extended_hashes

    def prefixes(self) -> Iterator[np.ndarray]:
        """Yield the prefix hashes of all suffixes for each prefix length from 1 to ``depth``."""
        prefix_hashes = np.zeros(len(self.places), np.uint64)
        for length in range(self.depth):
            prefix_hashes = self._extended(prefix_hashes, self.places + length)
            yield prefix_hashes

    def dividing_prefixes(
        self, frequent_prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each suffix's shortest infrequent prefix, and the indices of suffixes that have none."""
        prefix_hashes = np.zeros(len(self.places), np.uint64)
        active_indices = np.arange(len(self.places))
        for length in range(self.depth):
            extended_hashes = self._extended(
                prefix_hashes[active_indices], self.places[active_indices] + length
            )
            prefix_hashes[active_indices] = extended_hashes
            active_indices = active_indices[
                find_sorted_indices(frequent_prefixes, extended_hashes) >= 0
            ]
        return prefix_hashes, active_indices

    def leaves(self, doc_ids: np.ndarray, variants: np.ndarray) -> np.ndarray:
        """Return one :data:`LEAF_DTYPE` record per suffix, with its path from the root and its start position."""
        num_levels, bits_per_level = _compute_trunk_layout(self.depth)
        leaves = np.empty(len(self.places), LEAF_DTYPE)
        trunks = np.zeros(len(self.places), np.uint64)
        for level, prefix_hashes in enumerate(self.prefixes()):
            if level < num_levels:
                trunks <<= bits_per_level
                trunks |= prefix_hashes >> 64 - bits_per_level
        leaves["trunk"], leaves["tip"], leaves["start"] = (
            trunks,
            prefix_hashes,
            self.starts,
        )
        leaves["doc_id"], leaves["variant"] = doc_ids[self.rows], variants[self.rows]
        return leaves


@dataclass(frozen=True)
class Subtree:
    """A suffix tree stored as an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

    ``leaves`` is sorted by path, and ``forks`` holds the longest common prefix (LCP) length of each leaf and its
    predecessor. An internal node at a given depth is a run of leaves whose adjacent LCPs are at least that depth.
    """

    leaves: np.ndarray
    forks: np.ndarray

    @classmethod
    def build(cls, leaves: np.ndarray, depth: int) -> "Subtree":
        """Sort ``leaves`` by path and compute the LCP array."""
        leaves = leaves.take(np.lexsort((leaves["tip"], leaves["trunk"])))
        num_levels, bits_per_level = _compute_trunk_layout(depth)
        _, diff_bit_lengths = np.frexp(leaves["trunk"][1:] ^ leaves["trunk"][:-1])
        common_levels = (
            num_levels * bits_per_level - diff_bit_lengths
        ) // bits_per_level
        lcp = np.where(
            (common_levels == num_levels) & (leaves["tip"][1:] == leaves["tip"][:-1]),
            depth,
            common_levels,
        )
        return cls(leaves, np.concatenate([[0], lcp]))

    def under_internal_nodes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves under internal nodes at least ``depth`` deep, and the node id of each."""
        matches_previous = self.forks >= depth
        has_sibling = matches_previous | np.append(matches_previous[1:], False)
        return self.leaves[has_sibling], np.cumsum(~matches_previous)[has_sibling]

    def later_occurrences(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves whose window also occurs under a smaller ``doc_id``, and the first occurrence of each."""
        leaves, node_ids = self.under_internal_nodes(depth)
        leaves = leaves.take(np.lexsort((leaves["start"], leaves["doc_id"], node_ids)))
        is_first = changes(node_ids)
        first_leaves = leaves[is_first][np.cumsum(is_first) - 1]
        is_duplicate = leaves["doc_id"] > first_leaves["doc_id"]
        return leaves[is_duplicate], first_leaves[is_duplicate]
