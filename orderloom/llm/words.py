"""Vectorised word splitting and hashing for batches of texts, without creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderloom.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, splitmix64

# Byte translation tables that define word boundaries: any byte mapped to a space is a delimiter.
_WHITESPACE = b"\t\n\v\f\r"
_WHITESPACE_AND_PUNCTUATION = _WHITESPACE + string.punctuation.encode()
PRESERVE_CASE_TABLE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
LOWERCASE_TABLE = PRESERVE_CASE_TABLE.lower()
STRIP_PUNCTUATION_TABLE = bytes.maketrans(
    _WHITESPACE_AND_PUNCTUATION, b" " * len(_WHITESPACE_AND_PUNCTUATION)
).lower()

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Hashing is vectorised across words, eight bytes at a time. The few words longer than this are hashed individually.
_LONG_WORD_BYTES = 48


@dataclass(frozen=True)
class Words:
    """Word ``i`` spans ``lengths[i]`` bytes of ``content`` from ``starts[i]``; ``bounds`` has per-text word offsets."""

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = PRESERVE_CASE_TABLE
    ) -> "Words":
        """Split ``texts``, which must be non-null, on the bytes that ``translation_table`` maps to spaces."""
        padded = Ragged.of_bytes(
            pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        )
        content = padded.values.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(content, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        return cls(
            content,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, padded.bounds),
        )

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        return sliding_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    def beginnings(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of each word's ``size``-byte prefix. ``size`` must be at most seven."""
        return splitmix64(
            self._eight_bytes(self.starts, np.minimum(self.lengths, size)) | size << 56
        )

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of every word, grouped by text."""
        hashes = splitmix64(
            splitmix64(self._eight_bytes(self.starts, self.lengths))
            + self.lengths.view(np.uint64)
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = splitmix64(
                hashes[pending]
                ^ self._eight_bytes(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for word_index in pending:
            start = self.starts[word_index]
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.content[start : start + self.lengths[word_index]]
            )
        return Ragged(hashes, self.bounds)


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words, including an empty text, yields a single shingle of all its words.
    """
    word_hashes = Words.of(texts, LOWERCASE_TABLE).hashes()
    starts = word_hashes.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(word_hashes.values) + width * len(texts), np.uint64)
    padded[concat_ranges(starts, word_hashes.lengths)] = word_hashes.values
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles *= 0x9E3779B97F4A7C15
        shingles += padded[offset : offset + len(shingles)]
    counts = np.maximum(word_hashes.lengths - width + 1, 1)
    return Ragged(
        splitmix64(shingles[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    ).distinct()
