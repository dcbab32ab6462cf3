"""A wavelet matrix over a sequence of token ids, following Claude, Navarro and Ordóñez (2015).

The first bit plane stores the most significant bit of every id. The ids are then stably partitioned, zeros before
ones, and the next plane stores their next bit. This uses no more bits than the ids themselves, and supports
access, rank and select queries in one step per plane.
"""

from dataclasses import dataclass

import numpy as np

from orderloom.llm.arrays import lengths_to_offsets

# A cumulative popcount is stored for every block of eight 64-bit words, adding 1/16 space overhead per plane.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_SELECT_BATCH_SIZE = 8192


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in ``blocks`` of 64-bit words; ``ones_before`` is the rank before each block and after the last."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array into a bit plane."""
        packed = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        blocks = packed.view("<u8").reshape(-1, _BLOCK_WORDS)
        return cls(
            blocks,
            lengths_to_offsets(np.bitwise_count(blocks).sum(axis=1)).astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, bits: bytes, ranks: bytes) -> "BitPlane":
        """Create a bit plane from zero-copy views of the serialised bit and rank arrays."""
        return cls(
            np.frombuffer(bits, "<u8").reshape(-1, _BLOCK_WORDS),
            np.frombuffer(ranks, "<u4"),
        )

    def unpacked(self, length: int) -> np.ndarray:
        """Return the first ``length`` bits as booleans."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        masks = np.array([(1 << width) - 1 for width in range(65)], np.uint64)[
            mask_widths
        ]
        return self.ones_before[block_indices] + np.bitwise_count(
            self.blocks[block_indices] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        positions = np.empty(len(ranks), np.int64)
        for start in range(0, len(ranks), _SELECT_BATCH_SIZE):
            batch = slice(start, start + _SELECT_BATCH_SIZE)
            block_indices = np.searchsorted(block_ranks, ranks[batch], "right") - 1
            matches = (
                np.unpackbits(
                    self.blocks[block_indices].view(np.uint8), axis=1, bitorder="little"
                )
                == bit
            )
            exceeds_rank = (
                np.cumsum(matches, axis=1, dtype=np.int16)
                > (ranks[batch] - block_ranks[block_indices])[:, None]
            )
            positions[batch] = block_indices * _BLOCK_BITS + exceeds_rank.argmax(axis=1)
        return positions


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``length`` ids, stored as bit ``planes`` from most to least significant."""

    length: int
    planes: tuple[BitPlane, ...]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build the matrix with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for level in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << level)) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(len(ids), tuple(planes))

    def _zeros(self, plane: BitPlane) -> int:
        return self.length - int(plane.ones_before[-1])

    def _descend(
        self, plane: BitPlane, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ranks, positions - ranks)

    def _run_of(self, token: int, start: int, end: int) -> np.ndarray:
        """Map the occurrences of ``token`` in ``[start, end)`` to their contiguous range after the last plane."""
        if token >> len(self.planes):
            return np.array([0, 0])
        bounds = np.array([start, end])
        for level, plane in enumerate(self.planes, 1):
            bounds = self._descend(plane, bounds, token >> len(self.planes) - level & 1)
        return bounds

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            ids = ids << 1 | bits
            positions = self._descend(plane, positions, bits)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, end)``."""
        run_start, run_end = self._run_of(
            token, start, self.length if end is None else end
        )
        return int(run_end - run_start)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        positions = np.arange(*self._run_of(token, 0, self.length))
        for level, plane in enumerate(reversed(self.planes)):
            bit = token >> level & 1
            positions = plane.select(bit, positions - bit * self._zeros(plane))
        return positions

    def decode(self) -> np.ndarray:
        """Reconstruct the original id sequence by inverting each plane's stable partition."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked(self.length)
            num_zeros = self._zeros(plane)
            restored_ids = np.empty_like(ids)
            restored_ids[np.flatnonzero(~bits)] = ids[:num_zeros]
            restored_ids[np.flatnonzero(bits)] = ids[num_zeros:] | 1 << level
            ids = restored_ids
        return ids.astype("<u4")
