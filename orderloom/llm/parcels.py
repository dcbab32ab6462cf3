"""Shuffle fixed-width records as compressed blocks, which are several times smaller than individual rows.

A block is only efficient if it holds many records. When there are more destination addresses than a map task can
fill blocks for, records are grouped by address range, and a task in each range splits them further, as in
multi-pass radix partitioning.
"""

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from orderloom.llm.arrays import changes
from orderloom.llm.scratch import Scratch, materialise_parquet
from orderloom.llm.tasks import Batches, groups, map_batches

PACKED_BLOCK_SCHEMA = "address long, content binary"
FAN_OUT = 4096
# Above this many addresses, each task processes several of them sequentially.
_MAX_TASKS = 1 << 17


def _pack_records(records: np.ndarray, span: int) -> pa.RecordBatch:
    """Return one block per range of ``span`` addresses. Records are byte-transposed before compression."""
    range_ids = records["address"] // span
    records = records.take(
        np.argsort(
            range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))),
            kind="stable",
        )
    )
    starts = np.flatnonzero(changes(records["address"] // span))
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    payloads = [
        compress(block.T.tobytes()) for block in np.split(byte_matrix, starts)[1:]
    ]
    # Route each block to a pseudorandom record's address, so a task's intermediate load matches its final load.
    sample_indices = starts + np.array(
        [*map(zlib.crc32, payloads)], np.int64
    ) % np.diff(starts, append=len(records))
    addresses = records["address"][sample_indices].astype(np.int64)
    return pa.record_batch(
        {"address": addresses, "content": pa.array(payloads, pa.binary())}
    )


@dataclass(frozen=True)
class RecordRouter:
    """Routes records of dtype ``kind`` by their ``address`` field, an integer less than ``addresses``."""

    kind: np.dtype
    addresses: int
    fan_out: int = FAN_OUT

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack ``records`` into at most ``fan_out`` compressed blocks."""
        return _pack_records(records, self._spans()[0])

    def deliver(
        self,
        blocks: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
        path: str,
    ) -> DataFrame:
        """Apply ``func`` to each address's records and write the results to ``path``.

        The caller must ensure that the records for each address fit in memory.
        """
        with Scratch(blocks.sparkSession, "parcels") as scratch:
            for span in self._spans()[1:]:
                # Intermediate routing depends on block contents, so materialise blocks to keep retries deterministic.
                blocks = self._per_address(
                    scratch.store(blocks),
                    partial(_pack_records, span=span),
                    PACKED_BLOCK_SCHEMA,
                )
            return materialise_parquet(self._per_address(blocks, func, schema), path)

    def _spans(self) -> list[int]:
        spans = [1]
        while spans[0] * self.fan_out < self.addresses:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _unpack(self, blocks: pa.RecordBatch) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = self.kind.itemsize
        buffers = [
            np.frombuffer(decompress(payload.as_buffer()), np.uint8)
            for payload in blocks["content"]
        ]
        byte_matrix = np.empty(
            (sum(map(len, buffers)) // record_size, record_size), np.uint8
        )
        np.concatenate(
            [buffer.reshape(record_size, -1).T for buffer in buffers], out=byte_matrix
        )
        return byte_matrix.view(self.kind).ravel()

    def _per_address(
        self,
        blocks: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        def process_partition(batches: Batches) -> Batches:
            return (func(self._unpack(group)) for group in groups(batches, "address"))

        partitioned = blocks.repartitionById(
            min(self.addresses, _MAX_TASKS), blocks["address"].cast("int")
        )
        return map_batches(
            partitioned.sortWithinPartitions("address"), process_partition, schema
        )
