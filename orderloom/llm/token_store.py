"""File-backed storage for a tokenized corpus that serves as both training input and a token index.

``shards/`` holds one compressed Parquet file per shard, each with a single row containing a wavelet matrix and its
document ids and offsets. ``manifest/`` records each shard's global token offset. Both are committed by Spark's
built-in writer, so task retries do not create duplicates and any Spark-supported file system works.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from orderloom.llm.arrays import Ragged, lengths_to_offsets
from orderloom.llm.corpus import select_texts
from orderloom.llm.scratch import materialise_parquet
from orderloom.llm.tasks import Batches, chunks, map_batches
from orderloom.llm.tokens import ENCODING_CHUNK_BYTES, encoder_for, broadcast_tokenizer
from orderloom.llm.wavelet import BitPlane, WaveletMatrix
from orderloom.operators.running import with_sliced_running_totals
from orderloom.operators.skew import lookup_join

SHARD_TOKENS = 1 << 21
_SHARD_SCHEMA = "tokens long, doc_ids array<long>, bounds array<long>, planes array<binary>, ranks array<binary>"


def _build_shard_row(
    doc_ids: list[int | None], encoded_docs: list[np.ndarray]
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(encoded_docs))
    return pa.record_batch(
        {
            "tokens": [matrix.length],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "bounds": [
                lengths_to_offsets([len(token_ids) for token_ids in encoded_docs])
            ],
            "planes": [[plane.blocks.tobytes() for plane in matrix.planes]],
            "ranks": [[plane.ones_before.tobytes() for plane in matrix.planes]],
        }
    )


def _build_shards(
    vocabulary: Broadcast, end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    doc_ids, encoded_docs, num_tokens = [], [], 0
    for chunk in chunks(batches, ENCODING_CHUNK_BYTES):
        encoded_chunk = encoder_for(vocabulary.value).encode(chunk["text"], end_id)
        for doc_id, token_ids in zip(chunk["doc_id"].to_pylist(), encoded_chunk.rows()):
            if encoded_docs and num_tokens + len(token_ids) > shard_tokens:
                yield _build_shard_row(doc_ids, encoded_docs)
                doc_ids, encoded_docs, num_tokens = [], [], 0
            doc_ids.append(doc_id)
            encoded_docs.append(token_ids)
            num_tokens += len(token_ids)
    if encoded_docs:
        yield _build_shard_row(doc_ids, encoded_docs)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def each_of(cls, batches: Batches) -> Iterator["_Shard"]:
        for batch in batches:
            for row in range(len(batch)):
                planes, ranks = (
                    batch[name][row].as_py() for name in ("planes", "ranks")
                )
                matrix = WaveletMatrix(
                    batch["tokens"][row].as_py(),
                    tuple(map(BitPlane.from_bytes, planes, ranks)),
                )
                bounds = batch["bounds"][row].values.to_numpy()
                yield cls(
                    batch["start"][row].as_py(),
                    batch["doc_ids"][row].values,
                    bounds,
                    matrix,
                )

    def documents(self) -> dict:
        token_ids = Ragged(self.matrix.decode(), self.bounds)
        starts = self.start + self.bounds[:-1]
        return {
            "doc_id": self.doc_ids,
            "start": starts,
            "n_tokens": token_ids.lengths,
            "ids": token_ids.to_binary(),
        }

    def tokens_between(self, first: int, last: int) -> dict:
        local_positions = np.arange(
            max(first - self.start, 0), min(last - self.start, self.matrix.length)
        )
        return {
            "position": self.start + local_positions,
            "token": self.matrix.access(local_positions),
        }

    def counts(self, tokens: Sequence[int]) -> dict:
        counts = [self.matrix.count(token) for token in tokens]
        return {
            "token": np.array(tokens, np.int64),
            "count": np.array(counts, np.int64),
        }

    def occurrences(self, token: int) -> dict:
        local_positions = self.matrix.occurrences(token)
        doc_indices = np.searchsorted(self.bounds, local_positions, "right") - 1
        offsets = local_positions - self.bounds[doc_indices]
        return {
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": offsets,
            "position": self.start + local_positions,
        }


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``. Positions are zero-based token offsets across the corpus, ordered by ``doc_id``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize ``docs`` and write them to the new directory ``path``, appending ``end_id`` to each document.

        A shard holds whole documents, up to ``shard_tokens`` tokens; a longer document gets its own shard. A null
        or empty text encodes to just ``end_id``. Null ids sort first, and rows that share an id are all stored,
        ordered by text hash. Other columns are ignored, and empty input produces an empty store.
        """
        spark = docs.sparkSession
        sort_keys = ["doc_id", xxhash64("text")]
        sorted_docs = (
            select_texts(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        build_shards = partial(
            _build_shards,
            broadcast_tokenizer(spark, tokenizer_path),
            end_id,
            shard_tokens,
        )
        shards = map_batches(sorted_docs, build_shards, _SHARD_SCHEMA).withColumn(
            "shard", monotonically_increasing_id()
        )
        stored_shards = materialise_parquet(
            shards, f"{path}/shards", maxRecordsPerFile=1
        )
        running_totals = with_sliced_running_totals(
            stored_shards.select("shard", "tokens"), [], ["shard"], ["tokens"]
        )
        end = col("running_tokens")
        materialise_parquet(
            running_totals.select(
                "shard", (end - col("tokens")).alias("start"), end.alias("end")
            ),
            f"{path}/manifest",
        )
        return cls(spark, path)

    def _ask(
        self,
        query_shard: Callable[[_Shard], dict],
        schema: str,
        first: int = 0,
        last: float = math.inf,
    ) -> DataFrame:
        """Apply ``query_shard`` to each shard overlapping positions ``[first, last)``; other shards are pruned."""
        manifest = self.spark.read.parquet(f"{self.path}/manifest")
        manifest = manifest.filter((col("end") > first) & (col("start") < last))
        shard_filter = col("shard").between(
            *manifest.agg(F.min("shard"), F.max("shard")).first()
        )
        shards = (
            self.spark.read.schema(f"{_SHARD_SCHEMA}, shard long")
            .parquet(f"{self.path}/shards")
            .filter(shard_filter)
        )
        return map_batches(
            lookup_join(shards, manifest, ["shard"]),
            lambda batches: (
                pa.record_batch(query_shard(shard)) for shard in _Shard.each_of(batches)
            ),
            schema,
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
        return self._ask(
            _Shard.documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_between(self, first: int, last: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[first, last)``."""
        read_range = partial(_Shard.tokens_between, first=first, last=last)
        return self._ask(read_range, "position long, token long", first, last)

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each requested ``token``, without decoding any shards."""
        shard_counts = self._ask(
            partial(_Shard.counts, tokens=sorted(set(tokens))), "token long, count long"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id``, in-document ``offset`` and global ``position`` of each occurrence of ``token``."""
        return self._ask(
            partial(_Shard.occurrences, token=token),
            "doc_id long, offset long, position long",
        )
