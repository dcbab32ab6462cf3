"""Tokenizes texts with a ``tokenizers`` vocabulary, calling the library only on cache misses.

BPE tokenizers pre-tokenize a text into words and apply merges within each word. A text can therefore be split at
word boundaries and the token ids of its fragments concatenated. Most fragments in a corpus repeat frequently.
"""

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderloom.llm.arrays import Ragged

ENCODING_CHUNK_BYTES = 4 << 20
_FRAGMENT_CACHE_SIZE = 1_000_000
_FRAGMENTS_PER_CALL = 128
# Letters below this code point never combine with each other under Unicode normalisation.
_LATIN_CODEPOINT_LIMIT = 0x250
# Synthetic text covering every split rule. If splitting changes its token ids, the encoder falls back to whole texts.
_PROBE_TEXT = "It's one of the U.S. cases, e.g. example.com,  or 1,000.5 ...\n\n\tÉté!\r\nx  y.\n z;\n) of\nWhy? the 語 'll "


def _build_byte_mask(members: str) -> bytes:
    return bytes(chr(value) in members for value in range(256))


_IS_BLANK, _IS_STOP, _IS_LETTER = map(
    _build_byte_mask, (string.whitespace, ",.!?", string.ascii_letters)
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition (a few megabytes) to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace runs, between a letter and ``,.!?``, and between a lone newline and a letter."""
    content, offsets = Ragged.of_bytes(texts)
    raw = content.tobytes()
    is_space, is_punct, is_letter = (
        np.frombuffer(raw.translate(mask), bool)
        for mask in (_IS_BLANK, _IS_STOP, _IS_LETTER)
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:] & (content[:-1] > ord(" ")) | is_punct[1:] & is_letter[:-1]
    )
    # Non-ASCII whitespace starts with one of these lead bytes, and a whitespace run must not be split.
    is_boundary[2:-1] &= content[:-2] != 0xC2
    is_boundary[3:-1] &= (content[:-3] < 0xE1) | (content[:-3] > 0xE3)
    is_boundary[1:-1] |= is_boundary[:-2] & (content[:-1] == ord("\n")) & is_letter[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(content, boundaries).to_binary().view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class CachingEncoder:
    """A tokenizer with a bounded cache of encoded fragments."""

    def __init__(self, definition: str, capacity: int = _FRAGMENT_CACHE_SIZE) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling, self._plain_word = self._learn_spelling()
        self._capacity = capacity
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])])
        self.may_cut = np.array_equal(
            self._by_fragments(probe).values, self._whole(probe).values
        )

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return each text's token ids followed by ``end_id``, without adding other special tokens."""
        ids = self._by_fragments(texts) if self.may_cut else self._whole(texts)
        return Ragged(
            np.insert(ids.values, ids.bounds[1:], end_id),
            ids.bounds + np.arange(len(ids.bounds)),
        )

    def _whole(self, texts: pa.Array) -> Ragged:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return Ragged.of_lists(pa.array(ids, pa.list_(pa.uint32())))

    def _by_fragments(self, texts: pa.Array) -> Ragged:
        fragments, offsets = _split_into_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        ids = Ragged.of_lists(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return Ragged(ids.values, ids.bounds[offsets])

    def _split(self, text: str) -> list[str]:
        """Normalise and pre-tokenize ``text`` into the words passed to the tokenizer model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer is not None
            else [text]
        )

    def _learn_spelling(self) -> tuple[list[str], str]:
        """Return a translation table from Latin characters to their pre-tokenized forms, and a plain-word regex.

        A plain word is an optional leading space followed by letters that the table translates correctly.
        """
        char_map = [
            "".join(self._split(chr(code))) for code in range(_LATIN_CODEPOINT_LIMIT)
        ]
        letters = (
            chr(code) for code in range(_LATIN_CODEPOINT_LIMIT) if chr(code).isalpha()
        )
        safe_letters = (
            letter
            for letter in letters
            if self._split(f" a{letter}a") == [f" a{letter}a".translate(char_map)]
        )
        return char_map, f"^ ?[a{''.join(safe_letters)}]+$"

    def _ask_model(self, words: pa.Array) -> pa.Array:
        """Encode plain words directly, skipping normalisation and pre-tokenization, which take half the time."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(word.translate(char_map))]
            offsets.append(len(ids))
        return Ragged(np.array(ids, np.uint32), np.array(offsets)).to_lists()

    def _ask_tokenizer(self, fragments: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments[start : start + _FRAGMENTS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            yield Ragged(np.array(encoding.ids, np.uint32), offsets).to_lists()

    def _recall(self, unique_fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids, caching misses. LFU eviction trims an overfull cache to 75% of capacity."""
        input_indices = (
            pc.index_in(self._known, value_set=unique_fragments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = unique_fragments.filter(cache_indices < 0)
        is_word = pc.match_substring_regex(misses, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        words = misses.filter(is_word)
        other_fragments = misses.filter(~is_word)
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[
            np.concatenate([miss_indices[is_word], miss_indices[~is_word]])
        ] = len(self._known) + np.arange(len(misses))

        cache_keys = pa.concat_arrays([self._known, words, other_fragments])
        cached_ids = pa.concat_arrays(
            [
                self._known_ids,
                self._ask_model(words),
                *self._ask_tokenizer(other_fragments),
            ]
        )
        hit_counts = np.concatenate(
            [self._uses + (input_indices >= 0), np.zeros(len(misses), np.int32)]
        )
        ids = cached_ids.take(cache_indices)
        if len(cache_keys) > self._capacity:
            retained = np.sort(
                np.argsort(hit_counts, kind="stable")[-(self._capacity * 3 // 4) :]
            )
            cache_keys = cache_keys.take(retained)
            cached_ids = cached_ids.take(retained)
            hit_counts = hit_counts[retained] // 2
        self._known, self._known_ids, self._uses = cache_keys, cached_ids, hit_counts
        return ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return this worker process's encoder, so that its cache is reused across tasks."""
    return CachingEncoder(definition)
