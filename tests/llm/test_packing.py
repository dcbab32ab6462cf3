import zlib
from collections import defaultdict
from itertools import groupby, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderloom.llm import queries, recipe
from orderloom.llm.corpus import load
from orderloom.llm.hilbert import hilbert_keys
from orderloom.llm.packing import assemble_sequences, pack_documents
from orderloom.llm.tokens import get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

VOCABULARY = get_tokenizer_path(recipe.PACKING_VOCABULARY)


def encode_rows(rows):
    encodings = Tokenizer.from_file(VOCABULARY).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, np.array([*encoding.ids, 1], "<u4").tobytes())
        for (doc_id, _), encoding in zip(rows, encodings)
    ]


def sort_and_check_pieces(pieces_df, sequence_tokens):
    """Return pieces sorted by sequence and offset, asserting that they are contiguous and fit their sequences."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in sorted_pieces:
        assert divmod(position, sequence_tokens) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= sequence_tokens - piece.offset
        position += piece.length
    return sorted_pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packs_each_token_once_in_hilbert_order(spark, as_on_a_cluster):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, "the same text") for i in range(60)),
        (70, generate_text(1, 300)),
    ]
    pieces = sort_and_check_pieces(
        pack_documents(documents(spark, rows), VOCABULARY, 1, sequence_tokens=500), 500
    )
    rebuilt = []
    for piece in pieces:
        if piece.start == 0:
            rebuilt.append((piece.doc_id, bytearray()))
        assert (piece.doc_id, 4 * piece.start) == (rebuilt[-1][0], len(rebuilt[-1][1]))
        rebuilt[-1][1].extend(piece.ids)
    assert sorted(
        ((doc_id, bytes(ids)) for doc_id, ids in rebuilt), key=repr
    ) == sorted(encode_rows(rows), key=repr)
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )


def test_packs_same_topic_documents_together(spark):
    topics = [
        "cat dog horse sheep goat cow",
        "red green blue pink brown grey",
        "piano violin flute drum harp horn",
    ]
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(topics[i % 3].split(), 80))) for i in range(150)]
    pieces = sort_and_check_pieces(
        pack_documents(documents(spark, rows), VOCABULARY, 1), 2048
    )
    assert len(list(groupby(piece.doc_id % 3 for piece in pieces))) < 15


@pytest.mark.parametrize(
    ("words", "last"), [(10, [320, 320, 1, 9, 9, 9, 9, 9]), (11, [320, 320, 320, 1])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, words, last):
    pieces_df = pack_documents(
        documents(spark, [(1, "a " * words)]), VOCABULARY, 1, sequence_tokens=8
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=9, sequence_tokens=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(sequence.ids, "<u4").tolist() for sequence in sequences] == [
        [320] * 8,
        last,
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), VOCABULARY, 1).count() == 0


def test_query_checksums_match_reference_tokenizer(spark, small_dir):
    expected = dict(
        encode_rows(
            load(spark, small_dir, "documents").select("doc_id", "text").collect()
        )
    )
    tokens_seen = defaultdict(int)
    for piece in sort_and_check_pieces(queries.curve_packing(spark, small_dir), 2048):
        assert (piece.start, 4 * piece.doc_tokens) == (
            tokens_seen[piece.doc_id],
            len(expected[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            expected[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        )
        tokens_seen[piece.doc_id] += piece.length
    assert tokens_seen == {doc_id: len(ids) // 4 for doc_id, ids in expected.items()}
