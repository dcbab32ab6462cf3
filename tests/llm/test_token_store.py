import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import queries, recipe
from orderloom.llm.corpus import load
from orderloom.llm.token_store import TokenStore
from orderloom.llm.tokens import get_tokenizer_path
from orderloom.llm.wavelet import WaveletMatrix
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, nulls_first, generate_text

VOCABULARY = get_tokenizer_path(recipe.STORE_VOCABULARY)
ROWS = [*EDGE_CASE_ROWS, *((i, generate_text(i, 200)) for i in range(40, 0, -1))]


def encode_texts(texts):
    encodings = Tokenizer.from_file(VOCABULARY).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]


@settings(max_examples=60, deadline=None)
@given(
    st.sampled_from([0, 1, 63, 511, 512, 513, 3000]),
    st.sampled_from([0, 1, 5, 256, 50256, 2**32 - 1]),
)
def test_wavelet_matrix_queries_match_plain_array(length, max_id):
    ids = np.random.default_rng(length).integers(
        0, max_id, length, np.uint32, endpoint=True
    )
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {0, max_id, 2 * max_id + 2, *ids[:3].tolist()}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token, length // 3, length // 2) == np.sum(
            ids[length // 3 : length // 2] == token
        )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "store"
    TokenStore.write(
        documents(spark, ROWS), str(path), VOCABULARY, end_id=0, shard_tokens=4000
    )
    assert len(list(path.glob("shards/*.parquet"))) > 5
    return TokenStore(spark, str(path))


def test_documents_round_trip_in_doc_id_order(store):
    stored_docs = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in stored_docs] == sorted(
        (row[0] for row in ROWS), key=nulls_first
    )
    assert [row.start for row in stored_docs] == [
        0,
        *accumulate(row.n_tokens for row in stored_docs),
    ][:-1]
    expected = [
        (doc_id, ids.tobytes())
        for (doc_id, _), ids in zip(ROWS, encode_texts(text for _, text in ROWS))
    ]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in stored_docs], expected)


def test_reads_counts_and_locates_tokens_across_shards(store):
    stored_docs = store.documents().orderBy("start").collect()
    token_stream = np.frombuffer(b"".join(row.ids for row in stored_docs), "<u4")
    assert_same_rows(
        store.tokens_between(3000, 9000),
        [(pos, token_stream[pos].item()) for pos in range(3000, 9000)],
    )
    assert store.tokens_between(len(token_stream), len(token_stream) + 5).count() == 0
    tokens = [0, 266, 70_000]
    assert_same_rows(
        store.counts(tokens),
        [(token, int(np.sum(token_stream == token))) for token in tokens],
    )
    eos_positions = [
        (row.doc_id, row.n_tokens - 1, row.start + row.n_tokens - 1)
        for row in stored_docs
    ]
    assert_same_rows(store.occurrences(0), eos_positions)


def test_empty_input_creates_empty_store(spark, tmp_path):
    assert (
        TokenStore.write(documents(spark, []), f"{tmp_path}/store", VOCABULARY, 0)
        .documents()
        .count()
        == 0
    )


def test_query_matches_reference_tokenizer(spark, small_dir):
    rows = load(spark, small_dir, "documents").orderBy("doc_id").collect()
    encoded_docs = encode_texts(row.text for row in rows)
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]
    assert_same_rows(queries.token_store(spark, small_dir), expected)
