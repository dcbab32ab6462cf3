from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from orderloom.llm import recipe
from orderloom.llm.tokens import CachingEncoder, get_tokenizer_path

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00.,'!1aBsé語😀ΣİÂ\u0301\u00a0\u0085\u2003\u3000\u1680",
    "  ",
    " the",
    "'ll",
    " <|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=30),
    max_size=8,
)


@cache
def encoders(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return CachingEncoder(tokenizer_json, capacity=40), Tokenizer.from_str(
        tokenizer_json
    )


@pytest.mark.parametrize("name", [recipe.PACKING_VOCABULARY, recipe.STORE_VOCABULARY])
@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    assert encoder.may_cut
    rows = encoder.encode(pa.array(texts, pa.string()), end_id=7).rows()
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [row.tolist() for row in rows] == expected


def test_encodes_full_text_when_tokenizer_does_not_support_splitting():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(recipe.STORE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = CachingEncoder(tokenizer.to_str())
    assert not encoder.may_cut
    assert encoder.encode(
        pa.array(["one, two"]), 0
    ).values.tolist() == tokenizer.encode("one, two").ids + [0]
