"""Test that per-word tokenization produces the same token IDs as full-text tokenization."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tapeline.llm.queries import PACKING_VOCABULARY, STORE_VOCABULARY
from tapeline.llm.tokens import Encoder, tokenizer_path
from tapeline.llm.workers import WordCache

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\u0085\u00a0\u1680\u2003\u2028\u3000\u0301.,!?#'\"<|>19éΣİ😀",
    *[
        "  ",
        "\n\n",
        "word",
        "It",
        "'s",
        "'ll",
        "...",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, STORE_VOCABULARY])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.by_word
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:end].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_falls_back_to_full_text_for_context_dependent_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.by_word
    assert (
        encoder.encode(pa.array(["a,\nb"]))[0].tolist() == tokenizer.encode("a,\nb").ids
    )


@pytest.mark.parametrize(("max_bytes", "computed"), [(10_000, 3), (0, 4)])
def test_word_cache_returns_same_values_regardless_of_capacity(max_bytes, computed):
    cache_misses = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, max_bytes)
    assert cache(pa.array(["a", "bb", "a"], pa.large_string())).to_pylist() == [1, 2, 1]
    assert cache(pa.array(["ccc", "bb"], pa.large_string())).to_pylist() == [3, 2]
    assert len(cache_misses) == computed
