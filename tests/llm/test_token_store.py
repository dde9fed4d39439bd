"""Test directly addressable codes, and token store round trips against the reference tokenizer."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tapeline.llm import addressable_codes as codes
from tapeline.llm import queries
from tapeline.llm.corpus import read_corpus
from tapeline.llm.token_store import TokenStore
from tapeline.llm.tokens import ID_TYPE, tokenizer_path
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

VOCABULARY = tokenizer_path(queries.STORE_VOCABULARY)


def encode_texts(texts) -> list[bytes]:
    encodings = Tokenizer.from_file(VOCABULARY).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], ID_TYPE).tobytes() for encoding in encodings]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 5) | st.integers(0, 300) | st.integers(0, 2**32 - 1), min_size=1
    )
)
def test_ids_round_trip_through_serialized_levels(values):
    ids = np.array(values, np.uint32)
    levels = [codes.Level.from_record(level.record()) for level in codes.encode(ids)]
    reversed_positions = np.arange(len(ids))[::-1]
    assert codes.decode_at(levels, reversed_positions).tolist() == values[::-1]


def test_only_large_ids_overflow_to_second_level():
    first_level, second_level = codes.encode(
        np.array([3] * 99 + [0b1011_01], np.uint32)
    )
    assert (first_level.width, second_level.width) == (2, 4)
    assert first_level.continues.rank(np.array([99, 100])).tolist() == [0, 1]
    assert second_level.chunks_at(np.array([0])).tolist() == [0b1011]


def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    TokenStore.write(docs_df, str(tmp_path), VOCABULARY, 2, block_text_bytes=600)
    store = TokenStore(spark, str(tmp_path))
    stored_rows = store.with_starts(store.documents()).orderBy("start").collect()

    doc_ids, texts = zip(*rows)
    assert [row.doc_id for row in stored_rows] == list(doc_ids)
    assert to_multiset(
        [(row.doc_id, bytes(row.ids)) for row in stored_rows]
    ) == to_multiset([*zip(doc_ids, encode_texts(texts))])
    token_counts = [row.n_tokens for row in stored_rows]
    assert [row.start for row in stored_rows] == [0, *np.cumsum(token_counts)[:-1]]
    assert store.directory().count() > 5

    token_stream = np.frombuffer(b"".join(row.ids for row in stored_rows), ID_TYPE)
    valid_positions = [*range(0, len(token_stream), 97), len(token_stream) - 1]
    lookup_rows = [
        (position,) for position in (*valid_positions, 0, -1, len(token_stream), None)
    ]
    tokens_df = store.tokens_at(spark.createDataFrame(lookup_rows, "position BIGINT"))
    assert to_multiset(tokens_df) == to_multiset(
        [(position, token_stream[position]) for position in set(valid_positions)]
    )


def test_empty_input_creates_empty_store_that_rejects_overwrite(spark, tmp_path):
    store = TokenStore.write(documents(spark, []), str(tmp_path), VOCABULARY, 2)
    assert store.with_starts(store.documents()).count() == 0
    with pytest.raises(AnalysisException):
        TokenStore.write(documents(spark, [(1, "a")]), str(tmp_path), VOCABULARY, 2)


def test_sample_data(spark, small_dir):
    doc_ids, texts = zip(
        *read_corpus(spark, small_dir, "documents")
        .sort("doc_id")["doc_id", "text"]
        .collect()
    )
    blobs = encode_texts(texts)
    token_counts = [len(blob) // 4 for blob in blobs]
    expected = zip(
        doc_ids,
        np.cumsum(token_counts) - token_counts,
        token_counts,
        map(zlib.crc32, blobs),
    )
    assert to_multiset(queries.stored_tokens(spark, small_dir)) == to_multiset(
        [*expected]
    )
