"""Test the pipeline stages end to end on injected cases, edge cases and empty input."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tapeline.llm import queries
from tapeline.llm.corpus import SCHEMAS
from tapeline.llm.staging import stage
from tapeline.llm.tokens import ID_TYPE, tokenizer_path
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# The toxic term, benchmark item and password are synthetic test data.
BENCHMARK_ITEM = generate_text(900, 20)
CLEAN_DOCS = {n: generate_text(1000 + n, 60) for n in range(100, 220)}
TOXIC_DOCS = {
    n: f"{generate_text(1000 + n, 30)} blockhead {generate_text(2000 + n, 30)}"
    for n in range(220, 260)
}
INJECTED_DOCS = {
    300: generate_text(50, 2000),
    301: f"{generate_text(50, 2000)} ONE more",
    302: CLEAN_DOCS[100],
    303: f"{generate_text(303, 40)} {BENCHMARK_ITEM}",
    304: f"{generate_text(304, 40)} password=made-up-for-tests",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS]
    documents(spark, (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()).write.parquet(
        f"{data_dir}/documents"
    )
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(f"{data_dir}/labels")
    spark.createDataFrame([(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{data_dir}/benchmark"
    )
    return str(data_dir)


def test_packed_tokens_decode_to_clean_documents(spark, corpus_dir):
    tokens_by_doc = defaultdict(list)
    for row in corpus_pipeline.run(spark, corpus_dir).orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, ID_TYPE).tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_VOCABULARY))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {
        300: INJECTED_DOCS[300],
        304: f"{generate_text(304, 40)} password=[REDACTED]",
    }


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(make_edge_case_rows(), (None, -5, 2, 3, 4, 5, 7, 8, 8, 9, 10, 2**62)), ([], ())],
)
def test_all_stages_handle_edge_cases_and_empty_input(spark, corpus_dir, rows, kept):
    docs_df = input_df = with_conflicting_columns(documents(spark, rows))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, apply_filter in filters:
        docs_df = stage(apply_filter(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
    assert to_multiset(
        pack(spark, docs_df, corpus_dir).filter("piece = 0"), "doc_id"
    ) == to_multiset([(n,) for n in kept])
