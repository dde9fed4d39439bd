"""Detect benchmark contamination in training documents using an FM-index per training shard.

Each task indexes its documents one shard at a time, runs a backward search for every benchmark
window, locates the occurrences and merges them into removal spans. The corpus is never shuffled,
and words are not hashed, so every match is exact. A passage shared by thousands of documents maps
to a single index range and is searched only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm import ragged, spans
from tapeline.llm.corpus import sanitize_text
from tapeline.llm.fm_index import FMIndex
from tapeline.llm.staging import stage
from tapeline.llm.words import NOT_ALPHANUMERIC, Words
from tapeline.llm.workers import make_column_udf
from tapeline.operators.ordering import OrderedScan, total

_FINDINGS_TYPE = (
    f"STRUCT<n_words: BIGINT, item_ids: ARRAY<STRING>, word_spans: {spans.SPANS_TYPE}, "
    f"spans: {spans.SPANS_TYPE}>"
)
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class ContaminationPolicy:
    """Contamination thresholds and search tuning parameters.

    A document is contaminated if at least one in ``words_per_hit`` of its words is matched. The
    benchmark is broadcast in blocks of at most ``block_bytes`` plus one item.
    """

    window_words: int = 13
    words_per_hit: int = 20
    sample_every: int = 16
    block_bytes: int = 16 * 1024 * 1024


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    policy: ContaminationPolicy = ContaminationPolicy(),
) -> DataFrame:
    """Check each row of ``documents`` for overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of an item, or all words of a shorter item. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window), the sorted matching
    ``item_ids``, the merged removal ``spans`` in code points, and ``contaminated``.

    Null and empty texts have no words: such documents are clean, and such items match nothing. An
    item with a null id can match but is not listed; duplicate items are listed once. Each input row
    produces one output row, regardless of its id or length. If the benchmark is empty, all rows are
    clean. Other columns are ignored.
    """
    matches = documents.select(
        F.col("doc_id").cast("long"),
        _find_benchmark_matches(benchmark, policy).alias("found"),
    )
    return matches.select(
        "doc_id",
        "found.n_words",
        spans.total_length(F.col("found.word_spans")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.array_compact("found.item_ids"))).alias(
            "item_ids"
        ),
        "found.spans",
        _is_contaminated(F.col("found"), policy).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    policy: ContaminationPolicy = ContaminationPolicy(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving all columns unchanged."""
    return documents.filter(
        ~_is_contaminated(_find_benchmark_matches(benchmark, policy), policy)
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    policy: ContaminationPolicy = ContaminationPolicy(),
) -> DataFrame:
    """Remove matched spans from ``text``, keeping all rows and columns. Null text stays null."""
    matched_spans = _find_benchmark_matches(benchmark, policy)["spans"]
    cleaned_text = spans.replace(sanitize_text(), matched_spans, "")
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), cleaned_text))


def _is_contaminated(findings: Column, policy: ContaminationPolicy) -> Column:
    n_hit = spans.total_length(findings["word_spans"])
    return (n_hit > 0) & (policy.words_per_hit * n_hit >= findings["n_words"])


def _find_benchmark_matches(
    benchmark: DataFrame, policy: ContaminationPolicy
) -> Column:
    """Match ``text`` against all benchmark blocks and return a ``_FINDINGS_TYPE`` column."""
    spark = benchmark.sparkSession
    blocks = [
        spark.sparkContext.broadcast(_BenchmarkWindows.of(items, policy.window_words))
        for items in _iter_benchmark_blocks(benchmark, policy.block_bytes)
    ]
    search = partial(_search_shard, blocks=blocks, sample_every=policy.sample_every)
    return make_column_udf(spark, search, _FINDINGS_TYPE)(sanitize_text())


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the items in one or more size-bounded blocks, deduplicating before any split."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    )
    item_bytes = F.octet_length("text") + F.zeroifnull(F.octet_length("item_id")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    distinct_items = stage(
        items.distinct().withColumn("digest", F.xxhash64("item_id", "text"))
    )
    scan = OrderedScan.of(distinct_items, ["digest"])
    with_offsets = stage(scan.annotate(distinct_items, {"before": total(item_bytes)}))
    for start in range(0, total_bytes, block_bytes):
        yield with_offsets.filter(
            F.col("before").between(start, start + block_bytes - 1)
        ).toArrow()


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The word windows of a benchmark block, as ranges of ``codes`` that index ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkWindows:
        words = _words(items["text"].combine_chunks())
        codes, vocabulary = words.coded()
        lengths = np.minimum(words.counts, window_words)
        window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = ragged.concat_ranges(words.bounds[:-1], window_counts)
        item_indices = ragged.parent_indices(ragged.bounds_of(window_counts))
        item_ids = items["item_id"].combine_chunks()
        return cls(
            vocabulary, codes, starts, lengths[item_indices], item_indices, item_ids
        )


class _IndexedShard:
    """The tokenized ``words`` of a shard of documents, with an FM-index over them."""

    def __init__(self, texts: pa.Array, sample_every: int):
        self.words = _words(texts)
        codes, self._vocabulary = self.words.coded()
        symbols = np.insert(
            codes + _FIRST_WORD, self.words.bounds[1:], _END_OF_DOCUMENT
        )
        self._index = FMIndex(symbols, sample_every)

    def search(self, block: _BenchmarkWindows) -> tuple[np.ndarray, pa.Table]:
        """Return a mask of matched words and the matching (``document``, ``item_id``) pairs."""
        lookup = pc.add(
            pc.index_in(block.vocabulary, self._vocabulary), _FIRST_WORD
        ).fill_null(-1)
        symbols = lookup.to_numpy()[block.codes]
        first_rows, counts = self._index.search(symbols, block.starts, block.lengths)

        # Identical phrases share an index range, so deduplicate them to locate each only once.
        matched = np.flatnonzero(counts)
        phrases = np.stack(
            [first_rows[matched], counts[matched], block.lengths[matched]]
        )
        (first_rows, counts, lengths), window_phrase_ids = np.unique(
            phrases, axis=1, return_inverse=True
        )
        hit_phrase_ids = ragged.parent_indices(ragged.bounds_of(counts))
        positions = self._index.locate(ragged.concat_ranges(first_rows, counts))
        bounds = self.words.bounds
        doc_indices = ragged.parent_index_at(bounds + np.arange(len(bounds)), positions)
        starts = positions - doc_indices
        is_hit = ragged.coverage_mask(
            len(self.words), starts, starts + lengths[hit_phrase_ids]
        )

        phrase_docs = _deduplicate(
            pa.table({"phrase": hit_phrase_ids, "document": doc_indices})
        )
        phrase_items = pa.table(
            {"phrase": window_phrase_ids.ravel(), "item": block.items[matched]}
        )
        pairs = phrase_docs.join(
            _deduplicate(phrase_items), "phrase", use_threads=False
        )
        pairs = _deduplicate(pairs.drop_columns("phrase"))
        return is_hit, pairs.append_column(
            "item_id", block.item_ids.take(pairs["item"].to_numpy())
        )


def _deduplicate(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _search_shard(
    texts: pa.Array, blocks: Sequence[Broadcast], sample_every: int
) -> pa.Array:
    """Index one shard and search it for each block of benchmark windows in turn."""
    shard = _IndexedShard(texts, sample_every)
    is_hit = np.zeros(len(shard.words), bool)
    match_tables = []
    for block in blocks:
        block_hit_mask, block_matches = shard.search(block.value)
        is_hit |= block_hit_mask
        match_tables.append(block_matches)
    matches = pa.concat_tables(match_tables).sort_by("document")
    bounds = np.searchsorted(matches["document"].to_numpy(), np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays(
        [
            pa.array(shard.words.counts),
            ragged.to_lists(matches["item_id"].combine_chunks(), bounds),
            *_removal_spans(texts, shard.words, is_hit),
        ],
        ["n_words", "item_ids", "word_spans", "spans"],
    )


def _removal_spans(
    texts: pa.Array, words: Words, is_hit: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return each text's spans of matched words, as word offsets and as code point offsets."""
    starts, ends = ragged.find_runs(is_hit, words.bounds)
    doc_idx = ragged.parent_index_at(words.bounds, starts)
    bounds = np.searchsorted(starts, words.bounds)
    data, byte_bounds = ragged.from_bytes(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [byte_bounds[doc_idx], words.starts[starts], words.ends[ends - 1]]
    )
    doc_starts, char_starts, char_ends = byte_offsets - np.searchsorted(
        continuations, byte_offsets
    )
    return (
        spans.to_arrow(
            starts - words.bounds[doc_idx], ends - words.bounds[doc_idx], bounds
        ),
        spans.to_arrow(char_starts - doc_starts, char_ends - doc_starts, bounds),
    )
