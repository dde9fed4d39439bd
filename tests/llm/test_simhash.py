"""Test SimHash fingerprints, pigeonhole bucketing and connected components against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tapeline.llm import components, queries, simhash
from tapeline.llm.corpus import read_corpus
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance) -> dict[int, frozenset]:
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_components(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups([fingerprint for _, fingerprint in fingerprints], 2)
    for doc_id, fp in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in groups[fp] and other_id is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(2, 512), (2, 24), (3, 64)])
def test_splitting_oversized_buckets_preserves_connectivity(
    spark, max_distance, bucket_size
):
    rng = random.Random(1)
    fingerprints = set()
    for base_fp in (rng.getrandbits(64), 0):
        noisy_bits = [63, *rng.sample(range(63), 17)]
        for _ in range(250):
            flipped = base_fp ^ sum(
                1 << bit for bit in rng.sample(noisy_bits, rng.randint(0, 9))
            )
            fingerprints.add(flipped - (flipped >> 63 << 64))
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint BIGINT"
    )
    edges_df = simhash.find_near_duplicate_edges(
        fingerprints_df,
        simhash.SimHash(max_distance=max_distance, bucket_size=bucket_size),
    )
    groups = reference_groups(fingerprints, max_distance)
    assert len(set(groups.values())) > 10
    expected = [(fp, min(group)) for fp, group in groups.items() if fp != min(group)]
    assert to_multiset(components.connected_components(edges_df)) == to_multiset(
        expected
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
    ]
    roots_df = components.connected_components(
        spark.createDataFrame(edges, components.EDGE_SCHEMA)
    )
    expected = [(node, 0) for node in range(1, 24)] + [
        (node, 100) for node in [*range(101, 300), 999]
    ]
    assert to_multiset(roots_df) == to_multiset(expected)


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (50, generate_text(50, 2000)),
        (49, f"{generate_text(50, 2000)} ONE more"),
        (51, "TWO\twords"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = simhash.find_near_duplicates(docs_df).collect()
    expected = [*reference_components(rows)]
    assert to_multiset(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual]
    ) == to_multiset(expected)

    deduplicated_df = simhash.deduplicate_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        [(n,) for n in (None, -5, 2, 3, 4, 5, 7, 8, 8, 9, 10, 49, 2**62)]
    )


def test_empty_input(spark):
    assert simhash.deduplicate_documents(documents(spark, [])).count() == 0


def test_sample_data(spark, small_dir):
    rows = read_corpus(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in reference_components(rows)
    ]
    assert to_multiset(queries.near_duplicate_groups(spark, small_dir)) == to_multiset(
        expected
    )
