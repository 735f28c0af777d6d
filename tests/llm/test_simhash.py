import random

import numpy as np
import pytest

from flowsieve.llm import queries
from flowsieve.llm.pigeonring import Ring
from flowsieve.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from flowsieve.sources.tables import create_small_dataframe
from tests.llm import by_definition
from tests.llm.corpora import sort_rows, given, edge_case_docs, generate_text, table

DOCS = [
    *edge_case_docs(),
    *((100 + n, f"{generate_text(50, 900)} note {n % 40}") for n in range(150)),
]


def flip_bits(
    rng: random.Random, value: int, n_bits: int, bit_positions=range(64)
) -> int:
    return value ^ sum(2**bit for bit in rng.sample(bit_positions, n_bits))


def test_matches_reference_on_edge_case_rows_and_large_cluster(spark):
    actual = find_near_duplicates(table(spark, DOCS)).collect()
    unsigned_rows = [(row.doc_id, row.fingerprint % 2**64, *row[2:]) for row in actual]
    assert sort_rows(unsigned_rows) == sort_rows(by_definition.near_duplicates(DOCS))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = table(spark, DOCS)
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=2, max_distance=5)
    reference = zip(DOCS, by_definition.near_duplicates(DOCS, 2, 5), strict=True)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        doc for doc, row in reference if row[3]
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    fingerprints = {
        flip_bits(rng, base_fingerprint, rng.randint(2, 8), variable_bits)
        for _ in range(400)
    }
    chain = [rng.getrandbits(64)]
    for _ in range(50):
        chain.append(flip_bits(rng, chain[-1], rng.choice([3, 3, 4])))
    fingerprints = sorted(fingerprints | set(chain))
    signed_rows = np.array(fingerprints, np.uint64).view(np.int64)[:, None].tolist()
    edges_df = link_fingerprints(
        create_small_dataframe(spark, signed_rows, "fingerprint bigint"),
        3,
        bucket_size=16,
    )

    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in ((a % 2**64, b % 2**64) for a, b in edges_df.collect()):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = by_definition.connected_components(fingerprints, 3)
    assert set(map(frozenset, components.values())) == set(map(frozenset, expected))
    assert 20 < len(expected) < len(fingerprints) - 100


@pytest.mark.parametrize(
    ("max_distance", "n_segments"), [(0, 3), (3, 4), (3, 6), (5, 8)]
)
def test_pigeonring_filter_keeps_all_near_pairs_and_prunes_distant_pairs(
    max_distance, n_segments
):
    rng = random.Random(0)
    ring = Ring(max_distance, n_segments)
    near_diffs = [flip_bits(rng, 0, rng.randint(0, max_distance)) for _ in range(5000)]
    assert ring.has_viable_chain(np.array(near_diffs, np.uint64)).all()
    assert all(
        any(not mask & diff for mask in ring.bucket_masks()) for diff in near_diffs
    )
    single_segment_matches = [
        rng.getrandbits(64) & ~rng.choice(ring.segments) for _ in range(5000)
    ]
    assert (
        ring.has_viable_chain(np.array(single_segment_matches, np.uint64)).mean() < 0.01
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = by_definition.near_duplicates(
        given(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", *rest) for doc_id, fingerprint, *rest in rows
    ]
    assert sort_rows(queries.near_duplicates(spark, sample_dir)) == sort_rows(expected)
