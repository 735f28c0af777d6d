import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsieve.llm import cover_tree, queries
from flowsieve.llm.cover_levels import build_levels
from flowsieve.llm.cover_tree import (
    CoverTree,
    Directions,
    build_tree,
    greedy_cover,
    cosine_to_distance,
    may_touch,
    next_level_radius,
    threshold_pairs,
)
from flowsieve.llm.embedding_dedup import find_similar_embeddings
from flowsieve.sources.tables import create_small_dataframe
from tests.llm import by_definition
from tests.llm.corpora import sort_rows, given


def generate_clustered_vectors(
    seed: int, n_points: int, n_clusters: int, noise: float, n_dims: int = 16
):
    """Generate synthetic vectors at a distance of about `noise` from random unit vectors."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(n_clusters, n_dims))
    centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    offsets = rng.normal(size=(n_points, n_dims)) * noise / math.sqrt(n_dims)
    return (centers[np.arange(n_points) % n_clusters] + offsets).tolist()


def build_cover_tree(vectors) -> CoverTree:
    points = Directions.of(pa.array(vectors))
    order, nodes = build_tree(points)
    return CoverTree(points[order], nodes)


def embeddings(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    extra_columns = {
        name: F.lit("extra")
        for name in ("row", "_row", "vector", "node", "size", "kept")
    }
    return df.repartition(3).withColumns(extra_columns)


def check(spark, rows, min_cosine=0.98, **options):
    actual = sort_rows(
        find_similar_embeddings(
            embeddings(spark, rows), min_cosine=min_cosine, **options
        )
    )
    assert actual == sort_rows(by_definition.similar_embeddings(rows, min_cosine))
    return actual


def test_levels_satisfy_nesting_covering_and_separation_invariants():
    tree = build_cover_tree(generate_clustered_vectors(0, 900, 5, 0.5, n_dims=3))
    for node in tree.nodes[tree.nodes["size"] > 16]:
        children, radius = tree.children(np.array([node])), next_level_radius(
            node["radius"]
        )
        centers = tree.points[children["first"]]
        distances = cosine_to_distance(centers.cosines(centers))[
            np.triu_indices(len(centers), 1)
        ]
        assert (
            children["first"][0] == node["first"]
            and children["size"].sum() == node["size"]
        )
        assert children["radius"].max() <= radius < distances.min()
        assert all(
            next_level_radius(child_radius) <= radius / 2
            for child_radius in children["radius"]
        )


@settings(deadline=None, database=None, max_examples=40)
@for_all(
    st.integers(0, 999),
    st.sampled_from([0, 1e-9, 0.01, 0.15, 1]),
    st.sampled_from([1, 2, 3, 24]),
    st.sampled_from([0.3, 0.98, 0.9999]),
)
def test_traversal_matches_brute_force_pairs(seed, noise, n_dims, min_cosine):
    vectors = generate_clustered_vectors(seed, 260, 1 + seed % 9, noise, n_dims)
    left_tree = build_cover_tree(vectors[: 1 + seed % 200])
    right_tree = build_cover_tree(vectors[100:])
    expected = left_tree.points.cosines(right_tree.points) >= min_cosine
    assert (threshold_pairs(left_tree, right_tree, min_cosine) == expected).all()


def count_links_and_comparisons(
    left_tree: CoverTree, right_tree: CoverTree
) -> tuple[int, int, int]:
    """Count the matching pairs, bound checks and exact cosine comparisons between two trees."""
    with (
        patch.object(cover_tree, "may_touch", side_effect=may_touch) as bound_spy,
        patch.object(
            Directions, "cosines", autospec=True, side_effect=Directions.cosines
        ) as cosine_spy,
    ):
        n_matches = threshold_pairs(left_tree, right_tree, 0.98).sum()
    call_lists = bound_spy.call_args_list, cosine_spy.call_args_list
    return n_matches, *(
        sum(len(a) * len(b) for (a, b), _ in calls) for calls in call_lists
    )


def test_traversal_prunes_most_pairs_of_clustered_points():
    tree = build_cover_tree(generate_clustered_vectors(1, 2000, 40, 0.05))
    n_matches, n_bound_checks, n_exact_checks = count_links_and_comparisons(tree, tree)
    assert n_matches == 40 * 50**2
    assert n_exact_checks <= n_bound_checks < 2000**2 / 100


def test_bound_check_alone_prunes_uniformly_distributed_points():
    vectors = generate_clustered_vectors(2, 2000, 2000, 0, n_dims=64)
    n_matches, n_bound_checks, n_exact_checks = count_links_and_comparisons(
        build_cover_tree(vectors[::2]), build_cover_tree(vectors[1::2])
    )
    assert (n_matches, n_exact_checks) == (0, 0) and n_bound_checks < 1.1 * 1000**2


@pytest.mark.parametrize("n_dims", [2, 64, 1536])
@pytest.mark.parametrize("min_cosine", [0.01, 0.98, 1 - 1e-9])
def test_float32_rounding_does_not_misclassify_pairs_near_threshold(n_dims, min_cosine):
    vectors, orthogonal = (
        np.array(generate_clustered_vectors(seed, 300, 300, 0, n_dims))
        for seed in (0, 1)
    )
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = min_cosine + np.resize([1e-11, -1e-11], (300, 1))
    rotated = vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)
    left_tree = build_cover_tree(vectors.tolist())
    right_tree = build_cover_tree(rotated.tolist())
    is_match = threshold_pairs(left_tree, right_tree, min_cosine)
    assert (
        is_match == (left_tree.points.cosines(right_tree.points) >= min_cosine)
    ).all()
    assert is_match.sum() >= 150


@pytest.mark.parametrize("radius", [1, 0.25, 2**-6])
def test_assigns_each_point_to_first_covering_center(radius):
    points = Directions.of(
        pa.array(generate_clustered_vectors(6, 700, 90, 0.2, n_dims=4))
    )
    is_near, centers, expected = (
        cosine_to_distance(points.cosines(points)) <= radius,
        [],
        [],
    )
    for point in range(len(points)):
        expected.append(
            next((center for center in centers if is_near[center, point]), point)
        )
        centers += [point] if expected[-1] == point else []
    assert greedy_cover(points, radius).tolist() == expected


def test_upper_levels_prune_distant_pairs_and_match_compact_nodes_in_bulk(spark):
    near_axes = np.random.default_rng(2).normal(np.eye(16)[np.arange(1200) % 12], 0.005)
    rows = [("16:0", n, 1, vector) for n, vector in enumerate(near_axes.tolist())]
    points_df = create_small_dataframe(
        spark, rows, "node string, point long, weight long, vector array<double>"
    )
    levels = build_levels(points_df, reach=0.2, leaf_size=50, sample_size=300)
    assert sort_rows(levels.nodes.rows.select("size")) == [(100,)] * 12
    assert sort_rows(levels.pairs.selectExpr("a = b", "whole")) == [(True, True)] * 12


def test_edge_cases_and_similarity_equal_to_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [math.inf] * 2,
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [3.0, 4.0], 1),
        (2, [4.0, 3.0], 1),
        (3, [40.0, 30.0], 1),
        (4, [4.0, 3.0, 0.0], 1),
    ]
    rows += [
        (5, [3.0, 4.0], 2),
        (6, [3.0, 4.0], None),
        (7, [3.0, 4.0], None),
        (8, [-3.0, -4.0], 1),
    ]
    rows += [
        (9, [1.0, 0.0], 3),
        (9, [1.0, -0.0], 3),
        (None, [1.0, 0.0], 3),
        (None, None, None),
    ]
    actual = check(spark, rows, min_cosine=0.96)
    assert {(1, 2, 1, True), (3, 2, 1, False), (None, 2, 9, False)} <= set(actual)


def test_huge_and_tiny_vectors_keep_their_direction(spark):
    rows = [(1, [1e300, 1e300], 0), (2, [1e-320, 1e-320], 0), (3, [1e300, -1e300], 0)]
    result_df = find_similar_embeddings(embeddings(spark, rows))
    assert sort_rows(result_df) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_skewed_label_with_many_duplicates_compact_clusters_and_chains(spark):
    arc = [[math.cos(step / 8), math.sin(step / 8)] + [0.0] * 14 for step in range(40)]
    vectors = (
        generate_clustered_vectors(3, 400, 4, 0.14)
        + generate_clustered_vectors(4, 300, 2, 0.01)
        + generate_clustered_vectors(5, 150, 150, 0)
        + arc
    )
    vectors += [vectors[0]] * 450 + [[n * x for x in vectors[1]] for n in range(2, 90)]
    rows = [
        (7 * n % 1999, vector, int(n % 10 == 0)) for n, vector in enumerate(vectors)
    ]
    check(spark, rows, leaf_size=60, sample_size=100)


def test_merges_adjacent_compact_clusters(spark):
    rng = np.random.default_rng(0)
    angles = np.repeat([0, 0.15, 0.3, 1], 40) + rng.uniform(0, 0.01, 160)
    rows = [
        (n, [math.cos(angle), math.sin(angle)], 0) for n, angle in enumerate(angles)
    ]
    actual = check(spark, rows + rows[:5], leaf_size=10)
    assert {row[2] for row in actual} == {0, 120}


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert check(spark, []) == []
    with pytest.raises(ValueError, match="cosine"):
        find_similar_embeddings(embeddings(spark, []), min_cosine=1.5)


def test_query_on_sample_data(spark, sample_dir):
    rows = given(sample_dir, "embeddings", "vec_id", "embedding", "label")
    result_df = queries.similar_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert sort_rows(result_df) == sort_rows(by_definition.similar_embeddings(rows))
