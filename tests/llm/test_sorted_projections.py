"""Test clusters and link counts of synthetic embeddings against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpora import create_embeddings_df
from turnout.llm import sorted_projections
from turnout.llm.link_counts import count_links
from turnout.llm.sorted_projections import (
    SearchConfig,
    drop_near_vectors,
    find_near_vectors,
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_randomly(rng, vectors, cosine):
    """Return randomly rotated unit vectors with the given cosine similarity to the originals."""
    vectors, noise = l2_normalize(vectors), rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def build_adjacency_matrix(vectors):
    return l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9


def reference_connected_components(adjacency):
    roots = np.arange(len(adjacency))
    while (
        roots != (next_roots := np.where(adjacency, roots, len(roots)).min(axis=1))
    ).any():
        roots = next_roots
    return roots


def expected_decisions(adjacency, roots):
    n_links = (adjacency & (roots[:, None] == roots)).sum(axis=1) - 1
    return [
        (n, *fields, n == fields[1])
        for n, fields in enumerate(zip(n_links.tolist(), roots.tolist()))
    ]


def create_indexed_embeddings_df(spark, vectors):
    return create_embeddings_df(spark, list(enumerate(vectors.tolist())))


@pytest.mark.usefixtures("cluster_plans")
def test_clusters_much_larger_than_window_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((300, 32))
    dense_cluster = rotate_randomly(
        rng, np.tile(base_vectors[0], (400, 1)), rng.uniform(0.95, 1, (400, 1))
    )
    chain = [base_vectors[1]]
    for _ in range(12):
        chain.append(rotate_randomly(rng, chain[-1], 0.905))
    borderline = [
        rotate_randomly(rng, base_vectors[2:40], 0.9001),
        rotate_randomly(rng, base_vectors[40:80], 0.8999),
    ]
    duplicates = [np.tile(base_vectors[2], (200, 1)), 5 * base_vectors[80:90]]
    vectors = rng.permutation(
        np.vstack([base_vectors, dense_cluster, chain[1:], *borderline, *duplicates])
    )

    result_df = find_near_vectors(
        create_indexed_embeddings_df(spark, vectors), SearchConfig(window=32)
    )
    adjacency = build_adjacency_matrix(vectors)
    assert_same_rows(
        result_df.collect(),
        expected_decisions(adjacency, reference_connected_components(adjacency)),
    )


def test_each_pass_compares_exactly_the_pairs_within_its_sorted_window(
    spark, monkeypatch
):
    monkeypatch.setattr(sorted_projections, "_WAVE_BYTES", 1)
    rng = np.random.default_rng(2)
    config = SearchConfig(window=2, miss_rate=0.6)
    base_vectors = rng.standard_normal((200, 16))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_randomly(rng, base_vectors, 0.91),
            rotate_randomly(rng, base_vectors, 0.93),
        ]
    )
    assert config.n_passes(len(vectors)) == 2

    ranks_by_pass = [
        config.keys(vectors, pass_no).argsort().argsort() for pass_no in range(2)
    ]
    candidate_mask = np.any(
        [abs(ranks[:, None] - ranks) <= 2 for ranks in ranks_by_pass], axis=0
    )
    adjacency = build_adjacency_matrix(vectors)
    roots = reference_connected_components(adjacency & candidate_mask)
    assert 200 < len(set(roots)) < 600
    result_df = find_near_vectors(create_indexed_embeddings_df(spark, vectors), config)
    assert_same_rows(result_df.collect(), expected_decisions(adjacency, roots))


@pytest.mark.parametrize("lean", [0.0, 1.0], ids=["all directions", "leaning one way"])
def test_recall_at_threshold_meets_configured_miss_rate(spark, lean):
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((2_000, 64)) + lean
    vectors = np.vstack([base_vectors, rotate_randomly(rng, base_vectors, 0.9001)])
    result_df = find_near_vectors(
        create_indexed_embeddings_df(spark, vectors),
        SearchConfig(window=16, miss_rate=0.01),
    )
    n_links = result_df.groupBy().sum("n_links").first()[0]
    assert 0.99 <= n_links / (build_adjacency_matrix(vectors).sum() - len(vectors)) <= 1


@pytest.mark.parametrize("length", [48, 1_536])
def test_borderline_pairs_are_compared_in_double_precision(spark, length):
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((200, length))
    borderline = rotate_randomly(
        rng, base_vectors, 0.9 + np.repeat([[1e-12], [-1e-12]], 100, axis=0)
    )
    deduplicated_df = drop_near_vectors(
        create_indexed_embeddings_df(spark, np.vstack([base_vectors, borderline]))
    )
    assert sorted(row.vec_id for row in deduplicated_df.collect()) == [
        *range(200),
        *range(300, 400),
    ]


@pytest.mark.usefixtures("cluster_plans")
def test_core_and_tiled_link_counts_match_brute_force(spark):
    rng = np.random.default_rng(4)
    # Clusters: core points only, peripheral points only, both, a small cluster and a singleton.
    cluster_specs = [
        (60, 0.99, 1),
        (60, 0.9, 0.96),
        (150, 0.93, 1),
        (3, 0.9, 1),
        (1, 1, 1),
    ]
    roots = np.repeat(
        np.arange(len(cluster_specs)), [size for size, _, _ in cluster_specs]
    )
    cosines = np.concatenate(
        [rng.uniform(low, high, (size, 1)) for size, low, high in cluster_specs]
    )
    vectors = rotate_randomly(
        rng, rng.standard_normal((len(cluster_specs), 8))[roots], cosines
    )
    copies = rng.integers(1, 4, len(roots))

    rows = list(
        zip(range(len(roots)), roots.tolist(), copies.tolist(), vectors.tolist())
    )
    points_df = create_df(
        spark, "node long, root long, copies long, embedding array<double>", rows
    )
    expected = (
        build_adjacency_matrix(vectors) & (roots[:, None] == roots)
    ) @ copies - 1
    assert_same_rows(
        count_links(points_df, 0.9, lane_rows=20).collect(),
        enumerate(expected.tolist()),
    )


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_embeddings * 2))
    expected = [(n, 0, n, True) for n, _ in rows]
    # A cosine of exactly 0.9, mismatched dimensions, extreme magnitudes, a duplicate row and a null id.
    rows += [
        (20, [1.0, 3.0, 0.0]),
        (21, [0.0, 3.0, 1.0]),
        (22, [1.0, 3.0]),
        (23, [1.0] * 5_000),
    ]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]
    rows += [(30, [-1e300, 1e299]), (30, [-1e300, 1e299]), (None, [-1e-300, 0.0])]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]

    embeddings_df = create_embeddings_df(spark, rows)
    assert_same_rows(find_near_vectors(embeddings_df).collect(), expected)
    deduplicated_df = drop_near_vectors(embeddings_df)
    assert deduplicated_df.dtypes == embeddings_df.dtypes
    assert sorted(row.vec_id for row in deduplicated_df.collect()) == [
        *range(12),
        20,
        22,
        23,
        30,
    ]


def test_empty_input(spark):
    assert find_near_vectors(create_embeddings_df(spark, [], "float")).isEmpty()


@pytest.mark.parametrize("setting", [{"threshold": 0}, {"window": 0}, {"miss_rate": 1}])
def test_rejects_invalid_search_config(setting):
    with pytest.raises(ValueError, match="search"):
        SearchConfig(**setting)
