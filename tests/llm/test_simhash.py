"""Test SimHash fingerprints, Golay keys and near-duplicate clusters against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, nulls_last, random_text
from turnout.llm import golay
from turnout.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    cluster_fingerprints,
    simhash,
)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(words):
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def components(fingerprints, max_distance=4):
    clusters = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(clusters, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in clusters[left]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


@pytest.mark.parametrize(
    ("text", "words"),
    [
        ("", []),
        (" \t\n", []),
        ("One", ["one"]),
        ("É  b\vC", ["É", "b", "c"]),
        ("a b c d e", list("abcde")),
        ("a a a a a a b\u00a0c", [*"aaaaaa", "b\u00a0c"]),
    ],
)
def test_simhash_matches_reference(text, words):
    assert simhash(text.encode()) == reference_simhash(words)


def test_golay_decoding_partitions_words_into_4096_equal_hamming_spheres():
    words = np.arange(2**23, dtype=np.int64).reshape(16, -1)
    sizes = sum(
        np.bincount(golay.get_neighbor_indices(batch)[:, 0], minlength=4096)
        for batch in words
    )
    assert set(sizes) == {1 + 23 + 253 + 1771}


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_max_distance_share_coarse_and_finer_keys(distance):
    rng = np.random.default_rng(distance)
    originals = rng.integers(-(2**63), 2**63, 4_000)
    flipped_bits = rng.random((len(originals), 64)).argsort(axis=1)[:, :distance]
    perturbed = originals ^ (1 << flipped_bits).sum(axis=1)

    def get_row_tagged_keys(fingerprints):
        coarse = golay.coarse_keys(fingerprints)
        row, column = np.nonzero(coarse != golay.NO_KEY)
        finer = golay.finer_keys(fingerprints[row], coarse[row, column])
        return (row[:, None] << 44 | finer)[finer != golay.NO_KEY]

    shared_keys = np.intersect1d(
        get_row_tagged_keys(originals), get_row_tagged_keys(perturbed)
    )
    assert len(set(shared_keys >> 44)) == len(originals)


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(("max_distance", "bucket_rows"), [(4, 1_024), (4, 4), (2, 16)])
def test_clusters_match_brute_force_including_oversized_buckets(
    spark, max_distance, bucket_rows
):
    rng = random.Random(2)

    def flip_random_bits(bits, distance):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    centre = rng.getrandbits(64)
    fingerprints = [flip_random_bits(centre, rng.randint(1, 7)) for _ in range(400)]
    for _ in range(30):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(8):
            fingerprints.append(flip_random_bits(fingerprints[-1], rng.randint(2, 5)))
    fingerprints = [to_signed_int64(bits) for bits in fingerprints]

    fingerprints_df = create_df(
        spark, "fingerprint long", [(fp,) for fp in fingerprints]
    )
    clusters = components(fingerprints, max_distance)
    expected = [
        (fp, min(cluster)) for fp, cluster in clusters.items() if fp != min(cluster)
    ]
    assert_same_rows(
        cluster_fingerprints(fingerprints_df, max_distance, bucket_rows).collect(),
        expected,
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rng = random.Random(3)
    article = random_text(rng, 600)
    long_text = random_text(rng, 200_000)
    rows = [(100 - n, f"{article} {random_text(rng, n)}") for n in range(20)]
    rows += [
        (1, None),
        (2, ""),
        (None, " "),
        (None, "alone"),
        (5, long_text),
        (6, f"{long_text} end"),
    ]
    rows += [(3, "said twice"), (3, "said twice"), (3, "same id")]

    fingerprints = [(doc_id, simhash((text or "").encode())) for doc_id, text in rows]
    clusters = components({fp for _, fp in fingerprints})
    component_ids = {
        fp: min(
            (doc_id for doc_id, doc_fp in fingerprints if doc_fp in cluster),
            key=nulls_last,
        )
        for fp, cluster in clusters.items()
    }
    assert component_ids[fingerprints[0][1]] < 100

    docs = create_documents_df(spark, rows)
    result_df = find_near_duplicates(docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        result_df.collect(),
        [(doc_id, fp, component_ids[fp]) for doc_id, fp in fingerprints],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (component_ids[fp],) for fp, cluster in clusters.items() if fp == min(cluster)
    ]
    assert_same_rows(deduplicated_df.select("doc_id").collect(), expected)


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_rejects_max_distance_above_supported_limit(spark):
    with pytest.raises(ValueError, match="0 to 4"):
        cluster_fingerprints(create_df(spark, "fingerprint long", []), max_distance=5)
