"""Test source mixing: per-source targets, block quotas, the splitting tree and shard assignment."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, random_text
from turnout.llm import mixing
from turnout.llm.mixing import mix_sources
from turnout.llm.splitting_tree import sample_hypergeometric, split_quotas


def create_docs_with_source(spark, rows):
    return create_documents_df(spark, rows, "source string")


def reference_targets(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        rate = remaining / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            s for s in sizes.keys() - capped if rate * weights[s] > 3 * sizes[s]
        }
        if not over_cap:
            return {
                s: 3.0 * sizes[s] if s in capped else rate * weights[s] for s in sizes
            }
        capped |= over_cap


@pytest.mark.parametrize(
    ("population", "marked", "draws"), [(20, 7, 10), (9, 8, 4), (900, 300, 450)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    params = (F.lit(value).cast("long") for value in (population, marked, draws))
    histogram_df = (
        spark.range(8_000).groupBy(sample_hypergeometric(*params, F.col("id"))).count()
    )
    observed = Counter(dict(histogram_df.collect()))
    for k in range(min(marked, draws) + 1):
        n_combinations = math.comb(marked, k) * math.comb(
            population - marked, draws - k
        )
        expected = 8_000 * n_combinations / math.comb(population, draws)
        assert abs(observed.pop(k, 0) - expected) <= 4.5 * math.sqrt(expected) + bool(
            n_combinations
        )
    assert not observed


@pytest.mark.parametrize(
    ("n_shards", "n_sources"), [(1, 4), (7, 4), (300, 4), (7, 900)]
)
def test_split_quotas_assigns_exact_disjoint_ranges(spark, n_shards, n_sources):
    quotas = {0: 2_000, 1: 0, 2: 700, 3: 1} | {
        source: source % 5 for source in range(4, n_sources)
    }
    ranges = split_quotas(
        create_df(spark, "source_no int, quota long", list(quotas.items())), n_shards
    )
    ranks, shard_sizes = defaultdict(list), Counter()
    for shard, source, start, count in ranges.collect():
        ranks[source] += range(start, start + count)
        shard_sizes[shard] += count
    assert all(
        sorted(ranks[source]) == list(range(quota)) for source, quota in quotas.items()
    )
    assert sorted(shard_sizes) == list(range(n_shards))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1


def test_sources_in_different_groups_are_sampled_from_one_population(spark):
    quotas = create_df(
        spark, "source_no long, quota long", [(256 * n, 6) for n in range(600)]
    )
    ranges = split_quotas(quotas, n_shards=3).collect()
    for shard in range(3):
        observed = Counter(row["count"] for row in ranges if row.shard == shard)
        observed[0] = 600 - observed.total()
        assert sum(k * n for k, n in observed.items()) == 1_200
        for k in range(7):
            probability = (
                math.comb(1_200, k) * math.comb(2_400, 6 - k) / math.comb(3_600, 6)
            )
            assert abs(observed[k] - 600 * probability) <= 4.5 * math.sqrt(
                600 * probability
            )


@pytest.mark.usefixtures("cluster_plans")
def test_mix_meets_capped_targets_and_shards_match_reported_usage(spark):
    rng = random.Random(1)
    sources = ["B"] * 6 + ["a"] * 300 + ["b"] * 80 + ["é"] * 55 + [None] * 60
    rows = [
        (n, random_text(rng, rng.randint(1, 30)), source)
        for n, source in enumerate(sources)
    ]
    settings = {"weights": (5, 2, 1), "block_words": 60, "shard_blocks": 20}
    usage = (
        mix_sources(create_docs_with_source(spark, rows), **settings).usage().collect()
    )

    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        assert row.size == len(rows[row.doc_id][1].split())
        assert row.taken in range(0, 3 * row.size + 1, row.size)
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes, {"B": 5, "a": 2, "b": 1, "é": 5, None: 2})
    assert {source for source in sizes if targets[source] == 3 * sizes[source]} == {
        "B",
        "é",
    }
    expected = [(source, sizes[source], targets[source]) for source in sources]
    assert_same_rows(
        [(row.source, row.source_size, row.target) for row in usage], expected
    )
    assert all(abs(sampled_words[source] - targets[source]) <= 15 for source in targets)

    mixed_df = mix_sources(
        create_docs_with_source(spark, rows[::-1]), **settings
    ).rows()
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    mixed_rows = mixed_df.collect()
    for row in usage:
        copies = sorted(
            (copy.shard, copy.position)
            for copy in mixed_rows
            if copy.doc_id == row.doc_id
        )
        assert row.taken == row.size * len(copies)
        assert (row.shard, row.position) == [*copies, (None, None)][0]
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert all(
        row.text == rows[row.doc_id][1] and row["a.b"] == "extra" for row in mixed_rows
    )
    for shard, size in Counter(row.shard for row in mixed_rows).items():
        assert sorted(row.position for row in mixed_rows if row.shard == shard) == list(
            range(size)
        )
        assert len({row.source for row in mixed_rows if row.shard == shard}) > 2


@pytest.mark.usefixtures("cluster_plans")
def test_sources_with_long_documents_stay_close_to_target(spark):
    lengths = {f"mixed {n}": [6_000, *[10] * 400] for n in range(6)}
    lengths |= {"nearer with": [6_000, 3_900, 100], "nearer without": [9_900, 100]}
    texts = [
        ("word " * n_words, source)
        for source, doc_lengths in lengths.items()
        for n_words in doc_lengths
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    usage = mix_sources(
        create_docs_with_source(spark, rows), (1,), share=0.3, block_words=500
    ).usage()

    sampled_words = dict(usage.groupBy("source").sum("taken").collect())
    assert sampled_words.pop("nearer with") in (3_900, 4_000)
    assert sampled_words.pop("nearer without") == 100
    assert list(sampled_words.values()) == [pytest.approx(3_000, rel=0.01)] * 6


@pytest.mark.usefixtures("cluster_plans")
def test_targets_match_reference_with_many_sources(spark):
    sizes = {f"site {n:03}": 1 + n * n % 97 for n in range(600)}
    rows = [
        (n, "word " * size, source) for n, (source, size) in enumerate(sizes.items())
    ]
    usage = (
        mix_sources(create_docs_with_source(spark, rows), (5, 2, 1), shard_blocks=200)
        .usage()
        .collect()
    )

    targets = reference_targets(sizes, dict(zip(sizes, (5, 2, 1) * 200, strict=True)))
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert all(abs(row.taken - row.target) <= row.size / 2 for row in usage)


def test_small_target_is_met_exactly_when_documents_are_tiny_relative_to_source(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_OFFERED", 20)
    rows = [(n, "word " * (7 if n % 400 else 1), "web") for n in range(4_000)]
    mix = mix_sources(create_docs_with_source(spark, rows), (1,), share=31 / 27_940)
    assert sum(len(row.text.split()) for row in mix.rows().collect()) == 31


def test_empty_documents_do_not_skew_shards(spark):
    columns = {
        "text": F.when(F.col("doc_id") < 100, "some words"),
        "source": F.lit("web"),
    }
    docs = spark.range(200_000).toDF("doc_id").withColumns(columns)
    mix = mix_sources(docs, (1,), block_words=500, shard_blocks=50)
    shard_sizes = [
        row["count"] for row in mix.rows().groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == 200_000 and max(shard_sizes) < 1.05 * 500 * 50


def test_edge_case_rows_with_weights_by_source_name(spark):
    rows = [
        (1, "a b", "kept"),
        (1, "a b", "kept"),
        (2, None, "kept"),
        (None, "word " * 100_000, "kept"),
        (3, "", "wordless"),
        (4, "word " * 100_004, "unweighted"),
    ]
    usage = mix_sources(
        create_docs_with_source(spark, rows), {"kept": 1, "wordless": 9, "absent": 9}
    ).usage()
    expected = [(1, 2, 4), (1, 2, 4), (2, 0, 0), (None, 100_000, 200_000)]
    expected += [(3, 0, 0), (4, 100_004, 0)]
    assert_same_rows(usage.select("doc_id", "size", "taken").collect(), expected)


def test_empty_input(spark):
    mix = mix_sources(create_docs_with_source(spark, []), (1,))
    assert mix.usage().isEmpty() and mix.rows().isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(create_docs_with_source(spark, []), (1, -1))
