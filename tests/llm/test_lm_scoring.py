"""Test the HMM against brute-force path enumeration and scores against a unigram reference."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import session_settings
from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, random_text
from turnout.llm import hmm, lm_scoring
from turnout.llm.lm_scoring import score_documents

SEQUENCES = [
    np.array(symbols, hmm.SYMBOL_DTYPE)
    for symbols in ([2], [0, 3, 3, 1, 2], [1, 0], [3, 1])
]


@pytest.fixture(
    params=[(2**18, 2**12), (3, 2**12), (2**18, 2), (3, 1)],
    ids=["one segment", "many segments", "many stretches", "many of both"],
)
def model(request, monkeypatch):
    monkeypatch.setattr(hmm, "_SEGMENT_SYMBOLS", request.param[0])
    monkeypatch.setattr(hmm, "_STRETCH_SYMBOLS", request.param[1])
    dirichlet = np.random.default_rng(1).dirichlet
    return hmm.HmmParams(
        dirichlet([1] * 3), dirichlet([1] * 3, size=3), dirichlet([1] * 4, size=3).T
    )


@pytest.fixture
def small_batches(spark):
    """Use small Arrow batches so that a task can start a new shard every few rows."""
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


def stack_expected_counts(model, sequences):
    counts = hmm.HmmParams(*(np.zeros(param.shape) for param in model))
    log_likelihood = hmm.add_expected_counts(counts, model, sequences)
    assert log_likelihood == pytest.approx(hmm.log_likelihoods(model, sequences).sum())
    return np.vstack(counts)


def enumerate_state_paths(model, symbols):
    for states in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(
            model.transition[state_pair] for state_pair in pairwise(states)
        )
        yield states, model.initial[states[0]] * transition_prob * model.emission[
            symbols, states
        ].prod()


def test_likelihood_matches_sum_over_all_paths(model):
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(model, symbols)))
        for symbols in SEQUENCES
    ]
    assert hmm.log_likelihoods(model, SEQUENCES) == pytest.approx(expected)


def test_expected_counts_match_weighted_average_over_all_paths(model):
    initial, transition, emission = (np.zeros_like(param) for param in model)
    for symbols in SEQUENCES:
        total = sum(p for _, p in enumerate_state_paths(model, symbols))
        for states, p in enumerate_state_paths(model, symbols):
            initial[states[0]] += p / total
            np.add.at(transition, (states[:-1], states[1:]), p / total)
            np.add.at(emission, (symbols, states), p / total)
    expected = np.vstack([initial, transition, emission])
    assert stack_expected_counts(model, SEQUENCES) == pytest.approx(expected)


def test_long_sequences_do_not_underflow_or_drop_transitions(model):
    symbols = np.arange(5_000, dtype=hmm.SYMBOL_DTYPE) % 4
    counts = stack_expected_counts(model, [symbols])
    assert (counts[0].sum(), counts[1:4].sum()) == pytest.approx((1, 4_999))
    assert counts[4:].sum(axis=1) == pytest.approx(np.bincount(symbols))
    assert -10_000 < hmm.log_likelihoods(model, [symbols])[0] < -1_000


def test_training_increases_likelihood_regardless_of_partitioning(spark):
    rng = random.Random(2)
    docs = create_documents_df(
        spark, [(n, random_text(rng, 40, ("ka ru", "mi to")[n % 2])) for n in range(60)]
    )

    def get_likelihood_history(n_partitions, iterations):
        reported = {}
        repartitioned_df = docs.repartition(n_partitions)
        scored = score_documents(
            repartitioned_df, F.lit(False), 2, iterations, report=reported.__setitem__
        )
        return [
            *reported.values(),
            scored.agg(F.sum("score") / F.sum("n_tokens")).first()[0],
        ]

    history = get_likelihood_history(1, 2)
    assert history[0] < history[1] < history[2]
    assert get_likelihood_history(5, 1) == pytest.approx(history[:2], rel=1e-10)


def reference_unigram_scores(rows):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(
        token
        for _, text, held_out in rows
        if held_out is False
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text, held_out in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, held_out is not False, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), base_score


@pytest.mark.usefixtures("cluster_plans", "small_batches")
@pytest.mark.parametrize("shard_words", [40, 100_000])
def test_single_state_model_matches_unigram_scores_on_edge_cases(spark, shard_words):
    rng = random.Random(3)
    rows = [(n, random_text(rng, 30), n % 4 == 0) for n in range(40)]
    rows += [(None, None, False), (41, "", True), (43, "é É", None)]
    rows += [(42, " KA\vÉ é\u00a0x\x1cy ", False)]
    rows += [(44, random_text(rng, 30_000), False), rows[1], rows[1]]
    docs = create_documents_df(spark, rows, "held boolean")
    scored = score_documents(docs, F.col("held"), 1, 1, shard_words).collect()
    assert_same_rows([row[:-1] for row in scored], reference_unigram_scores(rows))
    assert all(row.score == pytest.approx(row.base_score, rel=5e-3) for row in scored)


def test_hidden_states_learn_word_cooccurrence(spark):
    rng = random.Random(4)
    rows = [(n, random_text(rng, 80, ("ka ru", "mi to")[n % 2])) for n in range(200)]
    words = f"{rows[0][1]} {rows[1][1]}".split()
    rows += [(-1, " ".join(words)), (-2, " ".join(rng.sample(words, len(words))))]
    scored = score_documents(
        create_documents_df(spark, rows), F.col("doc_id") < 20
    ).filter("held_out")
    gain = {row.doc_id: row.score - row.base_score for row in scored.collect()}
    assert gain.pop(-2) < 0 < min(gain.values())


def test_rare_word_emissions_depend_on_state_in_large_vocabulary(spark):
    def make_text(common_word, n):
        return " ".join(
            f"{common_word} w{word_id}" for word_id in range(100 * n, 100 * n + 100)
        )

    # Two synthetic languages, each with one common word and 40,000 words that occur once.
    rows = [(n, make_text("ka" if n % 2 else "mi", 1_000 + n)) for n in range(800)]
    rows += [(-1, make_text("ka", 1_799)), (-2, make_text("ka", 1_798))]
    scored = score_documents(
        create_documents_df(spark, rows), F.col("doc_id") < 0, 2, 1, shard_words=100
    )
    mixed_language, same_language = (
        scored.filter("held_out").orderBy("doc_id").collect()
    )
    assert same_language.base_score == pytest.approx(mixed_language.base_score)
    assert same_language.score > mixed_language.score + 10


@pytest.mark.usefixtures("cluster_plans", "small_batches")
def test_multi_shard_scores_match_single_shard(spark):
    rng = random.Random(5)
    rows = [
        (n, random_text(rng, 60, ("ka ru ne", "mi to é")[n % 2])) for n in range(60)
    ]
    rows += [(60, None), (61, "once"), (62, "twice twice again again"), rows[7]]
    unseen_df = create_documents_df(spark, [(-1, "never seen ka again"), (-2, "")])
    docs = create_documents_df(spark, rows).union(unseen_df)
    multi_shard = score_documents(
        docs, F.col("doc_id") < 5, 3, 2, shard_words=0
    ).collect()
    single_shard = score_documents(
        docs.coalesce(1), F.col("doc_id") < 5, 3, 2
    ).collect()
    assert np.array(sorted(multi_shard)) == pytest.approx(
        np.array(sorted(single_shard)), rel=1e-10
    )


def test_each_pass_shuffles_vocabulary_but_not_documents(spark, monkeypatch, capsys):
    def map_shards_and_check_plan(*args, map_shards=lm_scoring.map_shards):
        mapped_df = map_shards(*args)
        mapped_df.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        return mapped_df

    monkeypatch.setattr(lm_scoring, "map_shards", map_shards_and_check_plan)
    score_documents(
        create_documents_df(spark, [(1, "a b"), (2, "b c")]), F.lit(False), iterations=0
    )
    assert not spark.catalog.listTables(pattern="turnout_scratch*")


def test_empty_training_set(spark):
    assert score_documents(
        create_documents_df(spark, []), F.lit(False), iterations=1
    ).isEmpty()
    (row,) = score_documents(
        create_documents_df(spark, [(1, "a b")]), F.lit(True), iterations=1
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, pytest.approx(0))
    assert row.score == pytest.approx(3 * math.log10(0.5))
