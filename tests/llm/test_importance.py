"""Test hashed n-gram features, importance weights and sampling against a pure-Python reference."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, nulls_last, random_text
from turnout.llm import jobs
from turnout.llm.corpus import read
from turnout.llm.importance import (
    HashedNgrams,
    select_sampled_documents,
    rank_by_importance,
)


def reference_tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_buckets(text, max_words=2, n_buckets=10_000):
    words = reference_tokenize(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_words + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]


def reference_importance_sample(rows, targets, seed=7):
    source_counts = Counter(
        bucket for _, text in rows for bucket in reference_buckets(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in reference_buckets(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = [
        (target_counts[b] + 1) * source_total / ((source_counts[b] + 1) * target_total)
        for b in range(10_000)
    ]

    scored = []
    for doc_id, text in rows:
        log_ratios = [
            math.floor(1000 * math.log(ratios[bucket]))
            for bucket in reference_buckets(text)
        ]
        weight = sum(log_ratios) // len(log_ratios) if log_ratios else 0
        digest = hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored.append([doc_id, len(log_ratios), weight, weight + gumbel_noise, None])
    eligible = [
        record
        for record, (_, text) in zip(scored, rows)
        if len(reference_tokenize(text)) >= 20
    ]
    eligible.sort(key=lambda record: (-record[3], nulls_last(record[0])))
    for rank, record in enumerate(eligible[: len(eligible) // 4], start=1):
        record[4] = rank
    return scored


@given(st.text("aZ9 ,_\n\x00éİ😀 ", max_size=40), st.integers(1, 3))
def test_features_cover_all_word_ngrams(text, max_words):
    n_words, buckets = HashedNgrams(max_words, 2**32).of(text.encode())
    assert n_words == len(reference_tokenize(text))
    assert sorted(buckets) == sorted(reference_buckets(text, max_words, 2**32))


@pytest.mark.parametrize("max_words", [1, 2, 4])
def test_ngrams_span_chunk_boundaries_in_long_text(max_words):
    text = f"{random_text(random.Random(1), 30_000, 'ka é 😀')} {'é' * 70_000} a{' ' * 200_000}b c"
    n_words, buckets = HashedNgrams(max_words).of(text.encode())
    assert n_words == 30_004
    assert Counter(buckets.tolist()) == Counter(reference_buckets(text, max_words))


def test_invalid_utf8_bytes_are_replaced():
    # The invalid byte is synthetic test data.
    assert HashedNgrams().of(b"a \xff b")[1].tolist() == reference_buckets("a � b")


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize("targets", [[], ["ka ru, KA mi", None, "", "ka ru"]])
def test_edge_cases_match_reference(spark, targets):
    rng = random.Random(2)
    rows = [(n, random_text(rng, rng.randint(18, 22))) for n in range(600)]
    rows += [
        (None, "ka ru " * 10),
        (-1, None),
        (-2, ""),
        (-3, "?!"),
        (-4, random_text(rng, 50_000)),
    ]
    rows += rows[:100]
    expected = reference_importance_sample(rows, targets)
    sampled = {(score, doc_id) for doc_id, _, _, score, rank in expected if rank}
    assert len(dict(sampled)) < len(sampled), "no two documents tie"

    target_df = create_documents_df(spark, list(enumerate(targets)))
    ranked_df = rank_by_importance(create_documents_df(spark, rows), target_df, seed=7)
    assert_same_rows(ranked_df.drop("row_key").collect(), expected)


def test_sampling_favors_target_distribution_and_preserves_schema(spark):
    rng = random.Random(3)
    syllable_sets = ("ka ru", "mi to", "ne pa", "so vu")
    docs = create_documents_df(
        spark, [(n, random_text(rng, 60, syllable_sets[n % 4])) for n in range(400)]
    )
    target_df = create_documents_df(
        spark, [(n, random_text(rng, 500, syllable_sets[0])) for n in range(40)]
    )
    sampled_df = select_sampled_documents(
        docs, rank_by_importance(docs, target_df, percent=10)
    )
    assert sampled_df.dtypes == docs.dtypes
    ids = [row.doc_id for row in sampled_df.collect()]
    assert len(ids) == 40 and sum(doc_id % 4 == 0 for doc_id in ids) >= 36


def test_empty_input(spark):
    assert rank_by_importance(
        create_documents_df(spark, []), create_documents_df(spark, [(1, "a b")])
    ).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_source):
    rows = read(spark, sample_source, "documents").select("doc_id", "text").collect()
    targets = [row.text for row in read(spark, sample_source, "benchmark").collect()]
    result_df = jobs.importance_draw(spark, sample_source)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_same_rows(result_df.collect(), reference_importance_sample(rows, targets))
