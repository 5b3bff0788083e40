"""Test winnowing-based overlap detection against a brute-force sliding-window search."""

import random
import re
from itertools import groupby
from unittest import mock

import pytest

from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, random_text, with_conflicting_columns
from turnout.llm import decontamination
from turnout.llm.decontamination import drop_contaminated, find_contamination, winnow

TEN_WORDS = "one two three four five six seven eight nine ten"

BENCHMARK_ITEMS = [
    (10, f"{TEN_WORDS} eleven"),
    (9, TEN_WORDS),
    (9, TEN_WORDS),
    (2, "Short, item"),
    (3, "Été"),
    (4, None),
    (5, "?!"),
    (None, "without an id"),
]
EDGE_CASE_ROWS = [
    (1, f"zero {TEN_WORDS.upper().replace(' ', '_-')}; eleven twelve"),
    (2, TEN_WORDS.removesuffix(" ten")),
    (3, "ten eleven short"),
    (4, "item short\nitem short item"),
    (5, "été Été ÉTÉ"),
    (6, None),
    (7, ""),
    (8, "short item"),
    (8, "short item"),
    (8, "clean"),
    (None, "without an id"),
    (9, "filler " * 300_000 + TEN_WORDS),
]


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force(rows, items, window_size=10):
    windows = {}
    for item_id, words in (
        (item_id, reference_tokenize(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_key = "" if item_id is None else str(item_id)
            windows.setdefault(words[start : start + window_size], set()).add(item_key)
    for doc_id, words in ((doc_id, reference_tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_items = set(), set()
        for length in set(map(len, windows)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in windows:
                    matched_positions.update(range(start, start + length))
                    matched_items |= windows[words[start : start + length]]
        runs = [
            list(run)
            for is_match, run in groupby(
                range(len(words)), matched_positions.__contains__
            )
            if is_match
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        yield doc_id, len(words), len(matched_positions), spans, sorted(
            matched_items
        ), bool(matched_positions)


def collect_contamination(df):
    return [(*row[:3], list(map(tuple, row.spans)), *row[4:6]) for row in df.collect()]


def test_winnowing_keeps_about_a_third_of_the_k_grams():
    (winnowed,) = winnow(
        [random_text(random.Random(1), 5_000).encode()], lengths=[10], gram_words=6
    )
    assert len(winnowed["marks"]) / winnowed["n_words"] == pytest.approx(
        1 / 3, abs=0.02
    )


def test_edge_cases_match_reference(spark):
    actual = collect_contamination(
        find_contamination(
            create_documents_df(spark, EDGE_CASE_ROWS),
            create_benchmark_df(spark, BENCHMARK_ITEMS),
        )
    )
    assert (1, 13, 11, [(1, 12)], ["10", "9"], True) in actual
    assert_same_rows(actual, brute_force(EDGE_CASE_ROWS, BENCHMARK_ITEMS))


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(("gram_words", "cells"), [(1, 2**21), (6, 1), (12, 2**21)])
def test_repetitive_texts_with_any_gram_length_and_saturated_prefilter(
    spark, gram_words, cells
):
    rng = random.Random(gram_words)

    def random_two_token_text(min_words, max_words):
        return " ".join(
            rng.choices(["heads", "tails"], k=rng.randint(min_words, max_words))
        )

    rows = [(n, random_two_token_text(0, 60)) for n in range(150)]
    items = [(n, random_two_token_text(7, 14)) for n in range(12)]
    with mock.patch.object(decontamination, "_MAX_CELLS", cells):
        result_df = find_contamination(
            create_documents_df(spark, rows),
            create_benchmark_df(spark, items),
            10,
            gram_words,
        )
    assert_same_rows(collect_contamination(result_df), brute_force(rows, items))


def test_drop_contaminated_keeps_clean_row_with_duplicate_id(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 6, 7, 8]


def test_empty_tables(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    result_df = find_contamination(
        create_documents_df(spark, [(1, TEN_WORDS)]), create_benchmark_df(spark, [])
    )
    assert collect_contamination(result_df) == [(1, 10, 0, [], [], False)]
