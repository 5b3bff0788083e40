"""Test cross-parsing against a naive substring search and on synthetic languages."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import collect_by_key, create_df
from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, random_text
from turnout.llm.language_id import (
    CHUNK_BYTES,
    build_automaton,
    count_phrases,
    identify_languages,
    build_specimens,
)

SYLLABLES = {
    "north": "ka ru mi to ne",
    "south": "ka ri mu ta no",
    "east": "да ни ко ру",
}


def create_specimens_df(spark, **specimens):
    """Create a specimens DataFrame with ``population`` decreasing in argument order."""
    rows = [(lang, -n, text) for n, (lang, text) in enumerate(specimens.items())]
    return create_df(spark, "lang string, population long, specimen binary", rows)


def collect_specimen_lengths(specimens_df):
    return {row.lang: len(row.specimen) for row in specimens_df.collect()}


def reference_phrase_count(text, specimen):
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in specimen:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@given(
    st.text("ab é", max_size=60), st.lists(st.text("abc é", max_size=40), max_size=4)
)
def test_phrase_counts_match_greedy_substring_search(specimen, texts):
    encoded = [text.encode() * 40 for text in texts]
    counts = count_phrases(encoded, [build_automaton(specimen.encode())])
    assert counts[:, 0].tolist() == [
        reference_phrase_count(text, specimen.encode()) for text in encoded
    ]


def test_phrases_span_chunk_boundaries():
    rng = random.Random(2)
    specimen = random_text(rng, 2_000).encode() + b"z" * 7
    # Covers a phrase longer than a chunk, a parse that never resynchronizes, and ordinary words.
    texts = [
        specimen[: 3 * CHUNK_BYTES],
        b"z" * 7_000,
        b"",
        random_text(rng, 5_000).encode(),
    ]
    counts = count_phrases(texts, [build_automaton(specimen)])
    assert counts[:, 0].tolist() == [
        1,
        1_000,
        0,
        reference_phrase_count(texts[3], specimen),
    ]


def test_classifies_held_out_texts_and_edge_cases(spark):
    rng = random.Random(1)
    labels = [*SYLLABLES] * 80
    rows = [
        (n, random_text(rng, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate(labels)
    ]
    unusable_rows = [
        (None, None, "west"),
        (1, "123", "west"),
        (2, "no label", None),
        *rows[:3],
    ]
    specimens_df = build_specimens(
        create_documents_df(spark, rows[:120] + unusable_rows, "lang string"),
        sample_rows=30,
        specimen_bytes=3_000,
    )
    assert collect_specimen_lengths(specimens_df) == dict.fromkeys(SYLLABLES, 3_000)

    mixed_language_text = random_text(rng, 30_000, SYLLABLES["north"])
    mixed_language_text += random_text(rng, 90_000, SYLLABLES["south"])
    edge_case_rows = [(-1, None, "und"), (-2, "", "und"), (-3, "12 + 3! \u0301", "und")]
    edge_case_rows += [
        (-4, mixed_language_text, "south"),
        (None, rows[2][1].upper(), "east"),
    ]
    docs = create_documents_df(spark, rows[120:] + edge_case_rows, "lang string")
    predictions = collect_by_key(identify_languages(docs, specimens_df), "doc_id")
    assert len(predictions) == 125
    assert all(row.lang_pred == row.lang for row in predictions.values())
    assert all(
        row.score == 0 if row.lang == "und" else 0 < row.score < 1
        for row in predictions.values()
    )


@pytest.mark.parametrize(
    "group_bytes", [25_000, 2**21], ids=["in groups", "all at once"]
)
def test_two_hundred_languages_match_reference(spark, group_bytes):
    rng = random.Random(4)
    syllables = [a + b for a in "kmnprst" for b in "aeiou"]
    languages = {f"l{n}": " ".join(rng.sample(syllables, 5)) for n in range(200)}
    specimens = {
        lang: f" {random_text(rng, 60, lang_syllables)} ".encode()
        for lang, lang_syllables in languages.items()
    }
    texts = [
        random_text(rng, 12, lang_syllables)
        for lang_syllables in rng.sample(list(languages.values()), 50)
    ]

    def reference_prediction(text):
        bits_per_byte = {
            lang: reference_phrase_count(text, specimen)
            * math.log2(len(specimen) + 2)
            / len(text)
            for lang, specimen in specimens.items()
        }
        best, runner_up, *_ = sorted(bits_per_byte, key=bits_per_byte.get)
        return (
            best,
            1 - bits_per_byte[best] / bits_per_byte[runner_up],
            bits_per_byte[best],
        )

    docs = create_documents_df(spark, list(enumerate(texts)))
    predictions_df = identify_languages(
        docs, create_specimens_df(spark, **specimens), group_bytes
    )
    expected = [
        (n, *reference_prediction(f" {text} ".encode()), "extra")
        for n, text in enumerate(texts)
    ]
    columns = "doc_id", "lang_pred", "score", "bits_per_byte", "`a.b`"
    assert_same_rows(predictions_df.select(*columns).collect(), expected)


def test_specimen_size_is_independent_of_language_count(spark):
    rng = random.Random(3)
    rows = [(n, random_text(rng, 15_000), f"language {n}") for n in range(10)]
    specimens_df = build_specimens(create_documents_df(spark, rows, "lang string"))
    assert list(collect_specimen_lengths(specimens_df).values()) == [64 * 1024] * 10


def test_ties_prefer_more_frequent_language_and_duplicate_rows_agree(spark):
    docs = create_documents_df(spark, [(1, "same"), (1, "same")])
    tied_df = identify_languages(
        docs, create_specimens_df(spark, b=b" same ", a=b" same ")
    )
    assert tied_df.select("lang_pred", "score").collect() == [("b", 0.0)] * 2
    assert (
        identify_languages(docs, create_specimens_df(spark, a=b" other ")).first().score
        == 1.0
    )


def test_empty_tables(spark):
    empty_docs = create_documents_df(spark, [], "lang string")
    empty_specimens_df = build_specimens(empty_docs)
    assert empty_specimens_df.isEmpty()
    assert identify_languages(
        empty_docs, create_specimens_df(spark, a=b" a ")
    ).isEmpty()
    assert (
        identify_languages(
            create_documents_df(spark, [(1, "text")]), empty_specimens_df
        )
        .first()
        .lang_pred
        == "und"
    )
