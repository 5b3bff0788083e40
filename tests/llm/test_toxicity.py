"""Tests for text normalisation, term matching, toxicity scoring and lexicon learning.

The insults and their obfuscated spellings are synthetic.
"""

import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import collect_by_key
from tests.llm.corpora import create_documents_df, random_text
from turnout.llm.lexicon import (
    ENGLISH_INSULTS,
    Lexicon,
    LexiconMatcher,
    tokenize_normalized,
)
from turnout.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity

ENGLISH_MATCHER = LexiconMatcher(ENGLISH_INSULTS.weights, ENGLISH_INSULTS.exceptions)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOTS!", ["idiot*"]),
        ("1d10t, l0s3r and 1oser", ["idiot*", "loser", "loser"]),
        ("mоrοn", ["moron*"]),
        ("ｓｔｕｐｉｄ stu\u200bpid", ["stupid", "stupid"]),
        ("$cum tr@sh stup!d a$$hole", ["scum", "trash", "stupid", "asshole*"]),
        ("stupid!!! trash$$$ @loser", ["stupid", "trash", "loser"]),
        ("just shut\n  up", ["shut up"]),
        ("an oxymoron about scummy trashy novels", []),
        ("soap scum in the trash-can, you scum", ["scum"]),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_exceptions(text, terms):
    assert ENGLISH_MATCHER.terms(tokenize_normalized(text)) == terms


@given(st.lists(st.sampled_from(["a", "ab", "b", "ba", "c"]), max_size=12))
def test_matcher_agrees_with_linear_search(words):
    def term_at(i):
        if words[i : i + 2] == ["b", "c"]:
            return "b c"
        if words[i] == "b" and words[max(i - 1, 0) : i] != ["c"]:
            return "b"
        return (
            "a*"
            if words[i].startswith("a") and words[i : i + 2] != ["ab", "ba"]
            else None
        )

    matcher = LexiconMatcher(["a*", "b", "b c"], exceptions=["c b", "ab ba"])
    assert matcher.terms(words) == [
        term for term in map(term_at, range(len(words))) if term
    ]


def test_score_increases_with_weight_and_decreases_with_length():
    lexicon = Lexicon({"mild": 1.0, "harsh": 5.0}, threshold=0.5)
    assert lexicon.score(["harsh"], n_words=90) == 0.5
    assert lexicon.score(["mild"], 90) < lexicon.score(["harsh"], 390) < 0.5
    assert lexicon.score([], 0) == 0


def test_scores_match_reference_implementation(spark):
    rng = random.Random(2)
    lexicon = Lexicon(
        {"zorg*": 3.0, "grub": 1.0, "go away": 2.0}, ("pub grub",), threshold=0.8
    )
    obfuscations = {
        "zorg": "Z0RG",
        "zorgs": "zоrg5",
        "grub": "gru8",
        "pub": "Pub",
        "go": "g0",
    }
    vocabulary = [*obfuscations, "away", "grubs", *["calm"] * 9]
    token_lists = [rng.choices(vocabulary, k=rng.randrange(30)) for _ in range(300)]

    def reference_score(tokens):
        weight = sum(
            3 * word.startswith("zorg")
            + (word == "grub" and prev_word != "pub")
            + 2 * ((prev_word, word) == ("go", "away"))
            for prev_word, word in zip([None, *tokens], tokens)
        )
        return weight / (weight + 0.8 * math.sqrt(len(tokens) + 10))

    obfuscated_texts = [
        ", ".join(obfuscations.get(word, word) for word in tokens)
        for tokens in token_lists
    ]
    actual = collect_by_key(
        score_toxicity(
            create_documents_df(spark, list(enumerate(obfuscated_texts))), lexicon
        ),
        "doc_id",
    )
    expected = list(map(reference_score, token_lists))
    assert [actual[n].score for n in range(300)] == pytest.approx(expected)
    assert [actual[n].predicted for n in range(300)] == [
        score >= 0.5 for score in expected
    ]


def test_learns_rare_term_among_thousands_of_more_frequent_terms(spark):
    rng = random.Random(3)
    toxic_text = random_text(rng, 6_000, "ba be bo da de do fa fe fo ga ge go")
    assert len(set(toxic_text.split())) > 2_000
    rows = [(n, f"{toxic_text} {n}", 1) for n in range(6)] + [
        (6, "a zorg", 1),
        (7, "the zorg", 1),
    ]
    rows += [(n, random_text(rng, 30_000), 0) for n in range(8, 20)]
    train_df = create_documents_df(spark, rows, "toxic int")
    assert "zorg" in learn_lexicon(train_df, train_df, base=Lexicon({})).weights


def test_handles_null_empty_long_and_duplicate_documents(spark):
    filler = "calm words " * 200_000
    rows = [(1, None), (2, ""), (3, f"{filler} idiot"), (4, filler + "idiot " * 100)]
    docs_df = create_documents_df(
        spark, [*rows, (None, "you idiot"), (None, "you idiot")]
    )
    scored = score_toxicity(docs_df).drop("text").collect()
    assert Counter(row.doc_id for row in scored if row.predicted) == {4: 1, None: 2}
    assert {row.doc_id for row in scored if row.score == 0} == {1, 2}
    filtered_df = drop_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 3]


def test_learns_stems_and_exceptions_despite_near_duplicates(spark):
    rng = random.Random(1)

    def make_example(n):
        is_toxic = n % 5 == 0
        toxic_words = (
            [f"zorg{random_text(rng, 1)}" for _ in range(3)] if is_toxic else []
        )
        benign_words = ["zorgia"] if n % 25 == 1 else []
        return (
            n,
            " ".join([random_text(rng, 60), *toxic_words, *benign_words]),
            int(is_toxic),
        )

    near_duplicates = [
        (-n, f"zorgka zorgru zorgmi bystander {n}", 1) for n in range(1, 20)
    ]
    invalid_rows = [
        (None, "no id", 1),
        (-50, None, 1),
        (-51, "no label", None),
        make_example(0),
    ]
    train_df = create_documents_df(
        spark,
        [*map(make_example, range(400)), *near_duplicates, *invalid_rows],
        "toxic int",
    )
    lexicon = learn_lexicon(train_df, train_df, base=Lexicon({}), sample_rows=300)
    assert list(lexicon.weights) == ["zorg*"]
    assert lexicon.exceptions == ("zorgia",)

    held_out_df = create_documents_df(
        spark, list(map(make_example, range(400, 600))), "toxic int"
    )
    scored = collect_by_key(score_toxicity(held_out_df, lexicon), "doc_id")
    assert all(row.predicted == row.toxic for row in scored.values())


@pytest.mark.parametrize("rows", [[], [(1, "only clean texts", 0)]])
def test_returns_base_lexicon_when_a_class_is_missing(spark, rows):
    docs_df = create_documents_df(spark, rows, "toxic int")
    assert learn_lexicon(docs_df, docs_df) == ENGLISH_INSULTS
    assert score_toxicity(docs_df).count() == len(rows)


def test_returns_base_lexicon_when_classes_are_indistinguishable(spark):
    docs_df = create_documents_df(
        spark, [(1, "same", 0), (2, "same", 1), (3, "", 1)], "toxic int"
    )
    assert learn_lexicon(docs_df, docs_df) == ENGLISH_INSULTS
