"""Tests for feature table diffs (hand-written cases) and risk patterns (reference search)."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.builders import create_features_df, create_df, session_settings
from tests.compare import assert_same_rows, connect_duckdb
from turnout.definitions import with_shared_ctes
from turnout.models.patterns import no_show_risk_patterns, mine_risk_patterns
from turnout.operators import itemsets
from turnout.plans.changes import diff_feature_tables
from turnout.session import METHOD_BYTES_SETTING


def test_diff_detects_inserts_deletes_and_updates(spark):
    def create_table(*rows):
        columns = ("appt_id", "appt_kept", "income", "insurance")
        return create_features_df(spark, [dict(zip(columns, row)) for row in rows])

    unchanged = [(1, 0, None, 0), (1, 0, 2, 0)]
    old_df = create_table(
        *unchanged,
        (2, 0, 1, 0),
        (4, 0, None, 0),
        (5, 0, 1, 0),
        (6, 0, 1, 0),
        (6, 0, 2, 3),
    )
    new_df = create_table(
        *reversed(unchanged),
        (3, 0, 1, 0),
        (3, 0, 2, 0),
        (4, 1, 1, 3),
        (5, 0, 1, 0),
        (5, 0, 3, 0),
        (6, 0, 1, 3),
        (6, 0, 2, 0),
    )
    assert_same_rows(
        diff_feature_tables(old_df, new_df).collect(),
        [
            (2, "deleted", 1, 0, None),
            (3, "inserted", 0, 2, None),
            (4, "updated", 1, 1, "appt_kept,income,insurance"),
            (5, "updated", 1, 2, "income"),
            (6, "updated", 2, 2, ""),
        ],
    )
    with pytest.raises(Exception, match="income has an unlisted value"):
        diff_feature_tables(old_df, create_table((1, 0, 7, 0))).collect()


def test_frequent_itemsets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "PASS_CANDIDATES", 12)
    rng = random.Random(1)
    items = [0, 5, 62, 64, 70, 126]
    label = 3
    transactions = [
        {item for item in (label, *items) if rng.random() < 0.56} for _ in range(9_000)
    ]
    bitsets = [
        [sum(1 << n % 64 for n in txn if n // 64 == word) for word in (0, 1)]
        for txn in transactions
    ]
    bitsets_df = create_df(
        spark, "bits array<long>", [(bitset,) for bitset in bitsets]
    ).coalesce(1)

    def count_support(itemset):
        matching = [txn for txn in transactions if txn.issuperset(itemset)]
        return len(matching), sum(label in txn for txn in matching)

    supports = {
        itemset: count_support(itemset)
        for size in range(7)
        for itemset in combinations(items, size)
    }
    expected = {
        itemset: counts
        for itemset, counts in supports.items()
        if 10 * counts[1] >= supports[()][1]
    }
    levels = itemsets.frequent_itemsets(bitsets_df, items, label, 1, Fraction(1, 10))
    assert {
        itemset: counts for level in levels for itemset, counts in level.items()
    } == expected


def test_small_arrow_batches_produce_full_blocks_and_exact_counts(spark):
    # Item 0 is set in alternating rows, item 1 in alternating pairs of rows, and item 2 in all rows.
    bitsets_df = spark.range(80_000, numPartitions=1).selectExpr(
        "array(id % 4 + 4) AS bits"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    ):
        assert itemsets._build_bitmaps(bitsets_df, np.array([1, 2, 0])).count() == 3
        levels = list(itemsets.frequent_itemsets(bitsets_df, [1, 2], 0, 1, Fraction(0)))
    full_support = (80_000, 40_000)
    half_support = (40_000, 20_000)
    assert levels == [
        {(): full_support},
        {(1,): half_support, (2,): full_support},
        {(1, 2): half_support},
    ]


@pytest.mark.parametrize(("chosen", "used"), [(None, "8000"), ("30000", "30000")])
def test_mining_sets_codegen_method_limit_unless_already_configured(
    spark, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set(METHOD_BYTES_SETTING, chosen)
    mine_risk_patterns(create_features_df(session, []))
    assert session.conf.get(METHOD_BYTES_SETTING) == used


def reference_patterns(table):
    """Yield the expected risk patterns by depth-first search, storing row sets as integer bitmaps."""

    def build_bitmap(column, value):
        return sum(
            1 << n for n, row_value in enumerate(table[column]) if row_value == value
        )

    keep_zero_columns = (
        "days_made_in_advance",
        "appt_within_year",
        "gender",
        "insurance",
    )
    item_bitmaps = {
        f"{column}={value}": build_bitmap(column, value)
        for column in list(table)[4:]
        for value in set(table[column])
        - {None}
        - (set() if column in keep_zero_columns else {0})
    }
    no_show_bitmap = build_bitmap("appt_no_show", 1)
    counts = {}
    min_support = max(20, Fraction(no_show_bitmap.bit_count(), 20))

    def search(pattern, bitmap, candidates):
        counts[pattern] = (bitmap & no_show_bitmap).bit_count(), bitmap.bit_count()
        candidates = [
            item
            for item in candidates
            if (bitmap & no_show_bitmap & item_bitmaps[item]).bit_count() >= min_support
        ]
        for n, item in enumerate(candidates):
            search((*pattern, item), bitmap & item_bitmaps[item], candidates[n + 1 :])

    search((), no_show_bitmap | build_bitmap("appt_no_show", 0), list(item_bitmaps))
    rates = {
        pattern: Fraction(*pattern_counts) for pattern, pattern_counts in counts.items()
    }
    for pattern, rate in rates.items():
        if (lift := rate / rates[()]) >= 1.5:
            if all(
                rates[subset] < rate
                for subset in combinations(pattern, len(pattern) - 1)
            ):
                n_no_show, n_rows = counts[pattern]
                yield ",".join(pattern), len(pattern), n_rows, n_no_show, float(
                    rate
                ), float(lift)


def test_risk_patterns_match_reference_on_sample_data(spark, sample_source):
    with connect_duckdb(sample_source) as connection:
        relation = connection.sql(with_shared_ctes("FROM feature_rows"))
        table = dict(zip(relation.columns, zip(*relation.fetchall())))
    expected = list(reference_patterns(table))
    assert max(n_items for _, n_items, *_ in expected) >= 4
    patterns_df = no_show_risk_patterns(spark, sample_source)
    assert [
        dtype for _, dtype in patterns_df.dtypes
    ] == "string int bigint bigint double double".split()
    assert_same_rows(patterns_df.collect(), expected)


@pytest.mark.parametrize(
    "rows", [[], [{}] * 50 + [{"appt_no_show": 1, "pain": 1}] * 19]
)
def test_returns_no_patterns_below_min_support(spark, rows):
    assert mine_risk_patterns(create_features_df(spark, rows)).isEmpty()
