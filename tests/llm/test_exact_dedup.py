"""Test exact deduplication against a dict-based reference, including bucket overflow."""

import hashlib
import random
import re
from collections import defaultdict
from unittest import mock

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, nulls_last, random_text
from turnout.llm import exact_dedup
from turnout.llm.exact_dedup import ContentHashTable, drop_duplicates, find_duplicates

LONG_TEXT = "long text " * 200_000

EDGE_CASE_ROWS = [
    (1, "a b"),
    (2, "ab"),
    (3, " a\tb\n"),
    (4, "a\v\f\rb"),
    (5, "a\u00a0b"),
    (6, "A b"),
    (7, None),
    (8, ""),
    (9, " \n"),
    (10, "twice"),
    (10, "twice"),
    (10, "same id"),
    (None, "no id"),
    (11, "n oid"),
    (None, "only null"),
    (12, "😀 é"),
    (13, "😀é"),
    (14, LONG_TEXT),
    (15, LONG_TEXT + " "),
    (16, LONG_TEXT + "."),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text or ""))
    for content, members in groups.items():
        members.sort(key=lambda row: (-len(row[1]), nulls_last(row[0])))
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, digest


def test_hash_table_distinguishes_contents_when_all_hashes_collide():
    table = ContentHashTable(hash_of=lambda content: 7)
    for member in range(200):
        table.add(member, b"%d" % (member % 50), rank=[-member], copies=2)
    assert len(table.groups) == 50
    assert {group.copies for group in table.groups} == {8}
    assert [group.members[0] for group in table.groups] == list(range(150, 200))


def test_edge_cases_match_reference(spark):
    result_df = find_duplicates(create_documents_df(spark, EDGE_CASE_ROWS)).drop(
        "row_key"
    )
    assert_same_rows(result_df.collect(), brute_force(EDGE_CASE_ROWS))


@pytest.mark.usefixtures("cluster_plans")
def test_overflowing_buckets_spill_recursively(spark):
    rng = random.Random(1)
    texts = [random_text(rng, 8) for _ in range(300)]
    rows = [
        (n, rng.choice(texts) if n % 3 else "hot" + " " * (n % 7)) for n in range(1_500)
    ]
    with mock.patch.object(
        exact_dedup, "_resolve", wraps=exact_dedup._resolve
    ) as resolve_spy:
        result_df = find_duplicates(
            create_documents_df(spark, rows), bucket_bytes=6_000
        ).drop("row_key")
    assert resolve_spy.call_count > 1
    assert_same_rows(result_df.collect(), brute_force(rows))


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (doc_id,) for doc_id, _, _, is_kept, _ in brute_force(EDGE_CASE_ROWS) if is_kept
    ]
    assert_same_rows(deduplicated_df.select("doc_id").collect(), expected)


def test_empty_input(spark):
    assert find_duplicates(create_documents_df(spark, [])).isEmpty()
