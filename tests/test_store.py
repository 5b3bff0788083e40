"""Test MergeStore batch merges, compaction and recovery from injected failures."""

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.stops import Stopped, stop_before_marking
from turnout.sources.store import MergeTableSpec, MergeStore

COUNTS_SPEC = MergeTableSpec(
    "k bigint, n bigint", lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
)


def create_counts_store(spark, path):
    return MergeStore(spark, str(path), rows=COUNTS_SPEC)


def add(spark, store, batch_id, increments):
    return store.merge(
        batch_id, rows=create_df(spark, "k int, n int", list(increments.items()))
    )


def test_merge_upserts_rows_and_skips_replayed_batches(spark, tmp_path):
    store = create_counts_store(spark, tmp_path)
    assert store.read("rows").collect() == []
    assert add(spark, store, "z", {1: 1, 2: 1})
    assert add(spark, store, "a_b/c: d", {1: 1, 3: 5})
    assert not add(
        spark, create_counts_store(spark, tmp_path), "a_b/c: d", {1: 1, 3: 5}
    )
    assert add(spark, store, "empty", {})
    assert dict(store.read("rows").collect()) == {1: 2, 2: 1, 3: 5}
    assert dict(store.changes("rows", "z").collect()) == {1: 1, 2: 1}
    assert store.read("rows", keys=create_df(spark, "k bigint", [(1,)])).collect() == [
        (1, 2)
    ]
    assert create_counts_store(spark, tmp_path).batches() == ["z", "a_b/c: d", "empty"]


def test_merge_accepts_empty_first_batch(spark, tmp_path):
    store = create_counts_store(spark, tmp_path)
    add(spark, store, "0", {})
    store.compact()
    assert store.read("rows").collect() == []
    add(spark, store, "1", {1: 1})
    assert dict(store.read("rows").collect()) == {1: 1}


def test_compaction_rewrites_table_only_when_deltas_exceed_base_size(spark, tmp_path):
    def merge_and_compact(batch_id, keys):
        store = create_counts_store(spark, tmp_path)
        add(spark, store, batch_id, dict.fromkeys(keys, 1))
        store.compact()
        return {str(path) for path in (tmp_path / "data").iterdir()}

    first_dirs = merge_and_compact("large", range(20_000))
    second_dirs = merge_and_compact("small", range(40))
    assert len(first_dirs) == 1 and len(second_dirs) == 2 and first_dirs < second_dirs
    assert create_counts_store(spark, tmp_path).obsolete_folders() == []

    assert len(merge_and_compact("larger", range(60_000)) - second_dirs) == 1
    store = create_counts_store(spark, tmp_path)
    assert set(store.obsolete_folders()) == second_dirs
    assert not add(spark, store, "small", {0: 1})
    assert dict(store.read("rows").groupBy("n").count().collect()) == {
        3: 40,
        2: 19_960,
        1: 40_000,
    }


@pytest.mark.parametrize("markers_written", [0, 1, 2])
def test_batches_are_applied_exactly_once_after_failure_at_any_step(
    spark, tmp_path, markers_written
):
    def merge_and_compact():
        store = create_counts_store(spark, tmp_path)
        for batch_id in "01":
            add(spark, store, batch_id, {1: 1, 2: 10})
        store.compact()

    with stop_before_marking(markers_written), pytest.raises(Stopped):
        merge_and_compact()
    merge_and_compact()
    assert dict(create_counts_store(spark, tmp_path).read("rows").collect()) == {
        1: 2,
        2: 20,
    }


def test_merge_is_atomic_across_tables(spark, tmp_path):
    store = MergeStore(spark, str(tmp_path), rows=COUNTS_SPEC, other=COUNTS_SPEC)
    valid_df = create_df(spark, "k bigint, n bigint", [(1, 1)])
    failing_df = valid_df.withColumn("n", F.raise_error("disk full").cast("bigint"))
    with pytest.raises(Exception, match="disk full"):
        store.merge("0", rows=valid_df, other=failing_df)
    assert (
        store.batches() == []
        and create_counts_store(spark, tmp_path).read("rows").isEmpty()
    )
