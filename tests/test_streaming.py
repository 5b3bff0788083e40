"""Test that streaming jobs match batch results regardless of input order, batching or restarts."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.builders import append_rows, appointment, ts, session_settings, write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import Stopped, stop_before_marking
from turnout.definitions import get_sql_definition
from turnout.jobs import JOBS
from turnout.sources.store import MergeStore
from turnout.sources.warehouse import BATCH_BYTES_SETTING
from turnout.streaming.arrivals import stream_clinic_daily_outcomes
from turnout.streaming.per_patient import (
    stream_patient_attendance,
    stream_visit_episodes,
)

STREAMING_JOBS = [
    pytest.param(job, id=name)
    for name, job in JOBS.items()
    if name.startswith("stream_")
]
STREAMED_TABLES = ("appointments", "clinical_events")


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_matches_sql_with_out_of_order_and_replayed_batches(
    spark, tmp_path, job
):
    tables = generate_edge_case_tables(seed=2)
    source = write_tables(
        tmp_path / "source", **tables | {t: tables[t][0::3] for t in STREAMED_TABLES}
    )
    target = tmp_path / "table"

    def append_batch(batch_index):
        for table in STREAMED_TABLES:
            append_rows(source, table, tables[table][batch_index::3])

    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        append_batch(1)
        job(spark, source, target=str(target))
        assert len(list(target.glob("data/*"))) <= 1, "merged batches are pruned"
        # Simulate a crash after the second micro-batch is written but before it is committed.
        for name in ("1", ".1.crc"):
            (target / "checkpoint" / "commits" / name).unlink()
        append_batch(2)
        assert_matches_sql(
            job(spark, source, target=str(target)), get_sql_definition(job), source
        )


def test_failure_after_batch_write_does_not_double_count(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", appointments=[appointment(1, "2015-03-01 09:00")]
    )
    target = f"{tmp_path}/table"
    original_merge = MergeStore.merge

    def merge_then_fail(store, batch, **changes):
        original_merge(store, batch, **changes)
        raise Stopped(batch)

    with mock.patch.object(MergeStore, "merge", merge_then_fail):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            stream_visit_episodes(spark, source, target=target)
    append_rows(source, "appointments", [appointment(1, "2015-03-01 09:00")])
    assert (
        stream_visit_episodes(spark, source, target=target).first().n_appointments == 1
    )


def test_late_appointments_are_routed_to_side_output(spark, tmp_path):
    appointments = [
        appointment(1, "2015-01-31 09:00", loaded_at=ts("2015-02-28 09:00")),
        *[appointment(2, "2015-01-31 09:00", loaded_at=ts("2015-02-28 09:01"))] * 2,
    ]
    source = write_tables(tmp_path / "source", appointments=appointments)
    counts_df = stream_clinic_daily_outcomes(spark, source, target=f"{tmp_path}/table")
    assert_same_rows(counts_df.collect(), [(None, ts("2015-01-31").date(), 1, 1, 0, 1)])
    assert [
        row.appt_id for row in spark.read.parquet(f"{tmp_path}/table/late").collect()
    ] == [2]


def test_late_arriving_visit_resets_no_show_streak_despite_failure_between_writes(
    spark, tmp_path
):
    no_shows = [appointment(n, f"2015-03-0{n} 09:00", "no_show") for n in (1, 2, 4, 5)]
    source = write_tables(tmp_path / "source", appointments=no_shows)
    target = f"{tmp_path}/table"
    assert (
        stream_patient_attendance(spark, source, target=target).first().no_show_streak
        == 4
    )

    append_rows(
        source,
        "appointments",
        [appointment(3, "2015-03-03 09:00", "kept"), no_shows[3]],
    )
    with stop_before_marking(skip=1), pytest.raises(Stopped):
        stream_patient_attendance(spark, source, target=target)
    attendance_df = stream_patient_attendance(spark, source, target=target)
    assert_same_rows(attendance_df.collect(), [(1, 5, 0.8, 5, "no_show", 2)])


def test_late_arriving_visit_merges_two_episodes(spark, tmp_path):
    initial_visits = [
        appointment(1, "2015-03-01 09:00"),
        appointment(2, "2015-03-29 09:00"),
    ]
    source = write_tables(tmp_path / "source", appointments=initial_visits)
    target = f"{tmp_path}/table"
    assert stream_visit_episodes(spark, source, target=target).count() == 2

    append_rows(source, "appointments", [appointment(3, "2015-03-15 23:00", "no_show")])
    episodes_df = stream_visit_episodes(spark, source, target=target)
    merged_episode = (1, ts("2015-03-01").date(), ts("2015-03-29").date(), 3, 1)
    assert_same_rows(episodes_df.collect(), [merged_episode])
