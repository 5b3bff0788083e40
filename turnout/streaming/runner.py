"""Shared input and execution helpers for the streaming jobs."""

from collections.abc import Iterator
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from turnout.operators.skew import Transform
from turnout.plans.appointments import study_appointments
from turnout.sources import Warehouse
from turnout.sources.scratch import persisted
from turnout.sources.sinks import overwrite_table
from turnout.sources.store import MergeTableSpec, MergeStore
from turnout.study import Study

_STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_appointment_stream(
    warehouse: Warehouse, study: Study, *columns: Column | str
) -> DataFrame:
    """Stream the study's appointments, dropping duplicates regardless of how late they arrive.

    The state is one id per appointment in the study window, distributed evenly across executors.
    """
    df = study_appointments(warehouse.stream("appointments"), study)
    return _deduplicate_arrow_batches(df.select("appt_id", *columns)).dropDuplicates(
        ["appt_id"]
    )


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate by ``appt_id`` within each Arrow batch.

    Streaming ``dropDuplicates`` does no map-side deduplication before its shuffle, so millions of
    copies of a row from a faulty feed would otherwise all go to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["appt_id"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate, df.schema)


def merge_stream(
    stream: DataFrame,
    target: str,
    spec: MergeTableSpec,
    transform: Transform,
    **side_outputs: Transform,
) -> DataFrame:
    """Run ``merge_batches`` on the table at ``target`` and return its current rows."""
    store = MergeStore(stream.sparkSession, target, rows=spec)
    merge_batches(stream, store, transform, **side_outputs)
    store.compact()
    return store.read("rows")


def merge_batches(
    stream: DataFrame,
    store: MergeStore,
    transform: Transform,
    **side_outputs: Transform,
) -> None:
    """Merge each transformed micro-batch into the store's ``rows`` table via ``run_available_now``.

    Each ``side_outputs`` result is written to a plain Parquet table of the same name under the
    store's path. Every batch overwrites its own partition there, so retries are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df) if side_outputs else nullcontext():
            for name, side_transform in side_outputs.items():
                overwrite_table(
                    side_transform(batch_df), f"{store.path}/{name}/batch={batch_id}"
                )
            if not store.merge(str(batch_id), rows=transform(batch_df)):
                # Spark commits streaming state only if the batch is fully consumed.
                batch_df.write.format("noop").mode("overwrite").save()

    run_available_now(
        stream.sparkSession, stream.writeStream.foreachBatch(process_batch), store.path
    )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, target: str
) -> None:
    """Run a stream from its checkpoint under ``target`` until all available data is processed.

    State is stored off-heap in RocksDB unless the session configures another state store provider.
    """
    configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_SETTING, None)
    if configured_provider is None:
        spark.conf.set(_STATE_STORE_PROVIDER_SETTING, _ROCKSDB_PROVIDER_CLASS)
    try:
        writer = writer.option("checkpointLocation", f"{target}/checkpoint")
        query = writer.trigger(availableNow=True).start()
    finally:
        if configured_provider is None:
            spark.conf.unset(_STATE_STORE_PROVIDER_SETTING)
    try:
        query.awaitTermination()
    finally:
        query.stop()
