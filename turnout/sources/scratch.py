"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from turnout.sources.folders import Folder

_MATERIALIZED: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_INTERMEDIATE_TABLES: ContextVar[list[DataFrame]] = ContextVar("steps")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used yet."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/turnout/{label}-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table that lasts until ``release`` or application exit.

    Unlike a cache, the table survives executor loss. It also truncates the lineage and gives
    the planner accurate size statistics. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = _create_temp_folder(spark, label)
    rows.write.mode("append").options(**options or {}).parquet(folder.path)
    table = spark.read.schema(rows.schema).parquet(folder.path)
    _MATERIALIZED[table] = folder
    _INTERMEDIATE_TABLES.get([]).append(table)
    return table


def materialize_with_cleanup(
    build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_fn``, then release its intermediate tables."""
    intermediates: list[DataFrame] = []
    token = _INTERMEDIATE_TABLES.set(intermediates)
    try:
        result_df = build_fn()
    finally:
        _INTERMEDIATE_TABLES.reset(token)
    table = materialize(result_df, label)
    release(*(df for df in intermediates if df in _MATERIALIZED))
    return table


@contextmanager
def bucketed(
    rows: DataFrame,
    key: str,
    n_buckets: int,
    options: Mapping[str, object] | None = None,
) -> Iterator[DataFrame]:
    """Yield a temporary table bucketed by ``key`` for shuffle-free joins and aggregations.

    Bucketing metadata requires a catalog, so the table is registered in the current database
    until the context exits.
    """
    spark = rows.sparkSession
    table_name = f"turnout_scratch_{uuid.uuid4().hex}"
    folder = _create_temp_folder(spark, f"by-{key}")
    try:
        writer = rows.write.bucketBy(n_buckets, key).options(**options or {})
        writer.saveAsTable(table_name, "parquet", path=folder.path)
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        folder.remove()


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. DataFrames derived from them become unreadable."""
    for table in tables:
        _MATERIALIZED.pop(table).remove()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions in the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _create_temp_folder(spark: SparkSession, label: str) -> Folder:
    folder = Folder(spark, new_scratch_path(spark, label))
    folder.create(temporary=True)
    return folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="turnout-"))
    return sc.getCheckpointDir()
