"""Helpers for operators that make multiple passes over a DataFrame."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sum_arrays(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: int | tuple[int, ...],
    dtype: type[int] | type[float] = float,
) -> np.ndarray:
    """Sum the fixed-shape arrays from ``batch_fn`` per partition, then element-wise in Spark.

    The driver collects a single array regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape, dtype)).ravel()
        nonzero = np.flatnonzero(total)
        yield pa.record_batch([nonzero, total[nonzero]], ["cell", "total"])

    partial_sums = df.mapInArrow(
        sum_partition, f"cell long, total {'long' if dtype is int else 'double'}"
    )
    indices, totals = partial_sums.groupBy("cell").sum("total").toArrow().columns
    result = np.zeros(shape, dtype)
    result.put(indices.to_numpy(), totals.to_numpy())
    return result


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each pass, unless the session already configures it."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
