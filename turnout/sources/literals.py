"""Small DataFrames built from literal values."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a small or empty DataFrame by inlining rows in the query plan. ``schema`` is DDL.

    Unlike with ``createDataFrame``, the planner knows the size and no Python worker is started.
    """
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(values.cast(f"array<struct<{schema}>>"))
    )
