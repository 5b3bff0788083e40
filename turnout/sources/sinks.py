"""Sinks that write results by fully overwriting the target table."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from turnout.sources.folders import Folder

_SUCCESS_MARKER = "_SUCCESS"
_SPARK_OUTPUT_PREFIXES = ("part-", _SUCCESS_MARKER, "_temporary")


def overwrite_table(
    df: DataFrame, path: str, other_layouts: Iterable[Collection[str]] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back.

    Output from earlier or interrupted writes is replaced too, so a failed job is safe to rerun.
    To prevent data loss from a mistyped path, a folder is rejected unless it is empty or contains
    a version of this table, with columns matching ``df`` or one of ``other_layouts``.
    """
    spark = df.sparkSession
    names = Folder(spark, path).names()
    unexpected = [
        name
        for name in names
        if not name.lstrip(".").startswith(_SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not a table to replace: it holds {unexpected[0]}"
        )
    allowed_column_sets = [set(columns) for columns in (df.columns, *other_layouts)]
    has_part_files = any(name.startswith("part-") for name in names)
    if (
        has_part_files
        and set(spark.read.parquet(path).columns) not in allowed_column_sets
    ):
        raise FileExistsError(f"{path} holds a table with other columns")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def overwrite_catalog_table(df: DataFrame, table_name: str) -> DataFrame:
    """Overwrite the catalog table ``table_name`` with ``df`` and read it back."""
    df.write.mode("overwrite").saveAsTable(table_name)
    return df.sparkSession.table(table_name)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed write."""
    return Folder(spark, path).has(_SUCCESS_MARKER)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``overwrite_table``, rejecting incomplete writes."""
    if not is_write_complete(spark, path):
        raise FileNotFoundError(f"there is no complete table at {path}")
    return spark.read.parquet(path)
