"""Storage-independent access to the twelve source tables."""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from turnout.sources.folders import Folder
from turnout.sources.schemas import SCHEMAS

# A folder with a Parquet file or folder ``<table>.parquet`` per table, or DataFrames keyed by table
# name. The latter can come from any Spark source, such as a catalog, JDBC, CSV or a stream.
Source = str | os.PathLike | Mapping[str, DataFrame]

BATCH_BYTES_SETTING = "spark.turnout.streamBatchBytes"
DEFAULT_BATCH_BYTES = 16 * 1024**3


class SchemaError(ValueError):
    """Raised when a source table's declared column is missing or has the wrong data type."""


@dataclass(frozen=True)
class Warehouse:
    """Reader that validates source tables and selects their declared columns.

    Access tables by name, e.g. ``warehouse["patients"]``.
    """

    spark: SparkSession
    source: Source

    def __getitem__(self, table: str) -> DataFrame:
        self.check(table)
        if isinstance(self.source, Mapping):
            return self.source[table].select(*SCHEMAS[table].names)
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream. Folder sources load new files in size-limited batches."""
        if isinstance(self.source, Mapping):
            return self[table]
        self.check(table)
        batch_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        reader = self.spark.readStream.schema(SCHEMAS[table])
        # The table may be a single file, which a file stream accepts only through a glob pattern.
        glob = f"{self.source}/{{{table}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(glob)

    def check(self, *tables: str) -> None:
        """Validate the schemas of the given tables, or of all tables by default.

        Raises ``SchemaError`` listing every missing column and type mismatch. Spark fills columns
        missing from the files with nulls, which would silently become default codes in the
        features. Only metadata is read.
        """
        errors = [
            error for table in tables or SCHEMAS for error in self._problems(table)
        ]
        if errors:
            raise SchemaError("; ".join(errors))

    def _problems(self, table: str) -> list[str]:
        if isinstance(self.source, Mapping):
            dtypes = self.source[table].dtypes
        else:
            path = self._path(table)
            dtypes = _read_column_types(
                self.spark, path, Folder(self.spark, path).modified_at()
            )
        actual_types = {name.lower(): dtype for name, dtype in dtypes}
        expected_types = {
            column.name: column.dataType.simpleString() for column in SCHEMAS[table]
        }
        return [
            f"{table}.{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]

    def _path(self, table: str) -> str:
        return f"{self.source}/{table}.parquet"


@lru_cache(maxsize=256)
def _read_column_types(
    spark: SparkSession, path: str, modified_at: int | None
) -> list[tuple[str, str]]:
    """Return column types, cached per table version because schema inference runs a Spark job."""
    return spark.read.parquet(path).dtypes


def catalog_source(spark: SparkSession, database: str) -> Source:
    """Return the source tables that exist under their standard names in a catalog database."""
    names = {table: f"{database}.{table}" for table in SCHEMAS}
    return {
        table: spark.table(name)
        for table, name in names.items()
        if spark.catalog.tableExists(name)
    }
