"""Helpers for building columns or rows from a mapping of names to expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_entries(
    label_col: str, entries: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Generate one row per entry, with its key in ``label_col`` followed by its columns."""
    structs = [
        F.struct(F.lit(name).alias(label_col), *alias_columns(fields))
        for name, fields in entries.items()
    ]
    return F.inline(F.array(*structs))
