"""Builders for small source tables. All patients and appointments in the tests are synthetic."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.operators.skew import HEAVY_ROWS_SETTING
from turnout.plans.appointments import LABELS
from turnout.plans.layout import FEATURE_LEVELS
from turnout.sources.schemas import SCHEMAS

ts = datetime.fromisoformat

# Force small test inputs to use the query plans intended for cluster-scale data.
CLUSTER_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HEAVY_ROWS_SETTING: "25",
}

# The (kept, rescheduled, cancel) indicator values for each outcome.
STATUS_INDICATORS = {
    "kept": ("Y", "N", "N"),
    "rescheduled": ("N", "Y", "N"),
    "cancelled": ("N", "N", "Y"),
    "no_show": ("N", "N", "N"),
    "unknown": (None, "N", "N"),
}


def appointment(
    appt_id: int, scheduled_at: str, outcome: str = "kept", patient: int = 1, **other
) -> dict:
    """Build a non-deleted appointment row, booked a week in advance and loaded the day after."""
    kept, rescheduled, cancel = STATUS_INDICATORS[outcome]
    return {
        "appt_id": appt_id,
        "appt_patient_id": patient,
        "appt_kept_ind": kept,
        "appt_rescheduled_ind": rescheduled,
        "appt_cancel_ind": cancel,
        "appt_delete_ind": "N",
        "appt_reason": "Follow up",
        "appt_date": ts(scheduled_at),
        "appt_create_timestamp": ts(scheduled_at) - timedelta(days=7),
        "loaded_at": ts(scheduled_at) + timedelta(days=1),
        **other,
    }


def patient(pat_id: int, **other) -> dict:
    """Build a non-deleted patient row whose other columns default to null."""
    return {"pat_id": pat_id, "pat_delete_ind": "N", **other}


def write_tables(base_dir: Path, **tables: list[dict | tuple]) -> str:
    """Write all source tables to the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_rows(base_dir, name, tables.get(name, []))
    return str(base_dir)


def append_rows(base_dir: Path | str, table: str, rows: list[dict | tuple]) -> None:
    """Append rows to a table as a new Parquet file. Tuples must follow the schema's order."""
    schema = to_arrow_schema(SCHEMAS[table])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    table_dir = Path(base_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"load-{file_index}.parquet"
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows via Arrow."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_features_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a feature DataFrame in which unspecified features default to their first level."""
    first_levels = {name: levels[0] for name, levels in FEATURE_LEVELS.items()}
    defaults = {"pat_id": 1, "appt_id": 1} | dict.fromkeys(LABELS, 0) | first_levels
    column_defs = (
        f"{name} {'string' if isinstance(v, str) else 'int'}"
        for name, v in defaults.items()
    )
    return create_df(
        spark,
        ", ".join(column_defs),
        [tuple((defaults | row).values()) for row in rows],
    )


def collect_by_key(df: DataFrame, key: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by the key column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
