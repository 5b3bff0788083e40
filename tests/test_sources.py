"""Test source table loading, schema validation and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import patient, write_tables
from turnout.audits.warehouse import source_schema_check, unmatched_references
from turnout.operators.components import connected_components
from turnout.plans.features import appointment_features
from turnout.sources import SchemaError, Warehouse, catalog_source
from turnout.sources.folders import Folder
from turnout.sources.schemas import SCHEMAS
from turnout.sources.scratch import (
    bucketed,
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
    release,
)


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    source = write_tables(tmp_path)
    invalid_df = spark.range(1).select(F.col("id").cast("string").alias("location_id"))
    invalid_df.write.mode("overwrite").parquet(f"{source}/locations.parquet")
    with pytest.raises(SchemaError) as exc_info:
        source_schema_check(spark, source)
    assert str(exc_info.value).split("; ") == [
        "locations.location_id should be bigint but is string",
        "locations.location_display_name should be string but is missing",
    ]


def test_dropped_source_column_fails_job(spark, tmp_path):
    source = write_tables(tmp_path / "source")
    Warehouse(spark, source).check()
    patients_df = Warehouse(spark, write_tables(tmp_path / "intact"))["patients"]
    patients_df.drop("pat_race").write.mode("overwrite").parquet(
        f"{source}/patients.parquet"
    )
    with pytest.raises(
        SchemaError, match="patients.pat_race should be string but is missing"
    ):
        appointment_features(spark, source)


def test_empty_tables_report_zero_counts(spark, tmp_path):
    source = write_tables(tmp_path)
    column_stats = source_schema_check(spark, source).collect()
    assert len(column_stats) == sum(map(len, SCHEMAS.values()))
    assert {row[2:] for row in column_stats} == {(0, 0, 0)}
    assert [row[2:] for row in unmatched_references(spark, source).collect()] == [
        (0,) * 4
    ] * 11


def test_warehouse_accepts_dataframe_sources(spark):
    locations = spark.sql(
        "SELECT 0 AS extra, 'North' AS LOCATION_DISPLAY_NAME, 1L AS location_id"
    )
    assert tuple(Warehouse(spark, {"locations": locations})["locations"].first()) == (
        1,
        "North",
    )
    with pytest.raises(SchemaError, match="locations.location_id"):
        Warehouse(spark, {"locations": locations.drop("location_id")})["locations"]


def test_warehouse_reads_catalog_tables(spark, tmp_path):
    file_warehouse = Warehouse(spark, write_tables(tmp_path, patients=[patient(1)]))
    spark.sql("CREATE DATABASE clinic")
    file_warehouse["patients"].write.saveAsTable("clinic.patients")
    catalog_warehouse = Warehouse(spark, catalog_source(spark, "clinic"))
    assert (
        catalog_warehouse["patients"].collect() == file_warehouse["patients"].collect()
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        Path(checkpoint_dir).name in Path(file).parts
        for file in materialized_df.inputFiles()
    )


def test_connected_components_keeps_only_final_scratch_table(spark):
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    paths_before = set(scratch_dir.glob("components-*"))
    edges_df = spark.range(20).select("id", (F.col("id") + 1).alias("next"))
    components_df = connected_components(edges_df, "id", "next")
    assert len(set(scratch_dir.glob("components-*")) - paths_before) == 1
    release(components_df)
    assert set(scratch_dir.glob("components-*")) == paths_before


def test_intermediate_and_bucketed_tables_are_cleaned_up(spark, capsys):
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    df = materialize_with_cleanup(
        lambda: materialize(spark.range(9), "a-step").limit(5), "numbers"
    )
    with bucketed(df, "id", n_buckets=3) as bucketed_df:
        counts_df = bucketed_df.groupBy("id").count()
        counts_df.explain()
        assert (
            len(counts_df.collect()) == 5 and "Exchange" not in capsys.readouterr().out
        )
    assert not [*scratch_dir.glob("a-step-*"), *scratch_dir.glob("by-id-*")]


def test_remove_rejects_directory_not_owned_by_current_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove()
    assert tmp_path.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    unconfigured_spark = SimpleNamespace(conf={}, sparkContext=fake_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(unconfigured_spark, "numbers")
