"""Test table overwrites and the safeguards against overwriting unrelated data."""

import pytest

from turnout.sources.sinks import read_table, overwrite_catalog_table, overwrite_table


def test_overwrite_keeps_only_new_rows(spark, tmp_path):
    overwrite_table(spark.range(100), str(tmp_path))
    assert overwrite_table(spark.range(2), str(tmp_path)).count() == 2
    assert overwrite_table(spark.range(0), str(tmp_path)).count() == 0


def test_overwrite_catalog_table(spark):
    overwrite_catalog_table(spark.range(100), "numbers")
    assert overwrite_catalog_table(spark.range(2), "numbers").count() == 2


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        overwrite_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("columns", [["other"], ["id"], ["id", "n", "other"]])
def test_overwrite_rejects_different_schema_unless_allowed(spark, tmp_path, columns):
    overwrite_table(
        spark.range(5).selectExpr(*(f"id AS {name}" for name in columns)), str(tmp_path)
    )
    df = spark.range(1).selectExpr("id", "0 AS n")
    with pytest.raises(FileExistsError, match="other columns"):
        overwrite_table(df, str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 5
    assert overwrite_table(df, str(tmp_path), other_layouts=[columns]).count() == 1


def test_failed_write_is_unreadable_and_can_be_retried_without_cleanup(spark, tmp_path):
    overwrite_table(spark.range(100), str(tmp_path))
    failing_df = spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        overwrite_table(failing_df, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="complete"):
        read_table(spark, str(tmp_path))
    overwrite_table(spark.range(3), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 3
