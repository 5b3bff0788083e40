"""Read corpus tables and split rows into training and held-out sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<table_name>.parquet`` from any Spark-supported file system."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a row is in ``fold``, by the CRC-32 of its string id modulo ``n_folds``.

    Always true for a null ``doc_id``.
    """
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return F.ifnull(assigned_fold == fold, F.lit(True))
