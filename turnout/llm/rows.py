"""Row selection for a corpus: training samples and filtering by keep/drop decisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.sources.scratch import materialize, release

# Oversample by this factor and then trim, because the population size is only an estimate.
_OVERSAMPLING_FACTOR = 1.25


def row_key() -> Column:
    """Build a key of id and text hash, which distinguishes rows with duplicate or null ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def uniform(*inputs: Column | str) -> Column:
    """Hash the inputs to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*inputs), 12) + 0.5) / float(2**52)


def sample_per_label(
    df: DataFrame, item_col: str, label: Column, limit: int
) -> DataFrame:
    """Materialize a deterministic sample of at most ``limit`` distinct items per label.

    The result has ``item_col``, ``label`` and ``population``, the label's approximate distinct
    item count. Rows with a null label or item are dropped.
    """
    labelled = df.select(label.alias("label"), item_col).dropna()
    population = F.approx_count_distinct(item_col).alias("population")
    populations = materialize(labelled.groupBy("label").agg(population), "labels")
    oversampled = labelled.join(populations, "label").filter(
        uniform(item_col) * F.col("population") < _OVERSAMPLING_FACTOR * limit + 16
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(uniform(item_col), item_col)
    )
    trimmed = (
        oversampled.distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
        .drop("rank")
    )
    sample = materialize(trimmed, "sample")
    release(populations)
    return sample


def drop_rows_by_key(
    docs: DataFrame, keys_to_drop: DataFrame, key_fn: Callable[[], Column] = row_key
) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``keys_to_drop``, with all their columns."""
    return (
        _pack_rows(docs, key_fn)
        .join(keys_to_drop.select("row_key"), "row_key", "anti")
        .select("row.*")
    )


def select_kept_rows(
    docs: DataFrame, decisions: DataFrame, key_fn: Callable[[], Column] = row_key
) -> DataFrame:
    """Return the documents marked ``kept``, given one decision per row, matched on ``row_key``.

    Rows that share a key are deduplicated to at most one.
    """
    key_stats = decisions.groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    flagged_keys = materialize(
        key_stats.filter(~F.col("kept") | (F.col("n") > 1)), "contested"
    )
    unique_rows = drop_rows_by_key(docs, flagged_keys, key_fn)
    duplicate_keys = flagged_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicates = _pack_rows(docs, key_fn).join(duplicate_keys, "row_key", "semi")
    deduplicated = duplicates.groupBy("row_key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _pack_rows(docs: DataFrame, key_fn: Callable[[], Column]) -> DataFrame:
    return docs.select(key_fn(), F.struct("*").alias("row"))
