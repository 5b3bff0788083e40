"""Builders for small test corpora. All texts are synthetic."""

import random
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "key",
    "count",
    "size",
    "score",
    "kept",
    "shard",
    "label",
    "a.b",
)

# The schema and a sample row for each corpus table.
TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string, n_chars long",
        (1, "Some words", "en", "web", 10),
    ),
    "labels": ("doc_id long, quality int, toxic int", (1, 1, 1)),
    "benchmark": ("item_id long, text string", (1, "other words")),
    "pages": (
        "page_id long, url string, html string",
        (1, "http://example.org", "<p>Hi"),
    ),
    "conversations": (
        "conv_id long, turn long, role string, text string",
        (1, 0, "assistant", "Hi"),
    ),
    "embeddings": (
        "vec_id long, embedding array<float>, label int",
        (1, [0.6, 0.8], 1),
    ),
}


def create_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text, *extra_columns)`` plus ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_df(
            spark, ", ".join(["doc_id long", "text string", *extra_columns]), rows
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition into several partitions and add all ``CONFLICTING_COLUMNS``."""
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka ru mi to ne pa so vu"
) -> str:
    """Generate random words of one to four syllables."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending with nulls last."""
    return doc_id is None, doc_id or 0


def create_embeddings_df(
    spark: SparkSession, rows: list[tuple], element_type: str = "double"
) -> DataFrame:
    """Create a DataFrame of ``(vec_id, embedding)`` plus ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def write_edge_case_corpus(spark: SparkSession, corpus_dir: Path, empty: bool) -> str:
    """Write all tables with conflicting columns, either empty or with two rows per null pattern."""
    conflicting_columns = dict.fromkeys(
        ("held_out", "size", "score", "kept", "change", "row"), F.lit("x")
    )
    for name, (schema, sample_row) in TABLES.items():
        rows = (
            [] if empty else 2 * list(product(*((value, None) for value in sample_row)))
        )
        create_df(spark, schema, rows).withColumns(conflicting_columns).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)
