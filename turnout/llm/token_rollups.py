"""Token totals by source, language and tokenizer version, maintained from signed deltas.

A ledger records each document's contribution. A change retracts the old contribution with a
negative delta and adds the new one with a positive delta, and the totals are updated by the sum of
those deltas. Only changed texts are tokenized, and only the deltas are written.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.sources.scratch import materialize, release
from turnout.sources.store import MergeTableSpec, MergeStore

# In ascending precedence, which resolves multiple changes to the same document within a batch.
CHANGE_TYPES = ("recount", "insert", "revise", "delete")

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


class TokenRollup:
    """Token totals stored in the directory ``path``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        ledger = MergeTableSpec(
            f"doc_id long, {_TOTALS_SCHEMA}",
            lambda df: _sum_deltas(df, "doc_id", *_GROUP_KEYS),
        )
        totals = MergeTableSpec(
            _TOTALS_SCHEMA, lambda df: _sum_deltas(df, *_GROUP_KEYS)
        )
        self._store = MergeStore(spark, path, ledger=ledger, totals=totals)

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` by ``source``, ``lang`` and ``tokenizer``."""
        return self._store.read("totals")

    def documents(self) -> DataFrame:
        """Return the same columns as ``totals``, broken down by ``doc_id``."""
        return self._store.read("ledger")

    def commit(
        self, batch_id: str, changes: DataFrame, tokenizers: Mapping[str, Column]
    ) -> bool:
        """Apply a batch atomically. Return False without reading it if it was already committed.

        ``insert`` and ``revise`` replace the document's counts for all tokenizer versions.
        ``recount`` replaces only its counts for the given versions, e.g. when adding a tokenizer.
        ``delete`` requires only the ID and is a no-op for an unknown one.

        A null ``change`` is an insert, a null text has zero tokens, and a null source or language
        forms its own group. Rows are deduplicated by ID, preferring the highest-precedence change
        type, then the most tokens. Rows with a null ID are all counted and can never be changed.
        Texts are counted in full regardless of length. Other columns are ignored, and an empty
        batch only records its ID.

        Args:
            changes: Rows with ``change``, ``doc_id``, ``source``, ``lang`` and ``text``.
            tokenizers: Maps each version name to a column that counts the tokens in ``text``.
        """
        if batch_id in self._store.batches():
            return False
        counted = materialize(_count_tokens(changes, tokenizers), "counted")
        sort_key = F.struct("strength", "counts", "source", "lang")
        best_per_doc = (
            counted.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(F.max(sort_key).alias("best"))
        )
        null_id_rows = counted.filter(F.isnull("doc_id"))
        deduped = materialize(
            best_per_doc.select("doc_id", "best.*").unionByName(null_id_rows), "changes"
        )

        additions = deduped.filter(
            F.col("strength") != CHANGE_TYPES.index("delete")
        ).select(
            "doc_id",
            "source",
            "lang",
            F.inline("counts"),
            F.lit(1).alias("n_documents"),
        )
        changed_docs = deduped.select("doc_id", "strength").dropna()
        existing = self._store.read("ledger", changed_docs.select("doc_id")).join(
            changed_docs, "doc_id"
        )
        outdated = existing.filter(
            (F.col("strength") != CHANGE_TYPES.index("recount"))
            | F.col("tokenizer").isin(*tokenizers)
        )
        negated = {name: -F.col(name) for name in ("n_documents", "n_tokens")}
        retractions = outdated.drop("strength").withColumns(negated)

        deltas = materialize(
            _sum_deltas(additions.unionByName(retractions), "doc_id", *_GROUP_KEYS),
            "entries",
        )
        self._store.merge(
            batch_id, ledger=deltas, totals=_sum_deltas(deltas, *_GROUP_KEYS)
        )
        release(counted, deduped, deltas)
        self._store.compact()
        return True


def _count_tokens(changes: DataFrame, tokenizers: Mapping[str, Column]) -> DataFrame:
    """Replace each text with token ``counts`` and each change type with its numeric precedence."""
    if not tokenizers:
        raise ValueError("a batch needs a tokenizer")
    change_type = F.ifnull("change", F.lit("insert"))
    unknown_type_error = F.raise_error(
        F.concat(F.lit("unknown kind of change: "), change_type)
    )
    precedence = F.when(
        change_type.isin(*CHANGE_TYPES),
        F.array_position(F.lit(list(CHANGE_TYPES)), change_type) - 1,
    )
    counts = [
        F.struct(
            F.lit(version).alias("tokenizer"), count.cast("long").alias("n_tokens")
        )
        for version, count in sorted(tokenizers.items(), key=lambda item: item[0])
    ]
    return changes.withColumn(
        "text", F.when(change_type != "delete", F.col("text"))
    ).select(
        F.col("doc_id").cast("long"),
        precedence.otherwise(unknown_type_error).alias("strength"),
        F.array(*counts).alias("counts"),
        "source",
        "lang",
    )


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum signed deltas by key, dropping groups that net to zero."""
    sums = deltas.groupBy(*keys).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter((F.col("n_documents") != 0) | (F.col("n_tokens") != 0))
