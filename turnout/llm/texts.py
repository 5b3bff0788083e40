"""Helpers for passing whole texts to Python UDFs in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Word delimiters; the same characters that ``bytes.split`` splits on.
WHITESPACE = b" \t\n\v\f\r"

# Python needs tens of bytes of memory per byte of text, so process only this much at a time.
CHUNK_BYTES = 1024**2

BATCH_BYTES = 8 * 1024**2
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default suits short rows. With documents, the JVM and Python sides of every task each
    hold several batches of tens of megabytes off-heap, which executor memory does not cover.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def text_as_bytes() -> Column:
    """Cast ``text`` to binary, treating null as empty."""
    return F.ifnull("text", F.lit("")).cast("binary")


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.ifnull(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices of size at most ``limit``, excluding their first item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def iter_rows(batches: Iterable[pa.RecordBatch], text_col: str) -> Iterator[dict]:
    """Yield rows as dicts, converting each batch in chunks sized by ``text_col``."""
    for batch in batches:
        for chunk in chunk_texts(batch[text_col]):
            yield from batch[chunk].to_pylist()


def map_texts(
    func: Callable[[list[bytes]], list],
    result_ddl: str,
    column: Column | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one value of type ``result_ddl`` per text.

    Args:
        column: Non-null binary column holding the texts. Defaults to ``text``.
    """
    limit_arrow_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[chunk].to_pylist()) for chunk in chunk_texts(texts, chunk_bytes)
        )
        return pa.concat_arrays([pa.array(values, arrow_type) for values in results])

    return map_batch(text_as_bytes() if column is None else column)


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add struct fields as top-level columns, replacing any columns with the same names."""
    return df.withColumns({name: struct[name] for name in field_names})


class LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each replacement on first use."""

    def __init__(self, replace: Callable[[str], str]) -> None:
        super().__init__()
        self._replace = replace

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self._replace(chr(code_point))
        return self[code_point]
