"""Helpers for processing vector columns as float64 NumPy matrices, with one row per vector."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_abs_below(vector: Column | str, limit: float = math.inf) -> Column:
    """Check that ``abs(x) < limit`` for every element. False for NaN and null elements or vectors."""
    return F.ifnull(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < limit), F.lit(False)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix."""
    elements = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return elements.astype(np.float64).reshape(len(vectors), -1)


def map_vectors(
    function: Callable[[np.ndarray], np.ndarray],
    vector: Column | str,
    element_type: str = "double",
) -> Column:
    """Apply a row-preserving matrix function to a vector column, batched by vector length.

    Null and empty vectors map to null. The output's ``element_type`` is ``double`` or ``long``.
    """
    result_type = pa.list_({"double": pa.float64(), "long": pa.int64()}[element_type])

    def map_length_group(vectors: pa.Array, length: int) -> pa.Array:
        if not length:
            return pa.nulls(len(vectors), result_type)
        result = function(to_matrix(vectors))
        offsets = np.arange(len(result) + 1) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel(), result_type)

    @F.arrow_udf(f"array<{element_type}>")
    def map_batch(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
        groups = [
            map_length_group(vectors.filter(lengths == n), n)
            for n in np.unique(lengths)
        ]
        return pa.concat_arrays(groups).take(lengths.argsort(kind="stable").argsort())

    return map_batch(vector)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so that squaring it neither overflows nor underflows."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of all row pairs from two matrices scaled by ``rescale_rows``."""
    norms = np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1))
    return np.divide(left @ right.T, np.sqrt(norms, out=norms), out=norms)
