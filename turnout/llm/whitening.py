"""PCA whitening of embeddings using shifted CholeskyQR.

Follows Fukaya et al., "Shifted Cholesky QR for Computing the QR Factorization of Ill-Conditioned
Matrices" (2020). The Cholesky factor of the centred rows' Gram matrix is their R factor, but
forming that matrix squares the condition number. A small diagonal shift prevents the factorisation
from breaking down, and later passes repeat it on the partially orthogonalised rows. The product of
the factors is R to double precision, and its singular vectors are the principal components.

Each pass scans the vectors and shuffles one triangular matrix per task. The orthogonalised rows are
recomputed in each pass and never stored. The driver holds only d x d matrices, for dimension d.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.passes import sum_arrays
from turnout.llm.vectors import all_abs_below, map_vectors, to_matrix

_EPSILON = np.finfo(np.float64).eps

# Exclusive bound on element magnitude, so that sums of squares cannot overflow.
_MAX_MAGNITUDE = 1e100


@dataclass(frozen=True)
class WhiteningModel:
    """Principal components of ``n_rows`` vectors, as unit-norm rows sorted by descending variance.

    Variances are normalised by ``n_rows``. Each component's largest-magnitude element is positive.
    """

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the variance in all directions."""
        return self.variances / self.total_variance

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add ``whitened``: the centred ``embedding`` projected onto unit-variance components.

        It is null for vectors that ``fit_whitening`` would exclude. Other columns are unchanged.
        """
        mean = self.mean
        projection = self.components.T / np.sqrt(self.variances)
        valid_embedding = F.when(_is_valid_embedding(len(mean)), F.col("embedding"))
        whitened = map_vectors(lambda rows: (rows - mean) @ projection, valid_embedding)
        return vectors.withColumn("whitened", whitened)


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors in the ``embedding`` column.

    A vector is excluded if it is null or empty, has an element that is null, NaN or at least 1e100
    in magnitude, or does not have the most common length (ties go to the shortest). Rows are not
    deduplicated, and other columns are ignored.

    Components with equal variance form an arbitrary orthonormal basis of their subspace. Directions
    that vary only within rounding error cannot be whitened and are dropped, so a single vector or
    empty input gives no components.

    Args:
        n_components: Maximum number of components to keep. Defaults to all.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("a whitening needs a component")
    rows, n_rows, mean = _filter_and_compute_mean(vectors)
    if not n_rows:
        return WhiteningModel(0, mean, np.empty((0, 0)), np.empty(0), 0.0)
    _, stddevs, components = np.linalg.svd(
        _compute_r_factor(rows, n_rows, mean) / math.sqrt(n_rows)
    )
    tolerance = len(mean) * _EPSILON * (stddevs[0] + np.linalg.norm(mean))
    components = components[stddevs > tolerance][:n_components]
    top_loadings = components[
        np.arange(len(components)), np.abs(components).argmax(axis=1)
    ]
    variances = np.square(stddevs)
    return WhiteningModel(
        n_rows,
        mean,
        components * np.sign(top_loadings)[:, None],
        variances[: len(components)],
        float(variances.sum()),
    )


def identity_error(whitened: DataFrame) -> float:
    """Return ``max(abs(covariance - I))`` for ``whitened``, or 0 if there are no valid vectors."""
    rows, n_rows, mean = _filter_and_compute_mean(
        whitened.select(F.col("whitened").alias("embedding"))
    )
    if not n_rows:
        return 0.0
    return float(
        np.abs(_compute_gram_matrix(rows, mean, []) / n_rows - np.eye(len(mean))).max()
    )


def solve_upper(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Compute ``rows @ inv(factor)`` for an upper triangular ``factor`` by block substitution."""
    if len(factor) == 1:
        return rows / factor
    half = len(factor) // 2
    left = solve_upper(rows[:, :half], factor[:half, :half])
    right = solve_upper(
        rows[:, half:] - left @ factor[:half, half:], factor[half:, half:]
    )
    return np.hstack([left, right])


def _is_valid_embedding(length: int) -> Column:
    return (F.size("embedding") == length) & all_abs_below("embedding", _MAX_MAGNITUDE)


def _filter_and_compute_mean(vectors: DataFrame) -> tuple[DataFrame, int, np.ndarray]:
    """Return the valid vectors, their count and their mean."""
    valid = vectors.select("embedding").filter(
        all_abs_below("embedding", _MAX_MAGNITUDE)
    )
    length_stats = valid.groupBy(F.size("embedding").alias("length")).agg(
        F.count("*").alias("n_rows"), F.min("embedding").alias("first")
    )
    most_common = (
        length_stats.filter("length > 0").orderBy(F.desc("n_rows"), "length").first()
    )
    if most_common is None:
        return valid, 0, np.empty(0)
    rows = valid.filter(F.size("embedding") == most_common.length)
    # Sum differences from a reference vector to avoid losing precision to a large common offset.
    reference = np.array(most_common.first, np.float64)
    delta_sum = sum_arrays(
        rows,
        lambda batch: (to_matrix(batch[0]) - reference).sum(axis=0),
        len(reference),
    )
    return rows, most_common.n_rows, reference + delta_sum / most_common.n_rows


def _compute_gram_matrix(
    rows: DataFrame, mean: np.ndarray, factors: list[np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of the centred rows after applying each factor's inverse in order."""

    def compute_upper_gram(batch: pa.RecordBatch) -> np.ndarray:
        solved = reduce(solve_upper, factors, to_matrix(batch[0]) - mean)
        return np.triu(solved.T @ solved)

    upper = sum_arrays(rows, compute_upper_gram, (len(mean), len(mean)))
    return upper + np.triu(upper, 1).T


def _compute_r_factor(rows: DataFrame, n_rows: int, mean: np.ndarray) -> np.ndarray:
    """Compute the R factor of the centred rows' QR factorisation.

    Iteration stops after an unshifted pass on nearly orthonormal columns. Rank-deficient input
    never reaches that state, but each shifted pass shrinks the spurious variance introduced by the
    shifts, so iteration also stops once that falls below rounding error.
    """
    dim = len(mean)
    shift = 11 * dim * (math.sqrt(n_rows) + dim + 1) * _EPSILON
    factors, spurious_variance = [], 1.0
    while spurious_variance > _EPSILON**2:
        gram = _compute_gram_matrix(rows, mean, factors)
        min_eigenvalue, max_eigenvalue = np.linalg.eigvalsh(gram)[[0, -1]]
        if max_eigenvalue <= 0:
            return gram
        if not factors or min_eigenvalue <= shift * max_eigenvalue:
            gram += shift * max_eigenvalue * np.eye(dim)
            spurious_variance *= shift
        factors.append(np.linalg.cholesky(gram, upper=True))
        if len(factors) > 1 and min_eigenvalue > max_eigenvalue / 2:
            break
    return reduce(np.matmul, reversed(factors))
