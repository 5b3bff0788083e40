"""Fit ridge logistic regression weights on binary indicators in a few full passes over the data.

The first pass counts indicator co-occurrences, which gives the exact Hessian of the loss at the
intercept-only model. BFGS initialised with this Hessian needs far fewer passes than a cold start.
Each task sums the losses and gradients of its blocks and Spark aggregates the partial sums, so the
driver collects only a few values per weight.

Weight matrices have an intercept row followed by one row per indicator, and one column per class.
Binary models have a column only for the second class; the first class's logit is fixed at 0.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.models.convergence import warn_not_converged
from turnout.session import limit_codegen_method_size
from turnout.sources.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of indicators packed into each integer sent to the Python workers.
_WORD_BITS = 32

# Number of rows unpacked at a time: a multiple of 8, and small enough to fit in the CPU cache.
_CHUNK_ROWS = 1_024

# Armijo condition: halve a step until it achieves this fraction of the predicted loss decrease.
_MIN_IMPROVEMENT = 1e-4


def materialize_examples(
    rows: DataFrame, indicators: Sequence[str], label: Column, n_classes: int
) -> DataFrame:
    """``materialize`` the rows as blocks of bitmaps: a row mask, the indicators and the classes.

    Args:
        indicators: SQL conditions evaluated on each row.
        label: The class index, 0 to ``n_classes - 1``.
    """

    def pack_bits(conditions: Sequence[str]) -> Column:
        return F.expr(
            " | ".join(
                f"if({condition}, {1 << n}L, 0L)"
                for n, condition in enumerate(conditions)
            )
        )

    def build_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, *bitmasks = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            one_hot = labels == np.arange(n_classes)[:, None]
            if not one_hot.any(axis=0).all():
                raise ValueError(
                    f"a label must be a whole number from 0 to {n_classes - 1}"
                )
            packed_bytes = np.column_stack(bitmasks).astype("<u4").view(np.uint8)
            flags = np.unpackbits(
                packed_bytes, axis=1, count=len(indicators), bitorder="little"
            )
            bitmaps = np.packbits(
                np.vstack([np.ones(len(batch), bool), flags.T, one_hot]), axis=1
            )
            yield pa.record_batch({"block": [bitmaps.tobytes()]})

    offsets = range(0, len(indicators), _WORD_BITS)
    encoded = (
        pack_bits(indicators[n : n + _WORD_BITS]).alias(f"from_{n}") for n in offsets
    )
    examples = rows.select(label.cast("double").alias("label"), *encoded)
    limit_codegen_method_size(rows.sparkSession)
    blocks = examples.mapInArrow(build_bitmaps, "block binary")
    return materialize(blocks, "examples", {"parquet.block.size": 16 * 1024**2})


def fit_weights(
    blocks: DataFrame,
    n_indicators: int,
    n_classes: int,
    subsets: Sequence[Sequence[int]],
    penalty: float,
    tolerance: float,
    max_steps: int,
) -> list[np.ndarray]:
    """Return the weights that minimise the penalised log loss for each subset of indicators.

    One pseudo-observation with no active indicators is added per class.

    Args:
        blocks: The output of ``materialize_examples``.
        penalty: L2 strength. Adds ``penalty / 2`` times each squared, standardised weight to the
            summed loss.
        tolerance: A fit has converged once its next step would change a typical logit by no more
            than about this much.
    """
    n_weights = 1 + n_indicators
    added = np.vstack(
        [np.ones(n_classes), np.zeros((n_indicators, n_classes)), np.eye(n_classes)]
    )
    gram = _total(blocks, added, lambda bits: bits @ bits.T)
    optimizers = [
        _OptimizerState(subset, gram, n_classes, penalty, tolerance)
        for subset in subsets
    ]
    active = optimizers
    for _ in range(max_steps):
        trials = np.zeros((len(active), n_weights, optimizers[0].n_scores))
        for trial, optimizer in zip(trials, active, strict=True):
            trial[optimizer.places] = optimizer.trial()
        results = _total(
            blocks, added, partial(_losses_and_gradients, trials.swapaxes(1, 2).copy())
        )
        for optimizer, result in zip(active, results, strict=True):
            optimizer.advance(
                result[0], result[1:].reshape(-1, n_weights).T[optimizer.places].ravel()
            )
        active = [optimizer for optimizer in active if not optimizer.settled()]
        if not active:
            break
    else:
        warn_not_converged("the logistic regression", max_steps)
    return [
        optimizer.weights.reshape(-1, optimizer.n_scores) for optimizer in optimizers
    ]


class _OptimizerState:
    """BFGS state for one model: the best ``weights`` so far and the next ``step`` to try."""

    def __init__(
        self,
        indicators: Sequence[int],
        gram: np.ndarray,
        n_classes: int,
        penalty: float,
        tolerance: float,
    ) -> None:
        self.places = [0, *(1 + index for index in indicators)]
        self.n_scores = n = 1 if n_classes == 2 else n_classes
        n_rows, counts = gram[0, 0], gram[0, self.places]
        priors = gram[0, -n_classes:] / n_rows
        variances = counts * (n_rows - counts) / (n_rows * (n_rows - 1))
        self._ridge = np.repeat(penalty * variances, n)
        self._negligible = n_rows * tolerance**2

        self.weights = np.zeros(len(counts) * n)
        log_priors = np.log(priors)
        self.weights[:n] = log_priors[-n:] - (
            log_priors[0] if n == 1 else log_priors.mean()
        )
        self._loss = -n_rows * priors @ log_priors
        self._gradient = (
            np.outer(counts, priors[-n:]) - gram[self.places, -n:]
        ).ravel()

        logit_hessian = (np.diag(priors) - np.outer(priors, priors))[-n:, -n:]
        hessian = np.kron(gram[np.ix_(self.places, self.places)], logit_hessian)
        # The loss is flat for an indicator that is never active, and for a shift of all intercepts.
        # Any positive curvature in those directions keeps them at their initial values.
        hessian[:n, :n] += n > 1
        self._curvature = hessian + np.diag(self._ridge + np.repeat(counts == 0, n))
        self.step = -np.linalg.solve(self._curvature, self._gradient)

    def trial(self) -> np.ndarray:
        """Return the candidate weights after applying the step."""
        return (self.weights + self.step).reshape(-1, self.n_scores)

    def advance(self, loss: float, gradient: np.ndarray) -> None:
        """Accept or halve the step, given the unpenalised loss and gradient at ``trial``."""
        trial = self.weights + self.step
        loss = loss + self._ridge @ trial**2 / 2
        gradient = gradient + self._ridge * trial
        if not loss <= self._loss + _MIN_IMPROVEMENT * self._gradient @ self.step:
            self.step /= 2
            return
        grad_delta = gradient - self._gradient
        predicted_delta = self._curvature @ self.step
        if grad_delta @ self.step > 0:
            self._curvature += np.outer(grad_delta, grad_delta) / (
                grad_delta @ self.step
            )
            self._curvature -= np.outer(predicted_delta, predicted_delta) / (
                predicted_delta @ self.step
            )
        self.weights, self._loss, self._gradient = trial, loss, gradient
        self.step = -np.linalg.solve(self._curvature, gradient)

    def settled(self) -> bool:
        """Check for convergence: the predicted loss decrease is too small to justify a pass."""
        return -self._gradient @ self.step <= self._negligible


def _losses_and_gradients(trials: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Return each model's log loss, then its gradient. ``trials`` has axes (model, class, weight)."""
    n_models, n_scores, n_weights = trials.shape
    features = bits[:n_weights]
    labels = bits[-n_scores:]
    logits = (trials.reshape(-1, n_weights) @ features).reshape(n_models, n_scores, -1)
    reference_logit = 0.0 if n_scores == 1 else -np.inf
    max_logit = logits.max(axis=1, keepdims=True, initial=reference_logit)
    exp_logits = np.exp(logits - max_logit)
    sum_exp = exp_logits.sum(axis=1, keepdims=True) + np.exp(
        reference_logit - max_logit
    )
    losses = (np.log(sum_exp) + max_logit).sum(axis=(1, 2)) - (logits * labels).sum(
        axis=(1, 2)
    )
    gradients = (exp_logits / sum_exp - labels).reshape(
        n_models * n_scores, -1
    ) @ features.T
    return np.column_stack([losses, gradients.reshape(n_models, -1)])


def _total(
    blocks: DataFrame, added: np.ndarray, measure: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``measure`` over the ``added`` pseudo-observations and all stored rows in one pass."""
    initial, n_bitmaps = measure(added), len(added)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(initial.size)
        for block in (block.as_py() for batch in batches for block in batch["block"]):
            bitmaps = np.frombuffer(block, np.uint8).reshape(n_bitmaps, -1)
            for offset in range(0, bitmaps.shape[1], _CHUNK_ROWS // 8):
                bits = np.unpackbits(
                    bitmaps[:, offset : offset + _CHUNK_ROWS // 8], axis=1
                )
                sums += measure(
                    bits[:, : np.count_nonzero(bits[0])].astype(float)
                ).ravel()
        yield pa.record_batch({"place": np.arange(len(sums)), "amount": sums})

    partial_sums = blocks.mapInArrow(sum_partition, "place long, amount double")
    indices, values = partial_sums.groupBy("place").sum("amount").toArrow().columns
    totals = initial.flatten()
    totals[indices.to_numpy()] += values.to_numpy()
    return totals.reshape(initial.shape)
