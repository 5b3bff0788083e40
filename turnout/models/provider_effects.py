"""Provider no-show rates adjusted for patient mix.

The model is ``no-show = mean + patient effect + provider effect``, fitted by least squares with a
ridge penalty on every effect. Given the provider effects, the patient effects have a closed form.
Eliminating them leaves one linear equation per provider, solved with the preconditioned conjugate
gradient variant of Chronopoulos and Gear (1989), which takes one pass per iteration. The solver is
matrix-free and its vectors are DataFrames, so neither patients nor providers have to fit on one
machine.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from turnout.operators.joins import lookup_join, with_group_aggregates
from turnout.operators.skew import SkewedKey
from turnout.plans.appointments import deduplicate_appointments, patient_appointments
from turnout.sources import Source, Warehouse
from turnout.sources.scratch import materialize, release
from turnout.study import DEFAULT_STUDY, Study

PENALTY = 10.0

# Maximum absolute error allowed in any provider effect.
_TOLERANCE = 1e-8
_MAX_STEPS = 500
_PROVIDER_KEY = "appt_provider_id"


def adjusted_provider_rates(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each provider's raw no-show rate and the rate adjusted for patient mix.

    The ridge penalty shrinks providers and patients with few appointments towards the overall mean.
    """
    appointments = patient_appointments(Warehouse(spark, source)["appointments"], study)
    deduplicated = deduplicate_appointments(
        appointments.filter(F.isnotnull(_PROVIDER_KEY)),
        "pat_id",
        _PROVIDER_KEY,
        "appt_no_show",
    )
    counts = deduplicated.groupBy("pat_id", _PROVIDER_KEY).agg(
        F.count("*").alias("n"), F.sum("appt_no_show").alias("missed")
    )
    pairs = materialize(counts, "patient-provider-pairs")
    mean = pairs.agg(F.try_divide(F.sum("missed"), F.sum("n"))).first()[0] or 0.0
    return _solve(_ProviderEquations(pairs, mean)).select(
        _PROVIDER_KEY,
        "n_appointments",
        "raw_rate",
        (F.col("effect") + mean).alias("adjusted_rate"),
    )


class _ProviderEquations:
    """Linear system for the provider effects, defined by counts per patient-provider pair."""

    def __init__(self, pairs: DataFrame, mean: float) -> None:
        self._pairs = pairs
        self._mean = mean
        self._patient = SkewedKey(pairs, "pat_id")
        self._provider = SkewedKey(pairs, _PROVIDER_KEY)

    def unsolved(self) -> DataFrame:
        """Return each provider's ``residual`` at zero effects, ``diagonal`` and ``row_sum``."""
        n = F.col("n")
        excess = F.col("missed") - n * self._mean
        patient_aggs = {"patient_n": F.sum(n), "patient_excess": F.sum(excess)}
        weight = n / (F.col("patient_n") + PENALTY)
        return (
            with_group_aggregates(self._pairs, self._patient, patient_aggs)
            .groupBy(_PROVIDER_KEY)
            .agg(
                F.sum(n).alias("n_appointments"),
                (F.sum("missed") / F.sum(n)).alias("raw_rate"),
                F.sum(excess - weight * F.col("patient_excess")).alias("residual"),
                (F.sum(n - weight * n) + PENALTY).alias("diagonal"),
                ((F.sum(weight) + 1) * PENALTY).alias("row_sum"),
            )
        )

    def with_product(self, state: DataFrame) -> DataFrame:
        """Add ``product``, the system matrix multiplied by the ``guess`` column."""
        n, vector = F.col("n"), F.col("guess")
        pairs = lookup_join(
            self._pairs, state.select(_PROVIDER_KEY, "guess"), self._provider
        )
        patient_aggs = {"patient_n": F.sum(n), "patient_sum": F.sum(n * vector)}
        shrunk_mean = F.col("patient_sum") / (F.col("patient_n") + PENALTY)
        terms = with_group_aggregates(pairs, self._patient, patient_aggs).select(
            _PROVIDER_KEY, (n * (vector - shrunk_mean)).alias("product")
        )
        # Pass the state through the same aggregation as the terms to avoid joining it back.
        state_aggs = [
            F.max(name).alias(name) for name in state.columns if name != _PROVIDER_KEY
        ]
        return (
            state.withColumn("product", vector * PENALTY)
            .unionByName(terms, allowMissingColumns=True)
            .groupBy(_PROVIDER_KEY)
            .agg(*state_aggs, F.sum("product").alias("product"))
        )


def _solve(equations: _ProviderEquations) -> DataFrame:
    """Iterate until every ``effect`` is within tolerance and return the per-provider state."""
    residual = F.col("residual")
    preconditioned_residual = F.col("guess")
    initial_columns = dict.fromkeys(("effect", "direction", "response"), F.lit(0.0))
    materialized = materialize(equations.unsolved(), "provider-effects")
    state = materialized.withColumns(initial_columns)
    previous_rho = previous_alpha = float("inf")

    for _ in range(_MAX_STEPS):
        metrics = Observation()
        preconditioned_state = state.withColumn("guess", residual / F.col("diagonal"))
        observed = equations.with_product(preconditioned_state).observe(
            metrics,
            F.sum(preconditioned_residual * residual).alias("size"),
            F.sum(preconditioned_residual * F.col("product")).alias("curvature"),
            F.max(F.abs(residual) / F.col("row_sum")).alias("error_bound"),
        )
        state = materialize(observed, "provider-effects")
        release(materialized)
        materialized = state
        # The error bound holds because the matrix has no positive off-diagonal entries.
        if (metrics.get["error_bound"] or 0.0) <= _TOLERANCE:
            return state

        rho = metrics.get["size"]
        beta = rho / previous_rho
        alpha = rho / (metrics.get["curvature"] - beta * rho / previous_alpha)
        direction = preconditioned_residual + F.col("direction") * beta
        direction_product = F.col("product") + F.col("response") * beta
        state = state.withColumns(
            {
                "direction": direction,
                "response": direction_product,
                "effect": F.col("effect") + direction * alpha,
                "residual": residual - direction_product * alpha,
            }
        ).drop("product")
        previous_rho, previous_alpha = rho, alpha
    raise ArithmeticError(f"the provider effects did not settle in {_MAX_STEPS} steps")
