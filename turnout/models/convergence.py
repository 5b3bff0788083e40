"""Warnings for model fits that reach the iteration limit without converging."""

import warnings


class ConvergenceWarning(RuntimeWarning):
    """A fit did not converge within the iteration limit. The result is usable but suboptimal."""


def warn_not_converged(model_name: str, max_steps: int) -> None:
    """Issue a ``ConvergenceWarning`` about the named fit."""
    warnings.warn(
        f"{model_name} did not settle in {max_steps} steps",
        ConvergenceWarning,
        stacklevel=3,
    )
