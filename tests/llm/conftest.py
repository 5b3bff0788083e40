"""Test the corpus operators as deployed: on workers that do not have this library installed."""

import pytest


@pytest.fixture(scope="package", autouse=True)
def workers_without_the_library(spark):
    """Exclude the working directory, and therefore this library, from the workers' import path."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(spark.sparkContext.environment, "PYTHONSAFEPATH", "1")
        yield
