"""Spark session configuration for this library. These settings do not affect results."""

from pyspark.sql import SparkSession

SETTINGS = {
    # The Spark UI would expose patient IDs in query plans.
    "spark.ui.enabled": "false",
    # Recording a Python call site per expression doubles the time it takes to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The feature table alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

METHOD_BYTES_SETTING = "spark.sql.codegen.hugeMethodLimit"

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_JIT_METHOD_LIMIT_BYTES = 8_000


def session_builder(job_name: str) -> SparkSession.Builder:
    """Return a builder with ``SETTINGS``. The deployment sets master, memory and partitions."""
    return SparkSession.builder.appName(f"turnout {job_name}").config(map=SETTINGS)


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Cap generated method size at the JIT limit, unless the session already sets a limit.

    By default, whole-stage codegen fuses a stage over all features into one method that is too
    large to JIT-compile. With the limit, Spark falls back to smaller methods for such a stage.
    """
    if spark.conf.get(METHOD_BYTES_SETTING, None) is None:
        spark.conf.set(METHOD_BYTES_SETTING, _JIT_METHOD_LIMIT_BYTES)
