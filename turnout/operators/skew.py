"""Data skew detection: finding heavy key values, those too frequent for a single task.

A placeholder patient can account for a third of all appointments. Operators use the cheap plan
for non-skewed values and route heavy values through a plan that distributes them across tasks.
Both plans are exact, so which values are classed as heavy affects performance, never results.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAVY_ROWS_SETTING = "spark.turnout.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 20_000

TASK_ROWS_SETTING = "spark.turnout.taskRows"
DEFAULT_TASK_ROWS = 100_000

# Any value outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HEAVY_VALUES = 1_000

# The sampling fraction is chosen so that a value at the threshold appears about this many times.
_SAMPLE_HITS_AT_THRESHOLD = 100

Transform = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame, n_rows: int) -> int:
    """Return the partition count for ``n_rows`` rows at about ``spark.turnout.taskRows`` each."""
    return -(
        -n_rows
        // int(rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def repartition_by_row_count(
    rows: DataFrame, key: str | Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition about ``n_rows`` rows by a non-skewed key into partitions of bounded size.

    By default, Spark sizes partitions by compressed bytes and never exceeds the session's shuffle
    partition count. Rows of short codes take many times that space in hash tables and sorts.
    """
    columns = [key] if isinstance(key, str) else key
    n_partitions = estimate_num_partitions(rows, n_rows)
    if n_partitions <= 1:
        return rows.repartition(*columns)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(n_partitions, n_cores), *columns)


class SkewedKey:
    """A key column and its heavy values, which are estimated lazily and cached.

    Args:
        rows: The DataFrame to sample. A direct table scan is cheapest, and the key can then
            be used with any DataFrame derived from it.
        name: The key column. Null is treated like any other value.
        heavy_rows: Row count above which a value is heavy. Defaults to
            ``spark.turnout.heavyKeyRows``.
        also: The same key sampled from another table, whose heavy values are included too.
    """

    def __init__(
        self,
        rows: DataFrame,
        name: str,
        heavy_rows: int | None = None,
        also: "SkewedKey | None" = None,
    ) -> None:
        self.name = name
        self._rows = rows
        self._also = also
        self._heavy_rows = heavy_rows or int(
            rows.sparkSession.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS))
        )

    @cached_property
    def heavy_values(self) -> list:
        """The heavy values: at most ``MAX_HEAVY_VALUES`` per table, most frequent first."""
        _, values = self._measured
        return list(
            dict.fromkeys(values + (self._also.heavy_values if self._also else []))
        )

    @property
    def n_rows(self) -> int:
        """The estimated row count of the input DataFrame."""
        return self._measured[0]

    @cached_property
    def _measured(self) -> tuple[int, list]:
        fraction = min(1.0, _SAMPLE_HITS_AT_THRESHOLD / self._heavy_rows)
        sample = self._rows.select(F.col(self.name).alias("value")).sample(
            fraction, seed=0
        )
        counts = sample.rollup("value").agg(
            F.count("*").alias("hits"), (F.grouping("value") == 1).alias("is_total")
        )
        heavy_and_total = counts.filter(
            F.col("is_total") | (F.col("hits") > self._heavy_rows * fraction)
        )
        top_counts = heavy_and_total.orderBy(F.desc("hits")).take(MAX_HEAVY_VALUES + 1)
        n_rows = round(sum(row.hits for row in top_counts if row.is_total) / fraction)
        return n_rows, [row.value for row in top_counts if not row.is_total]

    @cached_property
    def is_heavy(self) -> Column:
        """Whether a row's key is one of the heavy values; never null."""
        non_null_values = [value for value in self.heavy_values if value is not None]
        return F.coalesce(F.col(self.name).isin(non_null_values), F.lit(False)) | (
            F.isnull(self.name) & F.lit(None in self.heavy_values)
        )

    def subgroups(self, rows: DataFrame, name: str) -> "SkewedKey":
        """Return a ``SkewedKey`` with the same threshold for a column that subdivides this key."""
        return SkewedKey(rows, name, self._heavy_rows)

    def route(
        self, rows: DataFrame, ordinary: Transform, heavy: Transform
    ) -> DataFrame:
        """Apply ``heavy`` to heavy-key rows and ``ordinary`` to the rest, then union the results."""
        if not self.heavy_values:
            return ordinary(rows)
        return ordinary(rows.filter(~self.is_heavy)).unionByName(
            heavy(rows.filter(self.is_heavy))
        )
