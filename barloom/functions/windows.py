"""Window specifications shared by the operators.

A daily series has at most one row per date, so its window partition is bounded (about 250 rows
per year) regardless of table size. Unbounded groups, such as raw batches, go through
:mod:`barloom.operators.skew` first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("date")


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame spanning the entire partition.

    The ordering is preserved so Spark can evaluate it in the same pass as the other frames.
    """
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def decay_of(span: int) -> float:
    """Return the per-row exponential decay factor (``1 - alpha``) for ``span``."""
    return 1 - 2 / (span + 1)


def ewm_mean(value: Column, span: int) -> Column:
    """Return the exponentially weighted moving average as a window function.

    Computes ``sum(w * x) / sum(w)`` over the non-null values up to the current row, where
    ``w = decay ** lag`` and the lag is measured in rows.

    This is the JVM function behind ``ewm().mean()`` in the pandas API on Spark, which
    ``pyspark.sql.functions`` doesn't export. It runs in the same pass as any other window function.
    """
    return InternalFunction.ewm(value, 1 - decay_of(span), ignorena=False)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str, n_rows: int = 1
) -> DataFrame:
    """Return the first ``n_rows`` rows for each key in the given sort order.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``n_rows``
    rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(f"_place <= {n_rows}").drop("_place")
    )
