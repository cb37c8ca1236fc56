"""DataFrame utilities shared by the corpus operators."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.session import get_cpu_bound_task_count, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of writes in progress and the config value from before the first one.
_active_sessions: dict[SparkSession, tuple[int, str | None]] = {}
_lock = threading.Lock()

# An aggregate function that can merge its own partial results, and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def save_step(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder and clean up its shuffle files.

    By default Spark keeps shuffle files until the next garbage collection, so a multi-step job
    would need disk space for all of its steps at once. The session config is restored once no
    thread is writing a step.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, folder)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _lock:
        ref_count, original_value = _active_sessions.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_CONF, None))
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
        _active_sessions[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _lock:
            ref_count, original_value = _active_sessions.pop(spark)
            if ref_count > 1:
                _active_sessions[spark] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def columns_except(rows: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, escaping special characters. Case-insensitive, like Spark."""
    excluded = {name.lower() for name in names}
    remaining = (name for name in rows.columns if name.lower() not in excluded)
    return [F.col("`" + name.replace("`", "``") + "`") for name in remaining]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name += "_"
    return name


def deduplicate_by_key(rows: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """Return the first row for each non-null key. Spark prunes duplicates before the shuffle."""
    row_number_col = unique_column_name(rows, "place")
    ranked_df = rows.filter(F.col(key).isNotNull()).withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    return ranked_df.filter(F.col(row_number_col) == 1).drop(row_number_col)


def salt_column(rows: DataFrame, *columns: Column | str) -> Column:
    """Return a hash-based salt that spreads the rows of one key across the shuffle tasks."""
    return F.pmod(
        F.xxhash64(*columns), F.lit(get_cpu_bound_task_count(rows.sparkSession))
    )


def salted_totals(rows: DataFrame, key: str, **aggregates: AggregateSpec) -> DataFrame:
    """Return one row per ``key`` and ``salt``, with aggregates computed over all salts of the key."""
    partials_df = rows.groupBy(key, "salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    key_window = Window.partitionBy(key)
    return partials_df.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: AggregateSpec
) -> DataFrame:
    """Add per-key aggregates to each row, like a window function but salted to avoid skew.

    Rows are salted by ``salt_by``. Null keys and groups that fail ``having`` are dropped.
    """
    salted_df = rows.withColumn("salt", salt_column(rows, salt_by))
    totals_df = salted_totals(salted_df, key, **aggregates)
    if having is not None:
        totals_df = totals_df.filter(having)
    return salted_df.join(totals_df, [key, "salt"]).drop("salt")


def bounded_sample(
    rows: DataFrame, n_rows: int, limit: int, hash_col: Column
) -> DataFrame:
    """Sample up to ``limit`` of ``n_rows`` rows by taking the smallest 64-bit ``hash_col`` values.

    Rows are prefiltered by a hash threshold, so the tasks emit little more than ``limit`` in total.
    """
    fraction = (limit + 6 * limit**0.5 + 10) / max(n_rows, 1)
    if fraction < 1:
        rows = rows.filter(hash_col < int((fraction - 0.5) * 2**64))
    return rows.orderBy(hash_col).limit(limit)
