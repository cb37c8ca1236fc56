"""Utilities for handling data skew, where a group may be too large for one task.

An operator first detects hot keys with :func:`build_hot_key_filter`. Normal groups use the cheapest
plan, a single shuffle. Oversized groups are split into buckets of bounded size, and only per-bucket
summaries are exchanged. Both paths produce the same rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.windows import cumulative_frame, full_partition_frame
from barloom.session import get_cpu_bound_task_count, can_broadcast, get_max_group_rows

_MAX_ISIN_KEYS = 1_000
_BUCKETS_PER_DOUBLING = 1_024


def build_hot_key_filter(
    df: DataFrame, key: str, *secondary_keys: str
) -> Column | None:
    """Return a predicate for the ``key`` values with an oversized group, or None if there are none.

    Rows are grouped by ``key`` and ``secondary_keys``. This triggers a Spark job over those columns
    only. If there are too many hot keys for an IN list, the predicate matches every row.
    """
    group_sizes_df = df.groupBy(key, *secondary_keys).count()
    oversized_df = group_sizes_df.filter(
        F.col("count") > get_max_group_rows(df.sparkSession)
    )
    hot_key_rows = (
        oversized_df.orderBy(F.desc("count")).select(key).take(_MAX_ISIN_KEYS + 1)
    )
    if not hot_key_rows:
        return None
    if len(hot_key_rows) > _MAX_ISIN_KEYS:
        return F.lit(True)
    return F.col(key).isin(sorted({row[key] for row in hot_key_rows}))


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    default_transform: Callable[[DataFrame], DataFrame],
    hot_key_transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``hot_key_transform`` to rows with hot keys, if any, and ``default_transform`` to the rest."""
    is_hot = build_hot_key_filter(df, *keys)
    if is_hot is None:
        return default_transform(df)
    return default_transform(df.filter(~is_hot)).unionByName(
        hot_key_transform(df.filter(is_hot))
    )


def skew_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``df``, whose join keys may be skewed, to a lookup table with one row per key.

    The lookup table is broadcast if it passes Spark's size check. Otherwise ``df`` is salted by the
    ``spread_by`` column, and each lookup row is replicated once per salt that occurs with its key.
    """
    if can_broadcast(lookup_df):
        return df.join(lookup_df, list(keys), "left")
    n_salts = get_cpu_bound_task_count(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def with_preceding_row_count(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Rank values within groups of any size.

    ``counts_df`` has one row per group and distinct ``value_col``, with its row count in ``n``. This
    adds ``n_before``, the number of rows in the group with a smaller value, and ``n_total``.
    ``bucket`` must be non-decreasing in the value, because each bucket is sorted independently and
    offset by the row counts of the lower buckets.
    """
    bucketed_df = counts_df.withColumn("_band", bucket)
    group_window = Window.partitionBy(*keys).orderBy("_band")
    offsets_df = (
        bucketed_df.groupBy(*keys, "_band")
        .agg(F.sum("n").alias("n"))
        .select(
            *keys,
            "_band",
            (F.sum("n").over(cumulative_frame(group_window)) - F.col("n")).alias(
                "_offset"
            ),
            F.sum("n").over(full_partition_frame(group_window)).alias("n_total"),
        )
    )
    bucket_running_count = F.sum("n").over(
        cumulative_frame(Window.partitionBy(*keys, "_band").orderBy(value_col))
    )
    return (
        bucketed_df.join(offsets_df, [*keys, "_band"])
        .withColumn("n_before", F.col("_offset") + bucket_running_count - F.col("n"))
        .drop("_band", "_offset")
    )


def magnitude_bucket(value: Column) -> Column:
    """Assign finite doubles to log-scale buckets, each with a relative width under 0.07%."""
    shifted_log2 = F.log2(F.abs(value)) + 1_075
    bucket = F.ceil(shifted_log2 * _BUCKETS_PER_DOUBLING)
    return F.when(value > 0, bucket).when(value < 0, -bucket).otherwise(0)


def compute_bucket_size(df: DataFrame) -> int:
    """Return the number of consecutive sequence numbers per bucket."""
    return max(1, get_max_group_rows(df.sparkSession) // 4)


def sequence_bucket(df: DataFrame, col_name: str) -> Column:
    """Bucket an integer column into ranges, each with a bounded number of distinct values."""
    return F.expr(f"{col_name} DIV {compute_bucket_size(df)}")
