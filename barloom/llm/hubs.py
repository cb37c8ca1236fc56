"""Salted joins between skewed data and a lookup table with few rows per key.

A hot key (hub) accounts for a large share of all rows, e.g. a document with a million duplicates, a
licence text, or the largest source. Its rows are spread across salt buckets, and its lookup rows
are replicated once per bucket. Other keys are joined as usual. The choice of hot keys only affects
the query plan, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.tables import unique_column_name
from barloom.session import get_cpu_bound_task_count, get_max_group_rows

# Caps the size of the broadcast hot key list. Any key left out has under 1 in 10,000 of the rows.
MAX_HUBS = 10_000
# Rows may contain full texts, so a salt bucket holds far fewer rows than the usual group limit.
_SALTS_PER_GROUP = 50


def find_hot_keys(rows: DataFrame, *keys: Column | str) -> DataFrame | None:
    """Return the ``hash`` and salt count (``n_pieces``) of each ``keys`` value too frequent for one
    task, or None if there are none. Triggers a Spark job that reads only the key columns.
    """
    spark = rows.sparkSession
    rows_per_salt = max(get_max_group_rows(spark) // _SALTS_PER_GROUP, 1)
    hashes_df = rows.select(F.explode(F.array(*map(F.xxhash64, keys))).alias("hash"))
    skewed_keys_df = (
        hashes_df.groupBy("hash").count().filter(F.col("count") > rows_per_salt)
    )
    top_keys_df = skewed_keys_df.orderBy(F.desc("count"), "hash").limit(MAX_HUBS)
    n_salts = F.least(
        F.ceil(F.col("count") / rows_per_salt), F.lit(get_cpu_bound_task_count(spark))
    )
    hot_keys = top_keys_df.select("hash", n_salts.alias("n_pieces")).toArrow()
    return spark.createDataFrame(hot_keys) if len(hot_keys) else None


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys_df: DataFrame | None,
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join, salting rows by ``spread_by`` when their first join key is a hot key."""
    if hot_keys_df is None:
        return rows.join(lookup_df, list(on), how)
    hot_key_col = unique_column_name(rows, "hub")
    salt_col = unique_column_name(rows, "piece")
    broadcast_keys_df = F.broadcast(
        hot_keys_df.select(F.struct("*").alias(hot_key_col))
    )
    join_key = F.col(on[0]).cast(rows.schema[on[0]].dataType)
    n_salts = F.coalesce(F.col(hot_key_col)["n_pieces"], F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = df.join(
            broadcast_keys_df,
            F.xxhash64(join_key) == F.col(hot_key_col)["hash"],
            "left",
        )
        return tagged_df.withColumn(salt_col, salt).drop(hot_key_col)

    salted_df = add_salt(rows, F.pmod(F.xxhash64(*spread_by), n_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)
