"""Clean raw batches: fill missing values in arrival order, then keep the latest row per date."""

from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.numbers import count_missing, nan_to_null
from barloom.functions.windows import (
    preceding_frame,
    top_n_per_key,
    cumulative_frame,
    full_partition_frame,
)
from barloom.operators.skew import apply_by_group_size, sequence_bucket
from barloom.schemas import BAR_COLUMNS, BATCH_KEY, RAW_KEY


def clean_batches(raw: DataFrame) -> DataFrame:
    """Return one gap-filled bar per batch and date, numbered in date order as ``bar_no``.

    ``was_incomplete`` flags bars that had missing values; ``was_repeated`` flags duplicated dates.
    """

    def clean_small(df: DataFrame) -> DataFrame:
        return _deduplicate_by_date(fill_small_batches(df))

    def clean_large(df: DataFrame) -> DataFrame:
        # Two rows per date are enough to detect duplicates.
        return _deduplicate_by_date(
            keep_latest_per_date(fill_large_batches(df), n_rows=2)
        )

    was_incomplete = (count_missing(BAR_COLUMNS) > 0).alias("was_incomplete")
    df = raw.select(*RAW_KEY, "date", *BAR_COLUMNS, was_incomplete)
    return apply_by_group_size(df, BATCH_KEY, clean_small, clean_large)


def drop_exact_duplicates(raw: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. The rows of a small batch stay together, in arrival order."""

    def deduplicate_small(df: DataFrame) -> DataFrame:
        return _drop_repeated_seq(
            df.withColumn("previous_seq", F.lag("seq").over(_arrival_window()))
        )

    return apply_by_group_size(raw, BATCH_KEY, deduplicate_small, DataFrame.distinct)


def fill_gaps(raw: DataFrame, backward: bool = True) -> DataFrame:
    """Forward-fill missing bar values within each batch, in ``seq`` order.

    With ``backward``, leading gaps are also back-filled. Exact duplicates are dropped.
    """
    fill_small = partial(fill_small_batches, backward=backward)
    return apply_by_group_size(
        raw, BATCH_KEY, fill_small, partial(fill_large_batches, backward=backward)
    )


def keep_latest_per_date(raw: DataFrame, n_rows: int = 1) -> DataFrame:
    """Keep the last ``n_rows`` rows to arrive for each batch and date, with all their columns."""
    return top_n_per_key(raw, [*BATCH_KEY, "date"], F.desc("seq"), n_rows=n_rows)


def fill_small_batches(raw: DataFrame, backward: bool = True) -> DataFrame:
    """Implement :func:`fill_gaps` with a single shuffle, for batches known to fit in one task."""
    arrival_window = _arrival_window()
    running_window = cumulative_frame(arrival_window)
    batch_window = full_partition_frame(arrival_window)
    filled_cols = {
        name: F.last(name, ignorenulls=True).over(running_window)
        for name in BAR_COLUMNS
    }
    if backward:
        filled_cols = {
            name: F.coalesce(value, F.first(name, ignorenulls=True).over(batch_window))
            for name, value in filled_cols.items()
        }
    filled_cols["previous_seq"] = F.lag("seq").over(arrival_window)
    return _drop_repeated_seq(nan_to_null(raw, BAR_COLUMNS).withColumns(filled_cols))


def fill_large_batches(raw: DataFrame, backward: bool = True) -> DataFrame:
    """Implement :func:`fill_gaps` for batches of any size.

    Each batch is partitioned into blocks by ``seq``. Blocks are filled independently, starting from
    a seed value derived from only the first and last non-null values of each block.
    """
    block_key = [*BATCH_KEY, "block"]
    df = nan_to_null(raw, BAR_COLUMNS).withColumn("block", sequence_bucket(raw, "seq"))
    boundary_values = df.groupBy(block_key).agg(
        *[
            F.expr(f"{agg_func}({name}, nvl2({name}, seq, NULL)) AS {prefix}_{name}")
            for name in BAR_COLUMNS
            for prefix, agg_func in (("first", "min_by"), ("last", "max_by"))
        ]
    )

    batch_window = Window.partitionBy(*BATCH_KEY).orderBy("block")
    seed_cols = []
    for name in BAR_COLUMNS:
        previous_value = F.last(f"last_{name}", ignorenulls=True).over(
            preceding_frame(batch_window)
        )
        first_value = F.first(f"first_{name}", ignorenulls=True).over(
            full_partition_frame(batch_window)
        )
        seed_cols.append(
            (
                F.coalesce(previous_value, first_value) if backward else previous_value
            ).alias(f"start_{name}")
        )

    block_window = cumulative_frame(Window.partitionBy(block_key).orderBy("seq"))
    filled_cols = {
        name: F.coalesce(
            F.last(name, ignorenulls=True).over(block_window), f"start_{name}"
        )
        for name in BAR_COLUMNS
    }
    # Deduplicating bounds a block's size to one row per seq value.
    seeded_df = df.distinct().join(
        boundary_values.select(*block_key, *seed_cols), block_key
    )
    return seeded_df.withColumns(filled_cols).select(raw.columns)


def _arrival_window() -> WindowSpec:
    return Window.partitionBy(*BATCH_KEY).orderBy("seq")


def _drop_repeated_seq(df: DataFrame) -> DataFrame:
    return df.filter("NOT previous_seq <=> seq").drop("previous_seq")


def _deduplicate_by_date(filled_df: DataFrame) -> DataFrame:
    date_window = Window.partitionBy(*BATCH_KEY).orderBy("date", "seq")
    adjacent_dates = {
        "previous": F.lag("date").over(date_window),
        "following": F.lead("date").over(date_window),
    }
    return (
        filled_df.withColumns(adjacent_dates)
        .filter("NOT following <=> date")
        .select(
            *BATCH_KEY,
            "date",
            F.row_number().over(date_window).cast("bigint").alias("bar_no"),
            *BAR_COLUMNS,
            "was_incomplete",
            F.expr("previous <=> date AS was_repeated"),
        )
    )
