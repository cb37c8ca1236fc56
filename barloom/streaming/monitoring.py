"""Hourly load metrics for the price feed.

Each row is counted once, however late a duplicate arrives. Streaming deduplication would keep every
row's key in the state store indefinitely, so processed rows are tracked in files as bitmasks, with
64 rows of a batch per word. Masks are merged with bitwise OR, so duplicate rows and replayed
micro-batches do not change them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.schemas import BAR_COLUMNS, BATCH_KEY
from barloom.session import materialize, passing_scratch
from barloom.streaming.runner import run_available_now
from barloom.warehouse import Warehouse

_SLOT_KEY = ("fetch_date", "fetch_hour", "load_mode")

# ``seen`` flags the rows received. Each bar column's mask flags the rows where it is null or NaN.
_BITMASK_COLUMNS = ("seen", *BAR_COLUMNS)


def count_loads(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Update and return the counts of batches, rows and missing values per hour and load mode.

    Each micro-batch recomputes only the fetch dates that it contains.
    """
    path = (warehouse.root / "rows_seen").path
    row_masks = batches.selectExpr(
        "date(fetched_at) AS fetch_date",
        "hour(fetched_at) AS fetch_hour",
        "load_mode",
        *BATCH_KEY,
        "shiftright(seq, 6) AS word",
        "date AS latest_date",
        "shiftleft(1L, int(seq & 63)) AS seen",
        *[
            f"if(nanvl({name}, NULL) IS NULL, seen, 0) AS {name}"
            for name in BAR_COLUMNS
        ],
    )

    @passing_scratch()
    def update_counts(batch_df: DataFrame, _batch_id: int) -> None:
        masks = materialize(_merge_bitmasks(batch_df))
        fetch_dates = masks.agg(F.collect_set("fetch_date")).first()[0]
        if fetch_dates:
            masks.write.mode("append").partitionBy("fetch_date").parquet(path)
            stored_masks = warehouse.spark.read.schema(masks.schema).parquet(path)
            affected_masks = stored_masks.filter(F.col("fetch_date").isin(fetch_dates))
            warehouse.load_counts.patch(_count_by_slot(_merge_bitmasks(affected_masks)))

    run_available_now(
        row_masks.writeStream.foreachBatch(update_counts), warehouse, "load_counts"
    )
    return warehouse.load_counts.read()


def _merge_bitmasks(masks: DataFrame) -> DataFrame:
    return masks.groupBy(*_SLOT_KEY, *BATCH_KEY, "word").agg(
        F.max("latest_date").alias("latest_date"),
        *[F.bit_or(name).alias(name) for name in _BITMASK_COLUMNS],
    )


def _count_by_slot(masks: DataFrame) -> DataFrame:
    return masks.groupBy(*_SLOT_KEY).agg(
        F.count_distinct(*BATCH_KEY).alias("n_batches"),
        F.sum(F.bit_count("seen")).alias("n_rows"),
        F.sum(sum(F.bit_count(name) for name in BAR_COLUMNS)).alias("n_missing"),
        F.max("latest_date").alias("latest_date"),
    )
