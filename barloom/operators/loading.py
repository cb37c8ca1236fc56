"""Incremental loading: plan date ranges, fetch vendor data and maintain watermarks."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import nan_to_null
from barloom.functions.text import symbol_of, ticker_of
from barloom.functions.windows import full_partition_frame
from barloom.operators.merging import FULL, INCREMENT
from barloom.operators.ordering import MIN_EPOCH
from barloom.operators.skew import (
    apply_by_group_size,
    skew_safe_left_join,
    sequence_bucket,
    with_preceding_row_count,
)
from barloom.schemas import BAR_COLUMNS, BATCH_KEY

SKIP = "skip"
FULL_LOAD_START = datetime.date(1970, 1, 1)
# Statuses for a watermark that covers dates missing from storage.
AHEAD, NO_BARS = "ahead", "no_bars"

_IN_RANGE_SQL = "date >= start_date AND date < end_date"


def plan_loads(
    tickers: DataFrame,
    watermarks: DataFrame,
    run_date: datetime.date,
    full_load: bool | Column = False,
) -> DataFrame:
    """Add the vendor symbol, load mode and date range to each row of ``tickers``.

    Tickers without a watermark get a full load, and the rest resume the day after their watermark.
    The range excludes the run date because its bar is not final yet.
    """
    is_full_load = F.lit(full_load) | F.isnull("latest_date")
    next_day = F.date_add("latest_date", 1)
    load_mode = (
        F.when(is_full_load, FULL).when(next_day < run_date, INCREMENT).otherwise(SKIP)
    )
    return tickers.join(
        watermarks.select("ticker", "latest_date"), "ticker", "left"
    ).withColumns(
        {
            "symbol": symbol_of(F.col("ticker")),
            "load_mode": load_mode,
            "start_date": F.when(is_full_load, FULL_LOAD_START).otherwise(next_day),
            "end_date": F.lit(run_date),
        }
    )


def get_vendor_quotes(vendor: DataFrame) -> DataFrame:
    """Return the vendor's bars keyed by ticker, with the source order as ``seq``."""
    return nan_to_null(vendor, BAR_COLUMNS).select(
        ticker_of("symbol").alias("ticker"),
        F.col("quote_id").alias("seq"),
        "date",
        *BAR_COLUMNS,
    )


def fetch_ranges(plan: DataFrame, vendor: DataFrame) -> DataFrame:
    """Fetch the vendor rows in each planned date range, matching either symbol format.

    ``seq`` is the vendor's source order. Extra columns in the plan are passed through.
    """
    ranges = plan.filter(F.col("load_mode") != SKIP).drop("symbol", "latest_date")
    fetched = get_vendor_quotes(vendor).join(ranges, "ticker").filter(_IN_RANGE_SQL)
    return fetched.selectExpr(
        "* EXCEPT (start_date, end_date)",
        "CAST(end_date AS TIMESTAMP_NTZ) AS fetched_at",
    )


def fetch_incremental_batches(
    ranges: DataFrame, vendor: DataFrame, run_date: datetime.date
) -> DataFrame:
    """Fetch vendor rows as incremental batches, for any number of date ranges per ticker.

    Each row keeps its range's columns except ``end_date``. The join key includes the year, so a
    row is only compared with ranges that overlap its year.
    """
    quotes = get_vendor_quotes(vendor)
    return _join_date_ranges(quotes, ranges).select(
        *quotes.columns,
        *ranges.drop("ticker", "end_date").columns,
        F.lit(INCREMENT).alias("load_mode"),
        F.lit(run_date).cast("timestamp_ntz").alias("fetched_at"),
    )


def find_unserved_ranges(ranges: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the ranges for which :func:`fetch_incremental_batches` produced no batch."""
    batch_starts = batches.groupBy(*BATCH_KEY).agg(F.min("date").alias("date"))
    return ranges.join(
        _join_date_ranges(batch_starts, ranges), ["ticker", "start_date"], "left_anti"
    )


def build_raw_batches(fetched: DataFrame, *extra_keys: str) -> DataFrame:
    """Group rows into raw batches by ticker and ``extra_keys``, renumbering ``seq`` from 1.

    ``batch_id`` is a checksum of the rows, so repeating a fetch yields the same batch and any
    change in the data yields a new one.
    """
    checksum = F.bit_xor(F.xxhash64(*fetched.columns))
    group_keys = ["ticker", *extra_keys]

    def batch_small_groups(df: DataFrame) -> DataFrame:
        batch_window = Window.partitionBy(*group_keys).orderBy("seq")
        row_number = F.row_number().over(batch_window).cast("bigint")
        return df.withColumns(
            {
                "seq": row_number,
                "batch_id": checksum.over(full_partition_frame(batch_window)),
            }
        )

    def batch_large_groups(df: DataFrame) -> DataFrame:
        counts = df.withColumn("n", F.lit(1))
        ranked = with_preceding_row_count(
            counts, group_keys, "seq", sequence_bucket(df, "seq")
        )
        numbered = ranked.withColumn("seq", F.col("n_before") + 1).select(df.columns)
        batch_ids = df.groupBy(*group_keys).agg(checksum.alias("batch_id"))
        return skew_safe_left_join(numbered, batch_ids, group_keys, spread_by="seq")

    return apply_by_group_size(
        fetched, group_keys, batch_small_groups, batch_large_groups
    )


def advance_watermarks(
    watermarks: DataFrame,
    batches: DataFrame,
    run_date: datetime.date,
    others: bool = True,
) -> DataFrame:
    """Return the watermarks after ingesting ``batches``. A watermark never moves backwards.

    If ``others`` is false, tickers without a batch are omitted.
    """
    latest_dates = batches.groupBy("ticker").agg(F.max("date").alias("landed_date"))
    last_updated = F.when(F.isnotnull("landed_date"), run_date)
    if others:
        last_updated = last_updated.otherwise(F.col("last_updated"))
    return latest_dates.join(watermarks, "ticker", "full" if others else "left").select(
        "ticker",
        F.greatest("latest_date", "landed_date").alias("latest_date"),
        last_updated.alias("last_updated"),
    )


def rewind_watermarks(watermarks: DataFrame, history: DataFrame) -> DataFrame:
    """Reset a watermark to its ticker's last bar if a full load removed the later bars.

    The next load then fetches those dates again.
    """
    reloaded = history.filter(F.col("full_load.epoch") > MIN_EPOCH)
    last_dates = reloaded.groupBy("ticker").agg(F.max("date").alias("last_date"))
    joined = watermarks.join(last_dates, "ticker", "left")
    return joined.withColumn("latest_date", F.least("latest_date", "last_date")).drop(
        "last_date"
    )


def reconcile_watermarks(watermarks: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each ticker's watermark with the ``last_date`` of its bars, if it has either.

    A ``status`` of in_step, behind or unmarked costs at most a repeated fetch. With ahead or
    no_bars, an incremental load skips dates that were never stored.
    """
    last_dates = bars.groupBy("ticker").agg(F.max("date").alias("last_date"))
    return watermarks.join(last_dates, "ticker", "full").selectExpr(
        "ticker",
        "latest_date",
        "last_date",
        f"""CASE WHEN latest_date IS NULL THEN 'unmarked'
                 WHEN last_date IS NULL THEN '{NO_BARS}'
                 WHEN latest_date > last_date THEN '{AHEAD}'
                 WHEN latest_date < last_date THEN 'behind'
                 ELSE 'in_step' END AS status""",
    )


def _join_date_ranges(df: DataFrame, ranges: DataFrame) -> DataFrame:
    ranges_by_year = ranges.withColumn(
        "year", F.expr("explode(sequence(year(start_date), year(end_date)))")
    )
    return (
        df.withColumn("year", F.year("date"))
        .join(ranges_by_year, ["ticker", "year"])
        .filter(_IN_RANGE_SQL)
    )
