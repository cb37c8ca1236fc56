"""Queries that stream an input table and return the stored result once all input is processed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.queries.context import FIRST_MISSED_DAY, RUN_DATE, create_temp_warehouse
from barloom.sources.inputs import stream_table
from barloom.streaming import monitoring, signals, upserts


def stream_price_upserts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert raw batches as they arrive and return the price table."""
    return upserts.upsert_prices(
        create_temp_warehouse(spark, data_dir), data_dir, run_date
    )


def stream_screened_prices(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert streamed batches, rejecting truncated or conflicting ones, and return the history."""
    return upserts.upsert_prices(
        create_temp_warehouse(spark, data_dir), data_dir, run_date, screen=True
    )


def stream_split_adjustments(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Update the action log as pages arrive and return each ticker's stored adjustment factors."""
    warehouse = create_temp_warehouse(spark, data_dir)
    upserts.upsert_actions(
        warehouse, stream_table(spark, data_dir, "notice_pages"), run_date
    )
    return warehouse.split_factors.read()


def stream_listing_updates(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_MISSED_DAY,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Update the listing master from listing and delisting pages, which may arrive out of order."""
    pages = stream_table(spark, data_dir, "notice_pages")
    return upserts.upsert_listings(
        create_temp_warehouse(spark, data_dir), pages, start_date, run_date
    )


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest indicator values, updated as bars stream in."""
    bars = stream_table(spark, data_dir, "price_history")
    return signals.track_indicators(create_temp_warehouse(spark, data_dir), bars)


def stream_trade_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a buy or sell order each time a streamed score crosses the threshold."""
    scored_bars = stream_table(spark, data_dir, "scored_bars")
    return signals.emit_orders(create_temp_warehouse(spark, data_dir), scored_bars)


def stream_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price feed's batches, rows and missing values per hour, excluding redeliveries."""
    batches = stream_table(spark, data_dir, "raw_prices")
    return monitoring.count_loads(create_temp_warehouse(spark, data_dir), batches)
