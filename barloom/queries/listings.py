"""Queries on the listing master and the notices that change it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.text import symbol_of, ticker_of
from barloom.operators import listings, notices
from barloom.plans.master import rebuild_master, update_master
from barloom.queries.context import FIRST_MISSED_DAY, RUN_DATE, create_temp_warehouse
from barloom.session import create_scratch_dir
from barloom.settings import MARKET_CHOICES
from barloom.sources.exchange_list import parse_exchange_lines
from barloom.sources.inputs import read_table
from barloom.sources.master_csv import read_master_csv, write_master_csv


def scan_exchange_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exchange list into string columns, including funds and foreign stocks."""
    return parse_exchange_lines(read_table(spark, data_dir, "exchange_lines"))


def build_listing_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing master of domestic stocks from the exchange list and store it as CSV."""
    lines = read_table(spark, data_dir, "exchange_lines")
    return rebuild_master(create_temp_warehouse(spark, data_dir), lines, strict=False)


def listings_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the listing master through CSV. Only empty strings change, becoming null."""
    path = f"{create_scratch_dir(spark)}/master"
    write_master_csv(read_table(spark, data_dir, "listings"), path)
    return read_master_csv(spark, path)


def reconcile_listing_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored listing master against the current exchange list, per ticker."""
    exchange_master = listings.build_master_from_exchange(
        scan_exchange_csv(spark, data_dir)
    )
    return listings.reconcile_master(
        read_table(spark, data_dir, "listings"), exchange_master
    )


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest universe for each market choice."""
    return listings.build_universes(
        read_table(spark, data_dir, "listings"), *MARKET_CHOICES
    )


def vendor_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct vendor symbol with its ticker, canonical symbol and quote count."""
    symbol_counts = (
        read_table(spark, data_dir, "vendor_prices").groupBy("symbol").count()
    )
    ticker = ticker_of("symbol")
    return symbol_counts.select(
        "symbol",
        ticker.alias("ticker"),
        symbol_of(ticker).alias("standard_symbol"),
        F.col("count").alias("n_quotes"),
    )


def extract_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all new-listing notices from the fetched pages."""
    return notices.parse_new_listings(read_table(spark, data_dir, "notice_pages"))


def extract_delistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delisting notices and their reasons from the fetched pages."""
    return notices.parse_delistings(read_table(spark, data_dir, "notice_pages"))


def filter_effective_events(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the listing and delisting notices that take effect on the run date."""
    return listings.listing_events(
        read_table(spark, data_dir, "notice_pages"), run_date, run_date
    )


def add_new_listings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply only the run date's new listings to the master. Existing rows take precedence."""
    return _preview_master_update(spark, data_dir, run_date, notices.NEW_LISTING)


def remove_delisted(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply only the run date's delistings to the master."""
    return _preview_master_update(spark, data_dir, run_date, notices.DELISTING)


def update_listing_master(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Update the stored master with the run date's new listings, then its delistings."""
    return catch_up_listing_master(spark, data_dir, run_date, run_date)


def catch_up_listing_master(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_MISSED_DAY,
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill the stored master by replaying the notices of missed days in date order."""
    pages = read_table(spark, data_dir, "notice_pages")
    return update_master(
        create_temp_warehouse(spark, data_dir), pages, end_date, since=start_date
    )


def _preview_master_update(
    spark: SparkSession, data_dir: str, run_date: date, kind: str
) -> DataFrame:
    events = filter_effective_events(spark, data_dir, run_date).filter(
        F.col("kind") == kind
    )
    return listings.apply_events(read_table(spark, data_dir, "listings"), events)
