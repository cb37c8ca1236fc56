"""Data quality queries for raw batches and stored bars."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import quality, screening
from barloom.queries.splits import filter_valid_actions
from barloom.sources.inputs import read_table


def price_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, duplicate dates, and nulls before and after filling, per ticker."""
    return quality.count_quality_issues(read_table(spark, data_dir, "raw_prices"))


def screen_price_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored bars each raw batch would delete or conflict with, and flag it if too many."""
    history = read_table(spark, data_dir, "price_history")
    return screening.validate_batches(
        read_table(spark, data_dir, "raw_prices"), history
    )


def approx_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickers and bars per fetch date, to detect redundant fetches."""
    return quality.estimate_load_coverage(read_table(spark, data_dir, "raw_prices"))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's history, which row-based indicators would silently skip."""
    return quality.find_history_gaps(read_table(spark, data_dir, "price_history"))


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars with missing or invalid prices, or a price jump with no recorded split."""
    prices = read_table(spark, data_dir, "price_history")
    return quality.find_bar_anomalies(prices, filter_valid_actions(spark, data_dir))
