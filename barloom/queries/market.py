"""Cross-sectional queries and weekly, monthly and yearly aggregations."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import market
from barloom.operators.features import input_columns
from barloom.queries.indicators import chronological_split
from barloom.sources.inputs import read_table


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars with their returns."""
    return market.resample(read_table(spark, data_dir, "price_history"))


def momentum_factor_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers on each day by their 60-bar return and assign quintiles."""
    return market.rank_by_momentum(read_table(spark, data_dir, "price_history"))


def sector_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-weighted daily returns and an index for each sector."""
    prices = read_table(spark, data_dir, "price_history")
    return market.compute_sector_indexes(
        prices, read_table(spark, data_dir, "listings")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns for each market and year."""
    prices = read_table(spark, data_dir, "price_history")
    return market.estimate_return_quantiles(
        prices, read_table(spark, data_dir, "listings")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model input on the training and test sets to reveal outliers and drift."""
    dataset = chronological_split(spark, data_dir)
    return market.profile_columns(dataset, input_columns(dataset), by="is_test")
