"""Queries on technical indicators and the feature table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import features, indicators
from barloom.operators.features import METADATA_COLUMNS, TARGET_COLUMN
from barloom.operators.indicators import period_columns
from barloom.plans import research
from barloom.plans.prices import upsert_history
from barloom.queries.context import RUN_DATE, create_temp_warehouse
from barloom.settings import PERIODS, DEFAULT_TEST_SIZE
from barloom.sources.inputs import read_table


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's daily return and its returns over 5, 10, 20 and 60 bars, as fractions."""
    return _select_trailing_indicators(
        spark, data_dir, "daily_return", *period_columns("return")
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close, and its percentage deviation from each."""
    return _select_trailing_indicators(
        spark, data_dir, *period_columns("ma"), *period_columns("ma_deviation")
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised volatility of daily returns over each period."""
    return _select_trailing_indicators(spark, data_dir, *period_columns("volatility"))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI over each period: gains as a percentage of total absolute close changes."""
    return _select_trailing_indicators(spark, data_dir, *period_columns("rsi"))


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close, and the MACD line, signal and histogram."""
    macd = indicators.with_macd(read_table(spark, data_dir, "price_history"))
    return macd.select("ticker", "date", "ewm_12", "ewm_26", *indicators.MACD_COLUMNS)


def drop_incomplete_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that have all indicators and can be scored, including the latest bar."""
    return features.build_complete_rows(read_table(spark, data_dir, "price_history"))


def build_features(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Build and store the feature table: complete bars with 24 indicators and next-day labels."""
    warehouse = create_temp_warehouse(spark, data_dir)
    stored_features = research.rebuild_features(warehouse, warehouse.prices(), periods)
    return stored_features.drop(*METADATA_COLUMNS)


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw batches into the price history and rebuild the feature table."""
    raw_prices = read_table(spark, data_dir, "raw_prices")
    stored_features = research.merge_and_rebuild(
        create_temp_warehouse(spark, data_dir), raw_prices
    )
    return stored_features.drop(*METADATA_COLUMNS)


def refresh_changed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the weekend batches and refresh stale features, flagging them with ``is_rebuilt``."""
    warehouse = create_temp_warehouse(spark, data_dir)
    research.rebuild_stale_features(warehouse)
    upsert_history(warehouse, read_table(spark, data_dir, "next_raw_prices"))
    rebuilt_tickers = research.rebuild_stale_features(warehouse).selectExpr(
        "ticker", "true AS is_rebuilt"
    )
    stored_features = warehouse.features.read().drop(*METADATA_COLUMNS)
    # A sort-merge join would sort and spill every wide row just to add one flag.
    return stored_features.join(
        rebuilt_tickers.hint("shuffle_hash"), "ticker", "left"
    ).fillna(False, "is_rebuilt")


def split_adjusted_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild the feature table on merged, adjusted prices, so splits don't look like crashes."""
    warehouse = create_temp_warehouse(spark, data_dir)
    raw_prices = read_table(spark, data_dir, "raw_prices")
    pages = read_table(spark, data_dir, "notice_pages")
    stored_features = research.rebuild_adjusted_features(
        warehouse, raw_prices, pages, run_date
    )
    return stored_features.drop(*METADATA_COLUMNS)


def chronological_split(
    spark: SparkSession, data_dir: str, test_size: float = DEFAULT_TEST_SIZE
) -> DataFrame:
    """Build the model dataset of 23 inputs and the target, holding out each ticker's last rows."""
    feature_rows = features.derive_features(
        read_table(spark, data_dir, "price_history")
    )
    dataset = features.split_by_time(feature_rows, test_size)
    return dataset.selectExpr(
        "ticker",
        "date",
        *features.input_columns(feature_rows),
        TARGET_COLUMN,
        "is_test"
    )


def _select_trailing_indicators(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    changes = indicators.with_changes(read_table(spark, data_dir, "price_history"))
    return indicators.with_trailing_indicators(changes).select(
        "ticker", "date", *columns
    )
