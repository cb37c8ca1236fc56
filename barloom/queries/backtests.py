"""End-to-end backtest queries, from loading prices to one row of metrics per ticker."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.requests import get_most_requested_ticker
from barloom.plans import backtests, splits
from barloom.plans.results import get_request_results, publish_latest_reports
from barloom.queries.context import RUN_DATE, TRADING_PERIOD, create_temp_warehouse
from barloom.schemas import METRIC_COLUMNS
from barloom.settings import Period
from barloom.sources.inputs import read_table
from barloom.warehouse import Warehouse


def backtest_market(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load prices, train a model, simulate trades and report metrics for every listed ticker."""
    vendor_prices = read_table(spark, data_dir, "vendor_prices")
    return backtests.run_market_backtest(
        create_temp_warehouse(spark, data_dir), vendor_prices, run_date
    )


def market_trades_and_curves(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the market backtest and read its daily equity curves back as a downstream job would."""
    warehouse = create_temp_warehouse(spark, data_dir)
    backtests.run_market_backtest(
        warehouse, read_table(spark, data_dir, "vendor_prices"), run_date
    )
    return Warehouse(spark, warehouse.root.path).equity_curves.read()


def backtest_period(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    period: Period = TRADING_PERIOD,
) -> DataFrame:
    """Backtest every listed ticker over ``period`` with a random forest trained on earlier data."""
    warehouse = create_temp_warehouse(spark, data_dir)
    vendor_prices = read_table(spark, data_dir, "vendor_prices")
    return backtests.run_period_backtest(warehouse, vendor_prices, run_date, period)


def backtest_after_splits(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply all due splits, then run the market backtest on the same warehouse.

    Each ticker's first close, last close and worst daily return are included to show that no
    split was treated as a price crash.
    """
    warehouse = create_temp_warehouse(spark, data_dir)
    splits.record_notices(warehouse, read_table(spark, data_dir, "notice_pages"))
    splits.apply_pending_actions(warehouse, run_date)
    vendor_prices = read_table(spark, data_dir, "vendor_prices")
    results = backtests.run_market_backtest(
        warehouse, vendor_prices, run_date, also=["n_adjusted"]
    )
    features_by_ticker = warehouse.features.read().groupBy("ticker")
    price_stats = features_by_ticker.agg(
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
        (100 * F.min("daily_return")).alias("worst_day_pct"),
    )
    count_columns = ("n_bars", "n_adjusted", "n_train", "n_test")
    joined = results.join(price_stats, "ticker", "left")
    return joined.select(
        "ticker", *count_columns, *price_stats.columns[1:], "error", *METRIC_COLUMNS
    )


def backtest_ticker(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run an on-demand backtest for the most requested ticker."""
    ticker = get_most_requested_ticker(read_table(spark, data_dir, "backtest_requests"))
    symbols = [] if ticker is None else [ticker]
    warehouse = create_temp_warehouse(spark, data_dir)
    vendor_prices = read_table(spark, data_dir, "vendor_prices")
    return backtests.run_symbol_backtest(warehouse, vendor_prices, run_date, symbols)


def backtest_tickers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backtest every requested symbol using the settings from its request."""
    warehouse = create_temp_warehouse(spark, data_dir)
    requests = read_table(spark, data_dir, "backtest_requests")
    vendor_prices = read_table(spark, data_dir, "vendor_prices")
    return backtests.run_requested_backtests(
        warehouse, requests, vendor_prices, run_date
    )


def publish_request_results(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run all requests, publish the latest reports, and return each symbol's outcome and report."""
    warehouse = create_temp_warehouse(spark, data_dir)
    requests = read_table(spark, data_dir, "backtest_requests")
    vendor_prices = read_table(spark, data_dir, "vendor_prices")
    results = backtests.run_requested_backtests(
        warehouse, requests, vendor_prices, run_date
    )
    publish_latest_reports(warehouse, results.filter("error IS NULL"))
    return get_request_results(warehouse)


def nightly_research_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily update, then backtest the updated listing master on adjusted prices."""
    warehouse = create_temp_warehouse(spark, data_dir)
    pages = read_table(spark, data_dir, "notice_pages")
    vendor_prices = read_table(spark, data_dir, "vendor_prices")
    return backtests.run_nightly_research(warehouse, pages, vendor_prices, run_date)
