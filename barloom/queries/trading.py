"""Queries that backtest precomputed scores or an indicator rule and report performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import indicators, performance, requests, scenarios, trading
from barloom.queries.context import create_temp_warehouse
from barloom.settings import DEFAULT_CASH, DEFAULT_COMMISSION
from barloom.sources.inputs import read_table

# On flat prices the MACD histogram is rounding noise, which must not count as a signal.
_MIN_HISTOGRAM = 1e-6


def signal_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tradable bar's signal, plus the order and position from the previous signal."""
    positions = trading.with_positions(
        _read_scored_bars(spark, data_dir), trading.score_above()
    )
    holding_no_expr = "if(position = 1, n_buys, NULL) AS holding_no"
    return positions.selectExpr(
        "ticker", "date", "signal", "position", "side", holding_no_expr
    )


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trades, simulated with whole shares, commissions and a running cash balance."""
    holdings = trading.simulate_trades(
        _read_scored_bars(spark, data_dir), trading.score_above(), with_bars=False
    )
    return trading.build_trade_ledger(holdings)


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's equity, cumulative return and drawdown at every close."""
    return trading.select_equity_curve(_build_daily_valuations(spark, data_dir))


def backtest_scored_bars(
    spark: SparkSession,
    data_dir: str,
    cash: float = DEFAULT_CASH,
    commission: float = DEFAULT_COMMISSION,
) -> DataFrame:
    """Return the eight performance metrics for each ticker, as saved in its JSON report."""
    scored_bars = _read_scored_bars(spark, data_dir)
    metrics = performance.backtest(scored_bars, trading.score_above(), cash, commission)
    return (
        create_temp_warehouse(spark, data_dir).reports.patch(metrics).drop("request_id")
    )


def macd_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight metrics for a rule that stays long while MACD is above its signal line."""
    bars = indicators.with_macd(read_table(spark, data_dir, "price_history"))
    return performance.backtest(bars, F.col("macd_histogram") > _MIN_HISTOGRAM)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's summary metrics at five buy thresholds."""
    return _drop_ratio_metrics(
        scenarios.sweep_thresholds(_read_scored_bars(spark, data_dir))
    )


def cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's summary metrics over a 3x3 grid of starting cash and commission."""
    return _drop_ratio_metrics(
        scenarios.sweep_costs(_read_scored_bars(spark, data_dir))
    )


def break_even_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commission rate at which each ticker's strategy breaks even."""
    return scenarios.find_break_even(_read_scored_bars(spark, data_dir))


def buy_and_hold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's strategy with a buy-and-hold benchmark."""
    return scenarios.compare_with_buy_and_hold(_read_scored_bars(spark, data_dir))


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay backtest requests on precomputed scores, using each request's cash and commission."""
    backtest_requests = read_table(spark, data_dir, "backtest_requests")
    return requests.replay(backtest_requests, _read_scored_bars(spark, data_dir))


def portfolio_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all tickers' accounts into daily portfolio equity, return and drawdown."""
    return performance.aggregate_portfolio(_build_daily_valuations(spark, data_dir))


def yearly_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's return, drawdown and market exposure by calendar year."""
    return performance.compute_yearly_metrics(_build_daily_valuations(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed up-move rate and mean next-bar return for each score bucket."""
    return scenarios.compute_calibration(_read_scored_bars(spark, data_dir))


def _read_scored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_bars")


def _build_daily_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    return trading.mark_to_market(
        trading.simulate_trades(
            _read_scored_bars(spark, data_dir), trading.score_above()
        )
    )


def _drop_ratio_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.drop("sharpe", "sortino", "sqn", "calmar")
