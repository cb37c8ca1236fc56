"""Operators for backtest requests, each a list of user-entered symbols with its own settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.text import ticker_of
from barloom.operators.scenarios import TERM_COLUMNS, backtest_on_terms
from barloom.operators.skew import skew_safe_left_join
from barloom.schemas import METRIC_COLUMNS
from barloom.settings import DEFAULT_CASH, DEFAULT_COMMISSION

BAD_REQUEST, NO_DATA = "bad_request", "no_data"

# Default test size for requests. It is smaller than the holdout used by scheduled runs.
REQUEST_TEST_SIZE = 0.2

# Same bounds as BacktestSettings. NaN sorts above all numbers in Spark, so it fails every range check.
VALID_TERMS_SQL = "start_cash > 0 AND start_cash < double('inf') AND commission >= 0 AND commission < 1"
VALID_TEST_SIZE_SQL = "test_size > 0 AND test_size < 1"


def explode_requests(requests_df: DataFrame) -> DataFrame:
    """Return one row per request and distinct symbol, adding its ticker and applying defaults."""
    exploded_df = requests_df.selectExpr(
        "request_id",
        "submitted_at",
        "explode(array_distinct(symbols)) AS symbol",
        "nvl(full_load, false) AS full_load",
        f"nvl(test_size, {REQUEST_TEST_SIZE}D) AS test_size",
        f"nvl(cash, {DEFAULT_CASH}D) AS start_cash",
        f"nvl(commission, {DEFAULT_COMMISSION}D) AS commission",
    )
    return exploded_df.filter("symbol IS NOT NULL").withColumn(
        "ticker", ticker_of("symbol")
    )


def get_request_tickers(requests_df: DataFrame) -> DataFrame:
    """Explode requests like :func:`explode_requests`, but deduplicate by ticker instead of symbol."""
    tickers = F.transform("symbols", ticker_of)
    return explode_requests(requests_df.withColumn("symbols", tickers)).drop("symbol")


def filter_requested_tickers(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Keep the rows whose ticker appears in at least one request."""
    return df.join(
        explode_requests(requests_df).select("ticker").distinct(), "ticker", "left_semi"
    )


def get_most_requested_ticker(requests_df: DataFrame) -> str | None:
    """Return the ticker that appears in the most requests, breaking ties alphabetically."""
    counts_df = get_request_tickers(requests_df).groupBy("ticker").count()
    top_row = counts_df.orderBy(F.desc("count"), "ticker").first()
    return top_row["ticker"] if top_row else None


def look_up_reports(requests_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return each requested symbol with its stored metrics and status: ok, unreadable or not_found."""
    return with_reports(explode_requests(requests_df), reports_df).select(
        "request_id", "symbol", "status", *METRIC_COLUMNS
    )


def with_reports(request_symbols_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Left join requested symbols to their ticker's report and add a ``status`` column."""
    status_sql = "CASE WHEN readable THEN 'ok' WHEN NOT readable THEN 'unreadable' ELSE 'not_found' END"
    joined_df = skew_safe_left_join(
        request_symbols_df, reports_df, ["ticker"], spread_by="request_id"
    )
    return joined_df.withColumn("status", F.expr(status_sql))


def replay(requests_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Backtest requests on existing scores, once per distinct ticker, start cash and commission."""
    request_tickers_df = get_request_tickers(requests_df)
    bars_df = filter_requested_tickers(scored_df, requests_df)
    metrics_df = backtest_on_terms(
        bars_df, request_tickers_df.filter(VALID_TERMS_SQL), ["ticker"]
    )
    return skew_safe_left_join(
        request_tickers_df,
        metrics_df,
        ["ticker", *TERM_COLUMNS],
        spread_by="request_id",
    ).selectExpr(
        "request_id",
        "ticker",
        f"""CASE WHEN NOT ({VALID_TERMS_SQL}) THEN '{BAD_REQUEST}'
                 WHEN n_trades IS NULL THEN '{NO_DATA}' END AS error""",
        *METRIC_COLUMNS,
    )
