"""Helpers for filtering DataFrames by ticker."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A list is applied as an IN filter, which enables bucket pruning. A DataFrame is semi-joined.
Tickers = Sequence[str] | DataFrame

_MAX_ISIN_TICKERS = 500


def filter_by_tickers(df: DataFrame, tickers: Tickers | None) -> DataFrame:
    """Return the rows for the given tickers, or all rows if ``tickers`` is None."""
    if tickers is None:
        return df
    if isinstance(tickers, DataFrame):
        return df.join(tickers, "ticker", "left_semi").select(df.columns)
    return df.filter(F.col("ticker").isin(list(tickers)))


def collect_tickers(df: DataFrame) -> Tickers:
    """Return the distinct tickers as a possibly empty list, or as a DataFrame if there are too many."""
    tickers_df = df.select("ticker").distinct()
    tickers = [
        ticker for (ticker,) in tickers_df.orderBy("ticker").take(_MAX_ISIN_TICKERS + 1)
    ]
    return tickers if len(tickers) <= _MAX_ISIN_TICKERS else tickers_df


def symbols_to_tickers(symbols: Sequence[str]) -> list[str]:
    """Convert user-entered symbols to sorted, distinct tickers by stripping any suffix."""
    return sorted({symbol.partition(".")[0] for symbol in symbols})


def create_ticker_df(spark: SparkSession, tickers: Sequence[str]) -> DataFrame:
    """Create a DataFrame of tickers with a filter that Spark pushes through joins down to the scans."""
    tickers_df = spark.tvf.explode(F.lit(list(tickers)).cast("array<string>")).toDF(
        "ticker"
    )
    return filter_by_tickers(tickers_df, tickers)
