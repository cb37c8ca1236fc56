"""Technical indicators on the close, computed as window functions sharing one shuffle and sort.

Periods are measured in bars, not calendar days. A value is null until its window is full, and no
value depends on a later bar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import nan_to_null, null_if_nan
from barloom.functions.windows import date_ordered_window, ewm_mean
from barloom.operators.rolling import with_rolling_totals
from barloom.settings import PERIODS, TRADING_DAYS_PER_YEAR

FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
MACD_COLUMNS = ("macd", "macd_signal", "macd_histogram")

# SQL templates for indicators over the trailing p bars. Volatility is the annualised sample
# standard deviation, and RSI uses simple sums without smoothing.
_PERIOD_SQL_TEMPLATES = {
    "return": "try_divide(close, base_{p}) - 1",
    "ma": "close_sum_{p} / {p}",
    "ma_deviation": "100 * (try_divide(close, close_sum_{p} / {p}) - 1)",
    "volatility": "sqrt({year}D / ({p} - 1) * spread_{p})",
    "rsi": "100 * try_divide(rise_sum_{p}, move_sum_{p})",
}


def period_columns(indicator: str, periods: Sequence[int] = PERIODS) -> list[str]:
    """Return one column name per period, such as ``rsi_5d``."""
    return [f"{indicator}_{period}d" for period in periods]


def indicator_columns(periods: Sequence[int] = PERIODS) -> list[str]:
    """Return all indicator column names in schema order."""
    trailing_columns = [
        name
        for indicator in _PERIOD_SQL_TEMPLATES
        for name in period_columns(indicator, periods)
    ]
    return ["daily_return", *trailing_columns, *MACD_COLUMNS]


def indicator_schema(periods: Sequence[int] = PERIODS) -> str:
    """Return the DDL schema of the indicator columns."""
    return ", ".join(f"{name} DOUBLE" for name in indicator_columns(periods))


def with_indicators(
    bars: DataFrame, periods: Sequence[int] = PERIODS, tolerance: float | Column = 0.0
) -> DataFrame:
    """Add all indicators to the bars. ``tolerance`` may be a window expression over each ticker.

    Each window pass copies the rows, so all windows that read only input columns share the first pass.
    """
    first_pass_columns = _previous_close_columns(tolerance) | _exponential_means()
    windowed = nan_to_null(bars, ["close"]).withColumns(first_pass_columns)
    return with_trailing_indicators(
        _with_macd_lines(_with_differences(windowed)), periods
    )


def with_changes(bars: DataFrame, tolerance: float | Column = 0.0) -> DataFrame:
    """Add ``daily_return``, ``rise`` (gain in close) and ``move`` (absolute change in close).

    ``rise`` and ``move`` are 0 when unknown. Consecutive closes within the relative ``tolerance``
    are treated as equal.
    """
    return _with_differences(
        nan_to_null(bars, ["close"]).withColumns(_previous_close_columns(tolerance))
    )


def with_macd(bars: DataFrame) -> DataFrame:
    """Add ``ewm_12``, ``ewm_26``, and the MACD line, signal and histogram."""
    return _with_macd_lines(bars.withColumns(_exponential_means()))


def with_trailing_indicators(
    bars: DataFrame, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Add the return, moving average and deviation, volatility and RSI for each period.

    ``bars`` must be the output of :func:`with_changes`. Spark prunes any unused columns.
    """
    totals = with_rolling_totals(
        bars,
        periods,
        summed=["close", "daily_return", "rise", "move"],
        spread="daily_return",
    )
    ticker_window = date_ordered_window("ticker")
    lagged = totals.withColumns(
        {f"base_{p}": F.lag("close", p).over(ticker_window) for p in periods}
    )
    indicator_exprs = [
        f"{template.format(p=p, year=TRADING_DAYS_PER_YEAR)} AS {indicator}_{p}d"
        for indicator, template in _PERIOD_SQL_TEMPLATES.items()
        for p in periods
    ]
    return lagged.selectExpr(*bars.columns, *indicator_exprs)


def _previous_close_columns(tolerance: float | Column) -> dict[str, Column]:
    """Build the ``previous`` close and its absolute tolerance, ``slack`` (null if disabled)."""
    close = F.col("close")
    has_tolerance = isinstance(tolerance, Column) or tolerance
    abs_tolerance = tolerance * F.abs(close) if has_tolerance else F.lit(None)
    return {
        "previous": F.lag(close).over(date_ordered_window("ticker")),
        "slack": abs_tolerance,
    }


def _with_differences(df: DataFrame) -> DataFrame:
    previous_close = F.expr("if(abs(close - previous) <= slack, close, previous)")
    return df.withColumn("previous", previous_close).selectExpr(
        "* EXCEPT (previous, slack)",
        "try_divide(close, previous) - 1 AS daily_return",
        "greatest(close - previous, 0) AS rise",
        "greatest(abs(close - previous), 0) AS move",
    )


def _exponential_means() -> dict[str, Column]:
    ticker_window = date_ordered_window("ticker")
    spans = (FAST_SPAN, SLOW_SPAN)
    return {
        f"ewm_{span}": ewm_mean(null_if_nan("close"), span).over(ticker_window)
        for span in spans
    }


def _with_macd_lines(df: DataFrame) -> DataFrame:
    ticker_window = date_ordered_window("ticker")
    return (
        df.withColumn("macd", F.expr(f"ewm_{FAST_SPAN} - ewm_{SLOW_SPAN}"))
        .withColumn(
            "macd_signal", ewm_mean(F.col("macd"), SIGNAL_SPAN).over(ticker_window)
        )
        .withColumn("macd_histogram", F.expr("macd - macd_signal"))
    )
