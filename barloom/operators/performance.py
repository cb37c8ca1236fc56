"""Account performance metrics, computed from the output of ``trading.mark_to_market``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import null_if_non_finite, growth_rate, growth_rate_pct
from barloom.functions.windows import (
    date_ordered_window,
    cumulative_frame,
    full_partition_frame,
)
from barloom.operators.trading import (
    MIN_GAIN,
    TICKER_KEY,
    simulate_trades,
    mark_to_market,
)
from barloom.settings import DEFAULT_CASH, DEFAULT_COMMISSION, TRADING_DAYS_PER_YEAR

_DAYS_PER_YEAR = TRADING_DAYS_PER_YEAR

# r is the daily return of equity, and the risk-free rate is 0. The ratios follow Sharpe (1994),
# Sortino and Price (1994), Tharp (system quality number) and Young (1991, Calmar).
_METRICS = {
    "return_pct": "max_by(return_pct, date)",
    "max_drawdown_pct": "min(drawdown_pct)",
    "n_trades": "count(pnl)",
    "win_rate_pct": f"100 * avg(int(pnl > {MIN_GAIN}D))",
    "sharpe": f"try_divide(sqrt({_DAYS_PER_YEAR}) * avg(r), stddev_samp(r))",
    "sortino": f"try_divide(sqrt({_DAYS_PER_YEAR}) * avg(r), sqrt(avg(if(r > 0, 0, r * r))))",
    "sqn": "try_divide(sqrt(count(pnl)) * avg(pnl), stddev_samp(pnl))",
    "calmar": f"""try_divide(
        pow(max_by(equity / start_cash, date), try_divide({_DAYS_PER_YEAR}, count(r))) - 1,
        abs(min(drawdown_pct) / 100))""",
}


def compute_metrics(
    equity_df: DataFrame, keys: Sequence[str] = TICKER_KEY, *extra_aggs: Column
) -> DataFrame:
    """Compute the eight performance metrics, plus any ``extra_aggs``, for each account.

    Open trades contribute only to equity. Undefined or infinite metrics are null.
    """
    metric_cols = [
        (F.expr(sql) if name == "n_trades" else null_if_non_finite(F.expr(sql))).alias(
            name
        )
        for name, sql in _METRICS.items()
    ]
    returns_df = equity_df.withColumn("r", growth_rate("equity", "previous_equity"))
    return returns_df.groupBy(*keys).agg(*metric_cols, *extra_aggs)


def backtest(
    bars_df: DataFrame,
    signal: Column,
    cash: float = DEFAULT_CASH,
    commission: float = DEFAULT_COMMISSION,
    keys: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Backtest a boolean signal and compute its performance metrics in a single shuffle."""
    return compute_metrics(
        mark_to_market(simulate_trades(bars_df, signal, cash, commission, keys), keys),
        keys,
    )


def compute_yearly_metrics(equity_df: DataFrame) -> DataFrame:
    """Compute return, drawdown and exposure per ticker and year, starting from its opening equity."""
    ytd_window = cumulative_frame(date_ordered_window("ticker", "calendar_year"))
    opening_equity = F.first(F.coalesce("previous_equity", "start_cash")).over(
        ytd_window
    )
    ytd_df = equity_df.withColumn("calendar_year", F.year("date")).withColumns(
        {
            "base": opening_equity,
            "peak": F.greatest(opening_equity, F.max("equity").over(ytd_window)),
        }
    )
    return ytd_df.groupBy("ticker", "calendar_year").agg(
        F.count("*").alias("n_bars"),
        F.max_by(growth_rate_pct("equity", "base"), "date").alias("return_pct"),
        F.min(growth_rate_pct("equity", "peak")).alias("max_drawdown_pct"),
        F.expr("100 * avg(int(shares > 0)) AS exposure_pct"),
    )


def aggregate_portfolio(equity_df: DataFrame) -> DataFrame:
    """Aggregate all accounts by date, carrying forward the last value of accounts without a bar.

    Summing daily deltas avoids generating a row for every ticker and date. The final window is
    unpartitioned, but its input has only one row per date.
    """
    is_long = (F.col("shares") > 0).cast("int")
    deltas_df = equity_df.select(
        "date",
        F.expr("if(previous_equity IS NULL, start_cash, 0) AS deposit"),
        F.expr("equity - nvl(previous_equity, start_cash) AS gain"),
        (is_long - F.lag(is_long, 1, 0).over(date_ordered_window("ticker"))).alias(
            "opened"
        ),
    )
    daily_df = deltas_df.groupBy("date").agg(
        F.count("*").alias("n_traded"),
        *[F.sum(name).alias(name) for name in ("deposit", "gain", "opened")],
    )
    date_window = Window.orderBy("date")
    equity = F.sum("deposit").over(full_partition_frame(date_window)) + F.sum(
        "gain"
    ).over(cumulative_frame(date_window))
    n_long = F.sum("opened").over(cumulative_frame(date_window))
    totals_df = daily_df.select(
        "date", equity.alias("equity"), "n_traded", n_long.alias("n_long")
    )
    return totals_df.withColumns(
        {
            "daily_return": growth_rate("equity", F.lag("equity").over(date_window)),
            "drawdown_pct": growth_rate_pct(
                "equity", F.max("equity").over(cumulative_frame(date_window))
            ),
        }
    )
