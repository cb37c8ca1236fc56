"""Account statements: daily backtest results in a self-contained form suitable for storage.

Each statement row holds a bar, the score used for trading, the trade it belongs to and the closing
balances. Trades and metrics can be derived from it without rerunning the backtest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.windows import date_ordered_window, cumulative_frame
from barloom.operators import trading
from barloom.operators.performance import compute_metrics
from barloom.operators.scenarios import TERM_COLUMNS

SCORED_BAR_COLUMNS = ("open", "close", "is_test", "prediction")


def build_statements(scored_df: DataFrame, signal: Column) -> DataFrame:
    """Build statements from scored bars that include their ticker's ``start_cash`` and ``commission``.

    ``trade_id`` is set from the entry date through the exit date. ``pnl`` is set on the exit date.
    """
    positions_df = trading.with_positions(scored_df, signal)
    accounts_df = trading.collect_holdings(
        positions_df, ["ticker", *TERM_COLUMNS], carry=[*SCORED_BAR_COLUMNS, "side"]
    )
    # An order is filled if its holding has at least one share. This is known before marking to
    # market, so trades are numbered in the same pass that computes the drawdown.
    fill_exprs = [
        "if(shares > 0, side, NULL) AS side",
        "int(shares > 0 AND side = 'buy') AS is_entry",
    ]
    equity_df = trading.mark_to_market(
        trading.size_holdings(accounts_df), carry=[*SCORED_BAR_COLUMNS, *fill_exprs]
    )

    is_long = F.col("shares") > 0
    n_buys = F.sum("is_entry").over(cumulative_frame(date_ordered_window("ticker")))
    return equity_df.select(
        "ticker",
        "date",
        *SCORED_BAR_COLUMNS,
        F.when(is_long | F.isnotnull("side"), n_buys).alias("trade_id"),
        "side",
        F.col("shares").try_cast("bigint").alias("shares"),
        "cash",
        "equity",
        "return_pct",
        "drawdown_pct",
        "pnl",
    )


def extract_trades(statements_df: DataFrame) -> DataFrame:
    """Derive the same rows as :func:`barloom.operators.trading.build_trade_ledger` from statements."""
    field_sources = {
        "entry_date": ("buy", "date"),
        "exit_date": ("sell", "date"),
        "entry_price": ("buy", "open"),
        "exit_price": ("sell", "open"),
        "shares": ("buy", "shares"),
        "pnl": ("sell", "pnl"),
    }
    agg_cols = [
        F.expr(f"max(if(side = '{side}', {source_col}, NULL)) AS {name}")
        for name, (side, source_col) in field_sources.items()
    ]
    return (
        statements_df.filter("side IS NOT NULL")
        .groupBy("ticker", "trade_id")
        .agg(*agg_cols)
    )


def compute_statement_metrics(statements_df: DataFrame) -> DataFrame:
    """Compute the eight performance metrics per ticker from statements.

    An account holds only cash on its first day, so that day's equity is its starting cash.
    """
    ticker_window = date_ordered_window("ticker")
    derived_cols = {
        "start_cash": F.first("equity").over(cumulative_frame(ticker_window)),
        "previous_equity": F.lag("equity").over(ticker_window),
    }
    return compute_metrics(statements_df.withColumns(derived_cols))
