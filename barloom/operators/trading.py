"""Long-or-flat trading simulation implemented as DataFrame transformations.

A signal at one bar's close is filled at the next bar's open. A buy spends all cash on whole shares,
a sell closes the position, and both pay commission. Positions depend only on the signals, so they
are computed with window functions. Only cash is path-dependent, and it is computed with a fold over
trades rather than bars.

The pipeline is ``with_positions`` -> ``collect_holdings`` -> ``size_holdings``, followed by
``build_trade_ledger`` or ``mark_to_market``. Share counts are doubles internally. Only the output
``shares`` column is a BIGINT: it is null on overflow (above about 9.2e18), while cash, equity, profit
and all metrics remain correct. ``keys`` identify one series or account: the ticker, plus any setting
that varies between runs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.arrays import exclusive_scan
from barloom.functions.numbers import growth_rate_pct, null_if_nan
from barloom.functions.windows import date_ordered_window, cumulative_frame
from barloom.settings import (
    DEFAULT_CASH,
    DEFAULT_COMMISSION,
    DEFAULT_THRESHOLD,
    validate_cash_and_commission,
)

TICKER_KEY = ("ticker",)

# Prevents floating-point error from rounding the affordable share count down by one.
_SHARE_TOLERANCE = 1e-9

# A gain must exceed this value, so that floating-point error is not counted as profit.
MIN_GAIN = 1e-6


def score_above(threshold: float | Column = DEFAULT_THRESHOLD) -> Column:
    """Return the model's signal: long if ``prediction`` is strictly above the threshold."""
    return null_if_nan("prediction") > threshold


def filter_tradable_bars(bars_df: DataFrame) -> DataFrame:
    """Keep bars with a positive open and close, as other bars cannot be traded or valued."""
    return bars_df.filter((null_if_nan("open") > 0) & (null_if_nan("close") > 0))


def with_positions(
    bars_df: DataFrame, signal: Column, keys: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Return tradable bars with ``signal``, ``position``, ``side``, ``bar_no`` and cumulative ``n_buys``.

    ``signal`` can be any boolean expression. Null is treated as false.
    """
    signals_df = filter_tradable_bars(
        bars_df.withColumn("signal", F.coalesce(signal, F.lit(False)))
    )
    return signals_df.select("*", *_position_columns("signal", keys))


def with_positions_by_rule(
    bars_df: DataFrame, label_col: str, signals: Mapping[str | float, Column]
) -> DataFrame:
    """Return positions for each tradable bar and signal, with the signal's label in ``label_col``.

    All signals share one sort and the same windows. Rows are exploded per signal only afterwards.
    """
    signal_cols = {
        f"signal_{i}": F.coalesce(signal, F.lit(False))
        for i, signal in enumerate(signals.values())
    }
    rule_structs = [
        F.struct(
            F.lit(label).alias(label_col), *_position_columns(signal_col, TICKER_KEY)
        )
        for label, signal_col in zip(signals, signal_cols)
    ]
    wide_df = filter_tradable_bars(bars_df.withColumns(signal_cols)).withColumn(
        "rules", F.array(rule_structs)
    )
    return wide_df.select(*bars_df.columns, F.inline("rules"))


def _position_columns(signal_col: str, keys: Sequence[str]) -> list[Column]:
    series_window = date_ordered_window(*keys)
    is_long, was_long = (
        F.lag(signal_col, offset, False).over(series_window) for offset in (1, 2)
    )
    return [
        is_long.cast("int").alias("position"),
        F.when(is_long > was_long, "buy")
        .when(is_long < was_long, "sell")
        .alias("side"),
        F.sum((is_long > was_long).cast("int"))
        .over(cumulative_frame(series_window))
        .alias("n_buys"),
        F.row_number().over(series_window).alias("bar_no"),
    ]


def collect_holdings(
    positions_df: DataFrame,
    keys: Sequence[str] = TICKER_KEY,
    with_bars: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each series into one row with a chronologically ordered ``holdings`` array.

    A holding runs from one buy up to the next; the first covers the period before any buy. If
    ``with_bars`` is false, a holding keeps only its entry and exit fills, which is enough for the
    trade ledger. ``carry`` lists extra columns to keep on each bar. ``positions_df`` must contain
    complete series. Row size is bounded by the number of calendar days.
    """

    def collect_sorted(value: Column) -> Column:
        return F.sort_array(F.collect_list(value))

    fill_struct = F.struct("bar_no", "date", "open")
    array_aggs = {
        f"{side}s": collect_sorted(F.when(F.col("side") == side, fill_struct))
        for side in ("buy", "sell")
    }
    # Buys and sells alternate, so the nth holding pairs the nth buy with the nth sell.
    field_exprs = ["bigint(n) AS n_buys"] + [
        f"get({side}s, n - 1).{source_col} AS {prefix}_{field}"
        for prefix, side in (("entry", "buy"), ("exit", "sell"))
        for field, source_col in (("date", "date"), ("price", "open"))
    ]
    if with_bars:
        bar_struct = F.struct(
            *dict.fromkeys(["bar_no", "date", "close", "position", *carry])
        )
        array_aggs["bars"] = collect_sorted(bar_struct)
        slice_start = "nvl(get(buys, n - 1).bar_no, 1)"
        slice_stop = "nvl(get(buys, n).bar_no, size(bars) + 1)"
        field_exprs.append(
            f"slice(bars, {slice_start}, {slice_stop} - {slice_start}) AS bars"
        )
    series_df = positions_df.groupBy(*keys).agg(
        *(agg_col.alias(name) for name, agg_col in array_aggs.items())
    )
    holdings_sql = f"transform(sequence(0, size(buys)), n -> struct({', '.join(field_exprs)})) AS holdings"
    return series_df.select(*keys, F.expr(holdings_sql))


def affordable_shares(cash: Column, unit_cost: Column) -> Column:
    """Return the number of whole shares ``cash`` can buy, as a double.

    ``floor`` is avoided because it saturates at the maximum BIGINT.
    """
    fractional_shares = cash / unit_cost + _SHARE_TOLERANCE
    return fractional_shares - fractional_shares % 1


def equity_after_holding(
    cash: Column, holding: Column, commission: Column, mark_price: Column
) -> Column:
    """Return the equity after investing ``cash`` in a holding, valuing unsold shares at ``mark_price``."""
    unit_cost = holding["entry_price"] * (1 + commission)
    unit_value = F.coalesce(holding["exit_price"] * (1 - commission), mark_price)
    shares = affordable_shares(cash, unit_cost)
    return F.coalesce(cash - shares * unit_cost + shares * unit_value, cash)


def with_account_params(
    holdings_df: DataFrame,
    cash: float = DEFAULT_CASH,
    commission: float = DEFAULT_COMMISSION,
) -> DataFrame:
    """Add the same ``start_cash`` and ``commission`` to every series, each a separate account."""
    validate_cash_and_commission(cash, commission)
    param_cols = {
        "start_cash": F.lit(float(cash)),
        "commission": F.lit(float(commission)),
    }
    return holdings_df.withColumns(param_cols)


def size_holdings(accounts_df: DataFrame) -> DataFrame:
    """Size each account's collected holdings using its ``start_cash`` and ``commission``.

    Returns one row per holding, with ``shares``, ``cash_while_long``, ``cash_while_flat`` and ``pnl``.
    """
    commission = F.col("commission")
    opening_cash = exclusive_scan(
        F.col("holdings"),
        F.col("start_cash").cast("double"),
        lambda cash, holding: equity_after_holding(
            cash, holding, commission, F.lit(0.0)
        ),
    )
    account_cols = [name for name in accounts_df.columns if name != "holdings"]
    holdings_with_cash = F.arrays_zip(
        F.col("holdings").alias("holding"), opening_cash.alias("opening_cash")
    )
    holdings_df = accounts_df.select(*account_cols, F.inline(holdings_with_cash))

    cash = F.col("opening_cash")
    holding = F.col("holding")
    unit_cost = holding["entry_price"] * (1 + commission)
    shares = affordable_shares(cash, unit_cost)
    cost = shares * unit_cost
    proceeds = shares * (holding["exit_price"] * (1 - commission))
    return holdings_df.select(
        *account_cols,
        "holding.*",
        shares.alias("shares"),
        (cash - cost).alias("cash_while_long"),
        F.coalesce(cash - cost + proceeds, cash).alias("cash_while_flat"),
        F.when(shares > 0, proceeds - cost).alias("pnl"),
    )


def simulate_trades(
    bars_df: DataFrame,
    signal: Column,
    cash: float = DEFAULT_CASH,
    commission: float = DEFAULT_COMMISSION,
    keys: Sequence[str] = TICKER_KEY,
    with_bars: bool = True,
) -> DataFrame:
    """Run the pipeline from bars to sized holdings."""
    holdings_df = collect_holdings(
        with_positions(bars_df, signal, keys), keys, with_bars
    )
    return size_holdings(with_account_params(holdings_df, cash, commission))


def build_trade_ledger(
    holdings_df: DataFrame, keys: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Return one row per trade of at least one share. Open trades have a null exit and ``pnl``."""
    trade_id = F.row_number().over(Window.partitionBy(*keys).orderBy("entry_date"))
    return holdings_df.filter("shares > 0").select(
        *keys,
        trade_id.cast("bigint").alias("trade_id"),
        "entry_date",
        "exit_date",
        "entry_price",
        "exit_price",
        F.col("shares").try_cast("bigint").alias("shares"),
        "pnl",
    )


def mark_to_market(
    holdings_df: DataFrame, keys: Sequence[str] = TICKER_KEY, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute each account's shares, cash, equity, return and drawdown at every close.

    ``pnl`` is set on the bars that close a trade. ``carry`` lists extra columns or SQL expressions
    to select from each bar and its holding.
    """
    account_cols = dict.fromkeys([*keys, "start_cash"])
    balances_df = holdings_df.select("*", F.inline("bars")).selectExpr(
        *account_cols,
        "date",
        *carry,
        "if(position = 1, shares, 0) AS shares",
        "if(position = 1, cash_while_long, cash_while_flat) AS cash",
        "if(position = 1, cash_while_long + shares * close, cash_while_flat) AS equity",
        "if(date = exit_date, pnl, NULL) AS pnl",
    )
    series_window = date_ordered_window(*keys)
    return balances_df.withColumns(
        {
            "previous_equity": F.lag("equity").over(series_window),
            "return_pct": growth_rate_pct("equity", "start_cash"),
            "drawdown_pct": growth_rate_pct(
                "equity", F.max("equity").over(cumulative_frame(series_window))
            ),
        }
    )


def select_equity_curve(equity_df: DataFrame) -> DataFrame:
    """Select the published equity curve columns from the output of :func:`mark_to_market`."""
    shares = F.col("shares").try_cast("bigint").alias("shares")
    return equity_df.select(
        "ticker", "date", shares, "cash", "equity", "return_pct", "drawdown_pct"
    )
