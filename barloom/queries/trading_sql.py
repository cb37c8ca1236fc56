"""DuckDB SQL versions of the trading queries. A recursive CTE updates each account per fill."""

from barloom.queries.common_sql import REQUEST_ENTRIES, nan_to_null_sql
from barloom.queries.indicators_sql import INDICATORS

_ACCOUNT_KEY = "ticker, threshold, start_cash, commission"
_HEADLINE_COLUMNS = "return_pct, max_drawdown_pct, n_trades, win_rate_pct"
METRIC_COLUMNS_SQL = f"{_HEADLINE_COLUMNS}, sharpe, sortino, sqn, calmar"


def _tradable_bars_sql(bars: str) -> str:
    return f"""
    SELECT ticker, date, open, close, {nan_to_null_sql("prediction")} AS prediction FROM ({bars})
    WHERE {nan_to_null_sql("open")} > 0 AND {nan_to_null_sql("close")} > 0"""


TRADABLE_BARS = _tradable_bars_sql("FROM scored_bars")


def _param_grid_sql(thresholds=(0.5,), cash=(1_000_000,), commissions=(0.001,)) -> str:
    return f"""
    FROM (SELECT DISTINCT ticker FROM bars), unnest({list(thresholds)}::DOUBLE[]) t(threshold),
         unnest({list(cash)}::DOUBLE[]) s(start_cash),
         unnest({list(commissions)}::DOUBLE[]) c(commission)"""


def _account_ctes(
    param_grid: str = _param_grid_sql(), bars: str = "FROM scored_bars"
) -> str:
    """Build the ``fills``, ``curve`` and ``metrics`` CTEs for each row of ``param_grid``."""
    return f"""
    WITH RECURSIVE bars AS MATERIALIZED ({_tradable_bars_sql(bars)}),
    positions AS (
        SELECT *, coalesce(lag(prediction > threshold) OVER w, false) AS held,
               held != coalesce(lag(prediction > threshold, 2) OVER w, false) AS is_fill
        FROM bars JOIN ({param_grid}) USING (ticker)
        WINDOW w AS (PARTITION BY {_ACCOUNT_KEY} ORDER BY date)),
    numbered AS MATERIALIZED (
        SELECT *, count(*) FILTER (is_fill) OVER (PARTITION BY {_ACCOUNT_KEY} ORDER BY date) AS fill_no
        FROM positions),
    orders AS MATERIALIZED (FROM numbered WHERE is_fill),
    balances AS (
        SELECT DISTINCT {_ACCOUNT_KEY}, 0 AS fill_no, 0e0 AS shares, 0e0 AS cost, start_cash AS cash,
               NULL::DOUBLE AS pnl
        FROM numbered
        UNION ALL
        SELECT {_ACCOUNT_KEY}, o.fill_no,
               if(held, floor(b.cash / (open * (1 + commission)) + 1e-9), 0) AS bought,
               bought * (open * (1 + commission)) AS paid,
               b.cash - paid + b.shares * (open * (1 - commission)),
               if(b.shares > 0, b.shares * (open * (1 - commission)) - b.cost, NULL)
        FROM balances b JOIN orders o USING ({_ACCOUNT_KEY}) WHERE o.fill_no = b.fill_no + 1),
    fills AS (FROM orders JOIN balances USING ({_ACCOUNT_KEY}, fill_no)),
    curve AS (
        SELECT {_ACCOUNT_KEY}, date, shares, cash, cash + shares * close AS equity,
               if(is_fill, pnl, NULL) AS pnl, 100 * (equity / start_cash - 1) AS return_pct,
               100 * (equity / max(equity) OVER w - 1) AS drawdown_pct,
               equity / lag(equity) OVER w - 1 AS r
        FROM numbered JOIN balances USING ({_ACCOUNT_KEY}, fill_no)
        WINDOW w AS (PARTITION BY {_ACCOUNT_KEY} ORDER BY date)),
    measured AS (
        SELECT {_ACCOUNT_KEY}, last(return_pct ORDER BY date) AS return_pct,
               min(drawdown_pct) AS max_drawdown_pct, count(pnl) AS n_trades,
               100 * count(*) FILTER (pnl > 1e-6) / nullif(count(pnl), 0) AS win_rate_pct,
               sqrt(252) * avg(r) / nullif(stddev_samp(r), 0) AS sharpe,
               sqrt(252) * avg(r)
                   / nullif(sqrt(sum(r * r) FILTER (r < 0) / count(r)), 0) AS sortino,
               sqrt(count(pnl)) * avg(pnl) / nullif(stddev_samp(pnl), 0) AS sqn,
               (pow(last(equity ORDER BY date) / start_cash, 252 / nullif(count(r), 0)) - 1)
                   / nullif(abs(min(drawdown_pct) / 100), 0) AS calmar
        FROM curve GROUP BY {_ACCOUNT_KEY}),
    metrics AS (SELECT * REPLACE (if(isfinite(calmar), calmar, NULL) AS calmar) FROM measured)"""


def metrics_sql(scored_bars_sql: str) -> str:
    """Build a query for the eight metrics per ticker, using the default trading parameters."""
    return f"{_account_ctes(bars=scored_bars_sql)} SELECT ticker, {METRIC_COLUMNS_SQL} FROM metrics"


POSITIONS = f"""
SELECT *, if(position = 1, count(*) FILTER (side = 'buy') OVER (PARTITION BY ticker ORDER BY date),
             NULL) AS holding_no
FROM (
    SELECT ticker, date, signal, lag(signal::INT, 1, 0) OVER w AS position,
           CASE position - lag(signal::INT, 2, 0) OVER w WHEN 1 THEN 'buy' WHEN -1 THEN 'sell' END
               AS side
    FROM (SELECT *, coalesce(prediction > 0.5, false) AS signal FROM ({TRADABLE_BARS}))
    WINDOW w AS (PARTITION BY ticker ORDER BY date))"""

LEDGER = f"""{_account_ctes()}
SELECT b.ticker, row_number() OVER (PARTITION BY b.ticker ORDER BY b.date) AS trade_id,
       b.date AS entry_date, s.date AS exit_date, b.open AS entry_price, s.open AS exit_price,
       b.shares::BIGINT AS shares, s.pnl
FROM fills b LEFT JOIN fills s ON s.ticker = b.ticker AND s.fill_no = b.fill_no + 1
WHERE b.shares > 0"""

EQUITY_CURVES = f"""{_account_ctes()}
SELECT ticker, date, shares::BIGINT AS shares, cash, equity, return_pct, drawdown_pct FROM curve"""

# Requires an is_test column in scored_bars.
ACCOUNT_STATEMENTS = f"""
WITH trades AS MATERIALIZED ({LEDGER})
SELECT c.ticker, date, open, close, is_test, prediction, trade_id,
       CASE date WHEN entry_date THEN 'buy' WHEN exit_date THEN 'sell' END AS side,
       c.shares, cash, equity, return_pct, drawdown_pct, if(side = 'sell', t.pnl, NULL) AS pnl
FROM ({EQUITY_CURVES}) c JOIN scored_bars USING (ticker, date)
LEFT JOIN trades t ON t.ticker = c.ticker AND date BETWEEN entry_date AND ifnull(exit_date, date)"""

SCORED_METRICS = metrics_sql("FROM scored_bars")

MACD_RULE_METRICS = metrics_sql(
    f"SELECT *, if(macd_histogram > 1e-6, 1e0, 0e0) AS prediction FROM ({INDICATORS})"
)

THRESHOLD_SWEEP = f"""{_account_ctes(_param_grid_sql(thresholds=(0.4, 0.45, 0.5, 0.55, 0.6)))}
SELECT ticker, threshold, {_HEADLINE_COLUMNS} FROM metrics"""

_COST_GRID = _param_grid_sql(
    cash=(10_000, 100_000, 1_000_000), commissions=(0.0005, 0.001, 0.002)
)
COST_SWEEP = f"""{_account_ctes(_COST_GRID)}
SELECT ticker, start_cash::BIGINT AS start_cash, commission, {_HEADLINE_COLUMNS} FROM metrics"""

BUY_AND_HOLD_COMPARISON = f"""
SELECT ticker, s.return_pct AS strategy_return_pct, s.max_drawdown_pct AS strategy_drawdown_pct,
       h.return_pct AS hold_return_pct, h.max_drawdown_pct AS hold_drawdown_pct,
       s.return_pct - h.return_pct AS excess_pct
FROM ({SCORED_METRICS}) s
JOIN ({metrics_sql("SELECT * REPLACE (1e0 AS prediction) FROM scored_bars")}) h USING (ticker)"""

_VALID_PARAMS_CONDITION = (
    "isfinite(start_cash) AND start_cash > 0 AND commission >= 0 AND commission < 1"
)
_REQUESTED_PARAMS = f"""
SELECT DISTINCT ticker, 0.5e0 AS threshold, start_cash, commission FROM ({REQUEST_ENTRIES})
WHERE {_VALID_PARAMS_CONDITION}"""

REPLAYED_REQUESTS = f"""{_account_ctes(_REQUESTED_PARAMS)}
SELECT DISTINCT request_id, ticker,
       CASE WHEN NOT ({_VALID_PARAMS_CONDITION}) THEN 'bad_request'
            WHEN n_trades IS NULL THEN 'no_data' END AS error,
       {METRIC_COLUMNS_SQL}
FROM ({REQUEST_ENTRIES}) LEFT JOIN metrics USING (ticker, start_cash, commission)"""

PORTFOLIO = f"""{_account_ctes()},
grid AS (FROM (SELECT DISTINCT ticker FROM curve), (SELECT DISTINCT date FROM curve)),
totals AS (
    SELECT g.date, fsum(coalesce(equity, 1e6)) AS equity,
           count(*) FILTER (c.date = g.date) AS n_traded, count(*) FILTER (shares > 0) AS n_long
    FROM grid g ASOF LEFT JOIN curve c ON c.ticker = g.ticker AND c.date <= g.date GROUP BY g.date)
SELECT *, equity / lag(equity) OVER (ORDER BY date) - 1 AS daily_return,
       100 * (equity / max(equity) OVER (ORDER BY date) - 1) AS drawdown_pct
FROM totals"""

YEARLY_RETURNS = f"""{_account_ctes()},
based AS (
    SELECT c.*, year(c.date)::INT AS calendar_year, coalesce(b.equity, 1e6) AS base
    FROM curve c ASOF LEFT JOIN curve b
      ON b.ticker = c.ticker AND b.date < date_trunc('year', c.date)::DATE)
SELECT ticker, calendar_year, count(*) AS n_bars,
       100 * (last(equity / base ORDER BY date) - 1) AS return_pct,
       min(100 * (equity / greatest(base, peak) - 1)) AS max_drawdown_pct,
       100 * count(*) FILTER (shares > 0) / count(*) AS exposure_pct
FROM (SELECT *, max(equity) OVER (PARTITION BY ticker, calendar_year ORDER BY date) AS peak
      FROM based)
GROUP BY ALL"""

CALIBRATION = f"""
SELECT len([edge FOR edge IN range(1, 10) IF prediction > edge / 10])::INT AS band,
       count(*) AS n_bars, avg(prediction) AS mean_prediction,
       avg((next_close > close)::INT) AS up_share, avg(next_close / close - 1) AS mean_next_return
FROM (SELECT *, lead(close) OVER (PARTITION BY ticker ORDER BY date) AS next_close
      FROM ({TRADABLE_BARS}))
WHERE next_close IS NOT NULL AND prediction BETWEEN 0 AND 1 GROUP BY band"""
