"""The report queries in DuckDB SQL."""

from barloom.queries.common_sql import MARKET_CHOICES, REQUEST_ENTRIES
from barloom.queries.trading_sql import METRIC_COLUMNS_SQL, SCORED_METRICS
from barloom.schemas import METRIC_KEYS

_REPORT_FILES = """
SELECT regexp_replace(file_name, '_result.json$', '') AS ticker,
       if(json_valid(body) AND regexp_matches(body, '^\\s*\\{'), body, NULL)::JSON AS doc
FROM saved_reports WHERE suffix(file_name, '_result.json')"""


def _json_number_sql(key: str) -> str:
    value = f"try_cast((doc -> {key})::VARCHAR AS DOUBLE)"
    return f"if(isfinite({value}), {value}, NULL)"


_METRIC_EXPRESSIONS = ", ".join(
    f"{_json_number_sql(repr(key))}::{'BIGINT' if name == 'n_trades' else 'DOUBLE'} AS {name}"
    for name, key in METRIC_KEYS.items()
)
_REPORTS = (
    f"SELECT ticker, {_METRIC_EXPRESSIONS} FROM ({_REPORT_FILES}) WHERE doc IS NOT NULL"
)

UPSERTED_REPORTS = f"""
WITH fresh AS MATERIALIZED ({SCORED_METRICS})
SELECT ticker, 'new' AS source, {METRIC_COLUMNS_SQL} FROM fresh
UNION ALL SELECT ticker, 'old', {METRIC_COLUMNS_SQL} FROM ({_REPORTS}) ANTI JOIN fresh USING (ticker)"""

LOOKED_UP_RESULTS = f"""
SELECT request_id, symbol,
       CASE WHEN f.ticker IS NULL THEN 'not_found' WHEN doc IS NULL THEN 'unreadable'
            ELSE 'ok' END AS status, {_METRIC_EXPRESSIONS}
FROM ({REQUEST_ENTRIES}) r LEFT JOIN ({_REPORT_FILES}) f ON f.ticker = r.ticker"""

LONG_METRICS = f"""
SELECT ticker, metric, {_json_number_sql("metric")} AS value, metric != '# Trades' AS charted
FROM (SELECT *, unnest({list(METRIC_KEYS.values())}) AS metric FROM ({_REPORT_FILES}))
WHERE doc IS NOT NULL"""

HEADLINE_METRICS = f"""
SELECT ticker, coalesce(return_pct, 0) AS return_pct,
       coalesce(max_drawdown_pct, 0) AS max_drawdown_pct, coalesce(n_trades, 0) AS n_trades,
       coalesce(win_rate_pct, 0) AS win_rate_pct, coalesce(sharpe, 0) AS sharpe
FROM ({_REPORTS})"""

MARKET_SUMMARY = f"""
SELECT choice AS market, count(m.ticker) AS n_tickers, count(r.ticker) AS n_results,
       count(*) FILTER (return_pct > 0) AS n_gaining, avg(return_pct) AS mean_return_pct,
       median(return_pct) AS median_return_pct, min(max_drawdown_pct) AS worst_drawdown_pct
FROM (SELECT DISTINCT choice, ticker
      FROM ({MARKET_CHOICES}) LEFT JOIN listings ON choice IN ('ALL', market)) m
LEFT JOIN ({_REPORTS}) r ON r.ticker = m.ticker GROUP BY choice"""

TOP_TICKERS = f"""
SELECT market, (row_number() OVER (PARTITION BY market ORDER BY sharpe DESC, ticker))::INT AS place,
       ticker, sharpe, return_pct
FROM (SELECT DISTINCT market, ticker FROM listings) JOIN ({_REPORTS}) USING (ticker)
WHERE market IS NOT NULL AND sharpe IS NOT NULL QUALIFY place <= 10"""
