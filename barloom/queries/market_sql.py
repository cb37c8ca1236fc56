"""DuckDB reference SQL for the market queries."""

from barloom.queries.common_sql import HISTORY

RESAMPLED_BARS = f"""
SELECT *, close / nullif(lag(close) OVER (PARTITION BY ticker, period ORDER BY period_start), 0) - 1
          AS period_return
FROM (
    SELECT ticker, period, date_trunc(period, date)::DATE AS period_start, max(date) AS last_date,
           count(*) AS n_bars, first(open ORDER BY date) FILTER (open IS NOT NULL) AS open,
           max(high) AS high, min(low) AS low,
           last(close ORDER BY date) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM ({HISTORY})) GROUP BY 1, 2, 3)"""


def _returns_sql(period: int) -> str:
    return f"""
    SELECT ticker, date, close / base - 1 AS r
    FROM (SELECT *, lag(close, {period}) OVER (PARTITION BY ticker ORDER BY date) AS base
          FROM ({HISTORY}))
    WHERE close > 0 AND base > 0"""


def _returns_by_group_sql(group_column: str) -> str:
    return f"""
    FROM ({_returns_sql(1)})
    JOIN (SELECT DISTINCT ticker, {group_column} FROM listings WHERE {group_column} IS NOT NULL) USING (ticker)"""


MOMENTUM_RANKS = f"""
SELECT date, ticker, r AS return_60d,
       rank() OVER (PARTITION BY date ORDER BY r DESC) AS factor_rank,
       count(*) OVER (PARTITION BY date) AS n_ranked,
       (floor(5 * (factor_rank - 1) / n_ranked) + 1)::INT AS quintile
FROM ({_returns_sql(60)})"""

SECTOR_INDEXES = f"""
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector17 ORDER BY date) AS index_level
FROM (SELECT sector17, date, count(*) AS n_tickers, count(*) FILTER (r > 0) AS n_up,
             avg(r) AS mean_return
      FROM ({_returns_by_group_sql("sector17")}) GROUP BY ALL)"""

SORTED_MARKET_RETURNS = f"""
SELECT market, year(date) AS calendar_year, list(r ORDER BY r) AS sorted_returns
FROM ({_returns_by_group_sql("market")}) GROUP BY ALL"""
