"""The data quality queries in DuckDB SQL."""

from barloom.queries.common_sql import BAR_COLUMNS_SQL, HISTORY, NAN_TO_NULL_BAR_COLUMNS
from barloom.queries.prices_sql import (
    FORWARD_FILLED,
    FULLY_FILLED,
    RAW_BARS,
    STANDARD_QUOTES,
    WATERMARKS,
    merge_history_sql,
)
from barloom.queries.splits_sql import RECORDED_LOG


def _count_missing_cells_sql(source_sql: str, alias: str) -> str:
    return f"""
    SELECT ticker, sum(6 - list_count([{BAR_COLUMNS_SQL}]))::BIGINT AS {alias} FROM ({source_sql}) GROUP BY ALL"""


QUALITY_COUNTS = f"""
SELECT ticker, n_batches, n_rows, n_all - n_rows AS n_copies, n_missing, n_missing_after_forward,
       n_missing_after_backward, n_rows - n_dates AS n_repeated_dates
FROM (SELECT ticker, count(*) AS n_all, count(DISTINCT batch_id) AS n_batches,
             count(DISTINCT (batch_id, seq)) AS n_rows, count(DISTINCT (batch_id, date)) AS n_dates
      FROM raw_prices GROUP BY ALL)
JOIN ({_count_missing_cells_sql(RAW_BARS, "n_missing")}) USING (ticker)
JOIN ({_count_missing_cells_sql(FORWARD_FILLED, "n_missing_after_forward")}) USING (ticker)
JOIN ({_count_missing_cells_sql(FULLY_FILLED, "n_missing_after_backward")}) USING (ticker)"""

BATCH_FAULTS = f"""
WITH offered AS MATERIALIZED ({RAW_BARS}),
closes AS (
    SELECT ticker, batch_id, date, last(close ORDER BY seq) AS offer FROM offered
    WHERE close > 0 GROUP BY ALL),
batches AS (
    SELECT ticker, batch_id, bool_or(load_mode = 'full') AS is_full FROM raw_prices GROUP BY ALL),
counted AS (
    SELECT ticker, batch_id, count(date) AS n_stored,
           count(date) FILTER (is_full AND is_offered IS NULL) AS n_lacking,
           count(offer) FILTER (close > 0) AS n_compared,
           count(offer) FILTER (close > 0 AND greatest(offer, close) >= 2 * least(offer, close))
               AS n_clashing
    FROM batches LEFT JOIN ({HISTORY}) USING (ticker)
    LEFT JOIN (SELECT DISTINCT ticker, batch_id, date, true AS is_offered FROM offered)
        USING (ticker, batch_id, date)
    LEFT JOIN closes USING (ticker, batch_id, date) GROUP BY ALL)
SELECT *, CASE WHEN 2 * n_lacking > n_stored THEN 'too_short'
               WHEN 2 * n_clashing > n_compared THEN 'contradicts' END AS fault
FROM counted"""

_VALID_BATCHES = f"""
SELECT DISTINCT ticker, batch_id, seq, load_mode, date, {NAN_TO_NULL_BAR_COLUMNS}
FROM raw_prices JOIN ({BATCH_FAULTS}) USING (ticker, batch_id) WHERE fault IS NULL"""

SCREENED_HISTORY = merge_history_sql(_VALID_BATCHES)

EXACT_LOAD_COVERAGE = """
SELECT *, (SELECT count(DISTINCT (ticker, date)) FROM raw_prices
           WHERE fetched_at::DATE <= fetch_date) AS approx_bars_so_far
FROM (SELECT fetched_at::DATE AS fetch_date, count(*) AS n_rows,
             count(DISTINCT ticker) AS approx_tickers, count(DISTINCT (ticker, date)) AS approx_bars
      FROM raw_prices GROUP BY ALL)"""

HISTORY_GAPS = """
SELECT ticker, previous_date, next_date, min(day) AS first_missing, count(*) AS n_missing
FROM (SELECT ticker, date AS previous_date,
             lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date FROM price_history)
JOIN (SELECT DISTINCT date AS day FROM price_history) ON day > previous_date AND day < next_date
GROUP BY ALL"""

BACKFILLED_HISTORY = f"""
WITH gap_batches AS MATERIALIZED (
    SELECT ticker, previous_date - DATE '1970-01-01' AS batch_id, quote_id AS seq,
           'incr' AS load_mode, date, {BAR_COLUMNS_SQL}
    FROM ({STANDARD_QUOTES}) JOIN ({HISTORY_GAPS}) USING (ticker)
    WHERE date > previous_date AND date < next_date),
marks AS (
    SELECT ticker, max(latest_date) AS latest_date
    FROM (SELECT ticker, latest_date FROM ({WATERMARKS})
          UNION ALL SELECT ticker, date FROM gap_batches) GROUP BY ALL)
SELECT ticker, date, {BAR_COLUMNS_SQL}, was_stored IS NULL AS is_backfilled, latest_date
FROM ({merge_history_sql("FROM gap_batches")}) LEFT JOIN marks USING (ticker)
LEFT JOIN (SELECT ticker, date, true AS was_stored FROM price_history) USING (ticker, date)"""

BAR_PROBLEMS = f"""
WITH bars AS ({HISTORY}),
steps AS (
    SELECT *, lag(close) OVER w AS last_close, lag(date) OVER w AS last_date
    FROM bars WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, date, 'missing' AS problem, close FROM bars WHERE list_count([{BAR_COLUMNS_SQL}]) < 6
UNION ALL
SELECT ticker, date, 'not_positive', close FROM bars
WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL
SELECT ticker, date, 'range', close FROM bars
WHERE high < open OR high < low OR high < close OR low > open OR low > close
UNION ALL
SELECT ticker, date, 'jump', close FROM steps s
ANTI JOIN ({RECORDED_LOG}) a
  ON a.ticker = s.ticker AND effective_date > last_date AND effective_date <= date
WHERE close >= 2 * last_close OR close <= last_close / 2"""
