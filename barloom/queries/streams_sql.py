"""Final streaming results in DuckDB SQL. Streams that match a batch query reuse that query's SQL."""

from barloom.queries.common_sql import BAR_COLUMNS_SQL, NAN_TO_NULL_BAR_COLUMNS
from barloom.queries.indicators_sql import INDICATORS, MODEL_INPUT_COLUMNS
from barloom.queries.trading_sql import TRADABLE_BARS

LATEST_INDICATORS = f"""
SELECT ticker, date, count(*) OVER (PARTITION BY ticker) AS n_bars, daily_return, {MODEL_INPUT_COLUMNS}
FROM ({INDICATORS}) QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

ORDERS = f"""
SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS order_no,
       if(is_long, 'buy', 'sell') AS side, close
FROM (SELECT *, coalesce(prediction > 0.5, false) AS is_long FROM ({TRADABLE_BARS})
      QUALIFY is_long != lag(is_long, 1, false) OVER (PARTITION BY ticker ORDER BY date))"""

HOURLY_LOAD_COUNTS = f"""
SELECT fetched_at::DATE AS fetch_date, hour(fetched_at)::INT AS fetch_hour, load_mode,
       count(DISTINCT (ticker, batch_id)) AS n_batches, count(*) AS n_rows,
       sum(6 - list_count([{BAR_COLUMNS_SQL}]))::BIGINT AS n_missing, max(date) AS latest_date
FROM (SELECT DISTINCT * REPLACE ({NAN_TO_NULL_BAR_COLUMNS}) FROM raw_prices) GROUP BY ALL"""
