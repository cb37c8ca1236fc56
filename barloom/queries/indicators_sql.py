"""DuckDB reference SQL for the indicator and feature queries."""

from barloom.queries.common_sql import BAR_COLUMNS_SQL, HISTORY, NAN_TO_NULL_BAR_COLUMNS
from barloom.queries.prices_sql import MERGED_HISTORY, merge_history_sql
from barloom.queries.splits_sql import MERGED_LOG, adjust_bars_sql


def _expand_per_period(template: str) -> str:
    frames = {p: f"OVER (w ROWS {p - 1} PRECEDING)" for p in (5, 10, 20, 60)}
    return ", ".join(template.format(p=p, frame=frame) for p, frame in frames.items())


def _ewm_sql(column: str, span: int) -> str:
    """Return SQL for the exponentially weighted mean over the last 600 rows.

    The weights of older rows are below double precision.
    """
    newest_first = f"list_reverse(list({column}) OVER (w ROWS 600 PRECEDING))"
    weight = f"pow(1 - 2 / ({span} + 1), i - 1)"
    return f"""list_sum(list_transform({newest_first}, lambda x, i: x * {weight}))
               / list_sum(list_transform({newest_first}, lambda x, i: (x * 0 + 1) * {weight}))"""


_RETURN_COLUMNS = _expand_per_period("return_{p}d")
_MA_COLUMNS = (
    _expand_per_period("ma_{p}d") + ", " + _expand_per_period("ma_deviation_{p}d")
)
_VOLATILITY_COLUMNS = _expand_per_period("volatility_{p}d")
_RSI_COLUMNS = _expand_per_period("rsi_{p}d")
_MACD_COLUMNS = "macd, macd_signal, macd_histogram"
MODEL_INPUT_COLUMNS = f"{_RETURN_COLUMNS}, {_MA_COLUMNS}, {_VOLATILITY_COLUMNS}, {_RSI_COLUMNS}, {_MACD_COLUMNS}"

_DATE_WINDOW = "WINDOW w AS (PARTITION BY ticker ORDER BY date)"
_TRAILING_INDICATORS = _expand_per_period("""
    close / nullif(lag(close, {p}) OVER w, 0) - 1 AS return_{p}d,
    if(count(close) {frame} = {p}, avg(close) {frame}, NULL) AS ma_{p}d,
    100 * (close / nullif(ma_{p}d, 0) - 1) AS ma_deviation_{p}d,
    if(count(daily_return) {frame} = {p}, sqrt(252) * stddev_samp(daily_return) {frame}, NULL)
        AS volatility_{p}d,
    if(count(*) {frame} = {p},
       100 * sum(greatest(difference, 0)) {frame} / nullif(sum(abs(difference)) {frame}, 0), NULL)
        AS rsi_{p}d""")


def indicators_sql(bars: str, tolerance: float = 0.0) -> str:
    """Return SQL that adds all indicators and both exponential moving averages to ``bars``."""
    return f"""
    WITH paired AS (
        SELECT *, lag(close) OVER w AS earlier,
               if(abs(close - earlier) <= {tolerance} * abs(earlier), close, earlier) AS base,
               close / nullif(base, 0) - 1 AS daily_return, coalesce(close - base, 0) AS difference,
               {_ewm_sql("close", 12)} AS ewm_12,
               {_ewm_sql("close", 26)} AS ewm_26
        FROM ({bars}) {_DATE_WINDOW}),
    windowed AS (
        SELECT *, {_TRAILING_INDICATORS}, {_ewm_sql("macd", 9)} AS macd_signal
        FROM (SELECT *, ewm_12 - ewm_26 AS macd FROM paired) {_DATE_WINDOW})
    SELECT *, macd - macd_signal AS macd_histogram FROM windowed"""


def complete_rows_sql(bars: str, tolerance: float = 0.0) -> str:
    """Return SQL that selects the bars with no null values or indicators."""
    return f"""
    FROM (SELECT ticker, date, {BAR_COLUMNS_SQL}, daily_return, {MODEL_INPUT_COLUMNS}
          FROM ({indicators_sql(bars, tolerance)}))
    WHERE COLUMNS(*) IS NOT NULL"""


def features_of(bars: str, tolerance: float = 0.0) -> str:
    """Return SQL that selects the complete rows of ``bars`` with their next-day labels."""
    return f"""
    SELECT *, lead(daily_return) OVER w AS next_day_return,
           (next_day_return > 0)::INT AS next_day_up
    FROM ({complete_rows_sql(bars, tolerance)}) {_DATE_WINDOW} QUALIFY next_day_return IS NOT NULL"""


INDICATORS = indicators_sql(HISTORY)
PERIOD_RETURNS = (
    f"SELECT ticker, date, daily_return, {_RETURN_COLUMNS} FROM ({INDICATORS})"
)
MOVING_AVERAGES = f"SELECT ticker, date, {_MA_COLUMNS} FROM ({INDICATORS})"
VOLATILITY = f"SELECT ticker, date, {_VOLATILITY_COLUMNS} FROM ({INDICATORS})"
RELATIVE_STRENGTH = f"SELECT ticker, date, {_RSI_COLUMNS} FROM ({INDICATORS})"
MACD_LINES = f"SELECT ticker, date, ewm_12, ewm_26, {_MACD_COLUMNS} FROM ({INDICATORS})"

COMPLETE_ROWS = complete_rows_sql(HISTORY)
FEATURES = features_of(HISTORY)
MERGED_FEATURES = features_of(MERGED_HISTORY)
ADJUSTED_FEATURES = features_of(
    adjust_bars_sql(MERGED_HISTORY, MERGED_LOG), tolerance=1e-12
)

_WEEKEND_BATCHES = f"""
SELECT DISTINCT ticker, batch_id, seq, load_mode, date, {NAN_TO_NULL_BAR_COLUMNS} FROM next_raw_prices"""

FEATURES_WITH_CHANGES = f"""
WITH old AS MATERIALIZED ({HISTORY}), new AS MATERIALIZED ({merge_history_sql(_WEEKEND_BATCHES)}),
changed AS ((FROM old EXCEPT FROM new) UNION (FROM new EXCEPT FROM old))
SELECT *, ticker IN (SELECT ticker FROM changed) AS is_rebuilt FROM ({features_of("FROM new")})"""

DATASET = f"""
SELECT ticker, date, {MODEL_INPUT_COLUMNS}, next_day_up,
       row_number() OVER (PARTITION BY ticker ORDER BY date DESC)
           <= ceil(0.3 * count(*) OVER (PARTITION BY ticker)) AS is_test
FROM ({FEATURES})"""
