"""The price queries in DuckDB SQL."""

from barloom.queries.common_sql import (
    BAR_COLUMNS_SQL,
    HISTORY,
    NEXT_DAY,
    NAN_TO_NULL_BAR_COLUMNS,
    REQUEST_ENTRIES,
    TODAY,
    parse_date_sql,
    vendor_symbol_sql,
)
from barloom.queries.listings_sql import UPDATED_MASTER
from barloom.queries.splits_sql import (
    ACTION_NOTICES,
    RUN_DATE_ACTIONS,
    MERGED_LOG,
    adjust_bars_sql,
)
from barloom.schemas import BAR_COLUMNS

_ISO_DATE = (r"\d{4}-\d\d-\d\d", "%Y-%m-%d")

WATERMARKS = f"""
WITH files AS MATERIALIZED (SELECT body::JSON AS doc FROM watermark_files WHERE json_valid(body)),
entries AS (
    SELECT doc ->> 'last_updated' AS updated,
           unnest(map_entries(try_cast(doc -> 'tickers' AS MAP(VARCHAR, VARCHAR)))) AS entry
    FROM files)
SELECT split_part(entry.key, '.', 1) AS ticker, max(marked) AS latest_date,
       max({parse_date_sql("updated", *_ISO_DATE)}) AS last_updated
FROM (SELECT *, {parse_date_sql("entry.value", *_ISO_DATE)} AS marked FROM entries)
WHERE marked IS NOT NULL GROUP BY ALL"""

ADVANCED_WATERMARKS = f"""
SELECT ticker, m.latest_date AS previous_date, greatest(m.latest_date, landed) AS latest_date,
       if(landed IS NULL, last_updated, {TODAY}) AS last_updated
FROM ({WATERMARKS}) m
FULL JOIN (SELECT ticker, max(date) AS landed FROM raw_prices GROUP BY ALL) USING (ticker)"""

STANDARD_QUOTES = f"""
SELECT quote_id, split_part(symbol, '.', 1) AS ticker, date, {NAN_TO_NULL_BAR_COLUMNS} FROM vendor_prices"""


def load_plan_sql(
    master_sql: str, full_load: bool = False, marks: str = WATERMARKS
) -> str:
    """Build SQL for the load mode and date range of each ticker in the listing master."""
    return f"""
    SELECT ticker, {vendor_symbol_sql("ticker")} AS symbol, latest_date,
           CASE WHEN {full_load} OR latest_date IS NULL THEN 'full'
                WHEN latest_date + 1 >= {TODAY} THEN 'skip' ELSE 'incr' END AS load_mode,
           if(load_mode = 'full', DATE '1970-01-01', latest_date + 1) AS start_date,
           {TODAY} AS end_date
    FROM (SELECT DISTINCT ticker FROM ({master_sql})) LEFT JOIN ({marks}) USING (ticker)"""


def fetch_batches_sql(
    master_sql: str, full_load: bool = False, marks: str = WATERMARKS
) -> str:
    """Build SQL that fetches one price batch per ticker in the listing master."""
    return f"""
    SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY quote_id) AS seq, load_mode,
           date, {BAR_COLUMNS_SQL}, 0 AS batch_id
    FROM ({STANDARD_QUOTES}) JOIN ({load_plan_sql(master_sql, full_load, marks)}) USING (ticker)
    WHERE date >= start_date AND date < end_date"""


def _fill_nulls_sql(source_sql: str, direction: str) -> str:
    fill_exprs = ", ".join(
        f"last_value({name} IGNORE NULLS) OVER w AS {name}" for name in BAR_COLUMNS
    )
    return f"""
    SELECT * REPLACE ({fill_exprs}) FROM ({source_sql})
    WINDOW w AS (PARTITION BY ticker, batch_id ORDER BY seq {direction})"""


def _deduplicate_by_date_sql(source_sql: str) -> str:
    return f"FROM ({source_sql}) QUALIFY seq = max(seq) OVER (PARTITION BY ticker, batch_id, date)"


def _clean_batches_sql(source_sql: str) -> str:
    return _deduplicate_by_date_sql(
        _fill_nulls_sql(_fill_nulls_sql(source_sql, "ASC"), "DESC")
    )


def merge_history_sql(batches_sql: str, history_sql: str = HISTORY) -> str:
    """Build SQL that merges batches into the history: full loads overwrite, others upsert by date."""
    return f"""
    WITH batches AS MATERIALIZED ({batches_sql}),
    offered AS (
        SELECT ticker, date, {BAR_COLUMNS_SQL}, batch_id::HUGEINT AS batch_id FROM ({_clean_batches_sql("FROM batches")})
        UNION ALL SELECT *, -1e30::HUGEINT FROM ({history_sql})),
    full_loads AS (SELECT DISTINCT ticker, batch_id FROM batches WHERE load_mode = 'full')
    SELECT ticker, date, {BAR_COLUMNS_SQL} FROM offered o
    ANTI JOIN full_loads f ON f.ticker = o.ticker AND f.batch_id > o.batch_id
    ANTI JOIN offered l ON l.ticker = o.ticker AND l.date = o.date AND l.batch_id > o.batch_id"""


LOAD_PLAN = load_plan_sql("FROM listings")
FETCHED_BATCHES = (
    f"SELECT * EXCLUDE (batch_id) FROM ({fetch_batches_sql('FROM listings')})"
)

RAW_BARS = f"SELECT DISTINCT ticker, batch_id, seq, date, {NAN_TO_NULL_BAR_COLUMNS} FROM raw_prices"
FORWARD_FILLED = _fill_nulls_sql(RAW_BARS, "ASC")
FULLY_FILLED = _fill_nulls_sql(FORWARD_FILLED, "DESC")
DEDUPLICATED_BARS = _deduplicate_by_date_sql(RAW_BARS)

CLEANED_BATCHES = f"""
SELECT ticker, batch_id, date,
       row_number() OVER (PARTITION BY ticker, batch_id ORDER BY date) AS bar_no, {BAR_COLUMNS_SQL}
FROM ({_clean_batches_sql(RAW_BARS)})"""

BATCH_INVENTORY = """
SELECT ticker, batch_id, load_mode, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
       min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (close IS NULL OR isnan(close)) AS n_missing_close
FROM (SELECT DISTINCT * FROM raw_prices) GROUP BY ALL"""

MERGED_HISTORY = merge_history_sql(
    f"SELECT DISTINCT ticker, batch_id, seq, load_mode, date, {NAN_TO_NULL_BAR_COLUMNS} FROM raw_prices"
)
RELOADED_HISTORY = merge_history_sql(fetch_batches_sql("FROM listings", full_load=True))

REWOUND_WATERMARKS = f"""
SELECT ticker, least(latest_date, last_date) AS latest_date, last_updated
FROM ({ADVANCED_WATERMARKS})
LEFT JOIN (SELECT ticker, max(date) AS last_date FROM ({MERGED_HISTORY})
           WHERE ticker IN (SELECT ticker FROM raw_prices WHERE load_mode = 'full')
           GROUP BY ALL) USING (ticker)"""

WATERMARK_AUDIT = f"""
SELECT ticker, latest_date, last_date,
       coalesce(['behind', 'in_step', 'ahead'][sign(latest_date - last_date) + 2],
                if(last_date IS NULL, 'no_bars', 'unmarked')) AS status
FROM ({WATERMARKS})
FULL JOIN (SELECT ticker, max(date) AS last_date FROM price_history GROUP BY ALL) USING (ticker)"""

_REPAIRED_WATERMARKS = "SELECT ticker, last_date AS latest_date FROM overrun"

RECOVERED_HISTORY = f"""
WITH overrun AS MATERIALIZED (FROM ({WATERMARK_AUDIT}) WHERE status IN ('ahead', 'no_bars')),
refetched AS MATERIALIZED ({fetch_batches_sql("FROM overrun", marks=_REPAIRED_WATERMARKS)}),
lost AS (
    SELECT ticker, date FROM refetched
    EXCEPT SELECT ticker, date FROM ({fetch_batches_sql("FROM overrun")})),
marks AS (
    SELECT ticker, max(latest_date) AS latest_date
    FROM (SELECT ticker, latest_date FROM ({WATERMARKS}) ANTI JOIN overrun USING (ticker)
          UNION ALL {_REPAIRED_WATERMARKS} UNION ALL SELECT ticker, date FROM refetched) GROUP BY ALL)
SELECT ticker, date, {BAR_COLUMNS_SQL}, was_lost IS NOT NULL AS is_recovered, latest_date
FROM ({merge_history_sql("FROM refetched")}) LEFT JOIN marks USING (ticker)
LEFT JOIN (SELECT *, true AS was_lost FROM lost) USING (ticker, date)"""

MERGE_CHANGES = f"""
SELECT ticker, date,
       CASE WHEN o.bar IS NULL THEN 'inserted' WHEN n.bar IS NULL THEN 'deleted'
            ELSE 'updated' END AS change, o.close AS old_close, n.close AS new_close
FROM (SELECT *, [{BAR_COLUMNS_SQL}] AS bar FROM ({HISTORY})) o
FULL JOIN (SELECT *, [{BAR_COLUMNS_SQL}] AS bar FROM ({MERGED_HISTORY})) n USING (ticker, date)
WHERE o.bar IS DISTINCT FROM n.bar"""

REQUESTED_PRICES = f"FROM ({HISTORY}) SEMI JOIN ({REQUEST_ENTRIES}) USING (ticker)"

_DAILY_BATCHES = fetch_batches_sql(UPDATED_MASTER)
DAILY_HISTORY = f"""
SELECT * EXCLUDE (factor) FROM ({adjust_bars_sql(merge_history_sql(_DAILY_BATCHES), RUN_DATE_ACTIONS)})"""

DAILY_REPORT = f"""
WITH arrived AS MATERIALIZED ({_DAILY_BATCHES}),
announced AS (
    SELECT ticker, kind, bool_or(ratio > 0) AS usable FROM ({ACTION_NOTICES})
    WHERE effective_date = {TODAY} GROUP BY ALL),
applied AS (FROM announced SEMI JOIN ({merge_history_sql("FROM arrived")}) USING (ticker) WHERE usable)
SELECT true AS listing_update, n > 0 AS stock_data_fetch, n > 0 AS split_adjustment,
       n > 0 AS overall_success, n AS n_tickers,
       (SELECT count(DISTINCT ticker) FROM arrived) AS n_loaded,
       (SELECT count(*) FROM arrived) AS n_rows_fetched,
       if(n > 0, (SELECT count(*) FROM announced), 0) AS n_actions,
       if(n > 0, (SELECT count(*) FROM applied), 0) AS n_actions_applied
FROM (SELECT count(DISTINCT ticker) AS n FROM ({UPDATED_MASTER}))"""

DAILY_CONTROL_TOTALS = f"""
WITH marks AS (
    SELECT ticker, max(latest_date) AS latest_date
    FROM (SELECT ticker, latest_date FROM ({WATERMARKS})
          UNION ALL SELECT ticker, date FROM ({_DAILY_BATCHES})) GROUP BY ALL)
SELECT ticker, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date,
       sum(close) AS close_sum, sum(volume) AS volume_sum, latest_date
FROM ({DAILY_HISTORY}) LEFT JOIN marks USING (ticker) GROUP BY ALL"""

ACTION_EFFECTS = f"""
WITH bars AS MATERIALIZED ({adjust_bars_sql(merge_history_sql(_DAILY_BATCHES), MERGED_LOG)}),
daily AS (SELECT ticker, effective_date, kind, true AS is_daily FROM ({RUN_DATE_ACTIONS}))
SELECT ticker, effective_date, kind, ratio,
       CASE WHEN effective_date > {TODAY} THEN 'pending' WHEN count(date) = 0 THEN 'no_bars'
            WHEN bool_or(is_daily) THEN 'daily' ELSE 'caught_up' END AS status,
       count(*) FILTER (date < effective_date) AS n_bars_before,
       last(close ORDER BY date) FILTER (date < effective_date) AS close_before,
       first(close ORDER BY date) FILTER (date >= effective_date) AS close_after
FROM ({MERGED_LOG}) LEFT JOIN daily USING (ticker, effective_date, kind)
LEFT JOIN bars USING (ticker) GROUP BY ticker, effective_date, kind, ratio"""


def _shift_to_next_run(sql: str) -> str:
    """Rewrite a query to use the next run's input tables and date."""
    for table in ("raw_prices", "vendor_prices", "notice_pages"):
        sql = sql.replace(table, f"next_{table}")
    return sql.replace(TODAY, NEXT_DAY)


_CORRECTIONS = f"""
SELECT DISTINCT ticker, batch_id, seq, load_mode, date, {NAN_TO_NULL_BAR_COLUMNS} FROM next_raw_prices"""

_SECOND_DAY_MASTER = f"WITH listings AS (FROM first_master) FROM ({UPDATED_MASTER})"
_SECOND_DAY_BATCHES = _shift_to_next_run(
    fetch_batches_sql(_SECOND_DAY_MASTER, marks="FROM weekend_marks")
)
_TWO_DAY_ACTIONS = (
    f"{RUN_DATE_ACTIONS} UNION ALL {_shift_to_next_run(RUN_DATE_ACTIONS)}"
)

HISTORY_AFTER_TWO_DAYS = f"""
WITH first_master AS MATERIALIZED ({UPDATED_MASTER}),
first_batches AS MATERIALIZED ({fetch_batches_sql("FROM first_master")}),
weekend_bars AS MATERIALIZED ({merge_history_sql(_CORRECTIONS, merge_history_sql("FROM first_batches"))}),
weekend_marks AS MATERIALIZED (
    SELECT ticker, max(latest_date) AS latest_date
    FROM (SELECT ticker, latest_date FROM ({WATERMARKS})
          UNION ALL SELECT ticker, date FROM first_batches
          UNION ALL SELECT ticker, date FROM next_raw_prices) GROUP BY ALL)
FROM ({adjust_bars_sql(merge_history_sql(_SECOND_DAY_BATCHES, "FROM weekend_bars"), _TWO_DAY_ACTIONS, NEXT_DAY)})"""
