"""DuckDB reference SQL for the listing queries."""

from barloom.queries.common_sql import (
    MARKET_CHOICES,
    WHITESPACE_PATTERN,
    TODAY,
    parse_date_sql,
    decode_entities_sql,
    vendor_symbol_sql,
    table_rows_sql,
)
from barloom.queries.context import FIRST_MISSED_DAY

_MASTER_COLUMNS = "effective_date, ticker, name, market, sector33, sector17"
_SLASH_DATE = (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d")

INSTRUMENTS = """
SELECT f[1] AS date_text, f[2] AS ticker, f[3] AS name, f[4] AS market,
       f[6] AS sector33, f[8] AS sector17
FROM (
    SELECT [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM exchange_lines WHERE line != '')
WHERE f[4] IS DISTINCT FROM '市場・商品区分'"""

EXCHANGE_MASTER = rf"""
SELECT {parse_date_sql("date_text", r"\d{8}", "%Y%m%d")} AS effective_date, ticker, name,
       replace(market, '（内国株式）', '') AS market, sector33, sector17
FROM ({INSTRUMENTS})
WHERE regexp_full_match(market, '(プライム|スタンダード|グロース)（内国株式）')"""

RELOADED_MASTER = """
SELECT effective_date, nullif(ticker, '') AS ticker, nullif(name, '') AS name,
       nullif(market, '') AS market, nullif(sector33, '') AS sector33,
       nullif(sector17, '') AS sector17
FROM listings"""

RECONCILIATION = f"""
WITH described AS (
    SELECT side, ticker, count(*) AS n,
           list_sort(list(DISTINCT [name, market, sector33, sector17])) AS descriptions
    FROM (SELECT 'master' AS side, {_MASTER_COLUMNS} FROM listings
          UNION ALL SELECT 'exchange', {_MASTER_COLUMNS} FROM ({EXCHANGE_MASTER}))
    WHERE ticker IS NOT NULL GROUP BY ALL)
SELECT ticker, coalesce(m.n, 0) AS n_master, coalesce(e.n, 0) AS n_exchange,
       CASE WHEN e.n IS NULL THEN 'only_master' WHEN m.n IS NULL THEN 'only_exchange'
            WHEN m.descriptions IS NOT DISTINCT FROM e.descriptions THEN 'same'
            ELSE 'changed' END AS status
FROM (FROM described WHERE side = 'master') m
FULL JOIN (FROM described WHERE side = 'exchange') e USING (ticker)"""

UNIVERSES = f"""
SELECT choice, ticker, min(name) AS name, {vendor_symbol_sql("ticker")} AS symbol
FROM listings JOIN ({MARKET_CHOICES}) ON choice IN ('ALL', market)
GROUP BY choice, ticker"""

VENDOR_SPELLINGS = f"""
SELECT symbol, split_part(symbol, '.', 1) AS ticker, {vendor_symbol_sql("ticker")} AS standard_symbol,
       count(*) AS n_quotes
FROM vendor_prices GROUP BY symbol"""


def _cell_texts_sql(kind: str) -> str:
    text = decode_entities_sql("regexp_replace(x, '<[^>]*>', '', 'g')")
    return f"""
    SELECT page_id, row_pos,
           [trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g')) FOR x IN cells] AS c
    FROM ({table_rows_sql(repr(kind), "1:1")})"""


NEW_LISTINGS = f"""
WITH texts AS ({_cell_texts_sql("new_listing")})
SELECT a.page_id, a.row_pos,
       {parse_date_sql("split_part(a.c[1], ' ', 1)", *_SLASH_DATE)} AS effective_date,
       trim(replace(replace(a.c[2], '（株）', ''), '代表者インタビュー', '')) AS name,
       a.c[3] AS ticker, b.c[1] AS market
FROM texts a LEFT JOIN texts b ON b.page_id = a.page_id AND b.row_pos = a.row_pos + 1
WHERE a.row_pos >= 2 AND a.row_pos % 2 = 0 AND len(a.c) >= 3"""

DELISTINGS = f"""
SELECT page_id, row_pos, {parse_date_sql("c[1]", *_SLASH_DATE)} AS effective_date,
       trim(replace(c[2], '（株）', '')) AS name, c[3] AS ticker, c[4] AS market, c[5] AS reason
FROM ({_cell_texts_sql("delisting")}) WHERE row_pos >= 1 AND len(c) >= 5"""

_EVENTS = f"""
SELECT ticker, effective_date, 'new_listing' AS kind, name, market, page_id, row_pos
FROM ({NEW_LISTINGS})
UNION ALL
SELECT ticker, effective_date, 'delisting', name, market, page_id, row_pos FROM ({DELISTINGS})"""

RUN_DATE_EVENTS = f"FROM ({_EVENTS}) WHERE effective_date = {TODAY}"


def _replay_events_sql(events: str, start_date: str) -> str:
    """Return a recursive query that applies ``events`` to the master one day at a time.

    A sentinel row with a null ticker keeps the recursion from ending early on an empty master.
    """
    return f"""
    WITH RECURSIVE events AS MATERIALIZED ({events}),
    masters AS (
        (SELECT {start_date} AS day, {_MASTER_COLUMNS} FROM listings
         UNION ALL BY NAME SELECT {start_date} AS day)
        UNION ALL
        SELECT day + 1, {_MASTER_COLUMNS} FROM (
            FROM masters
            UNION ALL BY NAME
            (SELECT effective_date AS day, effective_date, ticker, name, market
             FROM events ANTI JOIN masters USING (ticker)
             WHERE kind = 'new_listing' AND effective_date = (SELECT min(day) FROM masters)
             QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY page_id, row_pos) = 1)) m
        WHERE day <= {TODAY} AND NOT EXISTS (
            FROM events e
            WHERE kind = 'delisting' AND e.effective_date = day AND e.ticker = m.ticker))
    SELECT {_MASTER_COLUMNS} FROM masters WHERE day = {TODAY} + 1 AND ticker IS NOT NULL"""


MASTER_WITH_ADDITIONS = _replay_events_sql(
    f"FROM ({_EVENTS}) WHERE kind = 'new_listing'", TODAY
)
MASTER_WITHOUT_REMOVALS = _replay_events_sql(
    f"FROM ({_EVENTS}) WHERE kind = 'delisting'", TODAY
)
UPDATED_MASTER = _replay_events_sql(_EVENTS, TODAY)
CAUGHT_UP_MASTER = _replay_events_sql(_EVENTS, f"DATE '{FIRST_MISSED_DAY}'")
