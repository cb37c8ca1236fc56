"""The split queries in DuckDB SQL."""

from barloom.queries.common_sql import (
    HISTORY,
    NEXT_DAY,
    NAN_TO_NULL_BAR_COLUMNS,
    WHITESPACE_PATTERN,
    TODAY,
    parse_date_sql,
    decode_entities_sql,
    table_rows_sql,
)

_ACTION_DATE = (r"\d{4}(/\d\d?/|-\d\d?-)\d\d?", "%Y/%m/%d", "%Y-%m-%d")
_ACTION_KINDS = "'split', 'reverse_split'"


def _parse_ratio_sql(text: str) -> str:
    normalized = f"translate({text}, '０１２３４５６７８９： 　', '0123456789:')"
    old_shares, new_shares = (
        f"try_cast(split_part({normalized}, ':', {part}) AS DOUBLE)" for part in (1, 2)
    )
    is_ratio = rf"regexp_full_match({normalized}, '\d+(\.\d+)?:\d+(\.\d+)?')"
    return f"if({is_ratio}, {old_shares} / nullif({new_shares}, 0), NULL)"


ACTION_NOTICES = f"""
SELECT page_id, row_pos, kind, {parse_date_sql("c[1]", *_ACTION_DATE)} AS effective_date,
       c[2] AS ticker, c[3] AS name, c[4] AS market,
       translate(c[5] || c[6] || c[7], ' 　', '') AS ratio_text, {_parse_ratio_sql("ratio_text")} AS ratio
FROM (
    SELECT *, [
        array_to_string([regexp_replace({decode_entities_sql("piece")}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')
                         FOR piece IN regexp_split_to_array(cell, '<[^>]*>')], '')
        FOR cell IN cells] AS c
    FROM ({table_rows_sql(_ACTION_KINDS, ":")}))
WHERE row_pos >= 1 AND len(c) >= 7"""

KEPT_PAGES = f"""
WITH counted AS (
    SELECT page_id, crawl_id, p.kind, page_no, count(row_pos) AS n_records
    FROM notice_pages p LEFT JOIN ({ACTION_NOTICES}) USING (page_id)
    WHERE p.kind IN ({_ACTION_KINDS}) GROUP BY ALL)
SELECT *, page_no IN (1, 2, 3) AND page_no - 1 = (
    SELECT count(DISTINCT e.page_no) FROM counted e
    WHERE e.crawl_id = c.crawl_id AND e.kind = c.kind AND e.n_records >= 20
      AND e.page_no >= 1 AND e.page_no < c.page_no) AS kept
FROM counted c"""

VALIDATED_ACTIONS = f"""
WITH parsed AS (
    SELECT action_id, ticker, kind, {parse_date_sql("date_text", *_ACTION_DATE)} AS effective_date,
           {_parse_ratio_sql("ratio_text")} AS ratio
    FROM action_rows)
SELECT *, CASE
    WHEN effective_date IS NULL THEN 'bad_date'
    WHEN ratio IS NULL OR ratio = 0 THEN 'bad_ratio'
    WHEN EXISTS (FROM parsed l WHERE l.ticker = p.ticker AND l.effective_date = p.effective_date
                 AND l.kind = p.kind AND l.ratio > 0 AND l.action_id > p.action_id)
        THEN 'superseded'
    ELSE 'valid' END AS status
FROM parsed p"""

RECORDED_LOG = f"""
SELECT ticker, effective_date, kind, ratio FROM ({VALIDATED_ACTIONS}) WHERE status = 'valid'"""

_CRAWLED_LOG = f"""
SELECT ticker, effective_date, kind, last(ratio ORDER BY page_id, row_pos) AS ratio
FROM ({ACTION_NOTICES}) WHERE effective_date IS NOT NULL AND ratio > 0 GROUP BY ALL"""

RUN_DATE_ACTIONS = f"FROM ({_CRAWLED_LOG}) WHERE effective_date = {TODAY}"

MERGED_LOG = f"""
SELECT ticker, effective_date, kind, coalesce(c.ratio, r.ratio) AS ratio, r.ratio AS old_ratio,
       CASE WHEN r.ratio IS NULL THEN 'inserted'
            WHEN abs(c.ratio / r.ratio - 1) > 1e-12 THEN 'updated' ELSE 'unchanged' END AS change
FROM ({RECORDED_LOG}) r FULL JOIN ({_CRAWLED_LOG}) c USING (ticker, effective_date, kind)"""

FACTOR_INTERVALS = f"""
SELECT ticker, effective_date, lag(effective_date) OVER w AS from_date, day_ratio,
       product(day_ratio) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS factor
FROM (SELECT ticker, effective_date, product(ratio) AS day_ratio
      FROM ({MERGED_LOG}) WHERE effective_date <= {TODAY} GROUP BY ALL)
WINDOW w AS (PARTITION BY ticker ORDER BY effective_date)"""


def adjust_bars_sql(bars_sql: str, action_log_sql: str, as_of: str = TODAY) -> str:
    """Build SQL that adjusts each bar by the product of later split ratios, added as ``factor``."""
    return f"""
    WITH actions AS MATERIALIZED ({action_log_sql})
    SELECT * REPLACE (open * factor AS open, high * factor AS high, low * factor AS low,
                      close * factor AS close, volume / factor AS volume)
    FROM (SELECT *, coalesce((
              SELECT product(ratio) FROM actions a WHERE a.ticker = b.ticker
              AND a.effective_date > b.date AND a.effective_date <= {as_of}), 1) AS factor
          FROM ({bars_sql}) b)"""


ADJUSTED_HISTORY = adjust_bars_sql(HISTORY, RECORDED_LOG)
RUN_DATE_ADJUSTED_HISTORY = adjust_bars_sql(HISTORY, RUN_DATE_ACTIONS)

_QUOTES = f"""
SELECT quote_id, symbol, split_part(symbol, '.', 1) AS ticker, date, {NAN_TO_NULL_BAR_COLUMNS}
FROM vendor_prices"""

ADJUSTED_QUOTES = f"""
SELECT quote_id, symbol, date, open, high, low, close, adj_close * factor AS adj_close, volume
FROM ({adjust_bars_sql(_QUOTES, RECORDED_LOG)})"""

LOG_AFTER_WITHDRAWALS = f"""
WITH later AS MATERIALIZED ({ACTION_NOTICES.replace("notice_pages", "next_notice_pages")}),
fresh AS (
    SELECT ticker, effective_date, later.kind FROM later JOIN next_notice_pages USING (page_id)
    WHERE effective_date = {NEXT_DAY} AND fetched_on = {NEXT_DAY}),
announced AS (
    SELECT ticker, effective_date, kind,
           last(ratio ORDER BY page_id NULLS FIRST, row_pos, ratio) AS ratio
    FROM (FROM ({RECORDED_LOG}) UNION ALL BY NAME FROM ({ACTION_NOTICES})
          UNION ALL BY NAME FROM later)
    WHERE effective_date IS NOT NULL AND ratio > 0 GROUP BY ALL),
judged AS MATERIALIZED (
    SELECT *, (effective_date, kind) IN (SELECT (effective_date, kind) FROM fresh) AND NOT EXISTS (
        FROM fresh f WHERE f.ticker = a.ticker AND f.kind = a.kind) AS is_cancelled
    FROM announced a),
applied AS (FROM judged WHERE effective_date <= {NEXT_DAY} AND NOT is_cancelled),
factors AS (
    SELECT d.ticker, d.effective_date,
           max(a.effective_date) FILTER (a.effective_date < d.effective_date) AS from_date,
           product(a.ratio) FILTER (a.effective_date >= d.effective_date) AS factor
    FROM (SELECT DISTINCT ticker, effective_date FROM applied) d JOIN applied a USING (ticker)
    GROUP BY ALL)
SELECT ticker, effective_date, kind, if(is_cancelled, 1, ratio) AS ratio, is_cancelled, from_date,
       factor
FROM judged LEFT JOIN factors USING (ticker, effective_date)"""
