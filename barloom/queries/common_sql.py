"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The reference SQL is deliberately naive: it uses loops and joins where the Spark code has closed
forms, and shares no logic with that code. It is intended for small tables only.
"""

from barloom.queries.context import NEXT_RUN_DATE, RUN_DATE
from barloom.schemas import BAR_COLUMNS


def nan_to_null_sql(column: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"if(isnan({column}), NULL, {column})"


TODAY = f"DATE '{RUN_DATE}'"
NEXT_DAY = f"DATE '{NEXT_RUN_DATE}'"
BAR_COLUMNS_SQL = ", ".join(BAR_COLUMNS)
NAN_TO_NULL_BAR_COLUMNS = ", ".join(
    f"{nan_to_null_sql(name)} AS {name}" for name in BAR_COLUMNS
)
HISTORY = f"SELECT ticker, date, {NAN_TO_NULL_BAR_COLUMNS} FROM price_history"
MARKET_CHOICES = (
    "SELECT unnest(['ALL', 'プライム', 'スタンダード', 'グロース']) AS choice"
)

REQUEST_ENTRIES = """
SELECT DISTINCT request_id, symbol, split_part(symbol, '.', 1) AS ticker,
       coalesce(full_load, false) AS full_load, coalesce(test_size, 0.2) AS test_size,
       coalesce(cash, 1e6) AS start_cash, coalesce(commission, 0.001) AS commission
FROM (SELECT *, unnest(symbols) AS symbol FROM backtest_requests)
WHERE symbol IS NOT NULL"""

WHITESPACE_PATTERN = r"[\s\pZ\x0b\x85]"


def vendor_symbol_sql(ticker: str) -> str:
    """Return SQL that converts a ticker to its vendor symbol."""
    return f"if(regexp_full_match({ticker}, '[0-9]+'), {ticker} || '.T', {ticker})"


def parse_date_sql(text: str, pattern: str, *formats: str) -> str:
    """Return SQL that parses ``text`` as a date if it fully matches ``pattern``, otherwise null."""
    parsed = f"try_strptime({text}, {list(formats)})::DATE"
    return f"if(regexp_full_match({text}, '{pattern}'), {parsed}, NULL)"


def decode_entities_sql(text: str) -> str:
    """Return SQL that decodes the common HTML entities in ``text``."""
    for entity, code_point in (
        ("nbsp", 160),
        ("quot", 34),
        ("lt", 60),
        ("gt", 62),
        ("amp", 38),
    ):
        text = f"replace({text}, '&{entity};', chr({code_point}))"
    return text


def table_rows_sql(kinds: str, table_slice: str) -> str:
    """Return SQL that extracts numbered table rows with raw ``cells`` from the notice pages.

    ``table_slice`` is a DuckDB list slice that selects which HTML tables to read on each page.
    """
    return rf"""
    SELECT page_id, kind, (generate_subscripts(trs, 1) - 1)::INT AS row_pos,
           regexp_extract_all(unnest(trs), '(?is)<td\b[^>]*>(.*?)</td>', 1) AS cells
    FROM (
        SELECT *, regexp_extract_all(html, '(?is)<table\b.*?</table>')[{table_slice}] AS found,
               regexp_extract_all(array_to_string(found, ''), '(?is)<tr\b.*?</tr>') AS trs
        FROM notice_pages WHERE kind IN ({kinds}))"""
