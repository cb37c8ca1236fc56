"""Explicit schemas. Types are never inferred, so a ticker such as ``0123`` stays a string."""

OHLC_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = (*OHLC_COLUMNS, "adj_close", "volume")
PRICE_COLUMNS = ("ticker", "date", *BAR_COLUMNS)
RAW_COLUMNS = (*PRICE_COLUMNS, "load_mode", "batch_id", "seq", "fetched_at")
MASTER_COLUMNS = ("effective_date", "ticker", "name", "market", "sector33", "sector17")

# Maps the eight backtest metric columns to their JSON report keys.
METRIC_KEYS = {
    "return_pct": "Return",
    "max_drawdown_pct": "Max Drawdown",
    "n_trades": "# Trades",
    "win_rate_pct": "Win Rate",
    "sharpe": "Sharpe Ratio",
    "sortino": "Sortino Ratio",
    "sqn": "SQN",
    "calmar": "Calmar Ratio",
}
METRIC_COLUMNS = tuple(METRIC_KEYS)

# A batch is one fetch of one ticker. Raw rows with the same RAW_KEY are duplicates.
BATCH_KEY = ("ticker", "batch_id")
RAW_KEY = (*BATCH_KEY, "seq")
ACTION_KEY = ("ticker", "effective_date", "kind")

_BAR_FIELDS = ", ".join(f"{name} DOUBLE" for name in BAR_COLUMNS)

# Input tables
PRICES = f"ticker STRING, date DATE, {_BAR_FIELDS}"
RAW_PRICES = (
    f"{PRICES}, load_mode STRING, batch_id BIGINT, seq BIGINT, fetched_at TIMESTAMP_NTZ"
)
VENDOR_PRICES = f"quote_id BIGINT, symbol STRING, date DATE, {_BAR_FIELDS}"
SCORED_BARS = (
    "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume DOUBLE, prediction DOUBLE"
)
MASTER = (
    "effective_date DATE, ticker STRING, name STRING, market STRING, "
    "sector33 STRING, sector17 STRING"
)
EXCHANGE_LINES = "file_id BIGINT, line_no INT, line STRING"
NOTICE_PAGES = "page_id BIGINT, crawl_id BIGINT, kind STRING, page_no INT, fetched_on DATE, html STRING"
ACTION_ROWS = (
    "action_id BIGINT, ticker STRING, date_text STRING, name STRING, market STRING, "
    "kind STRING, ratio_text STRING"
)
WATERMARK_FILES = "file_id BIGINT, body STRING"
SAVED_REPORTS = "file_name STRING, body STRING"
BACKTEST_REQUESTS = (
    "request_id BIGINT, submitted_at TIMESTAMP_NTZ, symbols ARRAY<STRING>, full_load BOOLEAN, "
    "test_size DOUBLE, cash DOUBLE, commission DOUBLE"
)

# Tables written by jobs
BATCH_INDEX = "ticker STRING, batch_id BIGINT, epoch INT, landing STRING, fetch_date DATE, run_id STRING"
BATCH_VALIDATION_RESULTS = (
    "ticker STRING, batch_id BIGINT, n_stored BIGINT, n_lacking BIGINT, n_compared BIGINT, "
    "n_clashing BIGINT, fault STRING"
)
VERSIONED_PRICES = (
    f"{PRICES}, basis_date DATE, epoch INT, batch_id BIGINT, "
    "full_load STRUCT<epoch INT, batch_id BIGINT>"
)
DATE_RANGES = "ticker STRING, start_date DATE, end_date DATE"
SPLIT_FACTORS = "ticker STRING, effective_date DATE, from_date DATE, day_ratio DOUBLE, factor DOUBLE"
CLEANED_BATCHES = (
    f"ticker STRING, batch_id BIGINT, date DATE, bar_no BIGINT, {_BAR_FIELDS}, "
    "was_incomplete BOOLEAN, was_repeated BOOLEAN"
)
WATERMARKS = "ticker STRING, latest_date DATE, last_updated DATE"
LOAD_COUNTS = (
    "fetch_date DATE, fetch_hour INT, load_mode STRING, "
    "n_batches BIGINT, n_rows BIGINT, n_missing BIGINT, latest_date DATE"
)
LISTING_EVENTS = (
    "ticker STRING, effective_date DATE, kind STRING, name STRING, market STRING, "
    "page_id BIGINT, row_pos INT"
)
_ACTION_FIELDS = "ticker STRING, effective_date DATE, kind STRING, ratio DOUBLE, page_id BIGINT, row_pos INT"
ACTION_LOG = f"{_ACTION_FIELDS}, applied_by STRING"
ACTION_OUTCOMES = f"{_ACTION_FIELDS}, outcome STRING"
REJECTED_ACTIONS = f"{_ACTION_FIELDS}, ratio_text STRING, fault STRING"
TRADES = (
    "ticker STRING, trade_id BIGINT, entry_date DATE, exit_date DATE, "
    "entry_price DOUBLE, exit_price DOUBLE, shares BIGINT, pnl DOUBLE"
)
EQUITY_CURVES = (
    "ticker STRING, date DATE, open DOUBLE, close DOUBLE, is_test BOOLEAN, prediction DOUBLE, "
    "trade_id BIGINT, side STRING, shares BIGINT, cash DOUBLE, equity DOUBLE, "
    "return_pct DOUBLE, drawdown_pct DOUBLE, pnl DOUBLE"
)
REPORTS = (
    "ticker STRING, return_pct DOUBLE, max_drawdown_pct DOUBLE, n_trades BIGINT, "
    "win_rate_pct DOUBLE, sharpe DOUBLE, sortino DOUBLE, sqn DOUBLE, calmar DOUBLE"
)
REQUEST_OUTCOMES = "request_id BIGINT, ticker STRING, symbol STRING, submitted_at TIMESTAMP_NTZ, error STRING"
FOREST_MODELS = (
    "ticker STRING, train_end DATE, basis_date DATE, factor DOUBLE, "
    "n_trees INT, node_inputs BINARY, node_values BINARY"
)
SCORES = (
    "ticker STRING, date DATE, close DOUBLE, train_end DATE, basis DOUBLE, next_day_up INT, "
    "prediction DOUBLE, signal BOOLEAN"
)
ORDERS = "ticker STRING, date DATE, order_no BIGINT, side STRING, close DOUBLE"
