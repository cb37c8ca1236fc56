"""End-to-end backtests: load prices, build features, train, score, trade and report.

Each ticker has its own random forest and cash balance. A ticker that cannot be backtested gets an
``error`` and null metrics without affecting the others. Prices are adjusted for the splits applied
in the warehouse, so those splits are not mistaken for price crashes. Each ticker's trades and
equity curve are stored alongside its report.
"""

import datetime
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.models.per_ticker import fit_and_score, compute_workload
from barloom.operators import loading, requests, statements, trading
from barloom.operators.adjustment import apply_factors
from barloom.operators.features import (
    TARGET_COLUMN,
    build_complete_rows,
    count_training_rows,
    derive_features,
    select_forest_inputs,
    split_at_date,
    split_by_time,
)
from barloom.operators.listings import distinct_tickers, build_universes
from barloom.operators.merging import merge_batches
from barloom.operators.ordering import with_default_epoch
from barloom.operators.performance import backtest
from barloom.operators.requests import BAD_REQUEST
from barloom.operators.scenarios import TERM_COLUMNS, backtest_on_terms
from barloom.operators.selection import create_ticker_df, symbols_to_tickers
from barloom.operators.skew import skew_safe_left_join
from barloom.plans.daily import run_daily_update
from barloom.plans.prices import load_prices, reload_prices
from barloom.plans.research import rebuild_features
from barloom.plans.results import (
    filter_latest_successful_runs,
    store_accounts,
    store_run_results,
)
from barloom.schemas import METRIC_COLUMNS, PRICE_COLUMNS
from barloom.session import materialize
from barloom.settings import ALL_MARKETS, BacktestSettings, Period
from barloom.warehouse import Warehouse

NO_FEATURES = "no_features"
NO_TRAINING_ROWS = "no_training_rows"

_DEFAULT_SETTINGS = BacktestSettings()
_COUNT_COLUMNS = ("n_bars", "n_train", "n_test")
_RESULT_COLUMNS = ("ticker", *_COUNT_COLUMNS, "error", *METRIC_COLUMNS)
_TRADING_COLUMNS = ("open", "close", "is_test")

# Maximum number of tickers for which a symbol filter is pushed down to the vendor file scan.
_MAX_PUSHDOWN_SYMBOLS = 32


def run_market_backtest(
    warehouse: Warehouse,
    vendor: DataFrame,
    run_date: datetime.date,
    market: str = ALL_MARKETS,
    settings: BacktestSettings = _DEFAULT_SETTINGS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Backtest every listed ticker in a market. Raises if the market is unknown or empty.

    ``also`` selects extra output columns: ``last_date`` and ``n_adjusted`` (adjusted bar count).
    """
    tickers = _load_market(warehouse, vendor, run_date, market, settings.full_load)
    return _backtest_stored_prices(warehouse, tickers, settings).select(
        *_RESULT_COLUMNS, *also
    )


def run_symbol_backtest(
    warehouse: Warehouse,
    vendor: DataFrame,
    run_date: datetime.date,
    symbols: Sequence[str],
    settings: BacktestSettings = _DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest a small set of tickers, whether or not they are listed.

    Ticker filters are pushed down to the scans, and other tickers' stored rows are not rewritten.
    """
    tickers = _load_symbols(warehouse, vendor, run_date, symbols, settings.full_load)
    return _backtest_stored_prices(warehouse, tickers, settings, are_few=True).select(
        *_RESULT_COLUMNS
    )


def run_period_backtest(
    warehouse: Warehouse,
    vendor: DataFrame,
    run_date: datetime.date,
    period: Period,
    market: str = ALL_MARKETS,
    symbols: Sequence[str] = (),
    settings: BacktestSettings = _DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on data before ``period`` and trade only within it, starting with no position.

    Runs on ``symbols`` if given, otherwise on ``market``. Prices are loaded up to the run date as
    usual, but bars on or after the period's end are ignored. Metrics are written to the
    ``period_reports`` table, leaving each ticker's regular report and account unchanged.
    """
    if symbols:
        tickers = _load_symbols(
            warehouse, vendor, run_date, symbols, settings.full_load
        )
    else:
        tickers = _load_market(warehouse, vendor, run_date, market, settings.full_load)
    bars = warehouse.adjusted_prices(tickers).filter(F.col("date") < period.end)
    labelled = split_at_date(build_complete_rows(bars), period.start)
    dataset = materialize(
        select_forest_inputs(labelled, keep=[*_TRADING_COLUMNS, "has_test"])
    )
    scored = materialize(
        fit_and_score(dataset.filter("has_test"), _TRADING_COLUMNS, held_out_only=True)
    )

    counts = dataset.groupBy("ticker").agg(
        F.expr(f"count_if(NOT is_test AND {TARGET_COLUMN} IS NOT NULL) AS n_train"),
        F.expr("count_if(is_test) AS n_period"),
        F.expr("min(if(is_test, date, NULL)) AS first_date"),
        F.expr("max(if(is_test, date, NULL)) AS last_date"),
    )
    sorted_predictions = F.sort_array(F.collect_list(F.struct("date", "prediction")))[
        "prediction"
    ]
    signal = trading.score_above(settings.threshold)
    results = materialize(
        tickers.join(counts, "ticker", "left")
        .fillna(0, ["n_train", "n_period"])
        .withColumn("error", _error_column(F.col("n_period"), F.col("n_train")))
        .join(
            scored.groupBy("ticker").agg(sorted_predictions.alias("predictions")),
            "ticker",
            "left",
        )
        .join(
            backtest(scored, signal, settings.cash, settings.commission),
            "ticker",
            "left",
        )
    )
    date_columns = {"start_date": F.lit(period.start), "end_date": F.lit(period.end)}
    warehouse.period_reports.patch(_select_reports(results).withColumns(date_columns))
    return results


def run_nightly_research(
    warehouse: Warehouse,
    pages: DataFrame,
    vendor: DataFrame,
    run_date: datetime.date,
    settings: BacktestSettings = _DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the daily update, then backtest the updated listing master on adjusted prices.

    If the update fails, this raises before any backtest starts.
    """
    report = run_daily_update(
        warehouse, pages, vendor, run_date, full_load=settings.full_load
    )
    report.raise_on_failure()
    tickers = distinct_tickers(warehouse.master.read())
    return _backtest_stored_prices(warehouse, tickers, settings).drop("n_adjusted")


def run_requested_backtests(
    warehouse: Warehouse, backlog: DataFrame, vendor: DataFrame, run_date: datetime.date
) -> DataFrame:
    """Run a table of backtest requests, each with its own settings, against the same stored state.

    Shared work is deduplicated: bars and features are computed once per ticker and load mode,
    forests once per training set size, and accounts once per cash and commission setting. Stores
    the results and the account of each ticker's latest successful request. Prices and features are
    not stored.
    """
    is_valid = F.expr(f"{requests.VALID_TERMS_SQL} AND {requests.VALID_TEST_SIZE_SQL}")
    ticker_requests = requests.explode_requests(backlog)
    request_key = ["request_id", "submitted_at", "symbol", "ticker"]
    rejected = ticker_requests.filter(~is_valid).select(
        *request_key, F.lit(BAD_REQUEST).alias("error")
    )
    # One series per ticker and load mode. Tickers never contain a dot, so the IDs can't collide.
    series_id = F.concat_ws(".", "ticker", F.col("full_load").cast("string"))
    accepted = ticker_requests.filter(is_valid).withColumn("series", series_id)
    run_key = ["test_size", *TERM_COLUMNS]
    bars = materialize(_load_bars_by_series(warehouse, accepted, vendor, run_date))
    features = materialize(
        select_forest_inputs(derive_features(bars), keep=["open", "close"])
    )

    distinct_runs = accepted.select(
        F.col("series").alias("ticker"), *run_key
    ).distinct()
    runs = materialize(_with_counts(distinct_runs, bars, features, F.col("test_size")))
    valid_runs = runs.filter("error IS NULL")
    model_key = ["ticker", "n_train"]
    model_specs = valid_runs.selectExpr(
        *model_key, "n_train + n_test AS n_rows"
    ).distinct()
    dataset = features.join(model_specs.select(model_key), "ticker")
    dataset = dataset.withColumn("is_test", F.expr("row_no > n_train"))
    scored = materialize(
        fit_and_score(
            dataset, _TRADING_COLUMNS, model_key, workload=compute_workload(model_specs)
        )
    )
    metrics = backtest_on_terms(scored, valid_runs, model_key)

    run_results = runs.join(metrics, [*model_key, *TERM_COLUMNS], "left")
    run_results = run_results.withColumnRenamed("ticker", "series")
    request_results = skew_safe_left_join(
        accepted, run_results, ["series", *run_key], spread_by="request_id"
    )
    request_results = request_results.select(
        *request_key, *_RESULT_COLUMNS[1:], "series", *TERM_COLUMNS
    )
    results = materialize(
        request_results.unionByName(rejected, allowMissingColumns=True)
    )
    store_run_results(warehouse, results)
    _store_latest_accounts(
        warehouse, results, scored.withColumnRenamed("ticker", "series")
    )
    return results.drop("submitted_at", "series", *TERM_COLUMNS)


def _load_market(
    warehouse: Warehouse,
    vendor: DataFrame,
    run_date: datetime.date,
    market: str,
    full_load: bool,
) -> DataFrame:
    """Load a market's prices up to the run date and return its tickers."""
    tickers = materialize(
        build_universes(warehouse.master.read(), market).select("ticker")
    )
    if tickers.isEmpty():
        raise ValueError(f"No company is listed in market {market!r}")
    load_fn = reload_prices if full_load else load_prices
    load_fn(warehouse, tickers, vendor, run_date)
    return tickers


def _load_symbols(
    warehouse: Warehouse,
    vendor: DataFrame,
    run_date: datetime.date,
    symbols: Sequence[str],
    full_load: bool,
) -> DataFrame:
    """Load prices for a small set of symbols up to the run date and return their tickers."""
    ticker_names = symbols_to_tickers(symbols)
    tickers = create_ticker_df(warehouse.spark, ticker_names)
    if len(ticker_names) <= _MAX_PUSHDOWN_SYMBOLS:
        prefix_filters = [F.col("symbol").startswith(name) for name in ticker_names]
        vendor = vendor.filter(reduce(or_, prefix_filters, F.lit(False)))
    load_prices(warehouse, tickers, vendor, run_date, full_load)
    return tickers


def _backtest_stored_prices(
    warehouse: Warehouse,
    tickers: DataFrame,
    settings: BacktestSettings,
    are_few: bool = False,
) -> DataFrame:
    """Backtest stored prices, write features, accounts and reports, and return a row per ticker.

    Set ``are_few`` for a small set of tickers to materialize their bars once up front.
    """
    bars = warehouse.adjusted_prices(tickers, with_basis_date=True)
    if are_few:
        bars = materialize(bars)
    features = rebuild_features(warehouse, bars)
    dataset = split_by_time(features, settings.test_size)
    trainable = dataset.filter("row_no = 1 AND NOT is_test")
    workload = None if are_few else compute_workload(trainable)
    scored = fit_and_score(
        dataset,
        _TRADING_COLUMNS,
        held_out_only=settings.held_out_only,
        workload=workload,
    )
    trading_inputs = trading.with_account_params(
        scored, settings.cash, settings.commission
    )
    daily_statements = statements.build_statements(
        trading_inputs, trading.score_above(settings.threshold)
    )
    metrics = statements.compute_statement_metrics(
        store_accounts(warehouse, trainable.select("ticker"), daily_statements)
    )

    counts = _with_counts(tickers, bars, features, settings.test_size)
    results = materialize(counts.join(metrics, "ticker", "left"))
    warehouse.reports.patch(_select_reports(results))
    return results


def _store_latest_accounts(
    warehouse: Warehouse, results: DataFrame, scored: DataFrame
) -> None:
    latest = filter_latest_successful_runs(warehouse, results).select(
        "ticker", "series", "n_train", *TERM_COLUMNS
    )
    runs = materialize(latest.distinct())
    daily_statements = statements.build_statements(
        scored.join(runs, ["series", "n_train"]), trading.score_above()
    )
    store_accounts(warehouse, runs.select("ticker"), daily_statements)


def _select_reports(results: DataFrame) -> DataFrame:
    return results.filter("error IS NULL").select("ticker", *METRIC_COLUMNS)


def _error_column(n_rows: Column, n_train: Column) -> Column:
    return F.when(n_rows == 0, NO_FEATURES).when(n_train == 0, NO_TRAINING_ROWS)


def _with_counts(
    runs: DataFrame, bars: DataFrame, features: DataFrame, test_size: float | Column
) -> DataFrame:
    """Add bar counts, train/test row counts, ``last_date`` and ``error`` to each run.

    Only the bars' key columns are read, and only the aggregated counts are shuffled.
    """
    bar_counts = bars.groupBy("ticker").agg(
        F.count("*").alias("n_bars"),
        F.count_if("is_adjusted").alias("n_adjusted"),
        F.max("date").alias("last_date"),
    )
    row_counts = features.filter("row_no = 1").select("ticker", "n_rows")
    n_rows = F.col("n_rows")
    n_train = count_training_rows(n_rows, test_size)
    error = _error_column(n_rows, n_train)
    return (
        runs.join(bar_counts.join(row_counts, "ticker", "left"), "ticker", "left")
        .fillna(0, ["n_bars", "n_adjusted", "n_rows"])
        .withColumns({"n_train": n_train, "n_test": n_rows - n_train, "error": error})
        .drop("n_rows")
    )


def _load_bars_by_series(
    warehouse: Warehouse,
    ticker_requests: DataFrame,
    vendor: DataFrame,
    run_date: datetime.date,
) -> DataFrame:
    """Return adjusted bars for each requested series, with the series ID in the ticker column."""
    requested_series = ticker_requests.select(
        "ticker", "full_load", "series"
    ).distinct()
    watermarks = warehouse.watermarks.read()
    plan = materialize(
        loading.plan_loads(requested_series, watermarks, run_date, F.col("full_load"))
    )
    history, factors = (
        df.join(plan.select("ticker", "series"), "ticker")
        for df in (warehouse.latest_bars(), warehouse.split_factors.read())
    )
    fetched = loading.fetch_ranges(plan, vendor).withColumn(
        "batch_id", F.lit(0).cast("bigint")
    )
    batches = with_default_epoch(fetched, warehouse.raw.last_epoch() + 1)
    history, batches, factors = (
        df.withColumn("ticker", F.col("series")) for df in (history, batches, factors)
    )
    merged = merge_batches(history, batches).select(*PRICE_COLUMNS, "basis_date")
    return apply_factors(merged, factors)
