"""Tests that compare end-to-end backtests with step-by-step reference results."""

import pyarrow.compute as pc
import pytest

from barloom import schemas
from barloom.models.per_ticker import fit_and_score
from barloom.operators import statements
from barloom.operators.features import derive_features, split_by_time
from barloom.plans.backtests import (
    run_market_backtest,
    run_period_backtest,
    run_requested_backtests,
    run_symbol_backtest,
)
from barloom.plans.daily import run_daily_update
from barloom.queries import (
    backtests,
    indicators_sql,
    listings_sql,
    prices_sql,
    reports_sql,
    splits_sql,
    trading_sql,
)
from barloom.queries.common_sql import REQUEST_ENTRIES
from barloom.queries.context import TRADING_PERIOD
from barloom.settings import BacktestSettings, Period
from barloom.sources.inputs import read_table
from barloom.warehouse import Warehouse
from tests.brute_force import compute_roc_auc
from tests.odd_tables import (
    GROWTH,
    TODAY,
    make_vendor_quotes,
    make_request,
    make_split_page,
)
from tests.support import (
    NAN,
    assert_same_rows,
    make_bar,
    day,
    generate_random_walk,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

LOADED_PRICES_SQL = prices_sql.merge_history_sql(
    prices_sql.fetch_batches_sql("FROM listings")
)
COUNT_COLUMNS = ("ticker", "n_bars", "n_train", "n_test", "error")
RESULT_COLUMNS = (*COUNT_COLUMNS, *schemas.METRIC_COLUMNS)


def build_expected_counts_sql(
    master_sql: str, bars_sql: str, tolerance: float = 0.0, test_size: float = 0.3
) -> str:
    return f"""
    SELECT ticker, coalesce(b.n, 0) AS n_bars,
           coalesce(f.n - ceil(f.n * {test_size}), 0)::BIGINT AS n_train,
           coalesce(f.n, 0) - n_train AS n_test,
           CASE WHEN f.n IS NULL THEN 'no_features' WHEN n_train = 0 THEN 'no_training_rows' END
               AS error
    FROM (SELECT DISTINCT ticker FROM ({master_sql}))
    LEFT JOIN (SELECT ticker, count(*) AS n FROM ({bars_sql}) GROUP BY ALL) b USING (ticker)
    LEFT JOIN (SELECT ticker, count(*) AS n FROM ({indicators_sql.features_of(bars_sql, tolerance)})
               GROUP BY ALL) f USING (ticker)"""


@pytest.fixture(scope="module")
def market_results(spark, market_dir):
    return backtests.backtest_market(spark, market_dir).toArrow()


@pytest.fixture
def vendor(spark, odd_dir):
    return read_table(spark, odd_dir, "vendor_prices")


def test_market_backtest_trades_on_per_ticker_scores(spark, market_dir, market_results):
    counts = run_sql(
        build_expected_counts_sql("FROM listings", LOADED_PRICES_SQL), market_dir
    )
    assert_same_rows(market_results.select(COUNT_COLUMNS), counts)

    listed_bars_sql = f"FROM ({LOADED_PRICES_SQL}) SEMI JOIN listings USING (ticker)"
    bars = spark.createDataFrame(run_sql(listed_bars_sql, market_dir))
    scored = fit_and_score(
        split_by_time(derive_features(bars)), ["open", "close"]
    ).toArrow()
    metrics = run_sql(trading_sql.metrics_sql("FROM scored"), scored=scored)
    successes = market_results.filter(pc.field("error").is_null())
    assert_same_rows(successes.select(metrics.column_names), metrics)
    assert market_results["n_trades"].is_null() == market_results["error"].is_valid()


def test_stored_trades_and_equity_curves_are_consistent_with_scores(
    spark, market_dir, market_results
):
    statements_df = backtests.market_trades_and_curves(spark, market_dir)
    daily_statements = statements_df.toArrow()
    scores = daily_statements.select(["ticker", "date", *statements.SCORED_BAR_COLUMNS])
    assert_same_rows(
        daily_statements, run_sql(trading_sql.ACCOUNT_STATEMENTS, scored_bars=scores)
    )
    assert_same_rows(
        statements.extract_trades(statements_df),
        run_sql(trading_sql.LEDGER, scored_bars=scores),
    )

    metrics = run_sql(trading_sql.SCORED_METRICS, scored_bars=scores)
    successes = market_results.filter(pc.field("error").is_null())
    assert_same_rows(successes.select(metrics.column_names), metrics)
    sql = f"""
    FROM (SELECT ticker, date, open, close,
                 row_number() OVER (PARTITION BY ticker ORDER BY date) > n_train AS is_test
          FROM ({indicators_sql.features_of(LOADED_PRICES_SQL)}) JOIN successes USING (ticker))
    WHERE open > 0 AND close > 0"""
    expected = run_sql(sql, market_dir, successes=successes)
    assert_same_rows(scores.drop_columns("prediction"), expected)


def test_period_backtest_metrics_are_consistent_with_predictions(spark, market_dir):
    bars_sql = f"FROM ({LOADED_PRICES_SQL}) WHERE date < '{TRADING_PERIOD.end}'"
    sql = f"""
    SELECT ticker, date, open, close, date >= '{TRADING_PERIOD.start}' AS is_within,
           (lead(daily_return) OVER (PARTITION BY ticker ORDER BY date) > 0)::INT AS is_up
    FROM ({indicators_sql.complete_rows_sql(bars_sql)})"""
    rows = run_sql(sql, market_dir)
    actual = backtests.backtest_period(spark, market_dir).toArrow()
    sql = """
    SELECT ticker, count(is_up) FILTER (NOT is_within) AS n_train,
           count(*) FILTER (is_within) AS n_period, min(date) FILTER (is_within) AS first_date,
           max(date) FILTER (is_within) AS last_date,
           if(n_period = 0, 'no_features', if(n_train = 0, 'no_training_rows', NULL)) AS error
    FROM (SELECT DISTINCT ticker FROM listings) LEFT JOIN rows USING (ticker) GROUP BY ticker"""
    counts = run_sql(sql, market_dir, rows=rows)
    assert actual.column_names == [
        *counts.column_names,
        "predictions",
        *schemas.METRIC_COLUMNS,
    ]
    assert_same_rows(actual.select(counts.column_names), counts)
    assert actual["predictions"].is_null() == actual["error"].is_valid()

    sql = """
    SELECT r.*, predictions[row_number() OVER (PARTITION BY ticker ORDER BY date)] AS prediction
    FROM rows r JOIN found USING (ticker) WHERE is_within AND error IS NULL"""
    scored = run_sql(sql, rows=rows, found=actual)
    metrics = run_sql(trading_sql.SCORED_METRICS, scored_bars=scored)
    successes = actual.filter(pc.field("error").is_null())
    assert_same_rows(successes.select(metrics.column_names), metrics)
    labelled = scored.drop_null()
    assert 0.52 < compute_roc_auc(labelled["prediction"], labelled["is_up"]) < 0.85


def test_period_backtest_does_not_train_on_trading_period(
    spark, odd_dir, vendor, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, odd_dir)
    end_dates = (day(-30), day(-20))
    short_preds, long_preds = (
        run_period_backtest(
            warehouse, vendor, day(0), Period(day(-40), end), symbols=["0123", "x"]
        )
        .orderBy("ticker")
        .first()["predictions"]
        for end in end_dates
    )
    assert (
        0 < len(short_preds) < len(long_preds)
        and short_preds == long_preds[: len(short_preds)]
    )
    reports = collect_sorted_rows(
        warehouse.period_reports.read(), "ticker", "start_date", "end_date"
    )
    assert reports == [("0123", day(-40), end) for end in end_dates]
    assert max(collect_sorted_rows(warehouse.prices(["0123"]), "date")) > (
        end_dates[1],
    )


def test_single_ticker_backtest_matches_market_backtest(
    spark, market_dir, market_results
):
    (row,) = collect_sorted_rows(backtests.backtest_ticker(spark, market_dir))
    assert row in collect_sorted_rows(market_results)


def test_nightly_run_matches_market_backtest_for_unaffected_tickers(
    spark, market_dir, market_results
):
    nightly = backtests.nightly_research_run(spark, market_dir).toArrow()
    counts_sql = build_expected_counts_sql(
        listings_sql.UPDATED_MASTER, prices_sql.DAILY_HISTORY, tolerance=1e-12
    )
    assert_same_rows(nightly.select(COUNT_COLUMNS), run_sql(counts_sql, market_dir))

    split_tickers = run_sql(prices_sql.RUN_DATE_ACTIONS, market_dir)[
        "ticker"
    ].to_pylist()
    unaffected_tickers = set(market_results["ticker"].to_pylist()) - set(split_tickers)
    rows = [
        row
        for row in collect_sorted_rows(nightly, *RESULT_COLUMNS)
        if row[0] in unaffected_tickers
    ]
    assert len(rows) > 50 and set(rows) <= set(collect_sorted_rows(market_results))


def test_splits_change_results_only_for_adjusted_tickers(
    spark, market_dir, market_results
):
    bars_sql = splits_sql.adjust_bars_sql(LOADED_PRICES_SQL, splits_sql.MERGED_LOG)
    sql = f"""
    WITH adjusted_bars AS MATERIALIZED ({bars_sql}),
    last_actions AS (
        SELECT ticker, max(effective_date) AS last_action FROM ({splits_sql.MERGED_LOG})
        WHERE effective_date <= DATE '{day(0)}' GROUP BY ALL)
    SELECT ticker, n_bars, coalesce(n, 0) AS n_adjusted, n_train, n_test, first_close, last_close,
           worst_day_pct, error
    FROM ({build_expected_counts_sql("FROM listings", "FROM adjusted_bars", tolerance=1e-12)})
    LEFT JOIN (SELECT ticker, count(*) AS n FROM adjusted_bars JOIN last_actions USING (ticker)
               WHERE date < last_action GROUP BY ALL) USING (ticker)
    LEFT JOIN (SELECT ticker, min_by(close, date) AS first_close, max_by(close, date) AS last_close,
                      100 * min(daily_return) AS worst_day_pct
               FROM ({indicators_sql.features_of("FROM adjusted_bars", 1e-12)}) GROUP BY ALL)
        USING (ticker)"""
    actual = backtests.backtest_after_splits(spark, market_dir).toArrow()
    assert_same_rows(
        actual.drop_columns(schemas.METRIC_COLUMNS), run_sql(sql, market_dir)
    )
    unadjusted = collect_sorted_rows(
        actual.filter(pc.field("n_adjusted") == 0), *RESULT_COLUMNS
    )
    assert 0 < len(unadjusted) < len(actual) and set(unadjusted) <= set(
        collect_sorted_rows(market_results)
    )


def test_later_backtests_apply_split_and_preserve_tiny_moves_of_other_tickers(
    spark, tmp_path
):
    split_bars = generate_random_walk("A", 100, seed=1, last_day=-1)
    near_constant_bars = [
        make_bar("B", offset, 1 + 2e-13 * (offset % 3)) for offset in range(-80, 0)
    ]
    data_dir = write_tables(
        tmp_path,
        listings=[(day(-99), ticker) for ticker in "AB"],
        price_history=split_bars + near_constant_bars,
        watermark_files=[(1, '{"tickers": {"A": "2025-03-27"}}')],
        vendor_prices=make_vendor_quotes(
            *(make_bar("A", n, split_bars[-1]["close"] / 2 + n) for n in range(4))
        ),
        notice_pages=[make_split_page(1, (TODAY, "A", "1", "2"))],
        backtest_requests=[make_request(1, ["A", "B"], test_size=0.3)],
    )
    warehouse = Warehouse(spark, tmp_path / "state", data_dir)
    pages, vendor, requests = (
        read_table(spark, data_dir, name)
        for name in ("notice_pages", "vendor_prices", "backtest_requests")
    )
    run_daily_update(warehouse, pages, vendor, day(0)).raise_on_failure()
    request_results = run_requested_backtests(warehouse, requests, vendor, day(4))
    results = run_symbol_backtest(warehouse, vendor, day(4), ["A", "B"])

    assert collect_sorted_rows(results, *COUNT_COLUMNS) == [
        ("A", 104, 30, 13, None),
        ("B", 80, 13, 6, None),
    ]
    assert min(collect_sorted_rows(warehouse.features.read(), "daily_return")) > (-0.1,)
    assert_same_rows(request_results.select(*RESULT_COLUMNS), results)


def test_request_matches_standalone_backtest_with_same_settings(
    spark, odd_dir, vendor, tmp_path
):
    results = backtests.backtest_tickers(spark, odd_dir)
    entries_sql = f"FROM ({REQUEST_ENTRIES}) WHERE request_id = 1"
    counts_sql = build_expected_counts_sql(
        entries_sql,
        prices_sql.merge_history_sql(prices_sql.fetch_batches_sql(entries_sql)),
        test_size=0.2,
    )
    expected = run_sql(
        f"SELECT symbol, c.* FROM ({counts_sql}) c JOIN ({entries_sql}) USING (ticker)",
        odd_dir,
    )
    assert_same_rows(
        results.filter("request_id = 1").select("symbol", *COUNT_COLUMNS), expected
    )
    rejected = collect_sorted_rows(
        results.filter("request_id >= 5"), "error", "n_bars", "n_trades"
    )
    assert rejected == [("bad_request", None, None)] * 8

    settings = BacktestSettings(full_load=True, test_size=0.2, commission=0.02)
    symbols = ["0123", "8001.T", "2063", "7002"]
    standalone_results = run_symbol_backtest(
        Warehouse(spark, tmp_path, odd_dir), vendor, day(0), symbols, settings
    )
    assert_same_rows(
        results.filter("request_id = 4").select(*RESULT_COLUMNS), standalone_results
    )


def test_publishes_latest_successful_request_per_ticker(spark, odd_dir):
    metric_exprs = (
        f"if(p.ticker IS NULL, l.{x}, p.{x}) AS {x}" for x in schemas.METRIC_COLUMNS
    )
    sql = f"""
    WITH published AS (
        FROM runs JOIN backtest_requests USING (request_id) WHERE error IS NULL QUALIFY 1 =
        row_number() OVER (PARTITION BY ticker ORDER BY submitted_at DESC, request_id DESC))
    SELECT l.request_id, l.symbol, r.error AS run_error, r.return_pct AS run_return_pct,
           if(p.ticker IS NULL, status, 'published') AS status, p.request_id AS report_request_id,
           {", ".join(metric_exprs)}
    FROM ({reports_sql.LOOKED_UP_RESULTS}) l JOIN runs r USING (request_id, symbol)
    LEFT JOIN published p ON p.ticker = r.ticker"""
    expected = run_sql(
        sql, odd_dir, runs=backtests.backtest_tickers(spark, odd_dir).toArrow()
    )
    assert set(expected["status"].to_pylist()) == {
        "published",
        "ok",
        "unreadable",
        "not_found",
    }
    assert_same_rows(backtests.publish_request_results(spark, odd_dir), expected)


def test_on_demand_backtest_writes_only_requested_ticker(
    spark, odd_dir, vendor, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, odd_dir)
    other_reports = collect_sorted_rows(
        warehouse.reports.read().filter("ticker != '0123'")
    )
    settings = BacktestSettings(held_out_only=True)
    results = run_symbol_backtest(
        warehouse, vendor, day(0), ["0123.T", "7001"], settings
    )
    success, failure = results.orderBy("ticker").collect()

    assert failure.error == "no_features"
    for table in ("history", "features_*", "trades"):
        assert set(
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{table}/*"), "ticker")
        ) == {("0123",)}
    report = tuple(success[name] for name in ("ticker", *schemas.METRIC_COLUMNS))
    assert collect_sorted_rows(warehouse.reports.read()) == [
        (*report, None),
        *other_reports,
    ]
    curve = collect_sorted_rows(warehouse.equity_curves.read(), "date", "return_pct")
    assert (len(curve), curve[-1][1]) == (success.n_test, success.return_pct)

    run_symbol_backtest(warehouse, vendor, day(0), ["0123"], BacktestSettings(cash=1))
    assert warehouse.trades.read().isEmpty()


def test_unknown_or_empty_market_raises(spark, vendor, tmp_path):
    for market, message in [("NYSE", "Unknown market"), (GROWTH, "No company")]:
        with pytest.raises(ValueError, match=message):
            run_market_backtest(Warehouse(spark, tmp_path), vendor, day(0), market)


@pytest.mark.parametrize("name", ["test_size", "cash", "commission", "threshold"])
@pytest.mark.parametrize("value", [-1, NAN, float("inf")])
def test_invalid_settings_are_rejected(name, value):
    with pytest.raises(ValueError, match=name):
        BacktestSettings(**{name: value})
