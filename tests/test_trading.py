"""Tests for the long/flat trading strategy and its performance metrics."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barloom import schemas
from barloom.functions.arrays import exclusive_scan
from barloom.operators import performance, scenarios, statements, trading
from barloom.queries.trading import break_even_commission, cost_sweep, threshold_sweep
from tests import brute_force
from tests.support import (
    NAN,
    make_bar,
    day,
    create_df,
    get_physical_plan,
    generate_random_walk,
    collect_sorted_rows,
)

# Each tuple is (open, close, prediction).
EXAMPLE_BARS = [
    (10, 10, 0.6),
    (10, 11, 0.7),
    (12, 12, 0.5),
    (11, 10, 0.9),
    (10, 9, 0.2),
    (8, 8, 0.8),
]
EXAMPLE_BARS += [(9, 10, 0.8)]


def generate_scored_random_walk(ticker: str, n_bars: int) -> list[dict]:
    scores = np.random.default_rng(n_bars).choice([0.2, 0.5, 0.6, 0.9, NAN], n_bars)
    return [
        row | {"prediction": p}
        for row, p in zip(generate_random_walk(ticker, n_bars, 1), scores)
    ]


def test_ledger_and_metrics_match_worked_example(spark):
    bars = [
        make_bar("A", n, close, open=o, prediction=p)
        for n, (o, close, p) in enumerate(EXAMPLE_BARS, 1)
    ]
    scored_df = create_df(spark, bars, schemas.SCORED_BARS)
    holdings_df = trading.simulate_trades(
        scored_df, trading.score_above(), cash=1_000, commission=0.01
    )

    assert collect_sorted_rows(
        trading.build_trade_ledger(holdings_df),
        "entry_date",
        "exit_date",
        "shares",
        "pnl",
    ) == [
        (day(2), day(4), 99, pytest.approx(78.21)),
        (day(5), day(6), 106, pytest.approx(-231.08)),
        (day(7), None, 93, None),
    ]
    _, *metrics = performance.compute_metrics(
        trading.mark_to_market(holdings_df)
    ).first()
    expected = [-6.824, -28.698763, 2, 50, -0.958108, -1.389600, -0.494261, -3.305448]
    assert metrics == pytest.approx(expected, abs=1e-6)


def test_equity_curve_matches_brute_force_over_thousands_of_trades(spark):
    bars = generate_scored_random_walk("A", 20_000)
    holdings_df = trading.simulate_trades(
        create_df(spark, bars, schemas.SCORED_BARS), trading.score_above(), 1e6, 1e-4
    )
    actual = [
        equity
        for _, equity in collect_sorted_rows(
            trading.mark_to_market(holdings_df), "date", "equity"
        )
    ]
    np.testing.assert_allclose(
        actual, brute_force.compute_equity_curve(bars, 1e6, 1e-4), rtol=1e-9
    )


def test_simulate_trades_aggregates_each_series_once(spark):
    bars_df = create_df(
        spark, generate_scored_random_walk("A", 30), schemas.SCORED_BARS
    )
    assert (
        get_physical_plan(
            trading.simulate_trades(bars_df, trading.score_above())
        ).count("ObjectHashAggregate")
        == 2
    )


def test_statement_assigns_trade_ids_to_filled_orders_in_valuation_pass(spark):
    # The second buy is not filled because one share costs more than the available cash.
    prices_and_scores = [
        (10, 0.9),
        (10, 0.1),
        (10, 0.9),
        (500, 0.1),
        (500, 0.9),
        (10, 0.9),
        (10, 0.9),
    ]
    bars = [
        make_bar("A", n, price, prediction=p)
        for n, (price, p) in enumerate(prices_and_scores)
    ]
    scored_df = create_df(spark, bars, schemas.SCORED_BARS).withColumn(
        "is_test", F.lit(False)
    )
    statement_df = statements.build_statements(
        trading.with_account_params(scored_df, 100, 0), trading.score_above()
    )

    assert get_physical_plan(statement_df).count("Window [") == 2
    flat = (None, None)
    expected = [flat, (1, "buy"), (1, "sell"), flat, flat, (2, "buy"), (2, None)]
    assert [
        row[1:] for row in collect_sorted_rows(statement_df, "date", "trade_id", "side")
    ] == expected


def test_collect_holdings_preserves_positions_of_duplicate_bars(spark):
    bars_df = create_df(
        spark, generate_scored_random_walk("A", 60) * 2, schemas.SCORED_BARS
    )
    positions_df = trading.with_positions(bars_df, trading.score_above())
    holdings_df = trading.collect_holdings(positions_df).select(F.inline("holdings"))
    columns = ("n_buys", "date", "position")
    assert collect_sorted_rows(
        holdings_df.select("*", F.inline("bars")), *columns
    ) == collect_sorted_rows(positions_df, *columns)


def test_exclusive_scan_at_chunk_boundaries(spark):
    df = create_df(
        spark, [(list(range(n)),) for n in (0, 1, 63, 64, 65, 129)], "items ARRAY<INT>"
    )
    prefix_sums = exclusive_scan(F.col("items"), F.lit(7), lambda acc, x: acc + x)
    for items, actual in df.select("items", prefix_sums).collect():
        assert actual == [7 + sum(items[:i]) for i in range(len(items))]


def test_backtests_ticker_once_per_distinct_parameter_set(spark):
    bars = generate_scored_random_walk("A", 60)
    cash_amounts = [500.0 * n for n in range(1, 4 * scenarios.TERMS_PER_BUCKET)]
    account_params = [("A", cash, 0.01) for cash in cash_amounts * 2]
    results_df = scenarios.backtest_on_terms(
        create_df(spark, bars, schemas.SCORED_BARS),
        create_df(
            spark, account_params, "ticker STRING, start_cash DOUBLE, commission DOUBLE"
        ),
        ["ticker"],
    )
    assert collect_sorted_rows(results_df, "start_cash", "return_pct") == [
        (
            cash,
            pytest.approx(
                100
                * (brute_force.compute_equity_curve(bars, cash, 0.01)[-1] / cash - 1)
            ),
        )
        for cash in cash_amounts
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "market_dir"])
def test_break_even_commission_is_bracketed(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bars_by_ticker = {}
    for row in pq.read_table(f"{data_dir}/scored_bars.parquet").to_pylist():
        bars_by_ticker.setdefault(row["ticker"], []).append(row)

    def is_profitable(ticker: str, commission: float) -> bool:
        return (
            brute_force.compute_equity_curve(bars_by_ticker[ticker], 1e6, commission)[
                -1
            ]
            > 1e6 + 1e-6
        )

    results = collect_sorted_rows(break_even_commission(spark, data_dir))
    tradable_tickers = [
        ticker
        for ticker, bars in bars_by_ticker.items()
        if brute_force.compute_equity_curve(bars, 1, 0)
    ]
    assert [ticker for ticker, *_ in results] == sorted(tradable_tickers)
    for ticker, status, low, high in results:
        if not is_profitable(ticker, 0) or is_profitable(ticker, 0.02):
            assert (status, low, high) == (
                "always" if is_profitable(ticker, 0) else "never",
                None,
                None,
            )
        else:
            assert status == "found"
            assert 0 <= low < high <= min(0.02, low + 1e-5)
            assert is_profitable(ticker, low) and not is_profitable(ticker, high)


@pytest.mark.parametrize("sweep", [threshold_sweep, cost_sweep])
def test_sweep_shuffles_bars_once(spark, market_dir, sweep):
    assert get_physical_plan(sweep(spark, market_dir)).count("Exchange") == 1


@pytest.mark.parametrize("terms", [(0, 0.001), (NAN, 0.001), (1e6, -0.1), (1e6, 1)])
def test_backtest_rejects_invalid_cash_or_commission(spark, terms):
    with pytest.raises(ValueError, match="must be"):
        performance.backtest(
            create_df(spark, [], schemas.SCORED_BARS), trading.score_above(), *terms
        )
