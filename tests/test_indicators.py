"""Tests for technical indicators, labels and the train/test split."""

import re

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F

from barloom import schemas
from barloom.operators import features, indicators
from barloom.queries.indicators import chronological_split
from tests.support import (
    NAN,
    make_bar,
    create_df,
    get_physical_plan,
    generate_random_walk,
    collect_sorted_rows,
)

CLOSES = [10, 11, 13, 12, 12, 12, 12, 14]


def compute_indicators_as_pandas(spark, bars: list[dict], periods) -> pd.DataFrame:
    indicators_df = indicators.with_indicators(
        create_df(spark, bars, schemas.PRICES), periods
    )
    return (
        indicators_df.toArrow()
        .to_pandas()
        .sort_values(["ticker", "date"], ignore_index=True)
    )


def test_indicators_match_known_values(spark):
    actual = compute_indicators_as_pandas(
        spark, [make_bar("A", *pair) for pair in enumerate(CLOSES)], [3]
    )
    expected = {
        "ma_3d": [NAN, NAN, 11.333333, 12, 12.333333, 12, 12, 12.666667],
        "volatility_3d": [NAN, NAN, NAN, 2.099430, 2.109200, 0.705012, 0, 1.527525],
        "rsi_3d": [NAN, NAN, 100, 75, 66.666667, 0, NAN, 100],
    }
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, atol=1e-6, err_msg=name)


def test_label_skips_dropped_row(spark):
    bars_df = create_df(
        spark, [make_bar("A", *pair) for pair in enumerate(CLOSES)], schemas.PRICES
    )
    labelled_df = features.derive_features(bars_df, [3])
    assert collect_sorted_rows(labelled_df, "row_no", "n_rows", "next_day_up") == [
        (1, 3, 0),
        (2, 3, 0),
        (3, 3, 1),
    ]


@pytest.mark.parametrize("periods", [(5, 10, 20, 60), (63, 2, 7, 21, 4)])
def test_indicators_match_pandas_on_long_history_with_nans_and_outlier(spark, periods):
    bars = generate_random_walk("A", 30_000, seed=1)
    for index in [0, 500, *range(2_000, 14_000)]:
        bars[index]["close"] = NAN
    bars[15_000]["close"] = 1e9
    actual = compute_indicators_as_pandas(
        spark, [*bars, *generate_random_walk("B", 70, seed=2)], periods
    )[: len(bars)]

    close = pd.Series([row["close"] for row in bars])
    macd = close.ewm(span=12).mean() - close.ewm(span=26).mean()
    expected = {"macd": macd, "macd_signal": macd.ewm(span=9).mean()}
    for p in periods:
        closes, returns, changes = (
            sliding_window_view(np.r_[[NAN] * (p - 1), values], p)
            for values in (close, close / close.shift() - 1, close.diff().fillna(0))
        )
        expected |= {
            f"return_{p}d": close / close.shift(p) - 1,
            f"ma_{p}d": closes.mean(axis=1),
            f"volatility_{p}d": returns.std(axis=1, ddof=1) * 252**0.5,
            f"rsi_{p}d": 100
            * pd.Series(changes.clip(0).sum(axis=1))
            / abs(changes).sum(axis=1),
        }
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name], values, rtol=1e-9, atol=1e-7, err_msg=name
        )


def test_indicators_have_no_lookahead_bias(spark):
    bars = generate_random_walk("A", 150, seed=3)
    prefix_pdf, full_pdf = (
        compute_indicators_as_pandas(spark, bars[:size], (5, 10, 20, 60))
        for size in (100, 150)
    )
    pd.testing.assert_frame_equal(prefix_pdf, full_pdf[:100], check_exact=True)


def test_rounding_error_within_tolerance_is_not_a_gain(spark):
    bars_df = create_df(
        spark, [make_bar("A", 0, 0.3), make_bar("A", 1, 0.1 * 3)], schemas.PRICES
    )
    for tolerance, has_gain in [(0, True), (features.ADJUSTMENT_TOLERANCE, False)]:
        changes_df = indicators.with_changes(bars_df, tolerance)
        assert changes_df.where("daily_return > 0 OR rise > 0").count() == has_gain


@pytest.mark.parametrize("periods", [(), (1, 5), (5, 5)])
def test_invalid_periods_are_rejected(spark, periods):
    with pytest.raises(ValueError, match="Periods"):
        features.derive_features(create_df(spark, [], schemas.PRICES), periods)


def test_holdout_row_count_is_rounded_up(spark):
    cases = [
        (1, 0.3, 0),
        (10, 0.3, 7),
        (11, 0.3, 7),
        (100, 0.07, 93),
        (10**6, 1e-9, 10**6 - 1),
    ]
    cases_df = create_df(
        spark, cases, "n_rows BIGINT, test_size DOUBLE, n_train BIGINT"
    )
    n_train = features.count_training_rows(F.col("n_rows"), F.col("test_size"))
    assert collect_sorted_rows(cases_df.withColumn("n_train", n_train)) == cases


def test_dataset_plan_has_one_shuffle_one_sort_and_no_python_udfs(spark, market_dir):
    plan = get_physical_plan(chronological_split(spark, market_dir))
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_adjustment_tolerance_is_applied_without_extra_window_pass(spark):
    closes = [0.1, 0.2, 0.4, 0.3, 0.1 * 3, 0.5]
    bars = [
        make_bar(ticker, offset, close)
        for ticker in "AB"
        for offset, close in enumerate(closes)
    ]
    is_adjusted = F.expr("ticker = 'A' AND close = 0.1")
    prices_df = create_df(spark, bars, schemas.PRICES).withColumn(
        "is_adjusted", is_adjusted
    )
    features_df = features.derive_features(prices_df, periods=(2,))

    assert get_physical_plan(features.derive_features(prices_df)).count("Window [") == 5
    assert collect_sorted_rows(
        features_df.where("row_no = 2"), "ticker", features.TARGET_COLUMN
    ) == [("A", 0), ("B", 1)]


def test_codegen_methods_stay_below_jit_size_limit(spark, odd_dir, capsys):
    """The JVM does not JIT-compile methods over 8,000 bytes, making the job five times slower."""
    features_df = features.derive_features(
        spark.read.parquet(f"{odd_dir}/price_history.parquet")
    )
    features_df.collect()
    features_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8_000
