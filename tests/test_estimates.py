"""Tests that compare approximate quantiles and distinct counts with exact results."""

import numpy as np
import pytest

from barloom.operators.market import profile_columns
from barloom.queries import indicators_sql, market, market_sql, quality, quality_sql
from tests.support import collect_sorted_rows, run_sql

parametrize_data_dirs = pytest.mark.parametrize("tables", ["odd_dir", "market_dir"])


def assert_quantiles(estimates, percentiles, values) -> None:
    """Assert that each estimate is in `values`, with a rank error of at most 0.1% plus one row."""
    values = np.asarray(values)
    assert list(estimates) == sorted(estimates)
    for estimate, percentile in zip(estimates, percentiles, strict=True):
        n_below = np.sum(values < estimate - 1e-9)
        n_at_or_below = np.sum(values <= estimate + 1e-9)
        assert n_below < n_at_or_below
        assert n_below <= (percentile / 100 + 0.001) * len(values) + 1
        assert n_at_or_below >= (percentile / 100 - 0.001) * len(values) - 1


@parametrize_data_dirs
def test_return_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = run_sql(market_sql.SORTED_MARKET_RETURNS, data_dir).to_pylist()
    exact = {
        (row["market"], row["calendar_year"]): row["sorted_returns"] for row in groups
    }
    actual = collect_sorted_rows(market.approx_return_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(exact[key])) for key in exact
    )
    for market_name, year, _, *estimates in actual:
        assert_quantiles(estimates, (1, 5, 50, 95, 99), exact[market_name, year])


@parametrize_data_dirs
def test_feature_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(indicators_sql.DATASET, data_dir).to_pandas()
    actual = collect_sorted_rows(market.approx_feature_quantiles(spark, data_dir))
    assert len({row[:2] for row in actual}) == len(actual) == 46
    for feature, is_test, n_rows, min_value, max_value, *estimates in actual:
        values = exact[feature][exact.is_test == is_test]
        assert (n_rows, min_value, max_value) == pytest.approx(
            (len(values), values.min(), values.max())
        )
        assert_quantiles(estimates, (1, 25, 50, 75, 99), values)


def test_quantiles_when_row_count_far_exceeds_sketch_size(spark):
    df = spark.range(2_000_000).selectExpr(
        "true AS kind", "double(id * 7919 % 2000000) AS value"
    )
    *_, p01, p25, p50, p75, p99 = profile_columns(df, ["value"], by="kind").first()
    assert_quantiles(
        (p01, p25, p50, p75, p99), (1, 25, 50, 75, 99), np.arange(2_000_000)
    )


@parametrize_data_dirs
def test_load_coverage(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = collect_sorted_rows(quality.approx_load_coverage(spark, data_dir))
    exact = collect_sorted_rows(run_sql(quality_sql.EXACT_LOAD_COVERAGE, data_dir))
    for approx_row, exact_row in zip(actual, exact, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
