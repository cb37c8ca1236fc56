"""Tests that jobs materialize model inputs at no higher precision than the forests use."""

import pytest

from barloom.operators.features import input_columns
from barloom.plans import backtests as plans
from barloom.queries import backtests, models
from barloom.session import materialize


class StopBeforeInputWrite(Exception):
    """Raised to abort a job just before it materializes the model inputs."""


@pytest.mark.parametrize(
    ("module", "query", "doubles"),
    [
        (plans, backtests.backtest_tickers, ["open", "close"]),
        (plans, backtests.backtest_period, ["open", "close"]),
        (models, models.train_direction_models, []),
    ],
)
def test_only_trade_prices_keep_double_precision(
    spark, odd_dir, monkeypatch, module, query, doubles
):
    def intercept_materialize(df):
        if input_columns(df):
            raise StopBeforeInputWrite(df.dtypes)
        return materialize(df)

    monkeypatch.setattr(module, "materialize", intercept_materialize)
    with pytest.raises(StopBeforeInputWrite) as exc_info:
        query(spark, odd_dir)
    (dtypes,) = exc_info.value.args
    assert [name for name, dtype in dtypes if dtype == "double"] == doubles
    assert sum(dtype == "float" for _, dtype in dtypes) == 23
