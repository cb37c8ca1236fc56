"""Stateful streams for the latest indicators and trade orders, with a small state per ticker.

Each ticker's bars must arrive in date order across micro-batches, but may be unordered within one.
A bar that is no newer than the ticker's last processed bar is ignored, so resending bars is safe.
Each run logs a warning with the number ignored, because any corrections among them are not applied.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barloom import schemas
from barloom.functions.numbers import nan_to_null
from barloom.functions.windows import decay_of
from barloom.operators import indicators, trading
from barloom.settings import PERIODS, DEFAULT_THRESHOLD
from barloom.sources.folders import read_parquet_or_empty
from barloom.streaming.runner import run_available_now
from barloom.warehouse import Warehouse

log = logging.getLogger(__name__)

# A window of N returns needs N + 1 closes.
_N_CLOSES = max(PERIODS) + 1
_FAST, _SLOW, _SIGNAL = map(
    decay_of, (indicators.FAST_SPAN, indicators.SLOW_SPAN, indicators.SIGNAL_SPAN)
)
_MIN_DAY_SENTINEL = -(2**31)


def track_indicators(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Upsert the latest indicators for the tickers in each micro-batch, and return the full table.

    The state holds the last 61 closes and three exponential moving averages (EMAs). The other
    indicators are computed from those closes by the batch operators, so batch and streaming jobs
    share the same formulas.
    """
    ignored_count = warehouse.spark.sparkContext.accumulator(0)
    state_updates = (
        bars.selectExpr("ticker", "unix_date(date) AS day", "close")
        .groupBy("ticker")
        .applyInPandasWithState(
            partial(_update_indicator_state, ignored_count),
            "ticker STRING, day INT, n_bars BIGINT, closes ARRAY<DOUBLE>, "
            "macd DOUBLE, macd_signal DOUBLE",
            "day INT, n_bars BIGINT, closes ARRAY<DOUBLE>, means ARRAY<ARRAY<DOUBLE>>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.latest_indicators.patch(_compute_indicators_from_state(batch_df))

    run_available_now(
        state_updates.writeStream.outputMode("update").foreachBatch(upsert_batch),
        warehouse,
        "indicators",
    )
    _warn_ignored_bars(ignored_count)
    return warehouse.latest_indicators.read()


def emit_orders(
    warehouse: Warehouse, scored: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Append an order whenever a ticker's score crosses the threshold, and return all orders.

    Spark's file sink commits each micro-batch exactly once.
    """
    path = (warehouse.root / "orders").path
    is_long = F.coalesce(trading.score_above(threshold), F.lit(False)).alias("is_long")
    ignored_count = warehouse.spark.sparkContext.accumulator(0)
    crossovers = (
        trading.filter_tradable_bars(scored)
        .select("ticker", F.unix_date("date").alias("day"), "close", is_long)
        .groupBy("ticker")
        .applyInPandasWithState(
            partial(_detect_crossovers, ignored_count),
            "ticker STRING, day INT, order_no BIGINT, close DOUBLE",
            "day INT, n_orders BIGINT",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    orders = crossovers.selectExpr(
        "ticker",
        "date_from_unix_date(day) AS date",
        "order_no",
        "if(order_no % 2 = 1, 'buy', 'sell') AS side",
        "close",
    )
    run_available_now(
        orders.writeStream.format("parquet").option("path", path), warehouse, "orders"
    )
    _warn_ignored_bars(ignored_count)
    return read_parquet_or_empty(warehouse.spark, path, schemas.ORDERS)


def _warn_ignored_bars(ignored_count: Accumulator) -> None:
    if ignored_count.value:
        log.warning(
            "Ignored %d bars that were no newer than their ticker's last",
            ignored_count.value,
        )


def _collect_new_bars(
    chunks: Iterator[pd.DataFrame],
    last_day: int,
    ignored_count: Accumulator,
    *column_names: str
) -> list[np.ndarray]:
    """Return the sorted, deduplicated days after ``last_day`` and the given columns' values."""
    pdfs = list(chunks)
    columns = [
        np.concatenate([pdf[name].values for pdf in pdfs])
        for name in ("day", *column_names)
    ]
    days, first_indices = np.unique(columns[0], return_index=True)
    new_indices = first_indices[days > last_day]
    ignored_count.add(len(columns[0]) - len(new_indices))
    return [column[new_indices] for column in columns]


def _update_ema(ema_state: list[float], value: float, decay: float) -> list[float]:
    """Advance an adjusted EMA by one bar, and return its new mean and total weight."""
    mean, weight = ema_state
    weight *= decay
    if math.isnan(value):
        return [mean, weight]
    return [
        value if math.isnan(mean) else mean + (value - mean) / (weight + 1),
        weight + 1,
    ]


def _update_indicator_state(
    ignored_count: Accumulator,
    key: tuple[str],
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    initial_state = (_MIN_DAY_SENTINEL, 0, [], [[math.nan, 0.0]] * 3)
    last_day, n_bars, prev_closes, (fast, slow, signal) = (
        state.get if state.exists else initial_state
    )
    days, closes = _collect_new_bars(chunks, last_day, ignored_count, "close")
    if not len(days):
        return
    for close in closes.tolist():
        fast = _update_ema(fast, close, _FAST)
        slow = _update_ema(slow, close, _SLOW)
        signal = _update_ema(signal, fast[0] - slow[0], _SIGNAL)
    bar_state = (
        int(days[-1]),
        n_bars + len(days),
        [*prev_closes, *closes.tolist()][-_N_CLOSES:],
    )
    state.update((*bar_state, [fast, slow, signal]))
    row = (*key, *bar_state, fast[0] - slow[0], signal[0])
    yield pd.DataFrame(
        [row], columns=["ticker", "day", "n_bars", "closes", "macd", "macd_signal"]
    )


def _compute_indicators_from_state(state_df: DataFrame) -> DataFrame:
    # The windows only need an ordering, so each close's array index is used as its date.
    closes_df = nan_to_null(state_df, ["macd", "macd_signal"]).selectExpr(
        "* EXCEPT (closes)",
        "size(closes) AS n_closes",
        "posexplode(closes) AS (date, close)",
    )
    indicators_df = indicators.with_trailing_indicators(
        indicators.with_changes(closes_df)
    )
    latest_df = indicators_df.where("date = n_closes - 1").withColumns(
        {
            "date": F.date_from_unix_date("day"),
            "macd_histogram": F.expr("macd - macd_signal"),
        }
    )
    return latest_df.selectExpr(
        "ticker", "date", "n_bars", *indicators.indicator_columns()
    )


def _detect_crossovers(
    ignored_count: Accumulator,
    key: tuple[str],
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    last_day, n_orders = state.get if state.exists else (_MIN_DAY_SENTINEL, 0)
    days, closes, is_long = _collect_new_bars(
        chunks, last_day, ignored_count, "close", "is_long"
    )
    if not len(days):
        return
    crossed = np.diff(is_long, prepend=n_orders % 2 == 1)
    order_numbers = n_orders + 1 + np.arange(crossed.sum())
    state.update((int(days[-1]), n_orders + len(order_numbers)))
    yield pd.DataFrame(
        {
            "ticker": key[0],
            "day": days[crossed],
            "order_no": order_numbers,
            "close": closes[crossed],
        }
    )
