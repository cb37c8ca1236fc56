"""Tests for validating incoming batches and releasing quarantined ones."""

import pytest

from barloom import schemas
from barloom.operators.screening import validate_batches
from barloom.plans import holding
from barloom.warehouse import Warehouse
from tests.support import (
    make_bar,
    make_batch,
    day,
    create_df,
    collect_sorted_rows,
    shuffle_reads,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse where each ticker has three daily closes of 10."""
    history = [
        make_bar(ticker, offset, 10.0) for ticker in "ABC" for offset in (-5, -4, -3)
    ]
    return Warehouse(
        spark, tmp_path / "state", write_tables(tmp_path, price_history=history)
    )


def deliver(warehouse: Warehouse, *batches: list[dict]) -> list[tuple]:
    raw_df = create_df(
        warehouse.spark, [row for batch in batches for row in batch], schemas.RAW_PRICES
    )
    holding.merge_screened(warehouse, raw_df, day(0))
    return collect_sorted_rows(
        warehouse.held_batches.read(), "ticker", "batch_id", "fault"
    )


def collect_closes_by_ticker(warehouse: Warehouse) -> list[list[float]]:
    bars = collect_sorted_rows(warehouse.prices(), "ticker", "date", "close")
    return [
        [close for bar_ticker, _, close in bars if bar_ticker == ticker]
        for ticker in "ABC"
    ]


def test_quarantined_batches_are_not_merged_and_keep_their_precedence_on_release(
    warehouse,
):
    # The truncated load and the closes in the wrong unit are synthetic test data.
    truncated_batch = make_batch("A", 1, "full", (-3, 11.0))
    newer_batch = make_batch("A", 2, "incr", (-3, 12.0))
    wrong_unit_batch = make_batch(
        "B", 1, "incr", (-4, 1000.0), (-3, 1000.0), (-1, 1000.0)
    )
    correction_batch = make_batch("B", 2, "full", (-4, 11.0), (-3, 11.0))
    single_outlier_batch = make_batch("C", 1, "incr", (-4, 100.0), (-3, 11.0))
    quarantined = deliver(
        warehouse,
        truncated_batch,
        newer_batch,
        wrong_unit_batch,
        correction_batch,
        single_outlier_batch,
    )
    assert quarantined == [("A", 1, "too_short"), ("B", 1, "contradicts")]
    assert collect_closes_by_ticker(warehouse) == [
        [10, 10, 12],
        [11, 11],
        [10, 100, 11],
    ]

    assert [
        holding.release_quarantined_batches(warehouse, day(0), tickers)
        for tickers in (["B"], None, None)
    ] == [1, 1, 0]
    assert collect_closes_by_ticker(warehouse) == [[12], [11, 11], [10, 100, 11]]
    assert (
        collect_sorted_rows(warehouse.watermarks.read(), "latest_date")
        == [(day(-3),)] * 3
    )


def test_partial_full_load_is_quarantined_until_complete(warehouse):
    first_row, *remaining_rows = make_batch(
        "A", 1, "full", (-5, 11.0), (-4, 12.0), (-2, 13.0)
    )
    assert deliver(warehouse, [first_row]) == [("A", 1, "too_short")]
    assert (
        collect_closes_by_ticker(warehouse)[0] == [10, 10, 10]
        and warehouse.watermarks.read().isEmpty()
    )
    assert deliver(warehouse, remaining_rows) == []
    assert collect_closes_by_ticker(warehouse)[0] == [11, 12, 13]


def test_validation_distributes_skewed_ticker_across_tasks(spark):
    bar_columns = (
        "'A' AS ticker",
        "DATE '2025-03-03' AS date",
        "10D * (1 + id % 2) AS close",
    )
    raw_df = spark.range(20_000).selectExpr(
        *bar_columns, "id batch_id", "1L seq", "'incr' load_mode"
    )
    with shuffle_reads(spark) as max_shuffle_reads:
        validated_df = validate_batches(raw_df, spark.range(1).selectExpr(*bar_columns))
        fault_counts = collect_sorted_rows(validated_df.groupBy("fault").count())
    assert fault_counts == [("contradicts", 10_000), (None, 10_000)]
    assert max(max_shuffle_reads) < 6000
