"""Tests for cleaning raw batches and merging them into the price history."""

import logging

from hypothesis import given, settings
from hypothesis import strategies as st

from barloom import schemas
from barloom.operators import cleaning, merging
from barloom.plans import prices
from barloom.warehouse import Warehouse
from tests import brute_force
from tests.support import NAN, make_bar, make_batch, day, create_df, collect_sorted_rows

_RAW_ROW_STRATEGY = st.tuples(
    st.integers(0, 5), st.sampled_from([None, NAN, 0.0, 1.0, 2.0, 3.0])
)
_LOAD_MODE_STRATEGY = st.sampled_from(["incr", "incr", "full"])
_BATCHES_STRATEGY = st.lists(
    st.tuples(_LOAD_MODE_STRATEGY, st.lists(_RAW_ROW_STRATEGY, min_size=1, max_size=6)),
    max_size=4,
)


def create_raw_prices_df(spark, rows):
    return create_df(spark, rows, schemas.RAW_PRICES)


def test_missing_values_are_filled_in_arrival_order_before_deduplication(spark):
    raw_df = create_raw_prices_df(
        spark,
        make_batch("A", 1, "incr", (3, None), (1, 10), (2, 20), (4, NAN), (2, 21)),
    )
    cleaned_df = cleaning.clean_batches(raw_df.union(raw_df))
    assert collect_sorted_rows(
        cleaned_df, "bar_no", "close", "was_incomplete", "was_repeated"
    ) == [
        (1, 10, False, False),
        (2, 21, False, True),
        (3, 10, True, False),
        (4, 20, True, False),
    ]


def test_cleaning_warns_only_about_detected_issues(spark, tmp_path, caplog):
    raw_df = create_raw_prices_df(
        spark, make_batch("A", 1, "incr", (1, 10), (2, None), (3, None)) * 2
    )
    with caplog.at_level(logging.WARNING, "barloom"):
        prices.clean_and_store_batches(Warehouse(spark, tmp_path), raw_df)
    assert caplog.messages == ["2 bars came with missing values"]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(tickers=st.lists(_BATCHES_STRATEGY, min_size=20, max_size=20))
def test_merge_matches_applying_batches_sequentially(spark, tickers):
    existing_bars = [
        make_bar(str(ticker_id), offset, 9.0)
        for ticker_id in range(0, 22, 2)
        for offset in (-1, 0, 1)
    ]
    raw_rows = [
        row
        for ticker_id, batches in enumerate(tickers)
        for batch_id, (load_mode, records) in enumerate(batches, -1)
        for row in make_batch(str(ticker_id), batch_id, load_mode, *records)
    ]
    expected = brute_force.merge(existing_bars, raw_rows)
    history_df = merging.as_history(create_df(spark, existing_bars, schemas.PRICES))
    raw_df = create_raw_prices_df(spark, raw_rows[::-1] + raw_rows[::3])

    merged_twice_df = merging.merge_batches(
        merging.merge_batches(history_df, raw_df), raw_df
    )
    assert collect_sorted_rows(merged_twice_df, *schemas.PRICE_COLUMNS) == expected

    delta_dfs = [
        merging.build_history(raw_df.filter(f"pmod(batch_id, 2) = {parity}"))
        for parity in (0, 1)
    ]
    assert (
        collect_sorted_rows(
            merging.latest_bars([history_df, *delta_dfs]), *schemas.PRICE_COLUMNS
        )
        == expected
    )


def test_superseded_late_batch_is_ignored_after_delta_merges_and_compaction(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    prices.upsert_history(
        warehouse, create_raw_prices_df(spark, make_batch("A", 10, "full", (0, 1)))
    )
    for batch_id in range(11, 16):
        prices.upsert_history(
            warehouse,
            create_raw_prices_df(
                spark, make_batch("A", batch_id, "incr", (0, batch_id))
            ),
        )
    warehouse.compact()
    prices.upsert_history(
        warehouse,
        create_raw_prices_df(spark, make_batch("A", 9, "incr", (-1, 2), (0, 2))),
    )
    assert collect_sorted_rows(warehouse.prices(), "date", "close") == [(day(0), 15)]
