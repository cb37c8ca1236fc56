"""Tests for backfilling gaps and explicit date ranges into the price history."""

import pytest

from barloom import schemas
from barloom.operators.selection import create_ticker_df
from barloom.plans import backfill, prices, splits
from barloom.settings import Period
from barloom.sources.inputs import read_table
from barloom.warehouse import Warehouse
from tests.odd_tables import TODAY, make_vendor_quotes, make_split_page
from tests.support import make_bar, day, create_df, collect_sorted_rows, write_tables

# The new year begins on day -86.
TRADING_DAYS = (-90, -88, -80, -7, -6, -5, -4, -3, -2)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    stored_days = {"A": (-90, -7, -5, -3), "B": (-7, -5), "ALL": TRADING_DAYS}
    vendor_closes = [
        (-90, 9.0),
        (-80, 2.0),
        (-88, None),
        (-6, None),
        (-80, 3.0),
        (-3, 9.0),
        (0, 9.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("gaps"),
        price_history=[
            make_bar(ticker, offset, 1.0)
            for ticker in stored_days
            for offset in stored_days[ticker]
        ],
        vendor_prices=make_vendor_quotes(
            *(make_bar("A", *pair) for pair in vendor_closes), make_bar("B", -6, 4.0)
        ),
        watermark_files=[(1, '{"tickers": {"A": "2025-03-25"}}')],
    )


@pytest.fixture
def warehouse(spark, data_dir, tmp_path):
    return Warehouse(spark, tmp_path, data_dir)


@pytest.fixture
def vendor(spark, data_dir):
    return read_table(spark, data_dir, "vendor_prices")


def collect_ticker_a_closes(warehouse: Warehouse) -> list[float | None]:
    return [
        close
        for _, close in collect_sorted_rows(warehouse.prices(["A"]), "date", "close")
    ]


def test_each_gap_is_cleaned_independently_and_fetched_once(warehouse, vendor):
    for n_fetched in (5, 0):
        assert backfill.backfill_gaps(warehouse, vendor, day(0)).count() == n_fetched
        assert collect_ticker_a_closes(warehouse) == [1, 2, 3, 1, None, 1, 1]
        assert collect_sorted_rows(warehouse.unserved_ranges.read()) == [
            ("A", day(-4), day(-3))
        ]
    watermarks = collect_sorted_rows(
        warehouse.watermarks.read(), "ticker", "latest_date"
    )
    assert watermarks == [("A", day(-3)), ("B", day(-6))]
    assert (
        len(set(collect_sorted_rows(warehouse.raw.read(load_mode="incr"), "batch_id")))
        == 3
    )
    assert warehouse.history.version() == warehouse.watermarks.version() == 1


def test_period_backfill_overwrites_bars_and_stops_before_run_date(
    spark, warehouse, vendor
):
    tickers = create_ticker_df(spark, ["A", "unknown"])
    period = Period(day(-3), day(9))
    for _ in range(2):
        backfill.backfill_period(warehouse, tickers, period, vendor, day(0))
    assert collect_ticker_a_closes(warehouse) == [1, 1, 1, 9]
    assert warehouse.raw.read().count() == 1
    assert collect_sorted_rows(warehouse.unserved_ranges.read()) == [
        ("unknown", day(-3), day(0))
    ]


def test_period_backfill_does_not_advance_watermark_past_unloaded_days(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    symbols = ["BEHIND", "NEW", "REACHING"]
    watermarks = [("BEHIND", day(-6)), ("REACHING", day(-3))]
    warehouse.watermarks.replace(
        create_df(spark, [(*x, day(-1)) for x in watermarks], schemas.WATERMARKS)
    )
    quotes = make_vendor_quotes(
        *(make_bar(symbol, offset, 1.0) for symbol in symbols for offset in (-5, -2))
    )
    tickers = create_ticker_df(spark, symbols)
    vendor = create_df(spark, quotes, schemas.VENDOR_PRICES)

    backfill.backfill_period(
        warehouse, tickers, Period(day(-2), day(0)), vendor, day(0)
    )
    updated_watermarks = collect_sorted_rows(
        warehouse.watermarks.read(), "ticker", "latest_date"
    )
    assert updated_watermarks == [("BEHIND", day(-6)), ("REACHING", day(-2))]
    prices.load_prices(warehouse, tickers, vendor, day(0))
    assert (
        collect_sorted_rows(warehouse.prices(symbols[:2]), "date")
        == [(day(-5),)] * 2 + [(day(-2),)] * 2
    )


@pytest.mark.parametrize("basis", [{"basis_date": day(0)}, {"detect_basis": True}])
def test_vendor_adjusted_gap_is_not_adjusted_twice(spark, tmp_path, basis):
    history = [
        make_bar("A", -4, 100.0),
        make_bar("A", -2, 100.0),
        *(make_bar("B", x, 1.0) for x in (-4, -3, -2)),
    ]
    warehouse = Warehouse(
        spark, tmp_path / "state", write_tables(tmp_path, price_history=history)
    )
    notices = create_df(
        spark, [make_split_page(1, (TODAY, "A", "1", "2"))], schemas.NOTICE_PAGES
    )
    splits.apply_actions(warehouse, notices, day(0))

    quotes = make_vendor_quotes(
        make_bar("A", -4, 50.0), make_bar("A", -3, 51.0), make_bar("A", -2, 50.0)
    )
    backfill.backfill_gaps(
        warehouse, create_df(spark, quotes, schemas.VENDOR_PRICES), day(1), **basis
    )
    assert collect_sorted_rows(warehouse.adjusted_prices(["A"]), "close") == [
        (50,),
        (50,),
        (51,),
    ]
