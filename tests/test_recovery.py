"""Tests for recovering from watermarks that are ahead of the stored data."""

import pytest

from barloom import schemas
from barloom.operators.selection import create_ticker_df
from barloom.plans import prices, recovery
from barloom.warehouse import Warehouse
from tests.odd_tables import make_vendor_quotes
from tests.support import make_bar, day, create_df, collect_sorted_rows, write_tables

WATERMARK_OFFSETS = {"ahead": -2, "behind": -5, "in_step": -4, "no_bars": -2}


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse where each ticker is named after its expected watermark audit status."""
    history = [
        make_bar(ticker, -4, 4.0)
        for ticker in ("ahead", "behind", "in_step", "unmarked")
    ]
    wh = Warehouse(
        spark, tmp_path / "state", write_tables(tmp_path, price_history=history)
    )
    watermarks = [
        (ticker, day(offset), day(-1)) for ticker, offset in WATERMARK_OFFSETS.items()
    ]
    wh.watermarks.replace(create_df(spark, watermarks, schemas.WATERMARKS))
    return wh


@pytest.fixture
def vendor(spark):
    bars = (
        make_bar(ticker, offset, -10.0 * offset)
        for ticker in WATERMARK_OFFSETS
        for offset in (-4, -3, -1)
    )
    return create_df(spark, make_vendor_quotes(*bars), schemas.VENDOR_PRICES)


def collect_closes(warehouse: Warehouse, ticker: str) -> list[float]:
    return [
        close
        for _, close in collect_sorted_rows(warehouse.prices([ticker]), "date", "close")
    ]


def test_repair_rolls_back_only_watermarks_ahead_of_data_and_is_idempotent(warehouse):
    audit_rows = collect_sorted_rows(
        recovery.audit_stored_watermarks(warehouse), "ticker", "status"
    )
    assert audit_rows == [
        (ticker, ticker) for ticker in (*WATERMARK_OFFSETS, "unmarked")
    ]
    assert collect_sorted_rows(
        recovery.repair_watermarks(warehouse, day(0)), "ticker"
    ) == [("ahead",), ("no_bars",)]
    version = warehouse.watermarks.version()
    assert recovery.repair_watermarks(warehouse, day(1)).isEmpty()
    assert warehouse.watermarks.version() == version

    warehouse.compact()
    assert collect_sorted_rows(warehouse.watermarks.read()) == [
        ("ahead", day(-4), day(0)),
        ("behind", day(-5), day(-1)),
        ("in_step", day(-4), day(-1)),
    ]


def test_recovery_backfills_missing_days_without_changing_stored_bars(
    warehouse, vendor
):
    recovery.recover_missing_days(warehouse, vendor, day(0))
    assert [collect_closes(warehouse, ticker) for ticker in WATERMARK_OFFSETS] == [
        [4, 30, 10],
        [4],
        [4],
        [40, 30, 10],
    ]
    status_by_ticker = dict(
        collect_sorted_rows(
            recovery.audit_stored_watermarks(warehouse), "ticker", "status"
        )
    )
    assert status_by_ticker["ahead"] == status_by_ticker["no_bars"] == "in_step"


def test_regular_load_completes_interrupted_recovery(spark, warehouse, vendor):
    recovery.repair_watermarks(warehouse, day(0))
    prices.load_prices(warehouse, create_ticker_df(spark, ["ahead"]), vendor, day(0))
    assert collect_closes(warehouse, "ahead") == [4, 30, 10]
