"""Tests that a reload detects vendor-applied splits, so that each is applied exactly once."""

import pytest

from barloom import schemas
from barloom.plans import prices, splits
from barloom.warehouse import Warehouse
from tests.odd_tables import PRIME, make_vendor_quotes, make_split_page
from tests.support import (
    NAN,
    make_bar,
    day,
    create_df,
    collect_sorted_rows,
    write_tables,
)

# Every ticker splits 1:2 on 22 March and 1:5 on 26 March; its split-adjusted close is always 100.
UNADJUSTED_CLOSES = {-9: 1000.0, -8: 1000.0, -7: 1000.0, -4: 500.0, -1: 100.0}
VENDOR_CLOSES = {
    "traded": [1000, 1000, 1000, 500, 100],
    "first": [500, 500, 500, 500, 100],
    "both": [100, 100, 100, 100, 100],
    "dirty": [NAN, 100.2, 1000, 100, 100],
    "spiked": [100, 1000, 1000, 500, 100],
    "new": [1000, 1000, 1000, 500, 100],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    history = [
        make_bar(ticker, *close)
        for ticker in VENDOR_CLOSES
        if ticker != "new"
        for close in UNADJUSTED_CLOSES.items()
    ]
    listings = [{"ticker": ticker, "market": PRIME} for ticker in VENDOR_CLOSES]
    data_dir = write_tables(tmp_path, price_history=history, listings=listings)
    seeded_warehouse = Warehouse(spark, tmp_path / "state", data_dir)
    new_shares_by_day = {"22": "2", "26": "5"}
    notices = [
        (f"2025/3/{split_day}", ticker, "1", new_shares)
        for ticker in VENDOR_CLOSES
        for split_day, new_shares in new_shares_by_day.items()
    ]
    splits.record_notices(
        seeded_warehouse,
        create_df(spark, [make_split_page(1, *notices)], schemas.NOTICE_PAGES),
    )
    return seeded_warehouse


def test_each_split_is_applied_once_whether_before_or_after_reload(spark, warehouse):
    bars = [
        make_bar(ticker, offset, float(close))
        for ticker in VENDOR_CLOSES
        for offset, close in zip(UNADJUSTED_CLOSES, VENDOR_CLOSES[ticker])
    ]
    vendor = create_df(spark, make_vendor_quotes(*bars), schemas.VENDOR_PRICES)
    expected_basis_dates = dict.fromkeys(VENDOR_CLOSES) | {
        "first": day(-6),
        "both": day(-2),
        "dirty": day(-2),
    }
    for _ in range(2):
        prices.reload_market(warehouse, vendor, day(0), detect_basis=True)
        splits.apply_pending_actions(warehouse, day(0))
        assert (
            dict(collect_sorted_rows(warehouse.latest_bars(), "ticker", "basis_date"))
            == expected_basis_dates
        )
        clean_prices = warehouse.adjusted_prices(["traded", "first", "both", "new"])
        assert [
            close for (close,) in collect_sorted_rows(clean_prices, "close")
        ] == pytest.approx([100] * 20)


def test_basis_date_and_detect_basis_are_mutually_exclusive(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    vendor = create_df(spark, [], schemas.VENDOR_PRICES)
    with pytest.raises(ValueError, match="not both"):
        prices.reload_market(
            warehouse, vendor, day(0), basis_date=day(0), detect_basis=True
        )
