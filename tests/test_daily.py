"""Tests for the daily update: reruns, restarts, failures and consecutive days."""

import pytest

from barloom import schemas
from barloom.plans import daily, prices, splits
from barloom.plans.backtests import run_nightly_research
from barloom.queries.prices import daily_update_next_day
from barloom.sources.inputs import read_table
from barloom.warehouse import Warehouse
from tests.odd_tables import (
    PRIME,
    TODAY,
    make_delisting_page,
    make_listing_page,
    make_vendor_quotes,
    make_split_page,
)
from tests.support import (
    make_bar,
    make_batch,
    day,
    create_df,
    collect_sorted_rows,
    write_tables,
)

# A splits today and again tomorrow, B is delisted today, and C is listed today.
ADJUSTED_CLOSES = [
    ("A", day(-3), 50),
    ("A", day(-1), 52),
    ("B", day(-3), 7),
    ("C", day(-2), 30),
]
EXPECTED_WATERMARKS = [("A", day(-1)), ("C", day(-2))]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    notices = [(TODAY, "A", "1", "2"), (TODAY, "C", "1", "0"), (TODAY, "Z", "1", "2")]
    return write_tables(
        tmp_path_factory.mktemp("daily"),
        listings=[(day(-99), ticker, ticker, PRIME) for ticker in "AB"],
        price_history=[make_bar("A", -3, 100.0), make_bar("B", -3, 7.0)],
        watermark_files=[(1, '{"tickers": {"A.T": "2025-03-25"}}')],
        vendor_prices=make_vendor_quotes(
            *[
                make_bar("A", offset, close)
                for offset, close in [(-3, 1.0), (-1, 104.0), (0, 55.0)]
            ],
            make_bar("B", -1, 8.0),
            make_bar("C", -2, 30.0),
        ),
        notice_pages=[
            make_listing_page(1, (TODAY, "C", "new")),
            make_delisting_page(2, (TODAY, "B")),
            make_split_page(3, *notices, ("2025/3/29", "A", "1", "4")),
        ],
        next_raw_prices=make_batch("A", -1, "incr", (-1, 108.0))
        + make_batch("C", 9, "incr", (-1, 31.0)),
        next_vendor_prices=make_vendor_quotes(
            make_bar("A", 0, 56.0), make_bar("C", -1, 99.0), make_bar("Z", -5, 10.0)
        ),
        next_notice_pages=[
            make_listing_page(1, ("2025/3/31", "Z", "moved in")),
            make_split_page(2, ("2025/3/31", "A", "1", "4"), (TODAY, "A", "1", "9")),
        ],
    )


@pytest.fixture
def warehouse(spark, data_dir, tmp_path):
    return Warehouse(spark, tmp_path, data_dir)


@pytest.fixture
def feeds(spark, data_dir):
    return read_table(spark, data_dir, "notice_pages"), read_table(
        spark, data_dir, "vendor_prices"
    )


def collect_closes_and_watermarks(warehouse):
    closes = collect_sorted_rows(warehouse.adjusted_prices(), "ticker", "date", "close")
    return closes, collect_sorted_rows(
        warehouse.watermarks.read(), "ticker", "latest_date"
    )


def test_run_returns_report_and_writes_only_new_bars(spark, warehouse, feeds, tmp_path):
    report = daily.run_daily_update(warehouse, *feeds, day(0))
    assert report == daily.DailyReport(True, True, True, True, 2, 2, 2, 3, 1)
    assert collect_closes_and_watermarks(warehouse) == (
        ADJUSTED_CLOSES,
        EXPECTED_WATERMARKS,
    )
    assert spark.read.parquet(f"{tmp_path}/history/*").count() == 2
    assert collect_sorted_rows(
        warehouse.action_outcomes.read(), "ticker", "outcome"
    ) == [
        ("A", "applied"),
        ("C", "invalid_ratio"),
        ("Z", "no_bars"),
    ]


@pytest.mark.parametrize("stop_after", daily.STOP_POINTS)
def test_rerun_recovers_from_interruption_at_any_step(warehouse, feeds, stop_after):
    daily.run_daily_update(warehouse, *feeds, day(0), stop_after=stop_after)
    stored_keys = set(collect_sorted_rows(warehouse.prices(), "ticker", "date"))
    assert stored_keys >= set(
        collect_sorted_rows(warehouse.watermarks.read(), "ticker", "latest_date")
    )

    assert daily.run_daily_update(warehouse, *feeds, day(0)).overall_success
    assert collect_closes_and_watermarks(warehouse) == (
        ADJUSTED_CLOSES,
        EXPECTED_WATERMARKS,
    )
    assert collect_sorted_rows(warehouse.raw.read(), "ticker", "seq", "close") == [
        ("A", 1, 104),
        ("C", 1, 30),
    ]


def test_applies_corrections_between_consecutive_runs(spark, data_dir):
    assert collect_sorted_rows(
        daily_update_next_day(spark, data_dir), "ticker", "date", "close", "factor"
    ) == [
        ("A", day(-3), 12.5, 0.125),
        ("A", day(-1), 13.5, 0.125),
        ("A", day(0), 14, 0.25),
        ("B", day(-3), 7, 1),
        ("C", day(-2), 30, 1),
        ("C", day(-1), 31, 1),
        ("Z", day(-5), 5, 0.5),
    ]


def test_daily_and_recorded_actions_share_log_and_adjust_late_arriving_bars(
    spark, warehouse, feeds
):
    missed_pages = [make_split_page(9, ("2025/3/27", "A", "1", "5"))]
    for _ in range(2):
        splits.apply_actions(warehouse, feeds[0], day(0))
        splits.record_notices(
            warehouse,
            feeds[0].union(create_df(spark, missed_pages, schemas.NOTICE_PAGES)),
        )
        splits.apply_pending_actions(warehouse, day(0))
    log = collect_sorted_rows(
        warehouse.action_log.read().filter("ticker = 'A'"),
        "effective_date",
        "applied_by",
    )
    assert log == [(day(-1), "caught_up"), (day(0), "daily"), (day(1), None)]

    late_batch = make_batch("A", 1, "incr", (-1, 20.0), (0, 11.0))
    prices.merge_delivery(
        warehouse, create_df(spark, late_batch, schemas.RAW_PRICES), day(1)
    )
    adjusted = collect_sorted_rows(
        warehouse.adjusted_prices().filter("ticker = 'A'"), "date", "close"
    )
    assert adjusted == [(day(-3), 10), (day(-1), 10), (day(0), 11)]


@pytest.mark.parametrize("is_day_missed", [False, True])
def test_splits_on_consecutive_days_compound(warehouse, feeds, is_day_missed):
    if not is_day_missed:
        daily.run_daily_update(warehouse, *feeds, day(0))
    daily.run_daily_update(
        warehouse, *feeds, day(1), since=day(0) if is_day_missed else None
    )
    compounded_closes = [("A", day(-3), 12.5), ("A", day(-1), 13), ("A", day(0), 13.75)]
    assert collect_closes_and_watermarks(warehouse) == (
        compounded_closes + ADJUSTED_CLOSES[2:],
        [("A", day(0)), EXPECTED_WATERMARKS[1]],
    )


def test_failed_stage_skips_downstream_stages(warehouse, feeds):
    pages, vendor = feeds
    failing_vendor = vendor.filter("raise_error('vendor is down') IS NULL")
    report = daily.run_daily_update(warehouse, pages, failing_vendor, day(0))
    assert report.listing_update and "vendor is down" in report.failure
    assert not (
        report.stock_data_fetch or report.split_adjustment or report.overall_success
    )

    with pytest.raises(RuntimeError, match="vendor is down"):
        run_nightly_research(warehouse, pages, failing_vendor, day(0))
    for table in ("history", "watermarks", "action_outcomes", "reports"):
        assert not getattr(warehouse, table).is_written()
