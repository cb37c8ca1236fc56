"""Tests that adjusted prices and stored models stay consistent with the corporate action log."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barloom import schemas
from barloom.operators import actions
from barloom.operators.adjustment import adjust_prices
from barloom.operators.features import split_by_time
from barloom.plans import prices, research, splits
from barloom.sources.inputs import stream_table
from barloom.streaming.upserts import upsert_actions
from barloom.warehouse import Warehouse
from tests.odd_tables import TODAY, make_vendor_quotes, make_split_page
from tests.support import (
    create_arrow_table,
    make_bar,
    make_batch,
    day,
    create_df,
    generate_random_walk,
    collect_sorted_rows,
    write_tables,
)


def create_split_pages_df(spark, page_id: int, *notices: tuple):
    return create_df(spark, [make_split_page(page_id, *notices)], schemas.NOTICE_PAGES)


def collect_adjusted_closes(warehouse: Warehouse) -> list[float]:
    return [
        row[2]
        for row in collect_sorted_rows(
            warehouse.adjusted_prices(), "ticker", "date", "close"
        )
    ]


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse where A and B each have a close of 100 followed by a 2-for-1 split."""
    data_dir = write_tables(
        tmp_path, price_history=[make_bar(ticker, -3, 100.0) for ticker in "AB"]
    )
    wh = Warehouse(spark, tmp_path / "state", data_dir)
    splits.apply_actions(
        wh,
        create_split_pages_df(
            spark, 1, *((TODAY, ticker, "1", "2") for ticker in "AB")
        ),
        day(0),
    )
    return wh


@pytest.mark.parametrize("way", ["stream", "record"])
def test_corrected_ratio_updates_only_affected_ticker(
    spark, warehouse, tmp_path, monkeypatch, way
):
    upserted_dfs = []
    original_upsert = warehouse.split_factors.upsert
    monkeypatch.setattr(
        warehouse.split_factors,
        "upsert",
        lambda df: upserted_dfs.append(original_upsert(df)),
    )
    notices = [
        (TODAY, "A", "1", "4"),
        (TODAY, "B", "1", "2"),
        ("2025/3/27", "B", "1", "5"),
    ]
    if way == "stream":
        (tmp_path / "in").mkdir()
        page = create_arrow_table([make_split_page(2, *notices)], schemas.NOTICE_PAGES)
        pq.write_table(page, tmp_path / "in/notice_pages.parquet")
        upsert_actions(warehouse, stream_table(spark, f"{tmp_path}/in", "notice_pages"))
    else:
        for _ in range(2):
            splits.record_notices(warehouse, create_split_pages_df(spark, 2, *notices))
    assert collect_adjusted_closes(warehouse) == [25, 50]
    assert [collect_sorted_rows(df, "ticker", "factor") for df in upserted_dfs] == [
        [("A", 0.25)]
    ]


def test_log_compaction_does_not_invalidate_factors_of_other_tickers(
    spark, warehouse, monkeypatch
):
    warehouse.compact()
    upserted_dfs = []
    original_upsert = warehouse.split_factors.upsert
    monkeypatch.setattr(
        warehouse.split_factors,
        "upsert",
        lambda df: upserted_dfs.append(original_upsert(df)),
    )
    splits.record_notices(
        warehouse, create_split_pages_df(spark, 2, (TODAY, "A", "1", "4"))
    )
    assert [collect_sorted_rows(df, "ticker", "factor") for df in upserted_dfs] == [
        [("A", 0.25)]
    ]


@pytest.mark.parametrize(
    "job", ["catch up", "compact and catch up", "day without splits"]
)
def test_next_job_recomputes_stale_factors_after_crash(spark, warehouse, job):
    def failing_upsert(_factors_df):
        raise OSError("the disk is full")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.split_factors, "upsert", failing_upsert)
        splits.record_notices(
            warehouse, create_split_pages_df(spark, 2, (TODAY, "A", "1", "4"))
        )
    if job == "compact and catch up":
        warehouse.compact()
    assert collect_adjusted_closes(warehouse) == [50, 50]
    if job == "day without splits":
        assert not splits.apply_actions(
            warehouse, create_split_pages_df(spark, 3), day(1)
        )
    else:
        assert splits.apply_pending_actions(warehouse, day(0)) == 0
    assert collect_adjusted_closes(warehouse) == [25, 50]


def test_split_stays_cancelled_until_announced_on_later_page(spark, warehouse):
    assert [splits.cancel_actions(warehouse, ["A"], day(0)) for _ in range(2)] == [1, 0]
    warehouse.compact()
    splits.apply_actions(
        warehouse, create_split_pages_df(spark, 1, (TODAY, "A", "1", "2")), day(0)
    )
    adjusted_rows = collect_sorted_rows(
        warehouse.adjusted_prices(), "ticker", "close", "is_adjusted"
    )
    assert adjusted_rows == [("A", 100, False), ("B", 50, True)]
    effects_df = actions.compute_action_effects(
        warehouse.action_log.read(), warehouse.prices()
    )
    assert collect_sorted_rows(effects_df, "ticker", "status") == [
        ("A", "cancelled"),
        ("B", "daily"),
    ]

    splits.record_notices(
        warehouse, create_split_pages_df(spark, 2, (TODAY, "A", "1", "2"))
    )
    assert collect_adjusted_closes(warehouse) == [50, 50]


def test_catch_up_skips_split_missing_from_effective_date_crawl(spark, warehouse):
    def cancel_withdrawn(fetch_day_offset: int, *notices: tuple) -> int:
        crawl_df = create_split_pages_df(spark, 3, *notices).withColumn(
            "fetched_on", F.lit(day(fetch_day_offset))
        )
        return splits.cancel_withdrawn_actions(warehouse, crawl_df, day(3))

    future_notices = [("2025/3/31", ticker, "1", "5") for ticker in "AB"]
    splits.record_notices(warehouse, create_split_pages_df(spark, 2, *future_notices))
    assert cancel_withdrawn(3) == 0, "an empty crawl proves nothing"
    assert cancel_withdrawn(0, future_notices[1]) == 0, "nor does that of another day"
    assert cancel_withdrawn(3, ("2025/3/31", "B", "1", "?")) == 1
    assert splits.apply_pending_actions(warehouse, day(3)) == 1
    assert collect_adjusted_closes(warehouse) == [50, 10]


def test_vendor_adjusted_reload_is_not_adjusted_twice(spark, warehouse):
    vendor_quotes = make_vendor_quotes(
        make_bar("A", -3, 50.0), make_bar("A", -2, 52.0), make_bar("B", -3, 100.0)
    )
    tickers_df = create_df(
        spark, [("A", day(0)), ("B", None)], "ticker STRING, basis_date DATE"
    )
    prices.reload_prices(
        warehouse,
        tickers_df,
        create_df(spark, vendor_quotes, schemas.VENDOR_PRICES),
        day(1),
    )
    assert collect_adjusted_closes(warehouse) == [50, 52, 50]

    unadjusted_df = create_df(
        spark, make_batch("A", 1, "incr", (-2, 108.0)), schemas.RAW_PRICES
    )
    prices.merge_delivery(warehouse, unadjusted_df, day(1))
    splits.apply_actions(
        warehouse, create_split_pages_df(spark, 2, ("2025/3/29", "A", "1", "2")), day(1)
    )
    assert collect_adjusted_closes(warehouse) == [25, 27, 50]
    recomputed_df = adjust_prices(
        warehouse.latest_bars(), warehouse.action_log.read(), day(1)
    )
    assert collect_sorted_rows(recomputed_df, "close") == [(25,), (27,), (50,)]


def test_predictions_are_invariant_to_new_and_corrected_splits(spark, tmp_path):
    tickers = ("CORRECTED", "NEW", "PLAIN")
    history = [
        row
        for ticker in tickers
        for row in generate_random_walk(ticker, 200, seed=1, momentum=0.5)
    ]
    warehouse = Warehouse(
        spark, tmp_path / "state", write_tables(tmp_path, price_history=history)
    )
    splits.apply_actions(
        warehouse,
        create_split_pages_df(spark, 1, (TODAY, "CORRECTED", "1", "2")),
        day(0),
    )
    features_df = research.rebuild_features(
        warehouse, warehouse.adjusted_prices(with_basis_date=True)
    )

    # Models use the adjustment basis of their features, even when trained after a later split.
    later_pages_df = create_split_pages_df(
        spark, 2, (TODAY, "CORRECTED", "1", "8"), (TODAY, "NEW", "1", "2")
    )
    splits.apply_actions(warehouse, later_pages_df, day(0))
    research.train_and_store_forests(warehouse, split_by_time(features_df))
    scores_df = research.score_bars_since_training(warehouse)

    assert sorted(set(collect_sorted_rows(scores_df, "ticker", "basis"))) == list(
        zip(tickers, (0.25, 0.5, 1))
    )
    baseline_scores = collect_sorted_rows(
        scores_df.filter("ticker = 'PLAIN'"), "date", "prediction"
    )
    assert len(baseline_scores) > 40 and collect_sorted_rows(
        scores_df, "date", "prediction"
    ) == sorted(baseline_scores * 3)
