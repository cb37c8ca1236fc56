"""Tests for interleaved vendor fetches and feed deliveries on a shared warehouse."""

import datetime
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barloom import schemas
from barloom.operators import merging, ordering
from barloom.operators.selection import create_ticker_df
from barloom.plans import prices
from barloom.plans.daily import run_daily_update
from barloom.session import CHECKPOINT_DIR, MAX_GROUP_ROWS, materialize
from barloom.sources.folders import HadoopPath
from barloom.sources.versioned import MAX_PATCHES
from barloom.streaming.upserts import upsert_prices
from barloom.warehouse import Warehouse
from tests import brute_force
from tests.odd_tables import make_vendor_quotes
from tests.support import (
    create_arrow_table,
    make_bar,
    make_batch,
    day,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    shuffle_reads,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "state")


@pytest.fixture
def load(spark, warehouse):
    """Return a function that loads ticker A from vendor quotes given as (day offset, close)."""

    def run(*closes: tuple, run_date=day(0), full_load=False):
        vendor_df = create_df(
            spark,
            make_vendor_quotes(*(make_bar("A", *pair) for pair in closes)),
            schemas.VENDOR_PRICES,
        )
        tickers_df = create_df(spark, [("A",)], "ticker STRING")
        prices.load_prices(warehouse, tickers_df, vendor_df, run_date, full_load)

    return run


@pytest.fixture
def deliver(spark, warehouse):
    """Return a function that merges raw rows as a single feed delivery."""

    def run(rows: list[dict]):
        prices.merge_delivery(
            warehouse, create_df(spark, rows, schemas.RAW_PRICES), day(0)
        )

    return run


def get_scanned_landing_ids(df) -> set[int]:
    return {
        int(file.split("landing=")[1][:8])
        for file in df.inputFiles()
        if "/raw/" in file
    }


def collect_closes(warehouse: Warehouse) -> list[float]:
    return [
        close for _, close in collect_sorted_rows(warehouse.prices(), "date", "close")
    ]


def write_input_file(data_dir: Path, file_name: str, rows: list[dict]) -> str:
    (data_dir / "raw_prices.parquet").mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, schemas.RAW_PRICES),
        data_dir / "raw_prices.parquet" / file_name,
    )
    return str(data_dir)


@pytest.mark.parametrize("way", ["stream", "merge"])
def test_delivery_overrides_earlier_fetch_regardless_of_batch_id(
    spark, warehouse, load, tmp_path, way
):
    load((-3, 10.0), (-2, 20.0))
    rows = make_batch("A", -5, "incr", (-2, 21.0), (-1, 31.0))
    if way == "stream":
        upsert_prices(warehouse, write_input_file(tmp_path, "a", rows), day(0))
        assert collect_sorted_rows(warehouse.watermarks.read(), "latest_date") == [
            (day(-1),)
        ]
    else:
        prices.rewrite_history(warehouse, create_df(spark, rows, schemas.RAW_PRICES))
    assert collect_closes(warehouse) == [10, 21, 31]


def test_redelivered_batch_does_not_override_later_fetch(spark, warehouse, load):
    rows = [
        row | {"batch_id": 2**63 - 1}
        for row in make_batch("A", 1, "full", (-3, 1.0), (-2, 2.0))
    ]
    delivery_df = create_df(spark, rows, schemas.RAW_PRICES)
    prices.merge_delivery(warehouse, delivery_df, day(-1))
    load((-2, 20.0), (-1, 30.0))
    prices.merge_delivery(warehouse, delivery_df, day(0))
    assert collect_closes(warehouse) == [1, 2, 30]


@pytest.mark.parametrize("fetched", ["A", "B"])
def test_late_full_load_preserves_newer_bars_despite_intervening_fetch(
    spark, warehouse, deliver, fetched
):
    deliver(make_batch("A", 2, "incr", (-3, 3.0), (-2, 2.0)))
    vendor_df = create_df(
        spark, make_vendor_quotes(make_bar(fetched, -1, 1.0)), schemas.VENDOR_PRICES
    )
    prices.load_prices(warehouse, create_ticker_df(spark, [fetched]), vendor_df, day(0))
    deliver(make_batch("A", 1, "full", (-4, 4.0)))
    assert collect_closes(warehouse) == [4, 3, 2, 1]


def test_refetches_dates_invalidated_by_shorter_full_load(warehouse, deliver, load):
    incremental_batch = make_batch("A", 1, "incr", (-3, 3.0), (-2, 2.0))
    for rows in (
        incremental_batch,
        make_batch("A", 2, "full", (-4, 4.0)),
        incremental_batch,
    ):
        deliver(rows)
    assert collect_sorted_rows(warehouse.watermarks.read(), "latest_date") == [
        (day(-4),)
    ]
    load((-3, 30.0), (-2, 20.0))
    assert collect_closes(warehouse) == [4, 30, 20]


def test_new_reload_overrides_bad_delivery_but_restart_keeps_original_precedence(
    spark, warehouse, deliver
):
    def reload(run_id: str | None, close: float = 11.0) -> list[float]:
        vendor_df = create_df(
            spark, make_vendor_quotes(make_bar("A", -1, close)), schemas.VENDOR_PRICES
        )
        prices.reload_prices(
            warehouse, create_ticker_df(spark, ["A"]), vendor_df, day(0), run_id
        )
        return collect_closes(warehouse)

    assert reload("first") == [11]
    deliver(make_batch("A", 1, "incr", (-1, 999.0)))
    assert reload("first", close=12.0) == [999]
    assert reload(None) == [11]
    assert collect_sorted_rows(warehouse.raw.read(), "close") == [(11,), (999,)]


def test_run_id_reused_on_later_date_starts_new_run(spark, warehouse):
    for offset in (0, 1):
        vendor_df = create_df(
            spark,
            make_vendor_quotes(make_bar("A", -1, 11.0 + offset)),
            schemas.VENDOR_PRICES,
        )
        prices.reload_prices(
            warehouse, create_ticker_df(spark, ["A"]), vendor_df, day(offset), "nightly"
        )
    assert collect_closes(warehouse) == [12]


def test_restart_does_not_advance_watermark_for_bars_invalidated_by_feed(
    spark, warehouse, deliver, load
):
    warehouse.master.replace(create_df(spark, [{"ticker": "A"}], schemas.MASTER))
    deliver(make_batch("A", 1, "incr", (-5, 5.0)))
    vendor_df = create_df(
        spark,
        make_vendor_quotes(make_bar("A", -3, 3.0), make_bar("A", -2, 2.0)),
        schemas.VENDOR_PRICES,
    )
    job_args = warehouse, create_df(spark, [], schemas.NOTICE_PAGES), vendor_df, day(0)
    run_daily_update(*job_args, stop_after="batches", run_id="daily").raise_on_failure()
    deliver(make_batch("A", 2, "full", (-4, 4.0)))
    run_daily_update(
        *job_args, stop_after="watermarks", run_id="daily"
    ).raise_on_failure()

    assert collect_sorted_rows(warehouse.watermarks.read(), "latest_date") == [
        (day(-4),)
    ]
    load((-3, 3.0), (-2, 2.0))
    assert collect_closes(warehouse) == [4, 3, 2]


def test_interleaved_deliveries_fetches_and_restarts_match_reference_model(
    spark, warehouse, deliver
):
    rng = random.Random(3)
    tickers = [f"T{i}" for i in range(60)]

    def sample_closes() -> list[tuple]:
        return [
            (offset, rng.random())
            for offset in rng.sample(range(-9, 0), rng.randint(1, 3))
        ]

    modes = ["incr", "incr", "full"]
    feed = [
        make_batch(ticker, batch_id, rng.choice(modes), *sample_closes())
        for ticker in tickers
        for batch_id in range(6)
    ]
    reference = brute_force.ReferenceBatchStore()
    for step in "deliver reload deliver load compact deliver restart deliver".split():
        quotes = make_vendor_quotes(
            *(
                make_bar(ticker, *pair)
                for ticker in rng.sample(tickers, 20)
                for pair in sample_closes()
            )
        )
        job_args = (
            warehouse,
            create_ticker_df(spark, tickers),
            create_df(spark, quotes, schemas.VENDOR_PRICES),
        )
        match step:
            case "deliver":
                delivery = rng.sample(feed, len(feed) // 3)
                deliver([row for batch in delivery for row in batch])
                reference.deliver(delivery)
            case "load":
                prices.load_prices(*job_args, day(0))
                reference.fetch(quotes, full_load=False)
            case "reload":
                prices.reload_prices(*job_args, day(0), "named")
                reference.fetch(quotes, full_load=True)
            case "restart":
                prices.reload_prices(*job_args, day(0), "named")
            case "compact":
                warehouse.compact()
        expected_bars = reference.bars()
        assert collect_sorted_rows(warehouse.prices()) == expected_bars, step
        watermarks = collect_sorted_rows(
            warehouse.watermarks.read(), "ticker", "latest_date"
        )
        assert dict(watermarks) == dict(row[:2] for row in expected_bars), step


def test_epoch_assignment_for_hot_ticker_is_spread_across_tasks(spark):
    batch_ids_df = spark.range(20_000).selectExpr("'A' AS ticker", "id AS batch_id")
    known_epochs_df = batch_ids_df.filter("batch_id IN (6000, 12000)").withColumn(
        "epoch", F.expr("int(batch_id)")
    )
    with (
        session_settings(spark, {MAX_GROUP_ROWS: "1000"}),
        shuffle_reads(spark) as max_task_reads,
    ):
        epoch_counts = collect_sorted_rows(
            ordering.assign_batch_epochs(batch_ids_df, known_epochs_df, 99_999)
            .groupBy("epoch")
            .count()
        )
    assert epoch_counts == [(6000, 6001), (12_000, 6000), (99_999, 7999)]
    assert max(max_task_reads) < 6000


def test_repeated_fetch_is_stored_only_if_vendor_data_changed(warehouse, load):
    for _ in range(2):
        load((0, 9.0), (-2, 20.0), (-1, 30.0), full_load=True)
    midnight = datetime.datetime.combine(day(0), datetime.time())
    assert collect_sorted_rows(warehouse.raw.read(), "seq", "fetched_at") == [
        (1, midnight),
        (2, midnight),
    ]

    load((0, 9.0), (-2, 20.0), (-1, 33.0), full_load=True)
    assert warehouse.raw.read().count() == 4 and collect_closes(warehouse) == [20, 33]


def test_delivery_scans_only_landing_partitions_containing_its_batches(
    spark, warehouse
):
    def land_rows(rows: list[dict]):
        return prices.land_batches(
            warehouse, create_df(spark, rows, schemas.RAW_PRICES)
        )

    first_row, second_row = make_batch("A", 1, "incr", (-9, 1.0), (-8, None))
    for rows in (
        [first_row],
        make_batch("A", 2, "incr", (-7, 2.0)),
        make_batch("A", 3, "incr", (-6, 3.0)),
    ):
        land_rows(rows)
    landed_df = land_rows([second_row, *make_batch("A", 4, "incr", (-5, 4.0))])
    assert collect_sorted_rows(landed_df, "batch_id", "seq") == [(1, 1), (1, 2), (4, 1)]
    assert get_scanned_landing_ids(landed_df) == {1, 4}


def test_delivery_and_read_do_not_list_landing_partitions_of_other_tickers(
    spark, warehouse, monkeypatch
):
    def land_batch(batch_id: int) -> None:
        rows = make_batch(f"T{batch_id}", batch_id, "incr", (-1, float(batch_id)))
        prices.land_batches(warehouse, create_df(spark, rows, schemas.RAW_PRICES))

    def spy_glob(directory: HadoopPath, pattern: str) -> list[str]:
        paths = original_glob(directory, pattern)
        listed_paths.update(path for path in paths if "landing=" in path)
        return paths

    for batch_id in range(MAX_PATCHES + 1):
        land_batch(batch_id)
    listed_paths = set()
    original_glob = HadoopPath.glob
    monkeypatch.setattr(HadoopPath, "glob", spy_glob)
    land_batch(9)
    result_df = warehouse.raw.read("T1")
    assert collect_sorted_rows(result_df, "close") == [
        (1,)
    ] and get_scanned_landing_ids(result_df) == {2}
    assert (
        len(listed_paths) == 2 and len(warehouse.raw.index.layers()) <= 1 + MAX_PATCHES
    )


def test_stream_cleans_up_scratch_directories(
    spark, warehouse, tmp_path, all_groups_hot
):
    data_dir = write_input_file(
        tmp_path, "a", make_batch("A", 1, "incr", (-3, 1.0), (-2, None), (-1, 3.0))
    )
    scratch_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    entries_before = set(scratch_dir.iterdir())
    upsert_prices(warehouse, data_dir, day(0))
    assert set(scratch_dir.iterdir()) == entries_before
    assert collect_closes(warehouse) == [1, 1, 3]


def test_bars_unaffected_by_patch_skip_window_operator(spark):
    stored_bars = [
        make_bar(ticker, offset, 1.0) for ticker in "AB" for offset in range(-50, 0)
    ]
    history_df = merging.as_history(create_df(spark, stored_bars, schemas.PRICES))
    incremental_df = create_df(
        spark, make_batch("A", 1, "incr", (-1, 2.0), (0, 2.0)), schemas.RAW_PRICES
    )
    merged_df = merging.latest_bars(
        [history_df, materialize(merging.build_history(incremental_df))]
    )
    assert "Window" not in get_physical_plan(merged_df)
    assert merged_df.agg(F.count("*"), F.sum("close")).first() == (101, 103)
