"""Tests for bucketed tables: bucket pruning, per-bucket rewrites and compaction."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom import schemas
from barloom.operators.features import DIGEST_COLUMN, derive_features
from barloom.operators.merging import as_history
from barloom.operators.selection import create_ticker_df
from barloom.plans.prices import upsert_history
from barloom.plans.research import rebuild_features, rebuild_stale_features
from barloom.plans.splits import apply_actions
from barloom.sources import versioned
from barloom.sources.folders import HadoopPath
from barloom.sources.series import NUM_BUCKETS, TimeSeriesTable
from barloom.warehouse import Warehouse
from tests.odd_tables import TODAY, make_split_page
from tests.support import (
    assert_same_rows,
    make_batch,
    day,
    create_df,
    get_physical_plan,
    generate_random_walk,
    collect_sorted_rows,
    session_settings,
    shuffle_reads,
)

NOTES_SCHEMA = "ticker STRING, note INT"
TICKERS = [f"T{number}" for number in range(40)]


@pytest.fixture
def warehouse(spark, tmp_path):
    bars = [
        row
        for seed, ticker in enumerate(TICKERS)
        for row in generate_random_walk(ticker, 70, seed)
    ]
    seeded_warehouse = Warehouse(spark, tmp_path / "it's here")
    seeded_warehouse.history.replace(as_history(create_df(spark, bars, schemas.PRICES)))
    upsert_history(
        seeded_warehouse,
        create_df(spark, make_batch("T7", 1, "incr", (-1, 5.0)), schemas.RAW_PRICES),
    )
    return seeded_warehouse


def get_input_dir_suffixes(df: DataFrame) -> list[str]:
    return sorted(file.split("/")[-2].split("-")[-1] for file in df.inputFiles())


def test_patched_history_is_scanned_once_without_shuffle(spark, warehouse):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plan = get_physical_plan(derive_features(warehouse.adjusted_prices()))
        assert plan.count("00000001-whole") == 1 and "Exchange" not in plan

        warehouse.compact()
        plan = get_physical_plan(derive_features(warehouse.adjusted_prices()))
        assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_single_ticker_read_prunes_other_buckets(spark, warehouse):
    files = Path(warehouse.history.folder.path).glob("*-whole/*.parquet")
    other_files = [
        file for file in files if "T7" not in pq.read_table(file)["ticker"].to_pylist()
    ]
    assert len(other_files) == 7
    for file in other_files:
        file.write_text("Spoilt for the test, so that opening this file fails.")
    for tickers in (["T7"], create_ticker_df(spark, ["T7"])):
        assert len(warehouse.adjusted_prices(tickers).collect()) == 71


def test_compaction_rewrites_only_patched_bucket(warehouse):
    before = collect_sorted_rows(warehouse.prices())
    warehouse.compact()
    assert get_input_dir_suffixes(warehouse.prices()) == ["part", *["whole"] * 7]
    assert collect_sorted_rows(warehouse.prices()) == before
    assert collect_sorted_rows(warehouse.prices(["T7"]), "date", "close")[-1] == (
        day(-1),
        5,
    )


def test_single_ticker_feature_rebuild_rewrites_one_bucket(warehouse):
    bars = warehouse.prices()
    rebuild_features(warehouse, bars.filter(F.col("date") < day(-1)))
    assert rebuild_features(warehouse, warehouse.prices(["T7"])).count() == 10
    features = warehouse.features.read()
    # Two new files: one for the rebuilt ticker and one for the other tickers in its bucket.
    assert get_input_dir_suffixes(features) == ["part", "part", *["whole"] * 7]
    assert_same_rows(
        features.drop("basis_date", "factor", DIGEST_COLUMN), derive_features(bars)
    )


def test_large_bucket_features_are_written_by_multiple_tasks(spark, warehouse):
    bars = warehouse.prices()
    with session_settings(spark, {"spark.barloom.sourceBytesPerTask": "2000"}):
        with shuffle_reads(spark) as max_shuffle_rows:
            features = rebuild_features(warehouse, bars)
    assert len(features.inputFiles()) > 16
    assert (
        sum(n_rows >= 9 for n_rows in max_shuffle_rows) == 1
    )  # Bars are shuffled; features are not
    assert_same_rows(
        features.drop("basis_date", "factor", DIGEST_COLUMN), derive_features(bars)
    )
    assert warehouse.features.read(["T7"]).count() == 10


def test_rebuilds_features_only_for_tickers_with_changed_bars_or_splits(
    spark, warehouse
):
    assert rebuild_stale_features(warehouse).count() == len(TICKERS)
    redelivered = make_batch("T7", 2, "incr", (-1, 5.0))
    corrected = make_batch("T8", 2, "incr", (-80, 5.0))
    truncated = make_batch("T9", 2, "full", (-1, 5.0))
    upsert_history(
        warehouse,
        create_df(spark, redelivered + corrected + truncated, schemas.RAW_PRICES),
    )
    notice = make_split_page(1, (TODAY, "T3", "1", "2"))
    apply_actions(warehouse, create_df(spark, [notice], schemas.NOTICE_PAGES), day(0))

    assert collect_sorted_rows(rebuild_stale_features(warehouse)) == [
        ("T3",),
        ("T8",),
        ("T9",),
    ]
    features = warehouse.features.read()
    version = warehouse.features.version()
    bars = warehouse.adjusted_prices(with_basis_date=True)
    assert_same_rows(
        features.drop(DIGEST_COLUMN),
        derive_features(bars).select(features.drop(DIGEST_COLUMN).columns),
    )
    assert (
        get_input_dir_suffixes(features).count("whole") >= 5
        and features.filter("ticker = 'T9'").isEmpty()
    )
    assert (
        rebuild_stale_features(warehouse).isEmpty()
        and warehouse.features.version() == version
    )

    rebuild_features(
        warehouse, warehouse.prices(["T1"]).filter(F.col("date") < day(-20))
    )
    assert collect_sorted_rows(rebuild_stale_features(warehouse)) == [("T1",)]


def test_refresh_writes_only_stale_features_unless_nearly_all_are_stale(
    spark, warehouse
):
    def upsert_and_refresh(batch_id: int, tickers: list[str]) -> DataFrame:
        rows = [
            row
            for ticker in tickers
            for row in make_batch(ticker, batch_id, "incr", (-2, batch_id))
        ]
        upsert_history(warehouse, create_df(spark, rows, schemas.RAW_PRICES))
        assert rebuild_stale_features(warehouse).count() == len(tickers)
        features = warehouse.features.read().drop(DIGEST_COLUMN)
        bars = warehouse.adjusted_prices(with_basis_date=True)
        assert_same_rows(features, derive_features(bars).select(features.columns))
        return features

    rebuild_stale_features(warehouse)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(upsert_and_refresh(2, TICKERS[:20]))
    assert "Sort" not in plan and "Exchange" not in plan
    files = Path(warehouse.features.folder.path).glob("00000002-*/*.parquet")
    written_tickers = {
        ticker for file in files for ticker in pq.read_table(file)["ticker"].to_pylist()
    }
    assert written_tickers == set(TICKERS[:20])
    assert "patch" not in get_input_dir_suffixes(upsert_and_refresh(3, TICKERS[1:]))


def test_rewriting_all_buckets_supersedes_earlier_versions(spark, tmp_path):
    table = TimeSeriesTable(HadoopPath(spark, tmp_path), NOTES_SCHEMA, order="note")
    for note, tickers in enumerate([TICKERS, ["T1"], TICKERS[1:], ["T2"]]):
        table.upsert(
            create_df(spark, [(ticker, note) for ticker in tickers], NOTES_SCHEMA)
        )
    assert table.superseded() == [
        f"{tmp_path}/00000001-whole",
        f"{tmp_path}/00000002-part",
    ]
    assert dict(collect_sorted_rows(table.read())) == dict.fromkeys(TICKERS, 2) | {
        "T0": 0,
        "T2": 3,
    }


@pytest.mark.parametrize("shelf_size", [versioned.SHELF_SIZE, 2])
def test_upserts_survive_failed_writes_version_expiry_and_rebucketing(
    spark, tmp_path, monkeypatch, shelf_size
):
    monkeypatch.setattr(versioned, "SHELF_SIZE", shelf_size)
    seed_df = create_df(spark, [("seed", 0)], NOTES_SCHEMA)
    table = TimeSeriesTable(
        HadoopPath(spark, tmp_path), NOTES_SCHEMA, lambda: seed_df, order="note"
    )
    notes = {}
    for note, tickers in enumerate([[], ["T1"], TICKERS, ["T2", "T3"], ["T2"], []]):
        table.upsert(
            create_df(spark, [(ticker, note) for ticker in tickers], NOTES_SCHEMA)
        )
        notes |= dict.fromkeys(tickers, note)
    with pytest.raises(PySparkException):
        table.upsert(
            table.read().withColumn("note", F.expr("if(note = 4, raise_error('x'), 9)"))
        )
    expected = sorted([*notes.items(), ("seed", 0)])

    assert len(table.superseded()) >= 2
    for path in table.superseded():
        shutil.rmtree(path)
    assert collect_sorted_rows(table.read()) == expected

    with session_settings(spark, {NUM_BUCKETS: "3"}):
        table.compact()
    assert (
        get_input_dir_suffixes(table.read()) == ["whole"] * 3
        and collect_sorted_rows(table.read()) == expected
    )
