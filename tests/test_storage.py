"""Tests for file formats, versioned tables, the raw layer and scratch directories."""

import json
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barloom import schemas
from barloom.operators.features import derive_features
from barloom.plans.master import rebuild_master
from barloom.plans.prices import land_batches, upsert_history, rewrite_history
from barloom.plans.splits import apply_actions
from barloom.queries.prices_sql import MERGED_HISTORY
from barloom.queries.splits_sql import RUN_DATE_ACTIONS, adjust_bars_sql
from barloom.session import CHECKPOINT_DIR, materialize, create_scratch_dir
from barloom.sources import master_csv, versioned
from barloom.sources.exchange_list import parse_exchange_lines
from barloom.sources.folders import HadoopPath
from barloom.sources.inputs import read_table
from barloom.sources.series import NUM_BUCKETS
from barloom.sources.vendor_files import standardize_extract
from barloom.warehouse import Warehouse
from tests.odd_tables import EXCHANGE_HEADER
from tests.support import (
    NAN,
    assert_same_rows,
    make_batch,
    day,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    session_settings,
)

NOTES_SCHEMA = "ticker STRING, note INT"


@pytest.fixture
def table(spark, tmp_path):
    seed_df = create_df(spark, [("A", 0), ("A", 0), ("B", 0)], NOTES_SCHEMA)
    file_format = versioned.parquet_format(NOTES_SCHEMA)
    return versioned.VersionedTable(
        HadoopPath(spark, tmp_path), file_format, lambda: seed_df
    )


def read_json_lines(table_dir: Path) -> list:
    files = table_dir.glob("*/*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_patch_replaces_its_tickers_without_affecting_existing_readers(spark, table):
    snapshot_df = table.read()
    table.patch(create_df(spark, [("A", 1), ("C", 1)], NOTES_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("A", 1), ("B", 0), ("C", 1)]
    assert collect_sorted_rows(snapshot_df) == [("A", 0), ("A", 0), ("B", 0)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, [("A", 1), ("B", 2)], NOTES_SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("note", F.expr("if(note = 2, raise_error('x'), 5)"))
        )
    assert collect_sorted_rows(table.read()) == [("A", 1), ("B", 2)]
    table.replace(table.read().filter("note = 2"))
    assert collect_sorted_rows(table.read()) == [("B", 2)]


def test_patches_are_compacted_without_full_rewrite(spark, table, tmp_path):
    table.replace(table.read())
    for note in range(2 * versioned.MAX_PATCHES):
        table.patch(create_df(spark, [("A", note), (f"N{note}", note)], NOTES_SCHEMA))
    expected = [("A", 7), ("B", 0), *[(f"N{note}", note) for note in range(8)]]
    assert collect_sorted_rows(table.read()) == expected
    assert len(list(tmp_path.glob("*-whole"))) == 1
    assert (
        len(list(tmp_path.iterdir())) - len(table.superseded())
        <= 1 + versioned.MAX_PATCHES
    )

    table.compact()
    assert collect_sorted_rows(table.read()) == expected
    assert len(list(tmp_path.iterdir())) - len(table.superseded()) == 1


def test_compacting_small_patches_does_not_rewrite_large_patch(spark, table, tmp_path):
    table.patch(spark.range(50_000).selectExpr("string(id) AS ticker", "0 AS note"))
    for note in range(versioned.MAX_PATCHES + 1):
        table.patch(create_df(spark, [("7", note)], NOTES_SCHEMA))
    assert table.superseded() and f"{tmp_path}/00000001-patch" not in table.superseded()
    assert collect_sorted_rows(table.read(["7", "8"])) == [
        ("7", versioned.MAX_PATCHES),
        ("8", 0),
    ]


def test_read_lists_only_active_shelf_directories(spark, table, tmp_path, monkeypatch):
    def spy_glob(directory: HadoopPath, pattern: str) -> list[str]:
        patterns.add(pattern)
        return original_glob(directory, pattern)

    for note in range(16):
        if (
            note == 4
        ):  # A table may have more than SHELF_SIZE top-level version directories
            monkeypatch.setattr(versioned, "SHELF_SIZE", 2)
        table.patch(
            create_df(spark, [("A", note), (f"N{note:02d}", note)], NOTES_SCHEMA)
        )
    patterns, original_glob = set(), HadoopPath.glob
    monkeypatch.setattr(HadoopPath, "glob", spy_glob)

    assert collect_sorted_rows(table.read()) == [
        ("A", 15),
        ("B", 0),
        *[(f"N{x:02d}", x) for x in range(16)],
    ]
    n_listed = sum("shelf/" in pattern for pattern in patterns)
    assert (
        0 < n_listed <= versioned.MAX_PATCHES < len(list(tmp_path.glob("*-shelf"))) / 2
    )
    assert table.version() - len(table.superseded()) <= versioned.MAX_PATCHES


def test_derives_features_from_bucketed_prices_without_shuffle(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "it's here", odd_dir)
    raw_df = read_table(spark, odd_dir, "raw_prices")
    with session_settings(
        spark, {NUM_BUCKETS: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        rewrite_history(warehouse, raw_df.filter("batch_id % 2 = 0"))
        upsert_history(warehouse, raw_df.filter("batch_id % 2 != 0"))
        apply_actions(warehouse, read_table(spark, odd_dir, "notice_pages"), day(0))
        assert "Exchange" not in get_physical_plan(
            derive_features(warehouse.adjusted_prices())
        )
        expected = run_sql(adjust_bars_sql(MERGED_HISTORY, RUN_DATE_ACTIONS), odd_dir)
        assert_same_rows(warehouse.adjusted_prices().drop("is_adjusted"), expected)
    assert not spark.catalog.listTables()

    with session_settings(spark, {NUM_BUCKETS: "3"}):
        upsert_history(warehouse, raw_df)
    assert_same_rows(warehouse.adjusted_prices().drop("is_adjusted"), expected)


def test_union_of_bucketed_tables_groups_correctly_by_ticker(spark, tmp_path):
    table = Warehouse(spark, tmp_path).equity_curves
    df = create_df(
        spark, [(ticker, day(0)) for ticker in "ABCD"], schemas.EQUITY_CURVES
    )
    with session_settings(spark, {NUM_BUCKETS: "8"}):
        union_df = table.replace(df).union(table.replace(table.read()))
    assert collect_sorted_rows(union_df.groupBy("ticker").count()) == [
        (ticker, 2) for ticker in "ABCD"
    ]


def test_raw_layer_deduplicates_rows_and_partitions_by_mode(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    full_batch = make_batch("0123", 1, "full", (0, 1), (1, 2))
    incremental_batch = make_batch("0123", 2, "incr", (2, 3))
    assert land_batches(warehouse, create_df(spark, [], schemas.RAW_PRICES)).isEmpty()
    assert warehouse.raw.read().isEmpty() and not list(tmp_path.rglob("*.parquet"))

    deliveries = [
        (full_batch[:1] * 2, 1, 1),
        (full_batch[1:] + incremental_batch, 3, 3),
        (incremental_batch, 1, 3),
        ([], 0, 3),
    ]
    for rows, n_in_batches, n_stored in deliveries:
        landed_df = land_batches(warehouse, create_df(spark, rows, schemas.RAW_PRICES))
        assert (landed_df.count(), warehouse.raw.read().count()) == (
            n_in_batches,
            n_stored,
        )
    incremental_df = warehouse.raw.read("0123", "incr")
    assert collect_sorted_rows(incremental_df, "ticker", "close") == [("0123", 3)]
    assert "PartitionFilters: []" not in get_physical_plan(incremental_df)
    assert warehouse.raw.read().count() == 3


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_reads_master_csv_with_or_without_bom(spark, tmp_path, encoding):
    path = tmp_path / "master.csv"
    assert master_csv.read_master_csv(spark, str(path)).columns == list(
        schemas.MASTER_COLUMNS
    )
    path.write_text(
        ",".join(master_csv.HEADER) + '\n2025-03-28,0123,"a,""b""",,,\n', encoding
    )
    actual = collect_sorted_rows(master_csv.read_master_csv(spark, str(path)))
    assert actual == [(day(0), "0123", 'a,"b"', None, None, None)]


def test_master_round_trips_special_characters(spark, tmp_path):
    names = [
        "",
        None,
        '"',
        '""',
        "\\",
        '\\"',
        "a\rb",
        "a\r\nb",
        "\n",
        " \t",
        "#",
        "\ufeff",
        "\0",
    ]
    rows = [(None, f"{i:02d}", name, name, None, name) for i, name in enumerate(names)]
    for n_files in (1, len(rows)):
        master_df = create_df(spark, rows, schemas.MASTER).repartition(n_files)
        assert (
            collect_sorted_rows(Warehouse(spark, tmp_path).master.replace(master_df))
            == rows
        )


def test_invalid_exchange_header_fails_before_writing(spark, tmp_path):
    headers = [
        (1, 1, EXCHANGE_HEADER),
        (2, 1, EXCHANGE_HEADER.replace("銘柄名", "name")),
    ]
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(ValueError, match="1 exchange files"):
        rebuild_master(warehouse, create_df(spark, headers, schemas.EXCHANGE_LINES))
    assert not warehouse.master.is_written()


def test_exchange_list_parser_tolerates_malformed_quotes(spark):
    # Synthetic lines, deliberately malformed.
    lines = ['1,"open', '1,a"b"c,"d"e,f', '"', "," * 30_000, "1,0123"]
    lines_df = create_df(
        spark,
        [(1, line_no, line) for line_no, line in enumerate(lines)],
        schemas.EXCHANGE_LINES,
    )
    assert ("0123",) in collect_sorted_rows(parse_exchange_lines(lines_df), "ticker")


def test_watermarks_and_reports_are_stored_as_plain_json(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.watermarks.replace(
        create_df(spark, [("0123", day(-1), day(0))], schemas.WATERMARKS)
    )
    assert read_json_lines(tmp_path / "watermarks") == [
        {"last_updated": "2025-03-28", "tickers": {"0123": "2025-03-27"}}
    ]
    warehouse.reports.replace(
        create_df(spark, [("0123", 1.5, -2.0, 3)], schemas.REPORTS)
    )
    null_metrics = ["Win Rate", "Sharpe Ratio", "Sortino Ratio", "SQN", "Calmar Ratio"]
    populated_fields = {
        "ticker": "0123",
        "Return": 1.5,
        "Max Drawdown": -2,
        "# Trades": 3,
    }
    assert read_json_lines(tmp_path / "reports") == [
        populated_fields | dict.fromkeys(null_metrics)
    ]


def test_standardize_extract_accepts_any_subset_of_bar_columns(spark):
    schema = "`ADJ CLOSE` STRING, note STRING, Low DOUBLE, Date STRING, Symbol STRING, quote_id INT"
    extract_df = create_df(
        spark, [("1.5", "x", NAN, "2025-03-28", "0123.T", 7)], schema
    )
    assert collect_sorted_rows(standardize_extract(extract_df)) == [
        (7, "0123", day(0), *[None] * 4, 1.5, None)
    ]
    with pytest.raises(ValueError, match="lacks 'date'"):
        standardize_extract(extract_df.drop("Date"))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR) in file for file in files)


def test_scratch_dir_does_not_fall_back_to_local_path_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda context: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_dir(spark)
