"""Tests for split adjustment of prices."""

from pyspark.sql import functions as F

from barloom import schemas
from barloom.operators import adjustment
from barloom.plans.splits import record_notices
from barloom.sources.inputs import read_table
from barloom.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    create_df,
    collect_sorted_rows,
)


def action_log(spark, *ratios: tuple[int, float]):
    rows = [("A", day(offset), "split", ratio) for offset, ratio in ratios]
    return create_df(spark, rows, schemas.ACTION_LOG)


def test_splits_compound_and_apply_only_before_effective_date(spark):
    bars = create_df(
        spark,
        [make_bar("A", n, 100.0, volume=10.0) for n in (1, 2, 3, 4)],
        schemas.PRICES,
    )
    log = action_log(spark, (2, 0.5), (3, 0.0), (4, 0.25), (5, 0.1))
    adjusted = adjustment.adjust_prices(bars, log, as_of=day(4))
    assert collect_sorted_rows(adjusted, "close", "volume", "adj_close") == [
        (12.5, 80, 100),
        (25, 40, 100),
        (25, 40, 100),
        (100, 10, 100),
    ]


def test_detects_columns_to_adjust_by_name(spark):
    schema = (
        "code STRING, TradeDate STRING, updated STRING, `Adj. Close` DOUBLE, BID_PRICE INT, "
        "price_source STRING, Volume BIGINT, volume_rank INT"
    )
    df = create_df(spark, [("A", str(day(0)), "never", 8.0, 6, "feed", 10, 3)], schema)
    log = action_log(spark, (1, 0.5))
    adjusted = adjustment.adjust_by_column_name(df, F.col("code"), log, day(1))
    assert adjusted.columns == df.columns
    assert tuple(adjusted.first()) == ("A", str(day(0)), "never", 4, 3, "feed", 20, 3)

    no_date_df = df.drop("TradeDate", "updated")
    assert (
        adjustment.adjust_by_column_name(no_date_df, F.col("code"), log, day(1))
        is no_date_df
    )


def test_record_notices_is_idempotent(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path, odd_dir)
    pages = read_table(spark, odd_dir, "notice_pages")
    record_notices(warehouse, pages)
    initial_log = warehouse.action_log.read()
    assert set(collect_sorted_rows(record_notices(warehouse, pages), "change")) == {
        ("unchanged",)
    }
    assert_same_rows(warehouse.action_log.read(), initial_log)
    assert collect_sorted_rows(
        warehouse.rejected_notices.read(), "ratio_text", "fault"
    ) == [
        ("0:1", "bad_ratio"),
        ("1:0", "bad_ratio"),
        ("2:1", "bad_date"),
    ]
