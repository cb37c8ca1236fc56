"""Tests that skew-handling plans return the same rows as the default plans."""

import pytest
from pyspark.sql import functions as F

from barloom.operators import cleaning, skew
from barloom.operators.quality import count_quality_issues
from barloom.plans.backtests import run_requested_backtests
from barloom.queries import market, market_sql, prices, prices_sql, quality, quality_sql
from barloom.queries.context import RUN_DATE
from barloom.schemas import BACKTEST_REQUESTS, BAR_COLUMNS
from barloom.session import MAX_GROUP_ROWS, WINDOW_BUFFER_ROWS, get_max_group_rows
from barloom.sources.inputs import read_table
from barloom.warehouse import Warehouse
from tests.odd_tables import make_request
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    session_settings,
    shuffle_reads,
)

QUERY_SQL_PAIRS = [
    (prices.fetch_price_batches, prices_sql.FETCHED_BATCHES),
    (prices.land_raw_batches, prices_sql.BATCH_INVENTORY),
    (prices.forward_fill, prices_sql.FORWARD_FILLED),
    (prices.clean_price_batches, prices_sql.CLEANED_BATCHES),
    (prices.merge_price_history, prices_sql.MERGED_HISTORY),
    (prices.price_merge_changes, prices_sql.MERGE_CHANGES),
    (prices.full_price_reload, prices_sql.RELOADED_HISTORY),
    (prices.backfill_price_gaps, quality_sql.BACKFILLED_HISTORY),
    (quality.price_quality_counts, quality_sql.QUALITY_COUNTS),
    (market.momentum_factor_ranks, market_sql.MOMENTUM_RANKS),
]


@pytest.mark.parametrize(
    ("query", "sql"), QUERY_SQL_PAIRS, ids=[q.__name__ for q, _ in QUERY_SQL_PAIRS]
)
def test_hot_key_plans_match_reference_sql(spark, odd_dir, all_groups_hot, query, sql):
    assert_same_rows(query(spark, odd_dir), run_sql(sql, odd_dir))


def test_hot_key_filter_matches_all_rows_when_key_limit_is_exceeded(
    spark, all_groups_hot
):
    df = spark.range(6_001).selectExpr("string(id DIV 3) AS ticker")
    assert df.filter(skew.build_hot_key_filter(df, "ticker")).count() == 6_001
    assert skew.build_hot_key_filter(df.distinct(), "ticker") is None


@pytest.mark.parametrize(
    ("limit", "is_salted"), [("10MB", False), ("10", True), ("-1", True)]
)
def test_lookup_join_is_salted_only_above_broadcast_threshold(spark, limit, is_salted):
    left_df = spark.range(4).selectExpr("id", "id DIV 3 AS key")
    lookup_df = spark.range(-50, 1).selectExpr("id AS key", "id + 7 AS value")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = skew.skew_safe_left_join(
            left_df, lookup_df, ["key"], spread_by="id"
        )
        assert ("_salt" in get_physical_plan(joined_df)) == is_salted
        assert collect_sorted_rows(joined_df) == [
            (0, 0, 7),
            (0, 1, 7),
            (0, 2, 7),
            (1, 3, None),
        ]


def test_window_buffer_is_increased_only_in_barloom_sessions(spark, odd_dir, tmp_path):
    assert int(spark.conf.get(WINDOW_BUFFER_ROWS)) > get_max_group_rows(spark)
    with session_settings(spark, {WINDOW_BUFFER_ROWS: "100"}):
        spark.conf.unset(WINDOW_BUFFER_ROWS)
        conf_before = spark.conf.getAll
        read_table(spark, odd_dir, "price_history")
        Warehouse(spark, tmp_path, odd_dir).adjusted_prices()
        assert spark.conf.getAll == conf_before


def test_gap_fill_for_oversized_batch_is_spread_across_tasks(spark):
    bar_exprs = [
        f"if(id % 7000 = 5000, double(id), NULL) AS {name}" for name in BAR_COLUMNS
    ]
    raw_df = spark.range(40_000).selectExpr(
        "'A' AS ticker", "1L AS batch_id", "id AS seq", *bar_exprs
    )
    small_group_conf = {MAX_GROUP_ROWS: "1000", "spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, small_group_conf):
        by_partition = cleaning.fill_gaps(raw_df).groupBy(F.spark_partition_id())
        is_correct = F.expr("close = 5000 + 7000 * (greatest(seq - 5000, 0) DIV 7000)")
        partition_counts = [
            row.n
            for row in by_partition.agg(F.count_if(is_correct).alias("n")).collect()
        ]
    assert sum(partition_counts) == 40_000
    assert max(partition_counts) < 10_000


def test_quality_counts_for_oversized_batch_are_spread_across_tasks(spark):
    bar_exprs = [f"if(id < 7000, NULL, 1D) AS {name}" for name in BAR_COLUMNS]
    key_exprs = "'A' AS ticker", "1L AS batch_id", "id - 900 AS seq"
    raw_df = spark.range(40_000).selectExpr(
        *key_exprs, "date_from_unix_date(int(id % 50)) AS date", *bar_exprs
    )
    with session_settings(spark, {MAX_GROUP_ROWS: "1000"}), shuffle_reads(
        spark
    ) as max_task_reads:
        counts = collect_sorted_rows(
            count_quality_issues(raw_df.union(raw_df.filter("seq < 0")))
        )
    assert counts == [("A", 1, 40_000, 900, 42_000, 42_000, 0, 39_950)]
    assert 0 < max(max_task_reads) < 1_000


def test_invalid_requests_and_hot_ticker_are_spread_across_tasks(
    spark, odd_dir, tmp_path
):
    rows = [
        make_request(i, ["0123"], cash=-1.0 if i % 3 else None) for i in range(24_000)
    ]
    requests_df = create_df(spark, rows, BACKTEST_REQUESTS)
    vendor_df = read_table(spark, odd_dir, "vendor_prices")
    warehouse = Warehouse(spark, tmp_path, odd_dir)
    with shuffle_reads(spark) as max_task_reads:
        results_df = run_requested_backtests(
            warehouse, requests_df, vendor_df, RUN_DATE
        )
    assert collect_sorted_rows(results_df.groupBy("error").count()) == [
        ("bad_request", 16_000),
        (None, 8_000),
    ]
    assert 0 < max(max_task_reads) < 5_000
