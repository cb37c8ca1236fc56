"""Tests for streaming jobs with incremental, duplicate and out-of-order input and crashes."""

import random
from functools import partial
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from barloom.operators.adjustment import build_factor_intervals
from barloom.queries import listings_sql, prices_sql, splits_sql, streams_sql
from barloom.queries.context import FIRST_MISSED_DAY
from barloom.sources.inputs import stream_table
from barloom.streaming import monitoring, signals, upserts
from barloom.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    TABLE_SCHEMAS,
    create_arrow_table,
    assert_same_rows,
    day,
    run_sql,
)


@pytest.fixture
def deliver(spark, odd_dir, tmp_path):
    """Return a function that writes an edge-case table as three files, running a job after each.

    The third file repeats the rows of the first. Before the last run, the previous micro-batch's
    checkpoint commit is deleted to simulate a crash.
    """

    def run(table_name: str, job, is_ordered: bool = False):
        rows = make_edge_case_tables()[table_name]
        random.Random(1).shuffle(rows)
        if is_ordered:
            rows.sort(key=itemgetter("date"))
        bounds = len(rows) // 2, len(rows) * 9 // 10
        first = rows[: bounds[0]]
        second = rows[bounds[0] : bounds[1]]
        third = rows[bounds[1] :]

        landing_dir = tmp_path / "landing" / f"{table_name}.parquet"
        landing_dir.mkdir(parents=True)
        for i, chunk in enumerate([first, second, first + third]):
            pq.write_table(
                create_arrow_table(chunk[::-1], TABLE_SCHEMAS[table_name]),
                landing_dir / f"{i}.parquet",
            )
            if i == 2:
                commits = list(tmp_path.glob("state/checkpoints/*/commits/*1*"))
                assert commits
                for commit in commits:
                    commit.unlink()
            warehouse = Warehouse(spark, tmp_path / "state", odd_dir)
            result = job(
                warehouse, stream_table(spark, str(landing_dir.parent), table_name)
            )
        return result

    return run


def test_upsert_prices_updates_history_and_watermarks(
    spark, deliver, odd_dir, tmp_path
):
    def job(warehouse, _batches):
        return upserts.upsert_prices(warehouse, f"{tmp_path}/landing", day(0))

    assert_same_rows(
        deliver("raw_prices", job), run_sql(prices_sql.MERGED_HISTORY, odd_dir)
    )
    expected_watermarks = run_sql(prices_sql.REWOUND_WATERMARKS, odd_dir)
    assert_same_rows(
        Warehouse(spark, tmp_path / "state", odd_dir).watermarks.read(),
        expected_watermarks,
    )


def test_upsert_actions_updates_log_and_split_factors(
    spark, deliver, odd_dir, tmp_path
):
    action_log_df = deliver(
        "notice_pages", partial(upserts.upsert_actions, due_by=day(0))
    )
    expected = run_sql(splits_sql.FACTOR_INTERVALS, odd_dir)
    assert_same_rows(build_factor_intervals(action_log_df, day(0)), expected)
    assert_same_rows(
        Warehouse(spark, tmp_path / "state").split_factors.read(), expected
    )


def test_upsert_listings_applies_future_dated_changes_once_effective(
    spark, deliver, odd_dir, tmp_path
):
    def job(warehouse, pages_df, run_date=day(-1)):
        return upserts.upsert_listings(warehouse, pages_df, FIRST_MISSED_DAY, run_date)

    assert not deliver("notice_pages", job).filter("ticker = '7002'").isEmpty()
    caught_up_stream = stream_table(spark, f"{tmp_path}/landing", "notice_pages")
    master_df = job(
        Warehouse(spark, tmp_path / "state", odd_dir), caught_up_stream, day(0)
    )
    assert_same_rows(master_df, run_sql(listings_sql.CAUGHT_UP_MASTER, odd_dir))


def test_track_indicators_matches_reference_sql(deliver, odd_dir, caplog):
    latest_df = deliver("price_history", signals.track_indicators, is_ordered=True)
    assert_same_rows(latest_df, run_sql(streams_sql.LATEST_INDICATORS, odd_dir))
    assert (
        f"Ignored {len(make_edge_case_tables()['price_history']) // 2} bars"
        in caplog.text
    )


def test_emit_orders_matches_reference_sql(deliver, odd_dir, caplog):
    orders_df = deliver("scored_bars", signals.emit_orders, is_ordered=True)
    assert_same_rows(orders_df, run_sql(streams_sql.ORDERS, odd_dir))
    assert caplog.text.count("Ignored") == 1


def test_count_loads_matches_reference_sql(deliver, odd_dir):
    counts_df = deliver("raw_prices", monitoring.count_loads)
    assert_same_rows(counts_df, run_sql(streams_sql.HOURLY_LOAD_COUNTS, odd_dir))
