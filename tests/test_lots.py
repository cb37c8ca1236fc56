"""Tests that batching ticker series within tasks does not affect models or scores."""

import pyarrow as pa
import pytest

from barloom import schemas
from barloom.models import per_ticker
from barloom.operators.features import derive_features, split_by_time
from barloom.session import materialize
from tests.support import (
    create_df,
    get_physical_plan,
    generate_random_walk,
    collect_sorted_rows,
    session_settings,
)


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_group_batches_are_bounded_and_contain_complete_groups(batch_rows, monkeypatch):
    group_sizes = {
        (None, 0): 2,
        ("A", 0): 9,
        ("A", 1): 9,
        ("B", 0): 1,
        ("C", 0): 1,
        ("D", 0): 3,
    }
    groups = [
        [{"ticker": ticker, "share": shard}] * n
        for (ticker, shard), n in group_sizes.items()
    ]
    record_batches = pa.Table.from_pylist(sum(groups, [])).to_batches(batch_rows)
    monkeypatch.setattr(per_ticker, "ROWS_PER_LOT", 4)

    group_batches = list(
        per_ticker._iter_group_batches(record_batches, ["ticker", "share"])
    )
    assert [
        batch.rows[group].to_pylist()
        for batch in group_batches
        for group in batch.groups
    ] == groups
    assert max(len(batch.rows) for batch in group_batches) < 9 + 4


def test_forests_and_scores_are_independent_of_arrow_batch_boundaries(spark):
    history_lengths = {
        "A": 150,
        "B": 62,
        "C": 90,
        "D": 63,
    }  # B has a test row but no training rows
    bars = [
        row
        for ticker, n in history_lengths.items()
        for row in generate_random_walk(ticker, n, seed=n)
    ]
    dataset = materialize(
        split_by_time(derive_features(create_df(spark, bars, schemas.PRICES)))
    )
    scores = collect_sorted_rows(per_ticker.fit_and_score(dataset, keep=["is_test"]))
    assert {ticker for ticker, *_ in scores} == {"A", "C", "D"}

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        holdout_df = per_ticker.fit_and_score(
            dataset, keep=["is_test"], held_out_only=True
        )
        assert collect_sorted_rows(holdout_df) == [row for row in scores if row[2]]
        forests_df = materialize(per_ticker.fit_forests(dataset))
    assert (
        collect_sorted_rows(
            per_ticker.score_with_forests(forests_df, dataset, keep=["is_test"])
        )
        == scores
    )


def test_balanced_workload_gives_same_scores_without_vote_aggregation(
    spark, monkeypatch
):
    bars = [
        row
        for ticker in "AB"
        for row in generate_random_walk(ticker, 150, seed=ord(ticker))
    ]
    split_df = split_by_time(derive_features(create_df(spark, bars, schemas.PRICES)))
    dataset = materialize(split_df.union(split_df.filter("row_no = n_rows")))
    monkeypatch.setattr(per_ticker, "ROWS_PER_SHARE", 40)
    small_workload = per_ticker.compute_workload(dataset.filter("row_no = 1"))
    assert small_workload == (178, 89)
    assert per_ticker.compute_workload(dataset.limit(0)) == (0, 0)

    large_workload = small_workload._replace(
        n_rows=1_000 * spark.sparkContext.defaultParallelism
    )
    sharded_df, unsharded_df = (
        per_ticker.fit_and_score(dataset, ["close"], workload=w)
        for w in (small_workload, large_workload)
    )
    assert "HashAggregate" in get_physical_plan(sharded_df)
    assert "HashAggregate" not in get_physical_plan(unsharded_df)
    assert len(scores := collect_sorted_rows(unsharded_df)) == 178
    assert scores == collect_sorted_rows(sharded_df)


@pytest.mark.parametrize("n_waves", [20, 200])
def test_task_count_scales_with_row_count(spark, n_waves):
    bars_df = create_df(spark, generate_random_walk("A", 90, seed=1), schemas.PRICES)
    n_tasks = n_waves * spark.sparkContext.defaultParallelism
    workload = per_ticker.Workload(n_tasks * per_ticker.ROWS_PER_TASK, 30)
    scores_df = per_ticker.fit_and_score(
        split_by_time(derive_features(bars_df)), [], workload=workload
    )
    assert f", {n_tasks}), REPARTITION_BY_NUM" in get_physical_plan(scores_df)
