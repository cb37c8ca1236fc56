"""Train one random forest per ticker in a single grouped Spark job.

A dataset is a feature table with an ``is_test`` column. Each group is one daily series, so its size
is bounded by the date range. To avoid stragglers, a long series is replicated across several shards
(the ``share`` column) that each fit a subset of its trees, and Spark sums their votes. Each task
processes its groups in batches of bounded size. Rows are sorted and trees are seeded inside the
task, so a model is independent of both partitioning and other tickers.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom import schemas
from barloom.functions.windows import date_ordered_window, full_partition_frame
from barloom.models.trees import SubForest, TrainingSeries, count_votes, grow_forests
from barloom.operators.adjustment import with_basis
from barloom.operators.features import (
    BASIS_COLUMNS,
    TARGET_COLUMN,
    input_columns,
    rebase_features,
    with_labels,
    with_price_basis,
)
from barloom.session import get_cpu_bound_task_count
from barloom.settings import N_TREES, SEED, DEFAULT_THRESHOLD, TRADING_DAYS_PER_YEAR

WALK_FORWARD_ROWS = 4 * TRADING_DAYS_PER_YEAR
WALK_FORWARD_MIN_ROWS = 60

# A series gets one additional shard for each multiple of this row count.
ROWS_PER_SHARE = 1_500

# Skip sharding when the rows per core are at least this multiple of the longest series' length.
_MIN_SERIES_PER_CORE = 10

# Approximate number of rows whose forests are fitted together in one batch.
ROWS_PER_LOT = 10_000

# A task sorts all its rows before fitting any tree. About this many fit comfortably in memory.
ROWS_PER_TASK = 250_000

# Storage dtypes of a sub-forest's two node arrays: little-endian int16 and float32.
_INPUT_TYPE, _VALUE_TYPE = "<i2", "<f4"


class _GroupBatch(NamedTuple):
    """A batch of complete groups, each stored as a contiguous slice of ``rows``."""

    rows: pa.Table
    groups: list[slice]


class Workload(NamedTuple):
    """The total row count across all series and the row count of the longest series."""

    n_rows: int
    longest: int

    def is_even(self, spark: SparkSession) -> bool:
        """Return whether the load is balanced enough to keep all cores busy without sharding."""
        n_cores = spark.sparkContext.defaultParallelism
        return self.n_rows >= _MIN_SERIES_PER_CORE * n_cores * self.longest


def compute_workload(series_df: DataFrame) -> Workload:
    """Compute the workload from one row per forest, with its dataset size in ``n_rows``."""
    n_rows, max_series_rows = series_df.agg(F.sum("n_rows"), F.max("n_rows")).first()
    return Workload(n_rows or 0, max_series_rows or 0)


def fit_and_score(
    dataset: DataFrame,
    keep: Sequence[str],
    keys: Sequence[str] = ("ticker",),
    held_out_only: bool = False,
    n_trees: int = N_TREES,
    seed: int = SEED,
    is_short: bool = False,
    workload: Workload | None = None,
) -> DataFrame:
    """Fit each series' forest and return ``keys``, ``date``, ``keep`` and ``prediction``.

    Forests are fitted and applied within the same task. A series without training rows produces no
    output. If ``is_short`` marks every series as short, or the ``workload`` is known to be
    balanced, each series gets a single shard, which avoids a shuffle to aggregate the votes.
    """
    columns = [*keys, "date", *keep]
    is_balanced = workload is not None and workload.is_even(dataset.sparkSession)
    is_unsharded = is_short or is_balanced

    def fit_and_score_batch(batch: _GroupBatch) -> pa.Table:
        score_mask = batch.rows["is_test"].to_numpy() if held_out_only else None
        votes_table = _with_votes(
            batch, columns, _fit_forest_shards(batch, n_trees, seed), score_mask
        )
        return _sum_votes(votes_table, columns) if is_balanced else votes_table

    schema = _votes_schema(dataset, columns)
    max_shards = 1 if is_unsharded else n_trees
    n_rows = workload.n_rows if workload else 0
    votes_df = _map_forest_shards(
        _pack_inputs(dataset, columns),
        keys,
        max_shards,
        fit_and_score_batch,
        schema,
        n_rows,
    )
    if is_unsharded:
        return votes_df.selectExpr(*columns, "votes / n_trees AS prediction")
    # Partition by series so the downstream trading windows can reuse the partitioning.
    grouped_votes = votes_df.repartition(*keys).groupBy(*columns)
    return grouped_votes.agg((F.sum("votes") / F.sum("n_trees")).alias("prediction"))


def fit_forests(
    dataset: DataFrame, n_trees: int = N_TREES, seed: int = SEED
) -> DataFrame:
    """Fit per-ticker forests and return one row per sub-forest, for :func:`score_with_forests`.

    Each row includes the date (``train_end``) and price basis of the last training row.
    """
    columns = ["ticker", "date", *BASIS_COLUMNS]

    def fit_batch(batch: _GroupBatch) -> pa.Table:
        fitted = list(_fit_forest_shards(batch, n_trees, seed))
        sub_forests = [sub_forest for _, sub_forest in fitted]
        node_inputs = [
            sub_forest.inputs.astype(_INPUT_TYPE).tobytes()
            for sub_forest in sub_forests
        ]
        node_values = [
            sub_forest.values.astype(_VALUE_TYPE).tobytes()
            for sub_forest in sub_forests
        ]
        dates = batch.rows["date"].to_numpy()
        last_indices = np.array(
            [group.start + dates[group].argmax() for group in batch.groups]
        )
        last_rows = batch.rows.select(columns).take(
            last_indices[[group_idx for group_idx, _ in fitted]]
        )
        metadata_columns = {name: last_rows[name] for name in columns}
        tree_columns = {
            "n_trees": pa.array(
                [sub_forest.n_trees for sub_forest in sub_forests], pa.int32()
            ),
            "node_inputs": pa.array(node_inputs, pa.binary()),
            "node_values": pa.array(node_values, pa.binary()),
        }
        return pa.table(metadata_columns | tree_columns).rename_columns(
            {"date": "train_end"}
        )

    train_df = _pack_inputs(with_price_basis(dataset.filter("NOT is_test")), columns)
    return _map_forest_shards(
        train_df, ["ticker"], n_trees, fit_batch, schemas.FOREST_MODELS
    )


def score_with_forests(
    forests_df: DataFrame, rows: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Score feature rows with stored forests. Tickers without a forest are dropped."""
    columns = ["ticker", "date", *keep]

    def score_ticker(features_table: pa.Table, forests_table: pa.Table) -> pa.Table:
        sub_forests = (
            SubForest(
                record["n_trees"],
                np.frombuffer(record["node_inputs"], _INPUT_TYPE),
                np.frombuffer(record["node_values"], _VALUE_TYPE),
            )
            for record in forests_table.to_pylist()
        )
        batch = _GroupBatch(features_table, [slice(0, len(features_table))])
        return _with_votes(
            batch, columns, ((0, sub_forest) for sub_forest in sub_forests)
        )

    cogrouped = (
        _pack_inputs(rows, columns)
        .groupBy("ticker")
        .cogroup(forests_df.groupBy("ticker"))
    )
    votes_df = cogrouped.applyInArrow(score_ticker, _votes_schema(rows, columns))
    return votes_df.selectExpr(*columns, "votes / n_trees AS prediction")


def score_after_training(
    forests_df: DataFrame, complete_df: DataFrame, factors_df: DataFrame
) -> DataFrame:
    """Score the complete feature rows dated after each stored forest's ``train_end``.

    This includes each ticker's last row, whose target is null. ``factors_df`` holds the adjustment
    factors that were applied to the rows. Features are divided by ``basis`` to restore the scale
    their forest was trained on, so a later stock split does not change any prediction.
    """
    metadata_aggs = (F.max(name).alias(name) for name in ("train_end", *BASIS_COLUMNS))
    train_ends_df = with_basis(
        forests_df.groupBy("ticker").agg(*metadata_aggs), factors_df
    )
    labelled_df = with_labels(complete_df).join(
        train_ends_df.drop(*BASIS_COLUMNS), "ticker"
    )
    rebased_df = rebase_features(labelled_df.filter("date > train_end"), F.col("basis"))
    scored_df = score_with_forests(
        forests_df, rebased_df, keep=["close", "train_end", "basis", TARGET_COLUMN]
    )
    return scored_df.withColumn("signal", F.col("prediction") > DEFAULT_THRESHOLD)


def predict_latest(complete_df: DataFrame) -> DataFrame:
    """Train on all of each ticker's labelled rows and score its latest, still unlabelled, row."""
    labelled_df = with_labels(complete_df)
    dataset = labelled_df.selectExpr(
        "*", "n_rows AS n_train", "row_no > n_rows AS is_test"
    )
    scored_df = fit_and_score(dataset, keep=["close", "n_train"], held_out_only=True)
    return scored_df.withColumn("signal", F.col("prediction") > DEFAULT_THRESHOLD)


def walk_forward(
    features_df: DataFrame,
    max_rows: int = WALK_FORWARD_ROWS,
    min_rows: int = WALK_FORWARD_MIN_ROWS,
) -> DataFrame:
    """Score each year with a forest trained on up to ``max_rows`` immediately preceding rows.

    Each row is replicated to the few yearly folds that use it, and is grouped by ticker and year.
    """
    ticker_window = date_ordered_window("ticker")
    fold_start = F.expr(f"""if(year(train_end) < own_year AND row_no > {min_rows},
               struct(own_year AS year, row_no AS start, train_end), NULL)""")
    exploded_folds = F.expr(f"""explode(filter(folds, fold ->
            fold.year = own_year OR fold.start - row_no BETWEEN 1 AND {max_rows}))""")
    dataset = (
        _pack_inputs(features_df, ["ticker", "date", "row_no"])
        .withColumns(
            {"train_end": F.lag("date").over(ticker_window), "own_year": F.year("date")}
        )
        .withColumn(
            "folds",
            F.collect_list(fold_start).over(full_partition_frame(ticker_window)),
        )
        .withColumn("fold", exploded_folds)
        .selectExpr(
            "ticker",
            "fold.year",
            "date",
            f"least(fold.start - 1, {max_rows}L) AS n_rows",
            "fold.train_end",
            "fold.year = own_year AS is_test",
            TARGET_COLUMN,
            "inputs",
        )
    )
    keep = ["n_rows", "train_end", TARGET_COLUMN]
    is_short = max_rows < ROWS_PER_SHARE
    scored_df = fit_and_score(
        dataset, keep, ["ticker", "year"], held_out_only=True, is_short=is_short
    )
    return scored_df.drop("year").withColumnRenamed("n_rows", "n_train")


def _pack_inputs(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns a task needs and pack the features into a float array. Trees only compare
    feature values, so single precision is sufficient."""
    training_columns = [
        name for name in (TARGET_COLUMN, "is_test", "n_rows") if name in rows.columns
    ]
    inputs_expr = f"array({', '.join(f'float({name})' for name in input_columns(rows))}) AS inputs"
    selected_columns = dict.fromkeys([*columns, *training_columns])
    return rows.selectExpr(
        *selected_columns, "inputs" if "inputs" in rows.columns else inputs_expr
    )


def _map_forest_shards(
    rows: DataFrame,
    keys: Sequence[str],
    max_shards: int,
    batch_fn: Callable[[_GroupBatch], pa.Table],
    schema: str,
    n_rows: int = 0,
) -> DataFrame:
    """Group rows by series and shard (``share``), and apply ``batch_fn`` to each batch of groups.

    If ``n_rows`` is known, the task count scales with it so that task size stays bounded.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_waves = ceil(n_rows / (n_cores * ROWS_PER_TASK))
    n_tasks = max(get_cpu_bound_task_count(rows.sparkSession), n_waves * n_cores)
    n_shards = F.expr(f"least(n_rows DIV {ROWS_PER_SHARE} + 1, {max_shards})")
    group_key = [*keys, "share"]

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _iter_group_batches(record_batches, group_key):
            yield from batch_fn(batch).to_batches()

    return (
        rows.withColumn("n_shares", n_shards)
        .withColumn("share", F.expr("explode(sequence(0, n_shares - 1))"))
        .repartition(n_tasks, *group_key)
        .sortWithinPartitions(*group_key)
        .mapInArrow(process_partition, schema)
    )


def _iter_group_batches(
    record_batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[_GroupBatch]:
    """Rebatch rows sorted by ``keys`` into whole groups, buffering the last until it is complete."""
    pending = []
    for record_batch in record_batches:
        for offset in range(0, len(record_batch), ROWS_PER_LOT):
            rows = pa.Table.from_batches(
                [*pending, record_batch.slice(offset, ROWS_PER_LOT)]
            )
            key_codes = [
                rows[key].combine_chunks().dictionary_encode("encode").indices
                for key in keys
            ]
            group_starts = (
                np.diff(key_codes, prepend=-1).any(axis=0).nonzero()[0].tolist()
            )
            if groups := [slice(*bounds) for bounds in pairwise(group_starts)]:
                yield _GroupBatch(rows.slice(0, group_starts[-1]), groups)
            pending = rows.slice(group_starts[-1]).to_batches()
    if pending:
        rows = pa.Table.from_batches(pending)
        yield _GroupBatch(rows, [slice(0, len(rows))])


def _votes_schema(rows: DataFrame, columns: Sequence[str]) -> str:
    dtypes = dict(rows.dtypes)
    return ", ".join(
        [*(f"{name} {dtypes[name]}" for name in columns), "votes DOUBLE, n_trees LONG"]
    )


def _sum_votes(votes_table: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Sum the votes for each distinct row, so that duplicate bars produce a single score."""
    aggregations = [("votes", "sum"), ("n_trees", "sum")]
    totals = votes_table.group_by(columns, use_threads=False).aggregate(aggregations)
    return totals.select([*columns, "votes_sum", "n_trees_sum"]).rename_columns(
        votes_table.column_names
    )


def _to_input_matrix(rows: pa.Table) -> np.ndarray:
    return rows["inputs"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _fit_forest_shards(
    batch: _GroupBatch, n_trees: int, seed: int
) -> Iterator[tuple[int, SubForest]]:
    """Fit each group's sub-forests and return them as ``(group index, sub-forest)`` pairs."""
    column_names = (TARGET_COLUMN, "date", "is_test", "share", "n_shares")
    targets, dates, is_test, shard_ids, n_shards = (
        batch.rows[name].to_numpy() for name in column_names
    )
    inputs, series = _to_input_matrix(batch.rows), []
    for group in batch.groups:
        train_idx = group.start + np.flatnonzero(~is_test[group])
        train_idx = train_idx[dates[train_idx].argsort(kind="stable")]
        shard_spec = int(shard_ids[group.start]), int(n_shards[group.start])
        series.append(
            TrainingSeries(inputs[train_idx], targets[train_idx], *shard_spec)
        )
    return grow_forests(series, n_trees, seed)


def _with_votes(
    batch: _GroupBatch,
    columns: Sequence[str],
    sub_forests: Iterable[tuple[int, SubForest]],
    score_mask: np.ndarray | None = None,
) -> pa.Table:
    """Add ``votes`` for a price rise and ``n_trees`` to each row, dropping rows no tree scored."""
    n_rows = len(batch.rows)
    votes = np.zeros(n_rows)
    n_trees = np.zeros(n_rows, np.int64)
    if n_rows:
        inputs = _to_input_matrix(batch.rows)
        for group_idx, sub_forest in sub_forests:
            row_idx = batch.groups[group_idx]
            if score_mask is not None:
                row_idx = row_idx.start + np.flatnonzero(score_mask[row_idx])
            if len(x := np.asfortranarray(inputs[row_idx])):
                votes[row_idx] += count_votes(sub_forest, x)
                n_trees[row_idx] += sub_forest.n_trees
    votes_table = batch.rows.select(columns).append_column("votes", pa.array(votes))
    return votes_table.append_column("n_trees", pa.array(n_trees)).filter(n_trees > 0)
