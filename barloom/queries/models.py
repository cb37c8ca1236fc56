"""Queries that train, score and evaluate next-day direction models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.models import evaluation, logistic, per_ticker, pooled
from barloom.operators.features import (
    ADJUSTMENT_TOLERANCE,
    TARGET_COLUMN,
    build_complete_rows,
    derive_features,
    select_forest_inputs,
    split_by_time,
)
from barloom.plans import research
from barloom.plans.prices import rewrite_history
from barloom.plans.splits import apply_pending_actions
from barloom.queries.context import RUN_DATE, create_temp_warehouse
from barloom.queries.indicators import chronological_split
from barloom.schemas import OHLC_COLUMNS
from barloom.session import materialize, create_scratch_dir
from barloom.sources.inputs import read_table, stream_table
from barloom.streaming.upserts import upsert_actions


def train_direction_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a random forest per ticker, and return a summary of each model."""
    dataset = materialize(select_forest_inputs(_build_dataset(spark, data_dir)))
    return research.train_and_summarize_forests(
        create_temp_warehouse(spark, data_dir), dataset
    )


def score_up_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's bar with the probability of a rise from its ticker's model."""
    bar_columns = [*OHLC_COLUMNS, "volume"]
    scored = per_ticker.fit_and_score(
        _build_dataset(spark, data_dir), keep=[*bar_columns, "is_test"]
    )
    return scored.select("ticker", "date", *bar_columns, "prediction", "is_test")


def evaluate_direction_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model on its holdout set against a majority-class baseline."""
    scored = per_ticker.fit_and_score(
        _build_dataset(spark, data_dir), keep=[TARGET_COLUMN, "is_test"]
    )
    return evaluation.holdout_metrics(scored)


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model on its holdout set only, so training rows can't inflate the metrics."""
    dataset = _build_dataset(spark, data_dir)
    scored = per_ticker.fit_and_score(dataset, ["open", "close"], held_out_only=True)
    return evaluation.held_out_backtest(materialize(scored))


def predict_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticker's probability of rising after its latest complete bar."""
    return per_ticker.predict_latest(
        build_complete_rows(read_table(spark, data_dir, "price_history"))
    )


def score_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw batches, then score the bars after the training period with the stored models.

    ``is_new`` flags the bars added by the merge.
    """
    warehouse = create_temp_warehouse(spark, data_dir)
    existing_bars = warehouse.prices().selectExpr("ticker", "date", "false AS is_new")
    warehouse.forests.replace(per_ticker.fit_forests(_build_dataset(spark, data_dir)))
    rewrite_history(warehouse, read_table(spark, data_dir, "raw_prices"))
    scores = research.score_bars_since_training(warehouse).join(
        existing_bars, ["ticker", "date"], "left"
    )
    return scores.fillna(True, "is_new").select(
        "ticker",
        "date",
        "close",
        "train_end",
        "is_new",
        TARGET_COLUMN,
        "prediction",
        "signal",
    )


def score_across_splits(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream in new and corrected splits, then score post-training bars with the stored models.

    The models are trained on prices adjusted for the previously recorded splits. ``basis`` is the
    factor by which those prices have been rescaled since training.
    """
    warehouse = create_temp_warehouse(spark, data_dir)
    apply_pending_actions(warehouse, run_date)
    bars = warehouse.adjusted_prices(with_basis_date=True)
    features = derive_features(bars, tolerance=ADJUSTMENT_TOLERANCE)
    research.train_and_store_forests(warehouse, split_by_time(features))
    rewrite_history(warehouse, read_table(spark, data_dir, "raw_prices"))
    upsert_actions(warehouse, stream_table(spark, data_dir, "notice_pages"), run_date)
    return research.score_bars_since_training(warehouse, ADJUSTMENT_TOLERANCE)


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample scores from models retrained yearly on the previous four years."""
    return per_ticker.walk_forward(
        derive_features(read_table(spark, data_dir, "price_history"))
    )


def pooled_direction_model(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = pooled.MAX_DEPTH,
    n_partitions: int | None = None,
) -> DataFrame:
    """Train and store one random forest on all tickers' training rows, then score every row."""
    dataset = materialize(chronological_split(spark, data_dir))
    passthrough_columns = ["is_test", TARGET_COLUMN]
    training = dataset.filter("NOT is_test")
    if training.isEmpty():
        return training.selectExpr(
            "ticker", "date", *passthrough_columns, "double(NULL) AS prediction"
        )
    model_path = f"{create_scratch_dir(spark)}/pooled_forest"
    model = research.train_pooled_forest(training, model_path, max_depth, n_partitions)
    return pooled.score_with_model(model, dataset, passthrough_columns)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a market-wide logistic regression and return its weights as feature importances."""
    training = chronological_split(spark, data_dir).filter("NOT is_test")
    return logistic.fit_weights(materialize(training))


def _build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_by_time(derive_features(read_table(spark, data_dir, "price_history")))
