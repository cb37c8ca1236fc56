"""Evaluation metrics for per-ticker forests, from scored rows with targets and train/test split."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import growth_rate_pct
from barloom.operators.features import TARGET_COLUMN
from barloom.operators.performance import backtest
from barloom.operators.trading import score_above
from barloom.settings import DEFAULT_THRESHOLD

_PREDICTED_UP_SQL = f"prediction > {DEFAULT_THRESHOLD}D"
_IS_CORRECT_SQL = f"int(int({_PREDICTED_UP_SQL}) = {TARGET_COLUMN})"


def training_summary(scored_df: DataFrame, forests_df: DataFrame) -> DataFrame:
    """Summarise the training data, tree count and training accuracy of each ticker's forest."""
    tree_counts_df = forests_df.groupBy("ticker").agg(
        F.expr("int(sum(n_trees)) AS n_trees")
    )
    metric_exprs = {
        "n_train": "count_if(NOT is_test)",
        "n_test": "count_if(is_test)",
        "train_start": "min(date) FILTER (WHERE NOT is_test)",
        "train_end": "max(date) FILTER (WHERE NOT is_test)",
        "up_share": f"avg({TARGET_COLUMN}) FILTER (WHERE NOT is_test)",
    }
    accuracy_exprs = {
        "train_accuracy": f"avg({_IS_CORRECT_SQL}) FILTER (WHERE NOT is_test)"
    }
    summary_df = _aggregate_by_ticker(scored_df, metric_exprs | accuracy_exprs).join(
        tree_counts_df, "ticker"
    )
    return summary_df.select("ticker", *metric_exprs, "n_trees", *accuracy_exprs)


def holdout_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute per-ticker test accuracy, Brier score and AUC, plus a majority-class baseline.

    AUC uses the rank-based Mann-Whitney statistic, which avoids comparing rows pairwise.
    """
    score_window = Window.partitionBy("ticker", "is_test").orderBy("prediction")
    mean_rank = (F.rank().over(score_window) + F.count("*").over(score_window)) / 2
    n_up, n_down = (
        f"count_if(is_test AND {TARGET_COLUMN} = {label})" for label in (1, 0)
    )
    is_majority_up = f"avg({TARGET_COLUMN}) FILTER (WHERE NOT is_test) > 0.5"
    up_rank_sum = f"sum(mean_rank) FILTER (WHERE is_test AND {TARGET_COLUMN} = 1)"
    metric_exprs = {
        "n_test": "count_if(is_test)",
        "n_up": n_up,
        "baseline_accuracy": f"try_divide(if({is_majority_up}, {n_up}, {n_down}), count_if(is_test))",
        "true_up": f"count_if(is_test AND {_PREDICTED_UP_SQL} AND {TARGET_COLUMN} = 1)",
        "false_up": f"count_if(is_test AND {_PREDICTED_UP_SQL} AND {TARGET_COLUMN} = 0)",
        "accuracy": f"avg({_IS_CORRECT_SQL}) FILTER (WHERE is_test)",
        "brier": f"avg(pow(prediction - {TARGET_COLUMN}, 2)) FILTER (WHERE is_test)",
        "auc": f"try_divide({up_rank_sum} - {n_up} * ({n_up} + 1) / 2, {n_up} * {n_down})",
    }
    return _aggregate_by_ticker(
        scored_df.withColumn("mean_rank", mean_rank), metric_exprs
    )


def held_out_backtest(scored_df: DataFrame) -> DataFrame:
    """Backtest scored test rows from a flat position, with the period's price change as benchmark."""
    test_periods_df = scored_df.groupBy("ticker").agg(
        F.count("*").alias("n_test"),
        F.min("date").alias("test_start"),
        F.max("date").alias("test_end"),
        growth_rate_pct(F.max_by("close", "date"), F.min_by("close", "date")).alias(
            "price_change_pct"
        ),
    )
    return test_periods_df.join(backtest(scored_df, score_above()), "ticker", "left")


def _aggregate_by_ticker(df: DataFrame, metric_exprs: dict[str, str]) -> DataFrame:
    aggregates = [F.expr(sql).alias(name) for name, sql in metric_exprs.items()]
    return df.groupBy("ticker").agg(*aggregates)
