"""Tests for model invariants and holdout accuracy, since models have no exact reference output."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from barloom import schemas
from barloom.models import logistic, per_ticker, pooled
from barloom.operators.features import (
    TARGET_COLUMN,
    build_complete_rows,
    derive_features,
    split_by_time,
)
from barloom.plans import research
from barloom.queries import indicators_sql, models, prices_sql, splits_sql, trading_sql
from barloom.session import materialize
from barloom.warehouse import Warehouse
from tests.brute_force import compute_roc_auc
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    create_df,
    get_physical_plan,
    generate_random_walk,
    collect_sorted_rows,
    run_sql,
)

KEY_COLUMNS = ["ticker", "date"]


def to_sorted_pandas(data, key=KEY_COLUMNS) -> pd.DataFrame:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return table.to_pandas().sort_values(key, ignore_index=True)


@pytest.fixture(scope="module")
def expected(market_dir) -> pd.DataFrame:
    """Return the market dataset computed by the reference SQL."""
    return to_sorted_pandas(run_sql(indicators_sql.DATASET, market_dir))


@pytest.fixture(scope="module")
def scored(spark, market_dir, expected) -> pd.DataFrame:
    scores_pdf = to_sorted_pandas(models.score_up_probability(spark, market_dir))
    return scores_pdf.merge(
        expected[[*KEY_COLUMNS, "is_test", TARGET_COLUMN]], how="left"
    )


@pytest.fixture(scope="module")
def prices(spark):
    """Return one history long enough to shard, three short ones, and one strictly increasing."""
    history_lengths = {"LONG": 1_700, "SHORT": 150, "ONE_ROW": 62, "NO_ROWS": 61}
    random_walk_bars = [
        row
        for ticker, n in history_lengths.items()
        for row in generate_random_walk(ticker, n, n, momentum=0.5)
    ]
    rising_bars = [
        make_bar("RISING", offset, 1_000.0 + offset) for offset in range(-90, 0)
    ]
    return create_df(spark, random_walk_bars + rising_bars, schemas.PRICES)


@pytest.fixture(scope="module")
def dataset(prices):
    return materialize(split_by_time(derive_features(prices)))


def test_forests_fit_training_set_and_beat_chance_on_holdout(scored, expected):
    trainable_pdf = expected[expected.ticker.isin(expected.ticker[~expected.is_test])]
    assert (
        scored[[*KEY_COLUMNS, "is_test"]].values.tolist()
        == trainable_pdf[[*KEY_COLUMNS, "is_test"]].values.tolist()
    )
    assert scored.prediction.between(0, 1).all()

    train_pdf = scored[~scored.is_test]
    test_pdf = scored[scored.is_test]
    correct_by_ticker = (
        (train_pdf.prediction > 0.5) == train_pdf[TARGET_COLUMN]
    ).groupby(train_pdf.ticker)
    assert correct_by_ticker.mean()[correct_by_ticker.size() >= 30].min() >= 0.9
    assert 0.54 < compute_roc_auc(test_pdf.prediction, test_pdf[TARGET_COLUMN]) < 0.85


def test_scores_are_independent_of_test_labels_other_tickers_and_partitioning(
    dataset, monkeypatch
):
    all_scores_pdf = per_ticker.fit_and_score(dataset, keep=[]).toArrow().to_pandas()
    assert set(all_scores_pdf.ticker) == {"LONG", "SHORT", "RISING"}
    assert set(all_scores_pdf.prediction[all_scores_pdf.ticker == "RISING"]) == {1}

    monkeypatch.setattr(per_ticker, "ROWS_PER_SHARE", 10**6)
    flipped_label = F.expr(f"if(is_test, 1 - {TARGET_COLUMN}, {TARGET_COLUMN})")
    single_ticker_df = (
        dataset.where("ticker = 'LONG'")
        .withColumn(TARGET_COLUMN, flipped_label)
        .repartition(5)
    )
    expected_rows = all_scores_pdf[all_scores_pdf.ticker == "LONG"].itertuples(
        index=False, name=None
    )
    assert collect_sorted_rows(
        per_ticker.fit_and_score(single_ticker_df, keep=[])
    ) == sorted(expected_rows)


def test_stored_and_freshly_trained_forests_give_same_scores(
    spark, prices, dataset, tmp_path
):
    prices.write.parquet(f"{tmp_path}/in/price_history.parquet")
    research.train_and_summarize_forests(
        Warehouse(spark, tmp_path / "out", f"{tmp_path}/in"), dataset
    )
    reopened_warehouse = Warehouse(spark, tmp_path / "out")
    assert collect_sorted_rows(reopened_warehouse.without_forest.read()) == [
        ("NO_ROWS",),
        ("ONE_ROW",),
    ]
    stored_forests_df = reopened_warehouse.forests.read()
    fresh_scores_df = per_ticker.fit_and_score(dataset, keep=[])
    assert collect_sorted_rows(
        per_ticker.score_with_forests(stored_forests_df, dataset)
    ) == collect_sorted_rows(fresh_scores_df)


def test_training_summary_is_consistent_with_scores(spark, market_dir, scored):
    sql = f"""
        SELECT ticker, count(*) AS n_train, any_value(n) - count(*) AS n_test,
               min(date) AS train_start, max(date) AS train_end, avg({TARGET_COLUMN}) AS up_share,
               100 AS n_trees, avg(((prediction > 0.5)::INT = {TARGET_COLUMN})::INT) AS train_accuracy
        FROM (SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM scored)
        WHERE NOT is_test GROUP BY ticker"""
    assert_same_rows(
        models.train_direction_models(spark, market_dir), run_sql(sql, scored=scored)
    )


def test_evaluation_metrics_are_consistent_with_scores(spark, market_dir, scored):
    actual = collect_sorted_rows(models.evaluate_direction_models(spark, market_dir))
    for row, (ticker, group) in zip(actual, scored.groupby("ticker"), strict=True):
        score = group.prediction[group.is_test]
        target = group[TARGET_COLUMN][group.is_test]
        majority_class = int(group[TARGET_COLUMN][~group.is_test].mean() > 0.5)
        predicted_up = score > 0.5
        assert row == pytest.approx(
            (
                *(ticker, len(target), target.sum(), (target == majority_class).mean()),
                *(
                    target[predicted_up].sum(),
                    (1 - target[predicted_up]).sum(),
                    (predicted_up == target).mean(),
                ),
                *(((score - target) ** 2).mean(), compute_roc_auc(score, target)),
            )
        )


def test_holdout_backtest_trades_on_test_set_scores(spark, market_dir, scored):
    sql = f"""
        FROM (SELECT ticker, count(*) AS n_test, min(date) AS test_start, max(date) AS test_end,
                     100 * (max_by(close, date) / nullif(min_by(close, date), 0) - 1)
                         AS price_change_pct
              FROM held_out GROUP BY ticker)
        LEFT JOIN ({trading_sql.metrics_sql("FROM held_out")}) USING (ticker)"""
    expected = run_sql(sql, held_out=scored[scored.is_test])
    assert_same_rows(models.holdout_backtest(spark, market_dir), expected)


def test_latest_complete_bar_is_predicted_from_all_earlier_rows(prices):
    actual = to_sorted_pandas(per_ticker.predict_latest(build_complete_rows(prices)))
    assert actual[["ticker", "date", "n_train"]].values.tolist() == [
        ["LONG", day(-18), 1_639],
        ["ONE_ROW", day(-18), 1],
        ["RISING", day(-1), 29],
        ["SHORT", day(-18), 89],
    ]
    assert actual.prediction[2] == 1
    assert actual.signal.equals(actual.prediction > 0.5)


def test_next_day_is_predicted_for_every_ticker_with_labelled_row(spark, market_dir):
    sql = f"""
        SELECT ticker, max(date) AS date, max_by(close, date) AS close, count(*) - 1 AS n_train
        FROM ({indicators_sql.COMPLETE_ROWS}) GROUP BY ALL HAVING count(*) > 1"""
    actual = models.predict_next_day(spark, market_dir).toArrow()
    assert_same_rows(
        actual.drop_columns(["prediction", "signal"]), run_sql(sql, market_dir)
    )
    assert all(
        0 <= p <= 1 and signal == (p > 0.5)
        for *_, p, signal in collect_sorted_rows(actual)
    )


def test_stored_forests_score_bars_after_training_period(spark, market_dir, scored):
    sql = f"""
        WITH complete AS ({indicators_sql.complete_rows_sql(prices_sql.MERGED_HISTORY)}),
        ends AS (SELECT ticker, max(date) AS train_end FROM scored WHERE NOT is_test GROUP BY ALL)
        SELECT ticker, date, c.close, train_end, h.date IS NULL AS is_new,
               (lead(daily_return) OVER (PARTITION BY ticker ORDER BY date) > 0)::INT AS {TARGET_COLUMN}
        FROM complete c JOIN ends USING (ticker) LEFT JOIN price_history h USING (ticker, date)
        WHERE date > train_end"""
    actual = models.score_new_bars(spark, market_dir).toArrow()
    expected = run_sql(sql, market_dir, scored=scored)
    assert_same_rows(actual.drop_columns(["prediction", "signal"]), expected)
    labelled = actual.drop_null()
    assert (
        0.53 < compute_roc_auc(labelled["prediction"], labelled[TARGET_COLUMN]) < 0.85
    )

    unchanged_bars_sql = f"""
        SELECT f.prediction AS later, s.prediction FROM found f JOIN scored s USING (ticker, date)
        ANTI JOIN ({prices_sql.MERGE_CHANGES}) m ON m.ticker = f.ticker AND m.date <= f.date"""
    prediction_pairs = run_sql(
        unchanged_bars_sql, market_dir, found=actual, scored=scored
    )
    assert len(prediction_pairs) > 100
    np.testing.assert_allclose(
        prediction_pairs["later"], prediction_pairs["prediction"]
    )


def test_scores_across_splits_match_rows_and_basis_of_final_action_log(
    spark, market_dir
):
    training_features_sql = indicators_sql.features_of(
        splits_sql.ADJUSTED_HISTORY, 1e-12
    )
    final_bars_sql = splits_sql.adjust_bars_sql(
        prices_sql.MERGED_HISTORY, splits_sql.MERGED_LOG
    )
    final_factor_sql, initial_factor_sql = (
        f"""coalesce((SELECT product(ratio) FROM ({log_sql}) a WHERE a.ticker = e.ticker
                      AND effective_date > train_end AND effective_date <= '{day(0)}'), 1)"""
        for log_sql in ("FROM final_log", "FROM first_log")
    )
    sql = f"""
        WITH first_log AS MATERIALIZED ({splits_sql.RECORDED_LOG}),
        final_log AS MATERIALIZED ({splits_sql.MERGED_LOG}),
        ends AS MATERIALIZED (
            SELECT ticker, date AS train_end FROM ({training_features_sql})
            QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC)
                = ceil(0.3 * count(*) OVER (PARTITION BY ticker)) + 1)
        SELECT ticker, date, close, train_end, basis,
               (lead(daily_return) OVER (PARTITION BY ticker ORDER BY date) > 0)::INT AS {TARGET_COLUMN}
        FROM ({indicators_sql.complete_rows_sql(final_bars_sql, 1e-12)})
        JOIN (SELECT *, {final_factor_sql} / {initial_factor_sql} AS basis FROM ends e) USING (ticker)
        WHERE date > train_end"""
    actual = models.score_across_splits(spark, market_dir).toArrow()
    assert_same_rows(
        actual.drop_columns(["prediction", "signal"]), run_sql(sql, market_dir)
    )
    assert len(set(actual["basis"].to_pylist())) > 1
    labelled = actual.drop_null()
    assert (
        0.53 < compute_roc_auc(labelled["prediction"], labelled[TARGET_COLUMN]) < 0.85
    )


def test_walk_forward_trains_only_on_earlier_years(spark, market_dir, expected):
    sql = f"""
        SELECT a.ticker, a.date, least(count(*), 1008) AS n_train, max(b.date) AS train_end,
               a.{TARGET_COLUMN}
        FROM rows a JOIN rows b ON b.ticker = a.ticker AND year(b.date) < year(a.date)
        GROUP BY a.ticker, a.date, a.{TARGET_COLUMN} HAVING count(*) >= 60"""
    actual = models.walk_forward_scores(spark, market_dir).toArrow()
    assert_same_rows(actual.drop_columns("prediction"), run_sql(sql, rows=expected))
    assert 0.53 < compute_roc_auc(actual["prediction"], actual[TARGET_COLUMN]) < 0.85


def test_walk_forward_score_depends_only_on_previous_four_years(dataset):
    features_df = dataset.where("ticker = 'LONG'").drop("is_test")
    first_test_row_no = (
        features_df.where("year(date) = 2024").agg(F.min("row_no")).first()[0]
    )
    fold_df = features_df.where(
        f"row_no >= {first_test_row_no} - 1008 AND year(date) <= 2024"
    )
    fold_scores_df = per_ticker.fit_and_score(
        fold_df.withColumn("is_test", F.col("row_no") >= first_test_row_no),
        keep=[],
        held_out_only=True,
    )
    walk_forward_df = per_ticker.walk_forward(features_df).where("year(date) = 2024")
    assert first_test_row_no > 1_100
    assert collect_sorted_rows(
        walk_forward_df, *fold_scores_df.columns
    ) == collect_sorted_rows(fold_scores_df)


def test_walk_forward_shuffles_bars_and_folds_but_not_votes(prices):
    assert (
        get_physical_plan(per_ticker.walk_forward(derive_features(prices))).count(
            "Exchange"
        )
        == 2
    )


def test_pooled_forest_scores_every_row_and_beats_chance(spark, market_dir, expected):
    actual = to_sorted_pandas(models.pooled_direction_model(spark, market_dir))
    pd.testing.assert_frame_equal(
        actual.iloc[:, :4], expected[[*KEY_COLUMNS, "is_test", TARGET_COLUMN]]
    )
    test_pdf = actual[actual.is_test]
    assert actual.prediction.between(0, 1).all()
    assert 0.66 < compute_roc_auc(test_pdf.prediction, test_pdf[TARGET_COLUMN]) < 0.85


def test_pooled_forest_is_independent_of_row_order_and_parallelism(
    dataset, monkeypatch
):
    scores = []
    for n_cores, train_df in [(4, dataset), (7, dataset.repartition(3))]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        scores.append(
            collect_sorted_rows(
                pooled.score_with_model(
                    pooled.fit_forest(train_df, max_depth=2), dataset
                )
            )
        )
    assert scores[0] == scores[1]


def test_pooled_forest_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(pooled.Pipeline, "fit", lambda _, df: df)
    columns = (
        "string(id % 5000) AS ticker",
        "id AS date",
        "0D AS ma_5d",
        f"0 AS {TARGET_COLUMN}",
    )
    for n_rows, n_partitions in [(5_000, 16), (3_000_000, 24)]:
        partitioned_df = pooled.fit_forest(spark.range(n_rows).selectExpr(*columns))
        partition_sizes = [
            size
            for _, size in partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        assert (len(partition_sizes), sum(partition_sizes)) == (n_partitions, n_rows)


def test_saved_single_class_pooled_forest_scores_unseen_tickers(dataset, tmp_path):
    single_class_df = dataset.where("ticker = 'SHORT'").withColumn(
        TARGET_COLUMN, F.lit(0)
    )
    research.train_pooled_forest(single_class_df, f"{tmp_path}/model")
    scores_df = pooled.score_with_model(
        PipelineModel.load(f"{tmp_path}/model"), dataset
    )
    assert collect_sorted_rows(scores_df.where("ticker = 'ONE_ROW'"), "prediction") == [
        (0,)
    ]


def estimate_distance_from_optimum(
    weights_pdf: pd.DataFrame, train_pdf: pd.DataFrame
) -> float:
    """Return the regularized loss's gradient norm divided by the L2 penalty's minimum curvature."""
    terms = weights_pdf.set_index("term")
    inputs = train_pdf[terms.index.drop("intercept")]
    np.testing.assert_allclose(terms.input_mean[inputs.columns], inputs.mean())
    np.testing.assert_allclose(terms.input_sd[inputs.columns], inputs.std(), atol=1e-12)
    z = ((inputs - inputs.mean()) / inputs.std()).loc[:, inputs.nunique() > 1]
    margin = z @ terms.weight[z.columns] + terms.weight.intercept
    error = 1 / (1 + np.exp(-margin)) - train_pdf[TARGET_COLUMN]
    gradient = [*(z.T @ error / len(z) + 0.01 * terms.weight[z.columns]), error.mean()]
    return np.linalg.norm(gradient) / 0.01


def test_logistic_weights_converge_to_optimum(spark, market_dir, expected):
    weights_pdf = to_sorted_pandas(models.logistic_baseline(spark, market_dir), "term")
    assert len(weights_pdf) == 24
    assert (
        estimate_distance_from_optimum(weights_pdf, expected[~expected.is_test]) < 1e-3
    )


def test_logistic_fit_handles_constant_features_outliers_and_perfect_separation(spark):
    rows = [(0.1, 1e9 if n == 0 else n % 3, float(n), int(n > 25)) for n in range(30)]
    train_df = create_df(
        spark,
        rows,
        f"ma_flat DOUBLE, ma_wild DOUBLE, ma_clear DOUBLE, {TARGET_COLUMN} INT",
    )
    weights_pdf = to_sorted_pandas(logistic.fit_weights(train_df), "term")
    assert weights_pdf.set_index("term").loc[
        "ma_flat", ["input_sd", "weight"]
    ].tolist() == [0, 0]
    assert estimate_distance_from_optimum(weights_pdf, train_df.toPandas()) < 1e-3
    assert logistic.fit_weights(train_df.where(f"{TARGET_COLUMN} = 1")).isEmpty()


def test_logistic_fit_logs_non_convergence(spark, monkeypatch, caplog):
    monkeypatch.setattr(logistic, "_MAX_PASSES", 1)
    rows = [(float(n), int(n > 25)) for n in range(30)]
    logistic.fit_weights(
        create_df(spark, rows, f"ma_clear DOUBLE, {TARGET_COLUMN} INT")
    )
    assert "had not settled" in caplog.text
