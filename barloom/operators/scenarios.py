"""Scenario analysis on scored bars: vary thresholds, costs and rules without retraining."""

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import growth_rate
from barloom.functions.windows import date_ordered_window, full_partition_frame
from barloom.operators import trading
from barloom.operators.performance import compute_metrics
from barloom.session import get_cpu_bound_task_count
from barloom.settings import DEFAULT_CASH

THRESHOLDS = (0.4, 0.45, 0.5, 0.55, 0.6)
START_CASH = (10_000, 100_000, 1_000_000)
COMMISSIONS = (0.0005, 0.001, 0.002)

MAX_COMMISSION = 0.02
COMMISSION_PRECISION = 1e-5

TERM_COLUMNS = ("start_cash", "commission")
TERMS_PER_BUCKET = 32


def compare_rules(
    bars_df: DataFrame, label_col: str, signals: Mapping[str | float, Column]
) -> DataFrame:
    """Compute metrics per ticker and signal, with the signal's label in ``label_col``."""
    keys = ["ticker", label_col]
    holdings_df = trading.collect_holdings(
        trading.with_positions_by_rule(bars_df, label_col, signals), keys
    )
    return _compute_account_metrics(trading.with_account_params(holdings_df), keys)


def sweep_thresholds(
    scored_df: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute metrics per ticker and threshold."""
    signals = {
        float(threshold): trading.score_above(threshold) for threshold in thresholds
    }
    return compare_rules(scored_df, "threshold", signals)


def sweep_costs(
    scored_df: DataFrame,
    start_cash: Sequence[int] = START_CASH,
    commissions: Sequence[float] = COMMISSIONS,
) -> DataFrame:
    """Compute metrics per ticker for every combination of starting cash and commission.

    Positions depend on neither parameter, so they are computed only once.
    """
    param_grid = [
        F.expr(
            f"struct({int(cash)}L AS start_cash, {float(commission)}D AS commission)"
        )
        for cash, commission in dict.fromkeys(product(start_cash, commissions))
    ]
    holdings_df = trading.collect_holdings(
        trading.with_positions(scored_df, trading.score_above())
    )
    return _compute_account_metrics(
        holdings_df.select("*", F.inline(F.array(param_grid))),
        ["ticker", *TERM_COLUMNS],
    )


def backtest_on_terms(
    scored_df: DataFrame, terms_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute metrics for each distinct (series keys, start cash, commission) in ``terms_df``.

    A popular series may be requested with very many combinations. To avoid skew, these are hashed
    into buckets of similar size and the series is replicated once per bucket, so that the buckets
    can run in separate tasks.
    """
    distinct_terms_df = terms_df.select(*keys, *TERM_COLUMNS).distinct()
    bucket_counts_df = distinct_terms_df.groupBy(*keys).agg(
        F.ceil(F.count("*") / TERMS_PER_BUCKET).alias("n_lots")
    )
    buckets_df = (
        distinct_terms_df.join(bucket_counts_df, list(keys))
        .groupBy(*keys, F.pmod(F.xxhash64(*TERM_COLUMNS), "n_lots").alias("lot"))
        .agg(F.collect_list(F.struct(*TERM_COLUMNS)).alias("terms"))
    )
    positions_df = trading.with_positions(scored_df, trading.score_above(), keys)
    accounts_df = (
        trading.collect_holdings(positions_df, keys)
        .join(buckets_df, list(keys))
        .repartition(get_cpu_bound_task_count(scored_df.sparkSession), *keys, "lot")
        .select(*keys, "lot", "holdings", F.inline("terms"))
    )
    return _compute_account_metrics(accounts_df, [*keys, "lot", *TERM_COLUMNS]).drop(
        "lot"
    )


def compare_with_buy_and_hold(scored_df: DataFrame) -> DataFrame:
    """Compare the strategy's return and drawdown with a buy-and-hold benchmark."""
    signals = {"strategy": trading.score_above(), "hold": F.lit(True)}
    pivot_cols = [
        F.expr(f"max(if(rule = '{rule}', {metric}, NULL)) AS {rule}_{suffix}")
        for rule in signals
        for metric, suffix in (
            ("return_pct", "return_pct"),
            ("max_drawdown_pct", "drawdown_pct"),
        )
    ]
    return (
        compare_rules(scored_df, "rule", signals)
        .groupBy("ticker")
        .agg(*pivot_cols)
        .withColumn("excess_pct", F.expr("strategy_return_pct - hold_return_pct"))
    )


def find_break_even(scored_df: DataFrame, cash: float = DEFAULT_CASH) -> DataFrame:
    """Bracket each ticker's break-even commission by bisection.

    ``status`` is never (unprofitable at zero commission), always (profitable even at the maximum
    commission) or found. Each iteration is a fold over the ticker's trades, so the whole search
    takes one pass over the bars.
    """
    last_close = F.last("close").over(
        full_partition_frame(date_ordered_window("ticker"))
    )
    keys = ["ticker", "last_close"]
    positions_df = trading.with_positions(scored_df, trading.score_above())
    holdings_df = trading.collect_holdings(
        positions_df.withColumn("last_close", last_close), keys, False
    )

    def is_profitable(commission: Column) -> Column:
        def apply_holding(equity: Column, holding: Column) -> Column:
            return trading.equity_after_holding(
                equity, holding, commission, F.col("last_close")
            )

        return (
            F.aggregate("holdings", F.lit(float(cash)), apply_holding)
            > cash + trading.MIN_GAIN
        )

    n_iterations = math.ceil(math.log2(MAX_COMMISSION / COMMISSION_PRECISION))
    steps = [MAX_COMMISSION / 2**i for i in range(1, n_iterations + 1)]
    lower_bound = F.aggregate(
        F.lit(steps),
        F.lit(0.0),
        lambda low, step: F.when(is_profitable(low + step), low + step).otherwise(low),
    )
    status = F.when(~is_profitable(F.lit(0.0)), "never").when(
        is_profitable(F.lit(MAX_COMMISSION)), "always"
    )
    return (
        holdings_df.withColumn("status", status.otherwise("found"))
        .select(
            "ticker",
            "status",
            F.when(F.col("status") == "found", lower_bound).alias("c_low"),
        )
        .withColumn("c_high", F.round(F.col("c_low") + steps[-1], 15))
    )


def compute_calibration(scored_df: DataFrame) -> DataFrame:
    """Summarize next-bar outcomes for each prediction bin of width 0.1.

    Bins include their upper edge, consistent with a score of exactly 0.5 giving a flat position.
    """
    bin_sql = " + ".join(f"int(prediction > {tenths / 10}D)" for tenths in range(1, 10))
    return (
        trading.filter_tradable_bars(scored_df)
        .withColumn("next_close", F.lead("close").over(date_ordered_window("ticker")))
        .filter("next_close IS NOT NULL AND prediction BETWEEN 0 AND 1")
        .groupBy(F.expr(bin_sql).alias("band"))
        .agg(
            F.count("*").alias("n_bars"),
            F.avg("prediction").alias("mean_prediction"),
            F.expr("avg(int(next_close > close)) AS up_share"),
            F.avg(growth_rate("next_close", "close")).alias("mean_next_return"),
        )
    )


def _compute_account_metrics(accounts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return compute_metrics(
        trading.mark_to_market(trading.size_holdings(accounts_df), keys), keys
    )
