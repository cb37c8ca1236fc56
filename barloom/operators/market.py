"""Cross-sectional and multi-period analytics: resampling, factors, sectors and quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import growth_rate, nan_to_null
from barloom.functions.windows import (
    date_ordered_window,
    cumulative_frame,
    full_partition_frame,
)
from barloom.operators.skew import (
    build_hot_key_filter,
    magnitude_bucket,
    with_preceding_row_count,
)
from barloom.schemas import BAR_COLUMNS
from barloom.session import materialize

MOMENTUM_PERIOD = 60
INDEX_BASE = 100

# KLL sketch size (Karnin, Lang and Liberty, 2016). Quantile ranks are exact for groups smaller than
# this. Otherwise the rank error is under 0.04% with 99% confidence.
_SKETCH_SIZE = 8_192


def resample(
    prices: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate bars and returns by calendar week (starting Monday), month, quarter or year.

    Missing values are ignored independently in each column.
    """
    period_starts = F.create_map(
        [item for p in periods for item in (F.lit(p), F.trunc("date", p))]
    )
    bars = (
        nan_to_null(prices, BAR_COLUMNS)
        .select("*", F.explode(period_starts).alias("period", "period_start"))
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.max("date").alias("last_date"),
            F.count("*").alias("n_bars"),
            F.expr("min_by(open, nvl2(open, date, NULL)) AS open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.expr("max_by(close, nvl2(close, date, NULL)) AS close"),
            F.sum("volume").alias("volume"),
        )
    )
    previous_close = F.lag("close").over(
        Window.partitionBy("ticker", "period").orderBy("period_start")
    )
    return bars.withColumn("period_return", growth_rate("close", previous_close))


def compute_valid_returns(prices: DataFrame, period: int = 1) -> DataFrame:
    """Compute ``bar_return`` over ``period`` bars, keeping rows where both closes are positive."""
    return (
        nan_to_null(prices, ["close"])
        .withColumn("base", F.lag("close", period).over(date_ordered_window("ticker")))
        .filter("close > 0 AND base > 0")
        .select("ticker", "date", growth_rate("close", "base").alias("bar_return"))
    )


def rank_by_momentum(prices: DataFrame, period: int = MOMENTUM_PERIOD) -> DataFrame:
    """Rank tickers by descending return within each date and assign quintiles."""
    returns = compute_valid_returns(prices, period)
    if build_hot_key_filter(prices, "date") is None:
        date_window = Window.partitionBy("date").orderBy(F.desc("bar_return"))
        ranked = returns.withColumns(
            {
                "n_before": F.rank().over(date_window) - 1,
                "n_total": F.count("*").over(full_partition_frame(date_window)),
            }
        )
    else:
        losses = materialize(returns).withColumn("loss", -F.col("bar_return"))
        loss_counts = losses.groupBy("date", "loss").agg(F.count("*").alias("n"))
        loss_ranks = with_preceding_row_count(
            loss_counts, ["date"], "loss", magnitude_bucket(F.col("loss"))
        )
        ranked = losses.join(loss_ranks, ["date", "loss"])
    return ranked.selectExpr(
        "date",
        "ticker",
        f"bar_return AS return_{period}d",
        "n_before + 1L AS factor_rank",
        "n_total AS n_ranked",
        "int(5L * n_before DIV n_total) + 1 AS quintile",
    )


def compute_sector_indexes(prices: DataFrame, master: DataFrame) -> DataFrame:
    """Compute the equal-weighted daily return and index level for each ``sector17`` sector."""
    daily_stats = (
        _daily_returns_by_group(prices, master, "sector17")
        .groupBy("sector17", "date")
        .agg(
            F.count("*").alias("n_tickers"),
            F.expr("count_if(bar_return > 0) AS n_up"),
            F.avg("bar_return").alias("mean_return"),
        )
    )
    cumulative_growth = F.product(F.expr("1 + mean_return")).over(
        cumulative_frame(date_ordered_window("sector17"))
    )
    return daily_stats.withColumn("index_level", INDEX_BASE * cumulative_growth)


def estimate_return_quantiles(prices: DataFrame, master: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per market and year."""
    percentiles = (1, 5, 50, 95, 99)
    return (
        _daily_returns_by_group(prices, master, "market")
        .groupBy("market", F.year("date").alias("calendar_year"))
        .agg(
            F.count("*").alias("n_returns"),
            F.expr(_quantile_sketch_sql("bar_return", percentiles)),
        )
        .select("market", "calendar_year", "n_returns", *_quantile_columns(percentiles))
    )


def profile_columns(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of each column, grouped by ``by``.

    All columns are aggregated in one pass, and only the aggregates are unpivoted into rows.
    """
    percentiles = (1, 25, 50, 75, 99)
    profiles_sql = ", ".join(
        f"""struct('{name}' AS input_name, min({name}) AS min_value, max({name}) AS max_value,
                   {_quantile_sketch_sql(name, percentiles)})"""
        for name in columns
    )
    return (
        df.groupBy(by)
        .agg(F.count("*").alias("n_rows"), F.expr(f"array({profiles_sql}) AS profiles"))
        .select(by, "n_rows", F.inline("profiles"))
        .select(
            "input_name",
            by,
            "n_rows",
            "min_value",
            "max_value",
            *_quantile_columns(percentiles),
        )
    )


def _daily_returns_by_group(
    prices: DataFrame, master: DataFrame, group_column: str
) -> DataFrame:
    """Join daily returns to each distinct non-null ``group_column`` value of the ticker in the master."""
    ticker_groups = (
        master.select("ticker", group_column)
        .filter(F.isnotnull(group_column))
        .distinct()
    )
    return compute_valid_returns(prices).join(ticker_groups, "ticker")


def _quantile_sketch_sql(column: str, percentiles: Sequence[int]) -> str:
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketch = f"kll_sketch_agg_double({column}, {_SKETCH_SIZE})"
    return (
        f"kll_sketch_get_quantile_double({sketch}, array({probabilities})) AS quantiles"
    )


def _quantile_columns(percentiles: Sequence[int]) -> list[Column]:
    return [
        F.expr(f"quantiles[{i}] AS p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    ]
