"""Data quality checks and summary statistics for raw batches and stored bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import count_missing, nan_to_null
from barloom.functions.windows import (
    date_ordered_window,
    preceding_frame,
    cumulative_frame,
)
from barloom.operators.skew import compute_bucket_size, sequence_bucket
from barloom.schemas import BAR_COLUMNS, BATCH_KEY

# A close that rises or falls by at least this factor from the previous close is a price jump.
PRICE_JUMP_RATIO = 2

# The set size is bounded by the number of calendar days. Unlike a distinct count, this shuffles one
# row per group rather than one per date.
_DISTINCT_DATES_SQL = "bigint(size(collect_set(date)))"

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def count_quality_issues(raw_df: DataFrame) -> DataFrame:
    """Count duplicate rows, missing values before and after each fill, and repeated dates per ticker.

    The counts are derived without running the fills. A forward fill leaves only a column's leading
    nulls in the batch, and a backward fill then leaves only the columns that are entirely null.

    Batches can be arbitrarily large, so they are pre-aggregated by ``seq`` bucket in a single scan
    and only the bucket summaries are combined.
    """
    n_bits = len(BAR_COLUMNS)
    missing_mask = sum(
        count_missing([name]) * 2**bit for bit, name in enumerate(BAR_COLUMNS)
    )
    # Encode each row as an integer: its offset within the bucket in the high bits and the
    # missing-value bitmask in the low bits. Duplicate rows encode to the same value.
    encoded_row = F.col("seq") % compute_bucket_size(raw_df) * 2**n_bits + missing_mask
    buckets_df = raw_df.groupBy(
        *BATCH_KEY, sequence_bucket(raw_df, "seq").alias("block")
    ).agg(
        F.sort_array(F.collect_set(encoded_row)).alias("rows"),
        F.sort_array(F.collect_set("date")).alias("dates"),
        F.count("*").alias("n_landed"),
    )
    bucket_stats_df = buckets_df.selectExpr(
        "* EXCEPT (rows)",
        "size(rows) AS n_rows",
        f"aggregate(rows, 0, (n, row) -> n + bit_count(row & {2**n_bits - 1})) AS n_missing",
        *[
            f"nullif(array_position(transform(rows, row -> bit_get(row, {bit})), 0Y), 0) AS {name}"
            for bit, name in enumerate(BAR_COLUMNS)
        ],
    )
    n_before = F.sum("n_rows").over(
        preceding_frame(Window.partitionBy(*BATCH_KEY).orderBy("block"))
    )
    n_leading_nulls = [
        f"nvl(min(nvl(n_before, 0) + {name} - 1), sum(n_rows))" for name in BAR_COLUMNS
    ]
    n_empty_columns = " + ".join(f"int(count({name}) = 0)" for name in BAR_COLUMNS)
    count_exprs = {
        "n_rows": "sum(n_rows)",
        "n_copies": "sum(n_landed - n_rows)",
        "n_missing": "sum(n_missing)",
        "n_missing_after_forward": " + ".join(n_leading_nulls),
        "n_missing_after_backward": f"sum(n_rows) * ({n_empty_columns})",
        "n_repeated_dates": "sum(n_rows) - size(array_distinct(flatten(collect_set(dates))))",
    }
    return (
        bucket_stats_df.withColumn("n_before", n_before)
        .groupBy(*BATCH_KEY)
        .agg(*[F.expr(f"{sql} AS {name}") for name, sql in count_exprs.items()])
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_batches"),
            *[F.sum(name).alias(name) for name in count_exprs],
        )
    )


def summarize_batches(raw_df: DataFrame) -> DataFrame:
    """Return the size, date range and number of missing closes per batch and load mode."""
    return raw_df.groupBy(*BATCH_KEY, "load_mode").agg(
        F.count("*").alias("n_rows"),
        F.expr(_DISTINCT_DATES_SQL).alias("n_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(count_missing(["close"])).alias("n_missing_close"),
    )


def estimate_load_coverage(raw_df: DataFrame) -> DataFrame:
    """Estimate the distinct tickers, distinct bars and cumulative distinct bars per fetch date.

    HyperLogLog sketches are mergeable, so only one per task and day is shuffled, and the final
    window processes one row per day.
    """
    daily_df = raw_df.groupBy(F.col("fetched_at").cast("date").alias("fetch_date")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
        F.hll_sketch_agg(F.xxhash64("ticker", "date"), _SKETCH_BITS).alias("bars"),
    )
    cumulative_sketch = F.hll_union_agg("bars").over(
        cumulative_frame(Window.orderBy("fetch_date"))
    )
    return daily_df.select(
        "fetch_date",
        "n_rows",
        F.hll_sketch_estimate("tickers").alias("approx_tickers"),
        F.hll_sketch_estimate("bars").alias("approx_bars"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_bars_so_far"),
    )


def summarize_history(prices_df: DataFrame) -> DataFrame:
    """Return the bar count, date range, and close and volume control totals per ticker."""
    return (
        nan_to_null(prices_df, ["close", "volume"])
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("close").alias("close_sum"),
            F.sum("volume").alias("volume_sum"),
        )
    )


def find_history_gaps(prices_df: DataFrame) -> DataFrame:
    """Find gaps between a ticker's consecutive bars, counting the days when any ticker traded."""
    date_window = Window.orderBy("date")
    calendar_df = (
        prices_df.select("date")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(date_window),
                "next_day": F.lead("date").over(date_window),
            }
        )
    )
    # The calendar is safe to broadcast: it has one row per date regardless of the table size.
    bars_df = prices_df.select("ticker", "date").join(F.broadcast(calendar_df), "date")
    ticker_window = date_ordered_window("ticker")
    return bars_df.select(
        "ticker",
        F.col("date").alias("previous_date"),
        F.lead("date").over(ticker_window).alias("next_date"),
        F.col("next_day").alias("first_missing"),
        (F.lead("day_no").over(ticker_window) - F.col("day_no") - 1)
        .cast("bigint")
        .alias("n_missing"),
    ).filter("n_missing > 0")


def find_bar_anomalies(prices_df: DataFrame, action_log_df: DataFrame) -> DataFrame:
    """Return one row per bar and failed check: missing, not_positive, range or jump.

    A jump is reported only if no corporate action explains it. Actions are unioned with the bars
    and sorted before the same day's bar, so a single window finds both the previous valid close and
    the latest action.
    """
    bars_df = nan_to_null(prices_df, BAR_COLUMNS).withColumn("is_bar", F.lit(True))
    actions_df = action_log_df.selectExpr(
        "ticker", "effective_date AS date", "false AS is_bar"
    )
    preceding_window = preceding_frame(
        Window.partitionBy("ticker").orderBy("date", "is_bar")
    )
    last_value_exprs = {
        "sound_close": "if(close > 0, close, NULL)",
        "sound_date": "if(close > 0, date, NULL)",
        "action_date": "if(is_bar, NULL, date)",
    }
    timeline_df = bars_df.unionByName(actions_df, allowMissingColumns=True).withColumns(
        {
            name: F.last(F.expr(sql), True).over(preceding_window)
            for name, sql in last_value_exprs.items()
        }
    )
    anomaly_conditions = {
        "missing": " OR ".join(f"{name} IS NULL" for name in BAR_COLUMNS),
        "not_positive": "least(open, high, low, close) <= 0",
        "range": "high < greatest(open, low, close) OR low > least(open, close)",
        "jump": f"""close > 0 AND (close >= {PRICE_JUMP_RATIO} * sound_close OR {PRICE_JUMP_RATIO} * close <= sound_close)
                    AND nvl(action_date <= sound_date, true)""",
    }
    anomalies = F.array(
        [
            F.when(F.expr(condition), name)
            for name, condition in anomaly_conditions.items()
        ]
    )
    return (
        timeline_df.filter("is_bar")
        .select("ticker", "date", F.explode(anomalies).alias("problem"), "close")
        .filter("problem IS NOT NULL")
    )
