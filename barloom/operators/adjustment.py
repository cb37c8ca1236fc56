"""Split adjustment.

Adjusted prices are always derived from the loaded prices and the action log, never from our own
adjusted output. This makes reruns idempotent: a split cannot be applied twice.

Bars are unadjusted unless they have a ``basis_date``. In that case the vendor has adjusted them for
all actions up to and including that date, and only later actions are applied.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from barloom.functions.numbers import nan_to_null, null_if_nan
from barloom.functions.windows import cumulative_frame
from barloom.schemas import OHLC_COLUMNS

# In a table of unknown schema, a column holds prices if its name contains one of these.
PRICE_KEYWORDS = ("open", "high", "low", "close", "price", "adj")

# Number of recent intervals per ticker joined on ticker alone. Older ones are bucketed by month.
_MAX_UNBUCKETED_INTERVALS = 16


def build_factor_intervals(log: DataFrame, as_of: datetime.date) -> DataFrame:
    """Compute each ticker's adjustment ``factor`` for bars in ``[from_date, effective_date)``.

    The factor is the product of all ratios from ``effective_date`` through ``as_of``. The end is
    exclusive because that day's bar is already at the new price. A ticker's first interval has a
    null ``from_date``.
    """
    daily_ratios = (
        log.filter((F.col("effective_date") <= as_of) & (F.col("ratio") > 0))
        .groupBy("ticker", "effective_date")
        .agg(F.product("ratio").alias("day_ratio"))
    )
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("effective_date"))
    return daily_ratios.select(
        "ticker",
        "effective_date",
        F.lead("effective_date").over(newest_first).alias("from_date"),
        "day_ratio",
        F.product("day_ratio").over(cumulative_frame(newest_first)).alias("factor"),
    )


def adjust_prices(prices: DataFrame, log: DataFrame, as_of: datetime.date) -> DataFrame:
    """Multiply open, high, low and close by each bar's ``factor``, and divide volume by it.

    ``adj_close`` is already adjusted by the vendor, so it is not scaled.
    """
    bars = nan_to_null(prices, ["adj_close"])
    factor_df = _with_factor(
        bars,
        F.col("ticker"),
        effective_basis_date(bars),
        build_factor_intervals(log, as_of),
    )
    return _scale_columns(factor_df, OHLC_COLUMNS, ["volume"]).withColumnRenamed(
        "_factor", "factor"
    )


def effective_basis_date(bars: DataFrame) -> Column:
    """Return the date each bar is adjusted through: the later of ``date`` and ``basis_date``."""
    return (
        F.greatest("date", "basis_date")
        if "basis_date" in bars.columns
        else F.col("date")
    )


def apply_factors(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Adjust daily bars using the stored output of :func:`build_factor_intervals`.

    Adds ``factor``, and ``is_adjusted`` for bars that precede any action. Both sides have at most
    one row per ticker and day, so ticker is the only join key, which preserves any bucketing.
    """
    factor_df = _with_stored_factor(
        bars, effective_basis_date(bars), factors
    ).selectExpr(
        *bars.columns,
        "nvl(_factor, 1D) AS _factor",
        "_until IS NOT NULL AS is_adjusted"
    )
    return _scale_columns(factor_df, OHLC_COLUMNS, ["volume"]).withColumnRenamed(
        "_factor", "factor"
    )


def with_basis(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``basis``: the current factor for ``basis_date`` divided by the row's stored ``factor``.
    It captures rescaling from both new actions after that date and corrected ratios."""
    factor_df = _with_stored_factor(df, F.col("basis_date"), factors)
    return factor_df.selectExpr(
        *df.columns, "try_divide(nvl(_factor, 1D), factor) AS basis"
    )


def adjust_by_column_name(
    df: DataFrame, ticker: Column, log: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Adjust a table of any schema, detecting its columns by case-insensitive name matching.

    The date is the first column containing "date"; without one, nothing changes. All numeric price
    columns are scaled, ``adj_close`` included, and so is the first one containing "volume".
    """
    date_cols = [name for name in df.columns if "date" in name.lower()]
    if not date_cols:
        return df
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    volume_cols = [name for name in numeric_cols if "volume" in name.lower()][:1]
    price_cols = [
        name
        for name in numeric_cols
        if any(keyword in name.lower() for keyword in PRICE_KEYWORDS)
    ]
    date = _quoted_column(date_cols[0]).try_cast("date")
    factor_df = _with_factor(df, ticker, date, build_factor_intervals(log, as_of))
    return _scale_columns(factor_df, price_cols, volume_cols).drop("_factor")


def _with_stored_factor(df: DataFrame, date: Column, factors: DataFrame) -> DataFrame:
    ranges = factors.selectExpr(
        "ticker AS _ticker",
        "from_date AS _from",
        "effective_date AS _until",
        "factor AS _factor",
    )
    return df.join(ranges, _interval_join_condition(F.col("ticker"), date), "left")


def _interval_join_condition(ticker: Column, date: Column) -> Column:
    meets_lower_bound = F.isnull("_from") | (date >= F.col("_from"))
    return (ticker == F.col("_ticker")) & (date < F.col("_until")) & meets_lower_bound


def _with_factor(
    df: DataFrame, ticker: Column, date: Column, intervals: DataFrame
) -> DataFrame:
    """Add ``_factor`` using range joins, which avoid shuffling ``df`` as long as the log is small.

    A ticker normally has only a few intervals, which are joined on ticker alone. Any beyond the
    limit also use month as a join key, to bound the comparisons per row.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("effective_date"))
    )
    ranges = intervals.select(
        F.col("ticker").alias("_ticker"),
        F.col("from_date").alias("_from"),
        F.col("effective_date").alias("_until"),
        F.col("factor").alias("_found"),
        ((recency_rank <= _MAX_UNBUCKETED_INTERVALS) | F.isnull("from_date")).alias(
            "_plain"
        ),
    )
    months = F.expr(
        "explode(sequence(trunc(_from, 'month'), _until, INTERVAL 1 MONTH))"
    )
    monthly_ranges = ranges.filter("NOT _plain").withColumn("_month", months)

    join_condition = _interval_join_condition(ticker, date)
    return (
        df.join(ranges.filter("_plain"), join_condition, "left")
        .withColumn("_factor", F.col("_found"))
        .drop(*ranges.columns)
        .join(
            monthly_ranges,
            join_condition & (F.trunc(date, "month") == F.col("_month")),
            "left",
        )
        .withColumn("_factor", F.coalesce("_factor", "_found", F.lit(1.0)))
        .drop(*monthly_ranges.columns)
    )


def _scale_columns(
    df: DataFrame, price_cols: Sequence[str], volume_cols: Sequence[str]
) -> DataFrame:
    factor = F.col("_factor")
    scaled_cols = {
        name: null_if_nan(_quoted_column(name)) * factor for name in price_cols
    }
    scaled_cols |= {
        name: F.try_divide(null_if_nan(_quoted_column(name)), factor)
        for name in volume_cols
    }
    return df.withColumns(scaled_cols)


def _quoted_column(name: str) -> Column:
    """Return a quoted column reference, so that the name may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
