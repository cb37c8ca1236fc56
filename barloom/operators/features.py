"""Build the feature table and derive model training and test sets from it."""

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom import schemas
from barloom.functions.numbers import nan_to_null
from barloom.functions.windows import (
    date_ordered_window,
    cumulative_frame,
    full_partition_frame,
)
from barloom.operators.adjustment import effective_basis_date
from barloom.operators.indicators import (
    indicator_columns,
    indicator_schema,
    with_indicators,
)
from barloom.settings import PERIODS, DEFAULT_TEST_SIZE, validate_test_size

TARGET_COLUMN = "next_day_up"

# Row number and count of labelled rows per ticker. Storing both allows a train/test split of the
# feature table without a shuffle.
POSITION_COLUMNS = ("row_no", "n_rows")

# Price adjustment basis: the date through which the vendor adjusted the prices, if any, and the
# factor applied since. These columns are carried over to the features when the bars have them.
BASIS_COLUMNS = ("basis_date", "factor")

# Checksum of all source bars for a ticker's features, or null if unknown.
DIGEST_COLUMN = "bars_digest"
METADATA_COLUMNS = (*POSITION_COLUMNS, *BASIS_COLUMNS, DIGEST_COLUMN)

# Column name prefixes that identify model inputs. "ma" also matches the MACD columns.
INPUT_PREFIXES = ("return", "ma", "volatility", "rsi")

# Matches price-denominated inputs. All other inputs are ratios, which stock splits do not affect.
_PRICE_INPUT_PATTERN = re.compile(r"ma_\d+d|macd.*")

# Relative tolerance for the rounding error that split adjustment introduces between equal closes.
ADJUSTMENT_TOLERANCE = 1e-12


def feature_schema(periods: Sequence[int] = PERIODS) -> str:
    """Return the DDL schema used to store the output of :func:`derive_features`."""
    label_fields = (
        f"next_day_return DOUBLE, {TARGET_COLUMN} INT, row_no INT, n_rows BIGINT"
    )
    basis_fields = "basis_date DATE, factor DOUBLE"
    return f"{schemas.PRICES}, {indicator_schema(periods)}, {label_fields}, {basis_fields}, {DIGEST_COLUMN} BIGINT"


def compute_bar_digests(adjusted_bars: DataFrame) -> DataFrame:
    """Compute ``DIGEST_COLUMN`` per ticker from the values, dates and factors of its adjusted bars."""
    # xxhash64 skips nulls, so it would otherwise miss a value moving to an adjacent null column.
    value_exprs = [f"nvl({name}, double('NaN'))" for name in schemas.BAR_COLUMNS]
    hash_args = ", ".join(["date", *value_exprs, *BASIS_COLUMNS, "is_adjusted"])
    return adjusted_bars.groupBy("ticker").agg(
        F.expr(f"bit_xor(xxhash64({hash_args})) AS {DIGEST_COLUMN}")
    )


def build_complete_rows(
    prices: DataFrame, periods: Sequence[int] = PERIODS, tolerance: float = 0.0
) -> DataFrame:
    """Add indicators to the bars and drop rows with any missing bar or indicator value.

    Closes within the relative ``tolerance`` are treated as equal. If the input has an
    ``is_adjusted`` column, tickers with an adjusted bar use ``ADJUSTMENT_TOLERANCE`` instead.
    """
    basis_columns = [name for name in BASIS_COLUMNS if name in prices.columns]
    selected_columns = [*schemas.PRICE_COLUMNS, *basis_columns]
    if "is_adjusted" in prices.columns:
        # A cumulative frame is enough because a ticker's adjusted bars are always its earliest.
        has_split = F.bool_or("is_adjusted").over(
            cumulative_frame(date_ordered_window("ticker"))
        )
        tolerance = F.when(has_split, ADJUSTMENT_TOLERANCE).otherwise(tolerance)
        selected_columns.append("is_adjusted")
    bars = nan_to_null(prices.selectExpr(*selected_columns), schemas.BAR_COLUMNS)
    value_columns = [*schemas.BAR_COLUMNS, *indicator_columns(periods)]
    # Avoid dropna: planning time for its single predicate is exponential in the computed columns.
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in value_columns)
    indicators = with_indicators(bars, periods, tolerance)
    return indicators.selectExpr(
        "ticker", "date", *value_columns, *basis_columns
    ).filter(is_complete)


def with_labels(df: DataFrame) -> DataFrame:
    """Add next-row return and direction labels (null on a ticker's last row) and position columns."""
    ticker_window = date_ordered_window("ticker")
    next_return = F.lead("daily_return").over(ticker_window)
    return df.withColumns(
        {
            "next_day_return": next_return,
            TARGET_COLUMN: (next_return > 0).cast("int"),
            "row_no": F.row_number().over(ticker_window),
            "n_rows": F.count("*").over(full_partition_frame(ticker_window)) - 1,
        }
    )


def derive_features(
    prices: DataFrame, periods: Sequence[int] = PERIODS, tolerance: float = 0.0
) -> DataFrame:
    """Return complete, labelled rows. Labelling runs last, so "next day" skips dropped rows."""
    return with_labels(build_complete_rows(prices, periods, tolerance)).filter(
        F.isnotnull(TARGET_COLUMN)
    )


def input_columns(features: DataFrame) -> list[str]:
    """Return the model input column names (23 with the default periods)."""
    return [name for name in features.columns if name.startswith(INPUT_PREFIXES)]


def select_forest_inputs(features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and the columns the forest models need, casting the inputs to float.

    The forests use single precision, so models and scores are unchanged while the stored rows
    shrink to about a third of their size.
    """
    base_columns = ("ticker", "date", TARGET_COLUMN, "is_test", *POSITION_COLUMNS)
    passthrough_columns = dict.fromkeys(
        [*(name for name in base_columns if name in features.columns), *keep]
    )
    input_exprs = (f"float({name}) AS {name}" for name in input_columns(features))
    return features.selectExpr(*passthrough_columns, *input_exprs)


def with_price_basis(features: DataFrame) -> DataFrame:
    """Populate ``BASIS_COLUMNS``, treating rows without them as unadjusted."""
    factor = F.nvl("factor", F.lit(1.0)) if "factor" in features.columns else F.lit(1.0)
    return features.withColumns(
        {"basis_date": effective_basis_date(features), "factor": factor}
    )


def rebase_features(features: DataFrame, factor: Column) -> DataFrame:
    """Undo a price adjustment by dividing the price-denominated inputs by ``factor``."""
    price_inputs = filter(_PRICE_INPUT_PATTERN.fullmatch, features.columns)
    return features.withColumns(
        {name: F.try_divide(name, factor) for name in price_inputs}
    )


def count_training_rows(n_rows: Column, test_size: float | Column) -> Column:
    """Return the training row count after holding out ``ceil(n_rows * test_size)`` rows."""
    return n_rows - F.ceil(
        n_rows * test_size * (1 - 1e-14)
    )  # Epsilon keeps 0.07 * 100 from rounding up to 8


def split_by_time(
    features: DataFrame, test_size: float = DEFAULT_TEST_SIZE
) -> DataFrame:
    """Add ``is_test``, which is true for the latest rows of each ticker."""
    validate_test_size(test_size)
    n_train = count_training_rows(F.col("n_rows"), test_size)
    return features.withColumn("is_test", F.col("row_no") > n_train)


def split_at_date(complete_rows: DataFrame, test_start: datetime.date) -> DataFrame:
    """Label complete rows and flag those on or after ``test_start`` as ``is_test``.

    Each ticker's last row is retained. ``has_test`` indicates whether the ticker has any test rows.
    """
    is_test = F.col("date") >= test_start
    has_test = F.bool_or(is_test).over(
        full_partition_frame(date_ordered_window("ticker"))
    )
    return with_labels(complete_rows).withColumns(
        {"is_test": is_test, "has_test": has_test}
    )
