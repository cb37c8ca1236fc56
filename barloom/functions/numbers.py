"""Numeric expressions that return null for missing or undefined values, regardless of ANSI mode."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_if_nan(value: Column | str) -> Column:
    """Replace NaN with null. Use before comparisons, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None))


def null_if_non_finite(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return F.when(F.abs(value) < float("inf"), value)


def growth_rate(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1``, or null if ``old`` is 0."""
    return F.try_divide(new, old) - 1


def growth_rate_pct(new: Column | str, old: Column | str) -> Column:
    """Return :func:`growth_rate` as a percentage."""
    return growth_rate(new, old) * 100


def nan_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Apply :func:`null_if_nan` to the given columns."""
    return df.withColumns({name: null_if_nan(name) for name in columns})


def count_missing(columns: Iterable[str]) -> Column:
    """Count the null or NaN values across the given columns in each row."""
    return F.expr(" + ".join(f"int(nanvl({name}, NULL) IS NULL)" for name in columns))
