"""Detect which splits a vendor has already adjusted for by comparing its bars with stored bars.

Our fully adjusted close divided by the vendor's close is the residual factor still to be applied.
For an unadjusted bar, it equals the factor for the bar's own date. For a bar adjusted through some
action, it equals the factor of the later actions only. Every bar present on both sides counts as
one vote, which makes the result robust to a few outliers or corrections.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.windows import cumulative_frame
from barloom.operators.adjustment import apply_factors

# Relative tolerance for comparing factors, needed because vendors round adjusted prices.
FACTOR_TOLERANCE = 0.004


def detect_basis_dates(
    quotes: DataFrame,
    bars: DataFrame,
    factors: DataFrame,
    tolerance: float = FACTOR_TOLERANCE,
) -> DataFrame:
    """Return ``basis_date`` for each ticker whose ``quotes`` are adjusted for any of ``factors``.

    This is the action date that explains the most quotes, provided it explains more than assuming
    no adjustment does. Ties go to the earliest date. Only each date's last quote with a positive
    close is used. The stored ``bars`` may have their own basis date. An action with no matching bar
    before it gets no votes.
    """
    vendor_closes = quotes.filter("close > 0").groupBy("ticker", "date")
    vendor_closes = vendor_closes.agg(F.max_by("close", "seq").alias("served"))
    matched_bars = (
        apply_factors(bars, factors)
        .join(vendor_closes, ["ticker", "date"])
        .filter("close > 0")
    )
    residuals = matched_bars.selectExpr("ticker", "date", "close / served AS lacking")

    def matches_factor(factor: str) -> str:
        return f"date < effective_date AND abs(lacking - {factor}) <= {tolerance} * {factor}"

    is_adjusted = matches_factor("try_divide(factor, day_ratio)")
    is_unadjusted = f"{matches_factor('factor')} AND nvl(date >= from_date, true)"
    vote_counts = (
        residuals.join(factors, "ticker")
        .filter(f"{is_adjusted} OR {is_unadjusted}")
        .groupBy("ticker", "effective_date")
        .agg(
            F.expr(f"count_if({is_adjusted}) AS pro"),
            F.expr(f"count_if({is_unadjusted}) AS con"),
        )
    )
    running_window = cumulative_frame(
        Window.partitionBy("ticker").orderBy("effective_date")
    )
    scored = vote_counts.withColumn(
        "loss", F.sum("con").over(running_window) - F.col("pro")
    )
    best_date = F.min(F.struct("loss", "effective_date"))["effective_date"]
    return (
        scored.filter("loss < 0").groupBy("ticker").agg(best_date.alias("basis_date"))
    )
