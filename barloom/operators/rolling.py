"""Rolling sums and sums of squared deviations per ticker, for several periods at once.

Spark re-aggregates a sliding frame for every row. Only the shortest windows therefore use sliding
frames, and longer ones are combined from these subwindows: adding three 20-row sums is far cheaper
than adding 60 values. Unlike differencing cumulative sums, this loses no precision after an outlier.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

_SERIES_WINDOW_SQL = "PARTITION BY ticker ORDER BY date"

# Maximum number of subwindows that are combined into one longer window.
_MAX_SUBWINDOWS = 5


def with_rolling_totals(
    df: DataFrame, periods: Sequence[int], summed: Sequence[str], spread: str
) -> DataFrame:
    """For each period ``p``, add rolling totals over the last ``p`` rows, including the current one.

    Adds ``<name>_sum_<p>`` for each column in ``summed``, and ``spread_<p>``, the sum of squared
    deviations from the mean of the ``spread`` column, which must be in ``summed``. Each total is
    null unless all ``p`` of its values are non-null.
    """
    if not periods or min(periods) < 2 or len(set(periods)) < len(periods):
        raise ValueError(
            f"Periods must be distinct and at least 2 rows, not {list(periods)}"
        )
    for period in sorted(periods):
        subwindow_sizes = [
            size
            for size in periods
            if period % size == 0 and 1 < period // size <= _MAX_SUBWINDOWS
        ]
        if subwindow_sizes:
            df = _totals_from_subwindows(
                df, period, min(subwindow_sizes), summed, spread
            )
        else:
            df = _totals_from_values(df, period, summed, spread)
    return df


def _totals_from_values(
    df: DataFrame, period: int, summed: Sequence[str], spread: str
) -> DataFrame:
    over_clause = f"OVER ({_SERIES_WINDOW_SQL} ROWS {period - 1} PRECEDING)"

    def agg_if_complete(agg_func: str, name: str) -> str:
        return f"if(count({name}) {over_clause} = {period}, {agg_func}({name}) {over_clause}, NULL)"

    return df.selectExpr(
        "*",
        *[f"{agg_if_complete('sum', name)} AS {name}_sum_{period}" for name in summed],
        f"{period} * {agg_if_complete('var_pop', spread)} AS spread_{period}",
    )


def _totals_from_subwindows(
    df: DataFrame, period: int, subwindow_size: int, summed: Sequence[str], spread: str
) -> DataFrame:
    totals = [*(f"{name}_sum" for name in summed), "spread"]
    offsets = range(subwindow_size, period, subwindow_size)
    lag_exprs = [
        f"lag({total}_{subwindow_size}, {offset}) OVER ({_SERIES_WINDOW_SQL}) AS {total}_back_{offset}"
        for total in totals
        for offset in offsets
    ]
    subwindow_cols = {
        total: [
            f"{total}_{subwindow_size}",
            *(f"{total}_back_{offset}" for offset in offsets),
        ]
        for total in totals
    }
    total_exprs = {total: " + ".join(names) for total, names in subwindow_cols.items()}
    # The total sum of squares is the within-subwindow term plus the between-subwindow term.
    between_sql = " + ".join(
        f"({a} - {b}) * ({a} - {b})"
        for a, b in combinations(subwindow_cols[f"{spread}_sum"], 2)
    )
    total_exprs["spread"] += f" + ({between_sql}) / {period}"
    output_exprs = [f"{sql} AS {total}_{period}" for total, sql in total_exprs.items()]
    temp_cols = ", ".join(
        name for names in subwindow_cols.values() for name in names[1:]
    )
    return df.selectExpr("*", *lag_exprs).selectExpr(
        f"* EXCEPT ({temp_cols})", *output_exprs
    )
