"""Validation of incoming batches that could corrupt the stored history.

A full load replaces all of a ticker's bars, so a truncated one can erase years of data. A batch in
the wrong unit, or for a different stock, overwrites valid closes. Comparing with the stored bars
detects both cases while tolerating a few spikes or corrections.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import nan_to_null
from barloom.operators.merging import FULL
from barloom.operators.quality import PRICE_JUMP_RATIO
from barloom.operators.skew import skew_safe_left_join
from barloom.schemas import BATCH_KEY

TOO_SHORT = "too_short"
CONTRADICTS = "contradicts"
TOLERATED_FRACTION = 0.5


def validate_batches(
    raw_df: DataFrame, stored_df: DataFrame, tolerance: float = TOLERATED_FRACTION
) -> DataFrame:
    """Validate each batch independently against ``stored_df`` and return one row per batch.

    ``fault`` is too_short for a full load that is missing more than the ``tolerance`` fraction of
    the stored dates. Otherwise it is contradicts if more than that fraction of the compared closes
    differ by a factor of ``PRICE_JUMP_RATIO`` or more, and null for a valid batch. Closes are
    compared only if positive on both sides, using the batch's latest positive close for each date.
    """
    if not 0 <= tolerance <= 1:
        raise ValueError(
            f"The tolerated share must be between 0 and 1, not {tolerance}"
        )
    grouped_by_date = nan_to_null(raw_df, ["close"]).groupBy(*BATCH_KEY, "date")
    incoming_closes_df = grouped_by_date.agg(
        F.expr(f"bool_or(load_mode = '{FULL}') AS is_full"),
        F.expr("max_by(close, if(close > 0, seq, NULL)) AS new"),
    )
    stored_closes_df = nan_to_null(stored_df, ["close"]).selectExpr(
        "ticker", "date", "true AS is_stored", "if(close > 0, close, NULL) AS old"
    )
    batch_stats_df = (
        skew_safe_left_join(
            incoming_closes_df,
            stored_closes_df,
            ["ticker", "date"],
            spread_by="batch_id",
        )
        .groupBy(*BATCH_KEY)
        .agg(
            F.expr("bool_or(is_full) AS is_full"),
            F.expr("count(is_stored) AS n_shared"),
            F.expr("count(new, old) AS n_compared"),
            F.expr(
                f"count_if(new >= {PRICE_JUMP_RATIO} * old OR old >= {PRICE_JUMP_RATIO} * new) AS n_clashing"
            ),
        )
    )
    stored_counts_df = stored_df.groupBy("ticker").agg(F.count("*").alias("n_stored"))
    joined_df = skew_safe_left_join(
        batch_stats_df, stored_counts_df, ["ticker"], spread_by="batch_id"
    ).fillna(0, "n_stored")
    return joined_df.withColumn(
        "n_lacking", F.expr("if(is_full, n_stored - n_shared, 0)")
    ).selectExpr(
        *BATCH_KEY,
        "n_stored",
        "n_lacking",
        "n_compared",
        "n_clashing",
        f"""CASE WHEN n_lacking > {tolerance} * n_stored THEN '{TOO_SHORT}'
                 WHEN n_clashing > {tolerance} * n_compared THEN '{CONTRADICTS}' END AS fault""",
    )
