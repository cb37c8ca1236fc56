"""Merge raw batches into the price history.

Applying batches sequentially reduces to two rules, so no loop is needed: discard everything before
a ticker's last full load, then keep the latest remaining row for each date.

Batches are ranked as described in :mod:`barloom.operators.ordering`. Each history row stores its
batch's rank and, in ``full_load``, the rank of its ticker's last full load. This makes merges
order-independent and idempotent. A batch's ``basis_date``, if present, is carried over to its bars.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.numbers import nan_to_null
from barloom.functions.windows import top_n_per_key, full_partition_frame
from barloom.operators.cleaning import fill_gaps, fill_small_batches
from barloom.operators.ordering import MIN_EPOCH, with_default_epoch
from barloom.operators.skew import apply_by_group_size
from barloom.schemas import BAR_COLUMNS, PRICE_COLUMNS
from barloom.session import materialize, get_max_group_rows

FULL, INCREMENT = "full", "incr"

_HISTORY_COLUMNS = (*PRICE_COLUMNS, "basis_date", "epoch", "batch_id", "full_load")
_BATCH_RANK_SQL = "struct(epoch, batch_id)"
_MIN_SEQ = -(2**63)


def as_history(prices: DataFrame) -> DataFrame:
    """Convert plain bars to the history schema, ranked below every batch."""
    return nan_to_null(prices, BAR_COLUMNS).selectExpr(
        *PRICE_COLUMNS,
        "date(NULL) AS basis_date",
        f"{MIN_EPOCH} AS epoch",
        "0L AS batch_id",
        "CAST(NULL AS STRUCT<epoch INT, batch_id BIGINT>) AS full_load",
    )


def build_history(raw: DataFrame, max_ticker_rows: int | None = None) -> DataFrame:
    """Build a history from raw batches only, cleaning each batch independently.

    Pass the largest ticker's row count as ``max_ticker_rows``, if known, to avoid recounting.
    """
    return _select_winning_rows(_prepare_raw_rows(raw, max_ticker_rows))


def merge_batches(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Merge batches into the history in ascending rank order, cleaning each independently.

    A full load replaces its ticker's bars, and any other batch upserts whole rows by date.
    """
    return _select_winning_rows(
        _prepare_raw_rows(raw).unionByName(_to_merge_candidates(history))
    )


def merge_histories(histories: Sequence[DataFrame]) -> DataFrame:
    """Merge histories into one. If two contain the same batch, the later history takes precedence."""
    candidates = (
        _to_merge_candidates(history, index) for index, history in enumerate(histories)
    )
    return _select_winning_rows(reduce(DataFrame.unionByName, candidates))


def restate_history(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Build a patch for batches that may rank below the stored bars.

    ``history`` must contain all bars of the affected tickers. The patch replaces those tickers
    entirely, signalled by a non-null ``full_load``. Its default is the lowest rank, which discards
    no rows.
    """
    min_rank_sql = f"struct({MIN_EPOCH} AS epoch, 0L AS batch_id)"
    return merge_batches(
        history.withColumn("full_load", F.expr(f"nvl(full_load, {min_rank_sql})")), raw
    )


def latest_bars(histories: Sequence[DataFrame]) -> DataFrame:
    """Apply patches to a base history, scanning the base once and without sorting it.

    A patch either outranks the base or comes from :func:`restate_history`. It therefore replaces
    the stored bars on its dates, and all bars of any ticker for which it has a ``full_load``.
    """
    base, *patches = histories
    if not patches:
        return base
    merged_patches = merge_histories(patches) if len(patches) > 1 else patches[0]
    patch_coverage = merged_patches.groupBy(F.col("ticker").alias("patched")).agg(
        F.expr("bool_or(full_load IS NOT NULL) AS is_whole"),
        F.expr("min(date) AS first_date"),
        F.expr("collect_set(if(full_load IS NULL, date, NULL)) AS dates"),
    )
    is_replaced = F.expr(
        "ticker = patched AND (is_whole OR date >= first_date AND array_contains(dates, date))"
    )
    return base.join(patch_coverage, is_replaced, "left_anti").unionByName(
        merged_patches
    )


def preview_merge_changes(prices: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the bars that merging batches into plain ``prices`` would insert, update or delete."""
    candidates = _flag_winning_rows(
        _prepare_raw_rows(raw).unionByName(_to_merge_candidates(as_history(prices)))
    )
    # For each date, keep the stored bar if it was superseded, followed by the winning new bar, if any.
    affected_rows = candidates.filter(f"(epoch = {MIN_EPOCH}) != wins")
    window = _precedence_window()
    paired = affected_rows.withColumns(
        {f"old_{name}": F.lag(name).over(window) for name in ("date", *BAR_COLUMNS)}
        | {"next_date": F.lead("date").over(window)}
    )
    is_updated = " OR ".join(f"NOT old_{name} <=> {name}" for name in BAR_COLUMNS)
    changes = paired.filter("NOT next_date <=> date").selectExpr(
        "ticker",
        "date",
        f"""CASE WHEN NOT wins THEN 'deleted'
                 WHEN NOT old_date <=> date THEN 'inserted'
                 WHEN {is_updated} THEN 'updated' END AS change""",
        "CASE WHEN NOT wins THEN close WHEN old_date = date THEN old_close END AS old_close",
        "if(wins, close, NULL) AS new_close",
    )
    return changes.filter("change IS NOT NULL")


def _to_merge_candidates(history: DataFrame, seq: int = _MIN_SEQ) -> DataFrame:
    return history.selectExpr(*_HISTORY_COLUMNS, f"{seq}L AS seq")


def _prepare_raw_rows(raw: DataFrame, max_ticker_rows: int | None = None) -> DataFrame:
    """Fill gaps in raw rows and deduplicate hot tickers so that each ticker fits in one task."""
    full_load_expr = f"if(load_mode = '{FULL}', {_BATCH_RANK_SQL}, NULL) AS full_load"
    basis_expr = (
        "basis_date" if "basis_date" in raw.columns else "date(NULL) AS basis_date"
    )
    rows = with_default_epoch(raw).selectExpr(
        *PRICE_COLUMNS, basis_expr, "epoch", "batch_id", full_load_expr, "seq"
    )

    def fill_small_groups(df: DataFrame) -> DataFrame:
        return fill_small_batches(df.repartition("ticker"))

    if max_ticker_rows is not None and max_ticker_rows <= get_max_group_rows(
        raw.sparkSession
    ):
        return fill_small_groups(rows)
    return apply_by_group_size(
        rows, ["ticker"], fill_small_groups, _deduplicate_hot_tickers
    )


def _deduplicate_hot_tickers(rows: DataFrame) -> DataFrame:
    """Keep the latest row per date for hot tickers, bounding their size by the number of dates."""
    last_full_loads = materialize(
        rows.groupBy("ticker").agg(F.max("full_load").alias("full_load"))
    )
    joined = rows.drop("full_load").join(last_full_loads, "ticker")
    filled = fill_gaps(joined.filter(f"nvl({_BATCH_RANK_SQL} >= full_load, true)"))
    return top_n_per_key(
        filled, ["ticker", "date"], *map(F.desc, ("epoch", "batch_id", "seq"))
    )


def _precedence_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("date", "epoch", "batch_id", "seq")


def _flag_winning_rows(candidates: DataFrame) -> DataFrame:
    """Flag rows that survive the merge as ``wins`` and propagate each ticker's last ``full_load``."""
    window = _precedence_window()
    windowed = candidates.withColumns(
        {
            "next_date": F.lead("date").over(window),
            "full_load": F.max("full_load").over(full_partition_frame(window)),
        }
    )
    is_winner = f"NOT next_date <=> date AND nvl({_BATCH_RANK_SQL} >= full_load, true)"
    return windowed.withColumn("wins", F.expr(is_winner))


def _select_winning_rows(candidates: DataFrame) -> DataFrame:
    return _flag_winning_rows(candidates).filter("wins").selectExpr(*_HISTORY_COLUMNS)
