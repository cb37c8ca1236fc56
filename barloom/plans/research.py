"""Jobs that build and store features and models."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from barloom.models import per_ticker, pooled
from barloom.models.evaluation import training_summary
from barloom.operators.adjustment import apply_factors
from barloom.operators.features import (
    ADJUSTMENT_TOLERANCE,
    DIGEST_COLUMN,
    TARGET_COLUMN,
    compute_bar_digests,
    build_complete_rows,
    derive_features,
)
from barloom.operators.listings import distinct_tickers
from barloom.operators.merging import merge_batches
from barloom.operators.selection import collect_tickers
from barloom.plans.prices import rewrite_history
from barloom.plans.splits import apply_pending_actions, record_notices
from barloom.session import materialize
from barloom.settings import PERIODS
from barloom.sources.versioned import VersionedTable, overlay
from barloom.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maximum ratio of unchanged to rebuilt tickers at which the table is rewritten instead of patched.
_MAX_COPY_FRACTION = 0.25


def rebuild_features(
    warehouse: Warehouse,
    prices: DataFrame,
    periods: Sequence[int] = PERIODS,
    tolerance: float = 0.0,
) -> DataFrame:
    """Replace the stored features of the tickers in ``prices``, and return the new rows.

    Nothing is written for a ticker without feature rows.
    """
    table = warehouse.features_of(periods)
    with table.deriving_from(prices) as bars:
        return table.upsert(derive_features(bars, periods, tolerance))


def rebuild_stale_features(
    warehouse: Warehouse, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Rebuild features for tickers whose adjusted bars have changed, and return those tickers.

    Changes are detected by checksum, regardless of which job loaded, corrected or adjusted the
    bars. The full history is scanned, but only stale tickers are recomputed. They are written as a
    patch unless they make up most of the table. A ticker left with too few bars has its features
    deleted. Checksums are stored in the same write as the features, so the next run recovers from
    a failed one.
    """
    table = warehouse.features_of(periods)
    stored_digests = overlay(
        [layer.filter("nvl(row_no, 1) = 1") for layer in table.layers()]
    )
    current_digests = compute_bar_digests(
        warehouse.adjusted_prices(with_basis_date=True)
    )
    stale = materialize(
        current_digests.join(stored_digests, ["ticker", DIGEST_COLUMN], "left_anti")
    )
    if tickers := collect_tickers(stale):
        n_unchanged = stored_digests.join(stale, "ticker", "left_anti").count()
        write_fn = (
            table.patch
            if n_unchanged > _MAX_COPY_FRACTION * stale.count()
            else table.upsert
        )
        with table.deriving_from(
            warehouse.adjusted_prices(tickers, with_basis_date=True)
        ) as bars:
            write_fn(stale.join(derive_features(bars, periods), "ticker", "left"))
    return stale.select("ticker")


def merge_and_rebuild(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Merge landed batches into the price table, then overwrite the whole feature table."""
    prices = rewrite_history(warehouse, batches)
    with warehouse.features.deriving_from(
        warehouse.adjusted_prices(with_basis_date=True)
    ) as bars:
        features = warehouse.features.replace(derive_features(bars))
    _report_dropped_tickers(prices, features, warehouse.without_features, "feature row")
    return features


def rebuild_adjusted_features(
    warehouse: Warehouse, batches: DataFrame, pages: DataFrame, run_date: datetime.date
) -> DataFrame:
    """Record and apply all due splits, then rebuild the feature table from the merged prices."""
    record_notices(warehouse, pages)
    apply_pending_actions(warehouse, run_date)
    merged = merge_batches(
        warehouse.history.read(), warehouse.raw.rank(batches, is_trial=True)
    )
    adjusted = apply_factors(merged, warehouse.split_factors.read()).drop("is_adjusted")
    with warehouse.features.deriving_from(adjusted) as bars:
        return warehouse.features.replace(
            derive_features(bars, tolerance=ADJUSTMENT_TOLERANCE)
        )


def train_and_store_forests(warehouse: Warehouse, dataset: DataFrame) -> DataFrame:
    """Train one forest per ticker and store it with the price adjustment basis of ``dataset``."""
    forests = warehouse.forests.replace(per_ticker.fit_forests(dataset))
    _report_dropped_tickers(
        warehouse.priced_tickers(), forests, warehouse.without_forest, "forest"
    )
    return forests


def train_and_summarize_forests(warehouse: Warehouse, dataset: DataFrame) -> DataFrame:
    """Train and store one forest per ticker, then evaluate the stored models on ``dataset``."""
    forests = train_and_store_forests(warehouse, dataset)
    scored = per_ticker.score_with_forests(
        forests, dataset, keep=[TARGET_COLUMN, "is_test"]
    )
    return training_summary(scored, forests)


def score_bars_since_training(
    warehouse: Warehouse, tolerance: float = 0.0
) -> DataFrame:
    """Score all bars since training with the stored forests and overwrite the ``scores`` table.

    Accounts for splits that were applied or corrected after training.
    """
    forests = warehouse.forests.read()
    factors = warehouse.split_factors.read()
    _report_dropped_tickers(
        warehouse.priced_tickers(), forests, warehouse.without_forest, "forest"
    )
    bars = warehouse.adjusted_prices(distinct_tickers(forests))
    features = build_complete_rows(bars, tolerance=tolerance)
    return warehouse.scores.replace(
        per_ticker.score_after_training(forests, features, factors)
    )


def train_pooled_forest(
    training_data: DataFrame,
    path: str,
    max_depth: int = pooled.MAX_DEPTH,
    n_partitions: int | None = None,
) -> PipelineModel:
    """Train the market-wide forest and save it to a new directory for ``PipelineModel.load``."""
    model = pooled.fit_forest(training_data, max_depth, n_partitions)
    model.save(path)
    return model


def _report_dropped_tickers(
    input_df: DataFrame,
    output_df: DataFrame,
    report_table: VersionedTable,
    output_name: str,
) -> None:
    dropped_tickers = distinct_tickers(input_df).join(
        distinct_tickers(output_df), "ticker", "left_anti"
    )
    if n_tickers := report_table.replace(dropped_tickers).count():
        path = report_table.folder.path
        log.warning(
            "%d tickers have bars but no %s; see %s", n_tickers, output_name, path
        )
