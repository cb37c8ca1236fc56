"""Daily pipeline: update listings, load prices, then apply splits.

Every stage is idempotent, so an interrupted run can be recovered by rerunning it.
"""

import datetime
import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.actions import APPLIED
from barloom.operators.listings import distinct_tickers
from barloom.plans.master import update_master
from barloom.plans.prices import (
    fetch_batches,
    upsert_history,
    plan_fetch,
    rewrite_watermarks,
)
from barloom.plans.splits import apply_actions
from barloom.warehouse import Warehouse

log = logging.getLogger(__name__)

# Valid ``stop_after`` values, each named after the data that has been written by that point.
STOP_POINTS = ("master", "batches", "prices", "watermarks", "adjustments")


@dataclass
class DailyReport:
    """Per-stage completion status and counts for a daily run."""

    listing_update: bool = False
    stock_data_fetch: bool = False
    split_adjustment: bool = False
    overall_success: bool = False
    n_tickers: int = 0
    n_loaded: int = 0
    n_rows_fetched: int = 0
    n_actions: int = 0
    n_actions_applied: int = 0
    failure: str | None = None

    def raise_on_failure(self) -> None:
        """Raise if a stage failed. An empty master ends the run early but is not a failure."""
        if self.failure:
            raise RuntimeError(f"The daily update failed: {self.failure}")


def run_daily_update(
    warehouse: Warehouse,
    pages: DataFrame,
    vendor: DataFrame,
    run_date: datetime.date,
    since: datetime.date | None = None,
    full_load: bool = False,
    stop_after: str | None = None,
    run_id: str | None = None,
) -> DailyReport:
    """Run the three stages. If one fails, its flag stays false and later stages are skipped.

    ``since`` catches up on notices from missed days. ``stop_after``, one of ``STOP_POINTS``,
    ends the run early. A retry with the same ``run_id`` reuses the batches already fetched.
    """
    if stop_after not in (None, *STOP_POINTS):
        raise ValueError(f"stop_after must be one of {STOP_POINTS}, not {stop_after!r}")
    report = DailyReport()
    steps = _run_steps(
        report, warehouse, pages, vendor, run_date, since, full_load, run_id
    )
    try:
        for completed_step in steps:
            if completed_step == stop_after:
                break
    except Exception as error:
        log.exception("A stage of the daily update failed, so later stages are skipped")
        report.failure = f"{type(error).__name__}: {error}"
    log.info("Daily update for %s: %s", run_date, report)
    return report


def _run_steps(
    report: DailyReport,
    warehouse: Warehouse,
    pages: DataFrame,
    vendor: DataFrame,
    run_date: datetime.date,
    since: datetime.date | None,
    full_load: bool,
    run_id: str | None,
) -> Iterator[str]:
    """Run the pipeline steps, updating ``report`` in place and yielding at each stop point."""
    tickers = distinct_tickers(update_master(warehouse, pages, run_date, since))
    report.listing_update = True
    report.n_tickers = tickers.count()
    yield "master"
    if not report.n_tickers:
        log.warning("The master is empty, so there is nothing to load or adjust")
        return

    plan = plan_fetch(warehouse, tickers, run_date, full_load)
    batches = fetch_batches(warehouse, plan, vendor, run_date, run_id)
    counts = batches.agg(F.count_if(F.col("seq") == 1), F.count("*"), F.max("seq"))
    report.n_loaded, report.n_rows_fetched, max_rows_per_ticker = counts.first()
    yield "batches"
    if report.n_loaded:
        upsert_history(warehouse, batches, max_rows_per_ticker)
    yield "prices"
    if report.n_loaded:
        # On a retry, the reused batches may have been superseded by a later full load.
        rewrite_watermarks(
            warehouse, batches, run_date, rewind=full_load or run_id is not None
        )
    report.stock_data_fetch = True
    yield "watermarks"

    status_counts = apply_actions(warehouse, pages, run_date, since)
    report.n_actions, report.n_actions_applied = (
        status_counts.total(),
        status_counts[APPLIED],
    )
    report.split_adjustment = report.overall_success = True
    yield "adjustments"
