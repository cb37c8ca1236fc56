"""Jobs that record split notices and adjust prices for them.

A single action log tracks all corporate actions and whether each has been applied. Any job that
applies an action, or corrects or cancels an applied one, recomputes that ticker's adjustment
factors. The warehouse joins the factors to the bars at read time, so bars are never rewritten or
adjusted twice, and late-arriving bars are adjusted as well.
"""

import datetime
import logging
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators import actions
from barloom.operators.adjustment import build_factor_intervals
from barloom.operators.notices import parse_action_notices
from barloom.operators.selection import Tickers, filter_by_tickers, collect_tickers
from barloom.schemas import ACTION_KEY
from barloom.session import materialize
from barloom.warehouse import Warehouse

log = logging.getLogger(__name__)


def record_notices(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Upsert the parsed notices into the action log, and return the log with its changes marked.

    Notices with an invalid date or ratio are written to the ``rejected_notices`` table.
    """
    notices = materialize(parse_action_notices(pages).drop("name", "market"))
    rejected_table = warehouse.rejected_notices
    if n_rejected := rejected_table.replace(
        actions.filter_invalid_notices(notices)
    ).count():
        log.warning(
            "Rejected %d split notices; see %s", n_rejected, rejected_table.folder.path
        )

    previous_log = warehouse.action_log.read()
    if warehouse.action_log.is_written():
        upsert_action_log(warehouse, actions.filter_valid_notices(notices))
    else:  # nothing has been applied yet, so there are no factors to update
        warehouse.action_log.replace(
            actions.upsert(previous_log, actions.filter_valid_notices(notices))
        )
    return actions.diff_logs(previous_log, warehouse.action_log.read())


def upsert_action_log(warehouse: Warehouse, entries: DataFrame) -> None:
    """Upsert valid notices, applied or not. ``entries`` is read twice, so materialize it first."""
    existing_entries = warehouse.action_log.read(entries.select("ticker").distinct())
    _update_log_and_factors(
        warehouse, actions.get_changed_entries(existing_entries, entries)
    )


def apply_actions(
    warehouse: Warehouse,
    pages: DataFrame,
    run_date: datetime.date,
    since: datetime.date | None = None,
) -> Counter[str]:
    """Log and apply the announced actions effective on the run date, or from ``since`` through it.

    Each action's outcome is written to the ``action_outcomes`` table. Returns the number of
    actions per outcome.
    """
    is_due = F.col("effective_date").between(since or run_date, run_date)
    announced = actions.upsert(parse_action_notices(pages, is_due))
    outcomes = actions.with_outcome(announced, warehouse.priced_tickers())
    stored_outcomes = warehouse.action_outcomes.replace(outcomes)

    outcome_counts = Counter(dict(stored_outcomes.groupBy("outcome").count().collect()))
    if outcome_counts.total() > outcome_counts[actions.INVALID_RATIO]:
        upsert_action_log(
            warehouse,
            actions.mark_applied(
                actions.filter_valid_notices(stored_outcomes), actions.DAILY
            ),
        )
    else:
        _sync_adjustment_factors(
            warehouse
        )  # an earlier job may have failed before writing its factors
    for failure in (actions.INVALID_RATIO, actions.NO_BARS):
        if outcome_counts[failure]:
            log.warning(
                "%d actions changed no price: %s", outcome_counts[failure], failure
            )
    return outcome_counts


def apply_pending_actions(warehouse: Warehouse, due_by: datetime.date) -> int:
    """Apply all pending logged actions effective on or before ``due_by``, and return the count."""
    due_entries = actions.filter_active_entries(warehouse.action_log.read()).filter(
        F.col("effective_date") <= due_by
    )
    newly_applied = actions.mark_applied(
        due_entries.filter("applied_by IS NULL"), actions.CAUGHT_UP
    )
    return _update_log_and_factors(warehouse, newly_applied).count()


def cancel_actions(
    warehouse: Warehouse, tickers: Tickers, effective_date: datetime.date
) -> int:
    """Cancel the tickers' actions on ``effective_date``, applied or not, and return the count."""
    entries = warehouse.action_log.read(tickers).filter(
        F.col("effective_date") == effective_date
    )
    return _update_log_and_factors(
        warehouse, actions.build_cancellations(entries)
    ).count()


def cancel_withdrawn_actions(
    warehouse: Warehouse, pages: DataFrame, run_date: datetime.date
) -> int:
    """Cancel actions due on the run date that are missing from the pages fetched that day.

    Otherwise a catch-up run would adjust for a split that never took place. Returns the number of
    cancelled actions.
    """
    is_due = F.col("effective_date") == run_date
    current_notices = parse_action_notices(
        pages.filter(F.col("fetched_on") == run_date), is_due
    )
    withdrawn = actions.find_withdrawn_entries(
        warehouse.action_log.read().filter(is_due), materialize(current_notices)
    )
    if n_cancelled := _update_log_and_factors(
        warehouse, actions.build_cancellations(withdrawn)
    ).count():
        log.warning("Cancelled %d splits that are no longer announced", n_cancelled)
    return n_cancelled


def _update_log_and_factors(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Write the updated entries to the action log, then recompute the affected factors."""
    _sync_adjustment_factors(
        warehouse
    )  # the previous job may have failed between the two writes
    stored_entries = warehouse.action_log.patch(entries)
    _sync_adjustment_factors(warehouse)
    return stored_entries


def _sync_adjustment_factors(warehouse: Warehouse) -> None:
    """Recompute the factors of tickers whose applied ratios changed in the latest log write.

    A commit marker is written once the factors are stored, so each log write is processed exactly
    once.
    """
    if warehouse.has_current_factors():
        return
    layers = [
        layer.filter("applied_by IS NOT NULL")
        for layer in warehouse.action_log.layers()
    ]
    *older_layers, changes = layers
    if older_layers:
        state_columns = {"is_cancelled": actions.is_cancelled()}
        previous_entries = actions.upsert(*older_layers).withColumns(state_columns)
        changes = changes.withColumns(state_columns).join(
            previous_entries, [*ACTION_KEY, "ratio", *state_columns], "left_anti"
        )
    if tickers := collect_tickers(changes):
        applied_entries = filter_by_tickers(
            reduce(DataFrame.union, layers), tickers
        ).repartition("ticker")
        warehouse.split_factors.upsert(
            _compute_factors(actions.upsert(applied_entries))
        )
    warehouse.confirm_factors()


def _compute_factors(applied_entries: DataFrame) -> DataFrame:
    """Build factor intervals, plus a tombstone per cancelled action to overwrite stale factors."""
    factors = build_factor_intervals(
        actions.filter_active_entries(applied_entries), datetime.date.max
    )
    tombstones = applied_entries.filter(actions.is_cancelled()).select("ticker")
    return factors.unionByName(tombstones, allowMissingColumns=True)
