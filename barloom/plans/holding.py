"""Quarantine feed batches that fail validation until they are manually released.

A quarantined batch is landed and assigned a precedence like any other, but does not update the
history or watermarks. It keeps its precedence, so releasing it produces the same bars as if it had
never been quarantined, regardless of later deliveries or fetches. It is safe to never release it.
"""

import datetime
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators import loading, merging
from barloom.operators.screening import validate_batches
from barloom.operators.selection import Tickers, collect_tickers
from barloom.operators.skew import skew_safe_left_join
from barloom.plans.prices import land_batches, upsert_history, upsert_watermarks
from barloom.schemas import BATCH_KEY
from barloom.session import materialize
from barloom.warehouse import Warehouse

log = logging.getLogger(__name__)


def merge_screened(
    warehouse: Warehouse, batches: DataFrame, run_date: datetime.date
) -> None:
    """Land a delivery, quarantine invalid batches in ``held_batches``, and merge the rest.

    A batch split across deliveries is revalidated on each one, so it can pass once it is complete.
    """
    landed = land_batches(warehouse, batches)
    quarantine_table = warehouse.held_batches
    stored_closes = materialize(
        warehouse.prices(collect_tickers(landed)).select("ticker", "date", "close")
    )
    validation_results = materialize(validate_batches(landed, stored_closes))
    invalid = validation_results.filter("fault IS NOT NULL")
    resolved = validation_results.filter("fault IS NULL").join(
        quarantine_table.read(), list(BATCH_KEY), "left_semi"
    )
    if n_invalid := invalid.count():
        log.warning(
            "Holding back %d batches; see %s", n_invalid, quarantine_table.folder.path
        )
    if n_invalid or not resolved.isEmpty():
        quarantine_table.patch(invalid.unionByName(resolved))

    flagged_rows = skew_safe_left_join(
        landed, invalid.select(*BATCH_KEY, "fault"), BATCH_KEY, spread_by="seq"
    )
    valid_rows = flagged_rows.filter("fault IS NULL").drop("fault")
    upsert_history(warehouse, valid_rows)
    upsert_watermarks(
        warehouse, warehouse.watermarks.read(), valid_rows, run_date, rewind=True
    )


def release_quarantined_batches(
    warehouse: Warehouse, run_date: datetime.date, tickers: Tickers | None = None
) -> int:
    """Merge the quarantined batches for ``tickers`` (default: all) and return the batch count.

    Batches are removed from quarantine last, so a failed job is safe to rerun.
    """
    quarantined = materialize(warehouse.held_batches.read(tickers))
    if not (affected_tickers := collect_tickers(quarantined)):
        return 0
    batches = warehouse.raw.delivered(quarantined, affected_tickers)
    history = warehouse.history
    restated = history.patch(
        merging.restate_history(history.read(affected_tickers), batches)
    )
    advanced = loading.advance_watermarks(
        warehouse.watermarks.read(), batches, run_date, others=False
    )
    warehouse.watermarks.patch(loading.rewind_watermarks(advanced, restated))
    return warehouse.held_batches.patch(
        quarantined.withColumn("fault", F.expr("string(NULL)"))
    ).count()
