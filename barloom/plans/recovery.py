"""Repair watermarks that are ahead of the stored bars.

This happens when state is migrated from a loader that committed watermarks before writing data, or
when prices are restored from an older backup. Incremental loads skip the missing days, and gap
detection cannot find them until newer bars arrive.
"""

import datetime
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators import loading
from barloom.plans.prices import load_prices, with_vendor_basis
from barloom.session import materialize
from barloom.warehouse import Warehouse

log = logging.getLogger(__name__)


def audit_stored_watermarks(warehouse: Warehouse) -> DataFrame:
    """Reconcile each watermark against its ticker's bars, reading only their key columns."""
    return loading.reconcile_watermarks(warehouse.watermarks.read(), warehouse.prices())


def repair_watermarks(warehouse: Warehouse, run_date: datetime.date) -> DataFrame:
    """Rewind watermarks that are ahead of the last bar, and delete those with no bars.

    Returns the pre-repair audit rows for these watermarks. Watermarks are never advanced, since a
    backfill may have left unloaded days before a ticker's last bar.
    """
    is_invalid = F.col("status").isin(loading.AHEAD, loading.NO_BARS)
    invalid_watermarks = materialize(
        audit_stored_watermarks(warehouse).filter(is_invalid)
    )
    if n_invalid := invalid_watermarks.count():
        log.warning("Taking back %d watermarks that claim days without bars", n_invalid)
        column_updates = {
            "latest_date": F.col("last_date"),
            "last_updated": F.lit(run_date),
        }
        warehouse.watermarks.patch(invalid_watermarks.withColumns(column_updates))
    return invalid_watermarks


def recover_missing_days(
    warehouse: Warehouse,
    vendor: DataFrame,
    run_date: datetime.date,
    basis_date: datetime.date | None = None,
    detect_basis: bool = False,
) -> DataFrame:
    """Run :func:`repair_watermarks`, then load those tickers, listed or not, up to the run date.

    Existing bars are not modified. If the job fails between the two steps, each ticker's next load
    fetches its missing days.
    """
    invalid_watermarks = repair_watermarks(warehouse, run_date)
    basis_args = vendor, run_date, basis_date, detect_basis
    tickers = with_vendor_basis(
        warehouse, invalid_watermarks.select("ticker"), *basis_args
    )
    load_prices(warehouse, tickers, vendor, run_date)
    return invalid_watermarks
