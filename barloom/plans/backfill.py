"""Backfill selected date ranges into the price history without a full reload.

The vendor may already have split-adjusted historical bars. As with a reload, pass ``basis_date``
(the date they are adjusted through) or set ``detect_basis`` so that no split is applied twice.
"""

import datetime
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.operators import loading
from barloom.operators.quality import find_history_gaps
from barloom.operators.selection import filter_by_tickers
from barloom.plans.prices import upsert_history, upsert_watermarks, with_vendor_basis
from barloom.schemas import DATE_RANGES
from barloom.session import materialize
from barloom.settings import Period
from barloom.warehouse import Warehouse

log = logging.getLogger(__name__)


def backfill_gaps(
    warehouse: Warehouse,
    vendor: DataFrame,
    run_date: datetime.date,
    basis_date: datetime.date | None = None,
    detect_basis: bool = False,
) -> DataFrame:
    """Backfill trading days missing between consecutive bars. Existing bars are not modified."""
    gaps = find_history_gaps(warehouse.prices()).selectExpr(
        "ticker", "date_add(previous_date, 1) AS start_date", "next_date AS end_date"
    )
    ranges = with_vendor_basis(
        warehouse, gaps, vendor, run_date, basis_date, detect_basis
    )
    return backfill_ranges(warehouse, ranges, vendor, run_date)


def backfill_period(
    warehouse: Warehouse,
    tickers: DataFrame,
    period: Period,
    vendor: DataFrame,
    run_date: datetime.date,
    basis_date: datetime.date | None = None,
    detect_basis: bool = False,
) -> DataFrame:
    """Backfill a period for distinct ``tickers``, excluding the run date, whose bar is not final.

    A watermark advances only if there is no gap between it and the start of the period. Otherwise,
    later incremental loads would skip the days in that gap.
    """
    tickers = with_vendor_basis(
        warehouse, tickers, vendor, run_date, basis_date, detect_basis
    )
    date_columns = {
        "start_date": F.lit(period.start),
        "end_date": F.lit(min(period.end, run_date)),
    }
    contiguous_watermarks = warehouse.watermarks.read().filter(
        F.date_add("latest_date", 1) >= period.start
    )
    return backfill_ranges(
        warehouse,
        tickers.withColumns(date_columns),
        vendor,
        run_date,
        marked=contiguous_watermarks,
    )


def backfill_ranges(
    warehouse: Warehouse,
    ranges: DataFrame,
    vendor: DataFrame,
    run_date: datetime.date,
    marked: DataFrame | None = None,
) -> DataFrame:
    """Fetch each ``[start_date, end_date)`` range as a separate incremental batch.

    A ticker's ranges must not overlap, and may include a ``basis_date``. Fetched bars overwrite
    stored bars with the same date. Watermarks advance for the tickers in ``marked`` (default: all).
    Returns the raw rows. Ranges that returned no data are written to ``unserved_ranges``.
    """
    ranges = materialize(
        ranges.to(StructType.fromDDL(f"{DATE_RANGES}, basis_date DATE"))
    )
    fetched = loading.build_raw_batches(
        loading.fetch_incremental_batches(ranges, vendor, run_date), "start_date"
    )
    batches = warehouse.raw.add_fetch(fetched, run_date)
    if not batches.isEmpty():
        upsert_history(warehouse, batches)
        watermarks = warehouse.watermarks.read()
        upsert_watermarks(
            warehouse, watermarks, filter_by_tickers(batches, marked), run_date
        )

    report_table = warehouse.unserved_ranges
    if n_unserved := report_table.replace(
        loading.find_unserved_ranges(ranges.drop("basis_date"), batches)
    ).count():
        log.warning(
            "The vendor has nothing for %d ranges; see %s",
            n_unserved,
            report_table.folder.path,
        )
    return batches
