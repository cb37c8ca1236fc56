"""Jobs that build and update the listing master."""

import datetime
import logging

from pyspark.sql import DataFrame

from barloom.operators import listings
from barloom.session import materialize
from barloom.sources.exchange_list import (
    find_files_with_invalid_header,
    parse_exchange_lines,
)
from barloom.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild_master(
    warehouse: Warehouse, lines: DataFrame, strict: bool = True
) -> DataFrame:
    """Overwrite the master with the domestic stocks parsed from the exchange's listing files.

    If a file's header is missing a required column, this raises before anything is written. With
    ``strict=False`` it logs a warning instead and parses the file by position, like any other.
    """
    if n_invalid_files := find_files_with_invalid_header(lines).count():
        message = f"{n_invalid_files} exchange files don't name the six needed columns in their header"
        if strict:
            raise ValueError(message)
        log.warning(message)
    return warehouse.master.replace(
        listings.build_master_from_exchange(parse_exchange_lines(lines))
    )


def update_master(
    warehouse: Warehouse,
    pages: DataFrame,
    run_date: datetime.date,
    since: datetime.date | None = None,
) -> DataFrame:
    """Apply listings and delistings from ``since`` (default: the run date) through the run date."""
    events = materialize(listings.listing_events(pages, since or run_date, run_date))
    return warehouse.master.replace(
        listings.apply_events(warehouse.master.read(), events)
    )
