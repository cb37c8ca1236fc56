"""Jobs that fetch, land, clean and merge prices.

Bars are always written before their watermarks. A job that fails between the two writes refetches
the same days on its next run, which is safe because landing and merging are idempotent.

Each fetch is a new run that takes precedence over earlier deliveries, unless its ``run_id`` and run
date match a run that has already landed its batches. In that case it is a retry: the vendor is not
queried again, and the batches keep their original precedence.
"""

import datetime
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators import actions, cleaning, loading, merging
from barloom.operators.adjustment import build_factor_intervals
from barloom.operators.basis import detect_basis_dates
from barloom.operators.listings import build_universes
from barloom.operators.selection import filter_by_tickers, collect_tickers
from barloom.schemas import RAW_COLUMNS
from barloom.session import materialize
from barloom.settings import ALL_MARKETS
from barloom.warehouse import Warehouse

log = logging.getLogger(__name__)


def plan_fetch(
    warehouse: Warehouse,
    tickers: DataFrame,
    run_date: datetime.date,
    full_load: bool = False,
) -> DataFrame:
    """Return the watermark and date range to fetch for each of the distinct ``tickers``."""
    plan = loading.plan_loads(tickers, warehouse.watermarks.read(), run_date, full_load)
    # Materialize so Spark knows the plan's size and avoids shuffling the vendor table if it's small.
    return materialize(plan)


def fetch_batches(
    warehouse: Warehouse,
    plan: DataFrame,
    vendor: DataFrame,
    run_date: datetime.date,
    run_id: str | None = None,
) -> DataFrame:
    """Fetch the bars specified by ``plan``, land them in the raw layer, and return them."""
    if (
        run_id is not None
        and (landed := warehouse.raw.fetched_by(run_id, run_date)) is not None
    ):
        log.warning(
            "Run %s has fetched its batches before, and goes on with those", run_id
        )
        return landed
    fetched = loading.build_raw_batches(loading.fetch_ranges(plan, vendor))
    return warehouse.raw.add_fetch(fetched, run_date, run_id)


def land_batches(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Append new, deduplicated rows to the raw layer and return all its rows for these batches."""
    raw_rows = batches.selectExpr(*RAW_COLUMNS)
    return warehouse.raw.add_delivery(cleaning.drop_exact_duplicates(raw_rows), batches)


def merge_delivery(
    warehouse: Warehouse,
    batches: DataFrame,
    run_date: datetime.date,
    rewind: bool = True,
) -> None:
    """Land and merge delivered batches and update their watermarks, without rewriting stored data.

    A batch may span several deliveries but must be cleaned as a whole, so all of its landed rows
    are merged again. With ``rewind=False``, a watermark stays ahead of a truncated history.
    """
    landed = land_batches(warehouse, batches)
    upsert_history(warehouse, landed)
    upsert_watermarks(warehouse, warehouse.watermarks.read(), landed, run_date, rewind)


def clean_and_store_batches(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Clean and store raw batches, logging warnings for missing values and duplicate dates."""
    cleaned = warehouse.cleaned.replace(cleaning.clean_batches(batches))
    issue_counts = cleaned.agg(F.count_if("was_incomplete"), F.count_if("was_repeated"))
    n_incomplete, n_duplicated = issue_counts.first()
    if n_incomplete:
        log.warning("%d bars came with missing values", n_incomplete)
    if n_duplicated:
        log.warning("%d dates came more than once within their batch", n_duplicated)
    return cleaned


def upsert_history(
    warehouse: Warehouse, batches: DataFrame, most_rows: int | None = None
) -> None:
    """Upsert batches into the history, writing only their own bars.

    ``most_rows`` is the maximum row count per ticker, if known. Stored bars are read and rewritten
    only for tickers with a late-arriving batch, so readers never have to resolve precedence.
    """
    batches = _with_batch_precedence(warehouse, batches)
    if late_tickers := collect_tickers(batches.filter(_is_late(warehouse))):
        warehouse.history.patch(
            merging.restate_history(warehouse.history.read(late_tickers), batches)
        )
    else:
        warehouse.history.patch(merging.build_history(batches, most_rows))


def rewrite_history(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Merge batches comparable in size to the history by rewriting it, and return all bars."""
    merged = merging.merge_batches(
        warehouse.history.read(), _with_batch_precedence(warehouse, batches)
    )
    warehouse.history.replace(merged)
    return warehouse.prices()


def upsert_watermarks(
    warehouse: Warehouse,
    watermarks: DataFrame,
    batches: DataFrame,
    run_date: datetime.date,
    rewind: bool = False,
) -> None:
    """Advance ``watermarks`` for the already stored ``batches``, writing only the affected rows.

    With ``rewind``, watermarks are capped at the last bar of any history replaced by a full load.
    """
    advanced = loading.advance_watermarks(watermarks, batches, run_date, others=False)
    warehouse.watermarks.patch(
        _rewind_watermarks(warehouse, advanced, batches) if rewind else advanced
    )


def rewrite_watermarks(
    warehouse: Warehouse,
    batches: DataFrame,
    run_date: datetime.date,
    rewind: bool = False,
) -> DataFrame:
    """Advance watermarks like :func:`upsert_watermarks`, but rewrite and return the whole table."""
    advanced = loading.advance_watermarks(
        warehouse.watermarks.read(), batches, run_date
    )
    return warehouse.watermarks.replace(
        _rewind_watermarks(warehouse, advanced, batches) if rewind else advanced
    )


def load_prices(
    warehouse: Warehouse,
    tickers: DataFrame,
    vendor: DataFrame,
    run_date: datetime.date,
    full_load: bool = False,
) -> None:
    """Fetch and upsert prices and watermarks for ``tickers``, without rewriting stored data.

    An optional ``basis_date`` column gives the date through which the vendor has split-adjusted
    each ticker.
    """
    plan = plan_fetch(warehouse, tickers, run_date, full_load)
    batches = fetch_batches(warehouse, plan, vendor, run_date)
    # Each ticker has one batch and seq starts at 1, so max(seq) is the maximum rows per ticker.
    if max_seq_row := batches.select("seq").orderBy(F.desc("seq")).first():
        upsert_history(warehouse, batches, most_rows=max_seq_row["seq"])
        upsert_watermarks(warehouse, plan, batches, run_date, rewind=full_load)


def reload_prices(
    warehouse: Warehouse,
    tickers: DataFrame,
    vendor: DataFrame,
    run_date: datetime.date,
    run_id: str | None = None,
) -> DataFrame:
    """Run a market-wide full load, rewriting the history table, and return all bars.

    As in :func:`load_prices`, ``tickers`` may include a ``basis_date`` column.
    """
    plan = plan_fetch(warehouse, tickers, run_date, full_load=True)
    batches = fetch_batches(warehouse, plan, vendor, run_date, run_id)
    prices = rewrite_history(warehouse, batches)
    rewrite_watermarks(warehouse, batches, run_date, rewind=True)
    return prices


def reload_market(
    warehouse: Warehouse,
    vendor: DataFrame,
    run_date: datetime.date,
    market: str = ALL_MARKETS,
    run_id: str | None = None,
    basis_date: datetime.date | None = None,
    detect_basis: bool = False,
) -> DataFrame:
    """Reload a market's listed tickers from vendor data split-adjusted through ``basis_date``.

    Set ``detect_basis`` to infer that date per ticker instead.
    """
    tickers = build_universes(warehouse.master.read(), market).select("ticker")
    tickers = with_vendor_basis(
        warehouse, tickers, vendor, run_date, basis_date, detect_basis
    )
    return reload_prices(warehouse, tickers, vendor, run_date, run_id)


def with_vendor_basis(
    warehouse: Warehouse,
    tickers: DataFrame,
    vendor: DataFrame,
    run_date: datetime.date,
    basis_date: datetime.date | None,
    detect_basis: bool,
) -> DataFrame:
    """Add a ``basis_date`` column to ``tickers``, using either the given or the detected date."""
    if detect_basis and basis_date:
        raise ValueError("Give a basis date or have it detected, not both")
    if detect_basis:
        return with_detected_basis(warehouse, tickers, vendor, run_date)
    return tickers.withColumn("basis_date", F.lit(basis_date).cast("date"))


def with_detected_basis(
    warehouse: Warehouse, tickers: DataFrame, vendor: DataFrame, run_date: datetime.date
) -> DataFrame:
    """Add a ``basis_date`` inferred from stored bars, or null if vendor prices look unadjusted.

    The vendor may have adjusted for a split that no job has applied yet, so all due corporate
    actions are considered. Only tickers with such an action are compared.
    """
    active_actions = filter_by_tickers(
        actions.filter_active_entries(warehouse.action_log.read()), tickers
    )
    factors = materialize(build_factor_intervals(active_actions, run_date))
    split_tickers = factors.select("ticker")
    quotes = filter_by_tickers(loading.get_vendor_quotes(vendor), split_tickers)
    bars = warehouse.latest_bars(split_tickers)
    return tickers.join(detect_basis_dates(quotes, bars, factors), "ticker", "left")


def read_prices_with_source(warehouse: Warehouse) -> DataFrame:
    """Return all bars with their ticker's latest batch ``source``: vendor, feed or else stored."""
    source_expr = "max_by(nvl2(fetch_date, 'vendor', 'feed'), epoch) AS source"
    latest_sources = (
        warehouse.raw.index.read().groupBy("ticker").agg(F.expr(source_expr))
    )
    return (
        warehouse.prices()
        .join(latest_sources, "ticker", "left")
        .fillna("stored", "source")
    )


def _with_batch_precedence(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Give batches that bypassed the raw layer the precedence of a new delivery."""
    return batches if "epoch" in batches.columns else warehouse.raw.rank(batches)


def _is_late(warehouse: Warehouse) -> Column:
    return F.col("epoch") < warehouse.raw.last_epoch()


def _rewind_watermarks(
    warehouse: Warehouse, watermarks: DataFrame, batches: DataFrame
) -> DataFrame:
    """Cap watermarks at the last stored bar for tickers with a full-load or late-arriving batch.

    Only a full load can invalidate stored bars, and only a late batch can already be superseded.
    """
    rewind_candidates = batches.filter(
        (F.col("load_mode") == merging.FULL) | _is_late(warehouse)
    )
    return loading.rewind_watermarks(
        watermarks, warehouse.history.read(collect_tickers(rewind_candidates))
    )
