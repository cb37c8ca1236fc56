"""Streaming upserts into warehouse tables.

None of these streams uses an event-time watermark: corrections are applied however late they
arrive, and input may be duplicated or out of order.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators import actions, listings
from barloom.operators.notices import parse_action_notices
from barloom.plans.holding import merge_screened
from barloom.plans.prices import merge_delivery
from barloom.plans.splits import apply_pending_actions, upsert_action_log
from barloom.session import materialize, passing_scratch
from barloom.sources.inputs import stream_table
from barloom.streaming.runner import run_available_now
from barloom.warehouse import Warehouse


def upsert_prices(
    warehouse: Warehouse,
    data_dir: str,
    run_date: datetime.date,
    max_files_per_trigger: int | None = None,
    screen: bool = False,
) -> DataFrame:
    """Upsert the raw batches that land in an input directory, and return all bars.

    The cost of a micro-batch is proportional to its size. Earlier files and the price history are
    reread only for tickers with a late batch or a full load. With ``screen``, each raw batch is
    first validated against its ticker's stored closes, and quarantined if it would corrupt them.
    """
    raw_stream = stream_table(
        warehouse.spark, data_dir, "raw_prices", max_files_per_trigger
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with passing_scratch():
            (merge_screened if screen else merge_delivery)(
                warehouse, batch_df, run_date
            )

    run_available_now(
        raw_stream.writeStream.foreachBatch(upsert_batch), warehouse, "prices"
    )
    return warehouse.prices()


def upsert_actions(
    warehouse: Warehouse, pages: DataFrame, due_by: datetime.date | None = None
) -> DataFrame:
    """Upsert the split notices from a stream of pages into the action log, and return the log.

    A ratio correction to an applied action updates the adjusted prices in the same micro-batch.
    With ``due_by``, so does every new action effective on or before that date. Previously logged
    actions that are now due are applied after the stream finishes.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        notices = actions.filter_valid_notices(parse_action_notices(batch_df)).select(
            *actions.NOTICE_COLUMNS
        )
        if due_by:
            notices = actions.mark_applied(notices, actions.CAUGHT_UP, due_by)
        with passing_scratch():
            upsert_action_log(warehouse, materialize(notices))

    run_available_now(
        pages.writeStream.foreachBatch(upsert_batch), warehouse, "actions"
    )
    if due_by:
        apply_pending_actions(warehouse, due_by)
    return warehouse.action_log.read()


def upsert_listings(
    warehouse: Warehouse,
    pages: DataFrame,
    start_date: datetime.date,
    run_date: datetime.date,
) -> DataFrame:
    """Update the listing master from a stream of pages, and return it.

    A late notice can change the effect of later events. The stream therefore stores an initial
    snapshot of the master and all events since ``start_date``, and replays the due events after
    each micro-batch. Use the same ``start_date`` on every run. No other job may write the master.
    """
    initial_master = warehouse.opening_master
    events = warehouse.listing_events
    if not initial_master.is_written():
        initial_master.replace(warehouse.master.read())

    def rebuild_master() -> None:
        due_events = events.read().filter(F.col("effective_date") <= run_date)
        warehouse.master.replace(
            listings.apply_events(initial_master.read(), due_events)
        )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_events = listings.listing_events(batch_df, start_date, datetime.date.max)
        events.replace(
            listings.deduplicate_events(events.read().unionByName(new_events))
        )
        rebuild_master()

    if not run_available_now(
        pages.writeStream.foreachBatch(upsert_batch), warehouse, "listings"
    ):
        rebuild_master()  # No new pages, but previously announced events may now be due
    return warehouse.master.read()
