"""Queries on split notices, the action log and adjusted prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.text import ticker_of
from barloom.operators import actions, adjustment, notices
from barloom.plans.daily import run_daily_update
from barloom.plans.splits import (
    apply_actions,
    apply_pending_actions,
    cancel_withdrawn_actions,
    record_notices,
)
from barloom.queries.context import NEXT_RUN_DATE, RUN_DATE, create_temp_warehouse
from barloom.schemas import ACTION_KEY
from barloom.session import materialize
from barloom.sources.inputs import read_table


def extract_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract split and reverse-split notices from the fetched pages, parsing date and ratio."""
    return notices.parse_action_notices(read_table(spark, data_dir, "notice_pages"))


def limit_action_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notices on each split feed page and flag the pages the pagination rule keeps."""
    page_counts = notices.count_action_records(
        read_table(spark, data_dir, "notice_pages")
    )
    return notices.apply_paging_rule(materialize(page_counts))


def validate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each recorded notice and classify it as valid, superseded, bad date or bad ratio."""
    return actions.classify_recorded_notices(read_table(spark, data_dir, "action_rows"))


def filter_valid_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the action log from the recorded notices, with one valid ratio per action."""
    action_log = actions.log_from_recorded(read_table(spark, data_dir, "action_rows"))
    return action_log.select(*ACTION_KEY, "ratio")


def merge_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawled notices into the action log and return each entry with its old ratio."""
    pages = read_table(spark, data_dir, "notice_pages")
    return record_notices(create_temp_warehouse(spark, data_dir), pages)


def adjust_splits(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Adjust the stored bars for all logged splits up to the run date."""
    prices = read_table(spark, data_dir, "price_history")
    return adjustment.adjust_prices(
        prices, filter_valid_actions(spark, data_dir), run_date
    )


def adjust_splits_by_name(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Split-adjust vendor prices by matching column names, which also scales ``adj_close``."""
    vendor_prices = read_table(spark, data_dir, "vendor_prices")
    action_log = filter_valid_actions(spark, data_dir)
    return adjustment.adjust_by_column_name(
        vendor_prices, ticker_of("symbol"), action_log, run_date
    )


def apply_daily_actions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    since: date | None = None,
) -> DataFrame:
    """Adjust the stored bars for only the splits that the pages announce for the run date."""
    warehouse = create_temp_warehouse(spark, data_dir)
    apply_actions(
        warehouse, read_table(spark, data_dir, "notice_pages"), run_date, since
    )
    return warehouse.adjusted_prices().drop("is_adjusted")


def apply_due_actions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply missed splits and return the action log with the closes before and after each action.

    The daily job applies only the run date's notices. A catch-up job applies all others that are due.
    """
    warehouse = create_temp_warehouse(spark, data_dir)
    pages = read_table(spark, data_dir, "notice_pages")
    vendor_prices = read_table(spark, data_dir, "vendor_prices")
    run_daily_update(warehouse, pages, vendor_prices, run_date).raise_on_failure()
    record_notices(warehouse, pages)
    apply_pending_actions(warehouse, run_date)
    action_log = warehouse.action_log.read()
    return actions.compute_action_effects(
        action_log, warehouse.adjusted_prices(action_log.select("ticker"))
    )


def cancel_withdrawn_splits(
    spark: SparkSession, data_dir: str, next_date: date = NEXT_RUN_DATE
) -> DataFrame:
    """Cancel applied splits that were withdrawn and return the action log with its stored factors.

    A catch-up job first applies all splits due by ``next_date``. That day's pages then add new
    splits, correct ratios and omit the withdrawn splits.
    """
    warehouse = create_temp_warehouse(spark, data_dir)
    for table in ("notice_pages", "next_notice_pages"):
        record_notices(warehouse, read_table(spark, data_dir, table))
        apply_pending_actions(warehouse, next_date)
    cancel_withdrawn_actions(
        warehouse, read_table(spark, data_dir, "next_notice_pages"), next_date
    )
    action_log = warehouse.action_log.read().withColumn(
        "is_cancelled", actions.is_cancelled()
    )
    log_with_factors = action_log.join(
        warehouse.split_factors.read(), ["ticker", "effective_date"], "left"
    )
    return log_with_factors.select(
        *ACTION_KEY, "ratio", "is_cancelled", "from_date", "factor"
    )
