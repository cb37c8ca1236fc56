"""Queries on loading, cleaning and merging prices, and the daily job that combines them."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.numbers import nan_to_null
from barloom.operators import cleaning, loading, merging, quality
from barloom.operators.listings import distinct_tickers
from barloom.operators.requests import filter_requested_tickers
from barloom.plans import prices, recovery
from barloom.plans.backfill import backfill_gaps
from barloom.plans.daily import DailyReport, run_daily_update
from barloom.queries.context import NEXT_RUN_DATE, RUN_DATE, create_temp_warehouse
from barloom.schemas import BAR_COLUMNS, PRICE_COLUMNS, RAW_KEY
from barloom.sources.inputs import read_table
from barloom.sources.vendor_files import standardize_extract
from barloom.sources.watermark_json import parse_watermark_files
from barloom.warehouse import Warehouse


def read_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's last loaded date across all watermark files and both ticker formats."""
    return parse_watermark_files(read_table(spark, data_dir, "watermark_files"))


def watermarks_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the watermarks to JSON and read them back."""
    watermark_store = create_temp_warehouse(spark, data_dir).watermarks
    return watermark_store.replace(watermark_store.read())


def advance_watermarks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Advance the watermarks from the raw batches and return the previous and new dates."""
    warehouse = create_temp_warehouse(spark, data_dir)
    previous = warehouse.watermarks.read().selectExpr(
        "ticker", "latest_date AS previous_date"
    )
    raw = read_table(spark, data_dir, "raw_prices")
    joined = prices.rewrite_watermarks(warehouse, raw, run_date).join(
        previous, "ticker", "left"
    )
    return joined.select("ticker", "previous_date", "latest_date", "last_updated")


def plan_price_loads(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    full_load: bool = False,
) -> DataFrame:
    """Return each listed ticker's load mode (full, incremental or skip) and date range."""
    watermarks = read_watermarks(spark, data_dir)
    plan = loading.plan_loads(
        _read_listed_tickers(spark, data_dir), watermarks, run_date, full_load
    )
    return plan.select(
        "ticker", "symbol", "latest_date", "load_mode", "start_date", "end_date"
    )


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert vendor prices to the standard bar schema, keyed by ticker, with NaN set to null."""
    return standardize_extract(read_table(spark, data_dir, "vendor_prices"))


def fetch_price_batches(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    full_load: bool = False,
) -> DataFrame:
    """Fetch the listed tickers' missing bars into the raw layer, then advance the watermarks."""
    warehouse = create_temp_warehouse(spark, data_dir)
    vendor_prices = read_table(spark, data_dir, "vendor_prices")
    plan = prices.plan_fetch(
        warehouse, _read_listed_tickers(spark, data_dir), run_date, full_load
    )
    batches = prices.fetch_batches(warehouse, plan, vendor_prices, run_date)
    prices.rewrite_watermarks(warehouse, batches, run_date)
    return batches.select("ticker", "seq", "load_mode", "date", *BAR_COLUMNS)


def land_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated rows to the raw layer and return a summary of each batch."""
    warehouse = create_temp_warehouse(spark, data_dir)
    prices.land_batches(warehouse, read_table(spark, data_dir, "raw_prices"))
    return quality.summarize_batches(warehouse.raw.read())


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values in arrival order, with no backward fill to avoid look-ahead."""
    return cleaning.fill_gaps(_read_raw_bars(spark, data_dir), backward=False)


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill missing values in arrival order, keeping duplicate dates."""
    return cleaning.fill_gaps(_read_raw_bars(spark, data_dir))


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last row received for each batch and date, without filling missing values."""
    return cleaning.keep_latest_per_date(
        nan_to_null(_read_raw_bars(spark, data_dir), BAR_COLUMNS)
    )


def clean_price_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in each raw batch, deduplicate by date and number the bars by date."""
    raw = read_table(spark, data_dir, "raw_prices")
    cleaned = prices.clean_and_store_batches(
        create_temp_warehouse(spark, data_dir), raw
    )
    return cleaned.drop("was_incomplete", "was_repeated")


def merge_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw batches into the history: full loads overwrite and incremental loads upsert."""
    raw = read_table(spark, data_dir, "raw_prices")
    return prices.rewrite_history(create_temp_warehouse(spark, data_dir), raw)


def price_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that merging the raw batches would insert, update or delete."""
    history = read_table(spark, data_dir, "price_history")
    return merging.preview_merge_changes(
        history, read_table(spark, data_dir, "raw_prices")
    )


def full_price_reload(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reload every listed ticker from the vendor and return the stored history."""
    warehouse = create_temp_warehouse(spark, data_dir)
    vendor_prices = read_table(spark, data_dir, "vendor_prices")
    return prices.reload_prices(
        warehouse, _read_listed_tickers(spark, data_dir), vendor_prices, run_date
    )


def backfill_price_gaps(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill missing days within each series and return the stored history with watermarks."""
    warehouse = create_temp_warehouse(spark, data_dir)
    last_epoch = warehouse.raw.last_epoch()
    backfill_gaps(warehouse, read_table(spark, data_dir, "vendor_prices"), run_date)
    is_backfilled = (F.col("epoch") > last_epoch).alias("is_backfilled")
    bars = warehouse.latest_bars().select(*PRICE_COLUMNS, is_backfilled)
    return bars.join(warehouse.watermarks.read().drop("last_updated"), "ticker", "left")


def audit_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each watermark with the ticker's last stored bar to see if a load would skip days."""
    return recovery.audit_stored_watermarks(create_temp_warehouse(spark, data_dir))


def recover_lost_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reload from the last stored bar for tickers whose watermark is ahead of their data.

    Return the stored history with watermarks. ``is_recovered`` flags bars that the ticker's old
    watermark would have skipped permanently.
    """
    warehouse = create_temp_warehouse(spark, data_dir)
    invalid_watermarks = recovery.recover_missing_days(
        warehouse, read_table(spark, data_dir, "vendor_prices"), run_date
    )
    is_recovered_expr = "nvl(date <= latest_date, false) AND nvl(date > last_date, true) AS is_recovered"
    bars = (
        warehouse.prices()
        .join(invalid_watermarks, "ticker", "left")
        .selectExpr(*PRICE_COLUMNS, is_recovered_expr)
    )
    return bars.join(warehouse.watermarks.read().drop("last_updated"), "ticker", "left")


def read_requested_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars for the tickers in the backtest requests."""
    history = nan_to_null(read_table(spark, data_dir, "price_history"), BAR_COLUMNS)
    return filter_requested_tickers(
        history, read_table(spark, data_dir, "backtest_requests")
    )


def daily_update(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job (listings, new prices, the day's splits) and return the adjusted history."""
    warehouse = create_temp_warehouse(spark, data_dir)
    _run_daily(warehouse, data_dir, run_date).raise_on_failure()
    return warehouse.adjusted_prices().drop("factor", "is_adjusted")


def daily_update_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job and return one row of stage flags and ticker, row and action counts."""
    report = _run_daily(create_temp_warehouse(spark, data_dir), data_dir, run_date)
    report_columns = [
        F.lit(value)
        .cast("boolean" if isinstance(value, bool) else "bigint")
        .alias(name)
        for name, value in asdict(report).items()
        if name != "failure"
    ]
    return spark.range(1, numPartitions=1).select(report_columns)


def daily_update_restart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    stop_after: str = "prices",
) -> DataFrame:
    """Stop and restart the daily job, then return control totals and watermarks per ticker."""
    interrupted = create_temp_warehouse(spark, data_dir)
    _run_daily(interrupted, data_dir, run_date, stop_after).raise_on_failure()
    reopened = Warehouse(spark, interrupted.root.path, seed_dir=data_dir)
    _run_daily(reopened, data_dir, run_date).raise_on_failure()
    watermarks = reopened.watermarks.read().select("ticker", "latest_date")
    return quality.summarize_history(reopened.adjusted_prices()).join(
        watermarks, "ticker", "left"
    )


def daily_update_next_day(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    next_date: date = NEXT_RUN_DATE,
) -> DataFrame:
    """Run the daily job twice, merging corrections in between, and return the adjusted history.

    Bars from later jobs take precedence. Both days' splits apply cumulatively to old and new bars.
    """
    warehouse = create_temp_warehouse(spark, data_dir)
    _run_daily(warehouse, data_dir, run_date).raise_on_failure()
    corrections = read_table(spark, data_dir, "next_raw_prices")
    prices.merge_delivery(warehouse, corrections, run_date, rewind=False)
    feeds = [
        read_table(spark, data_dir, f"next_{table}")
        for table in ("notice_pages", "vendor_prices")
    ]
    run_daily_update(warehouse, *feeds, next_date).raise_on_failure()
    return warehouse.adjusted_prices().drop("is_adjusted")


def _read_listed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_tickers(read_table(spark, data_dir, "listings"))


def _read_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_prices").select(
        *RAW_KEY, "date", *BAR_COLUMNS
    )


def _run_daily(
    warehouse: Warehouse, data_dir: str, run_date: date, stop_after: str | None = None
) -> DailyReport:
    pages = read_table(warehouse.spark, data_dir, "notice_pages")
    vendor_prices = read_table(warehouse.spark, data_dir, "vendor_prices")
    return run_daily_update(
        warehouse, pages, vendor_prices, run_date, stop_after=stop_after
    )
