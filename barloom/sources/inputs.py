"""Readers for a directory of input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from barloom import schemas
from barloom.sources.folders import read_parquet_or_empty

# External feeds. A job fails if a feed that it needs is missing.
FEED_SCHEMAS = {
    "raw_prices": schemas.RAW_PRICES,
    "vendor_prices": schemas.VENDOR_PRICES,
    "scored_bars": schemas.SCORED_BARS,
    "exchange_lines": schemas.EXCHANGE_LINES,
    "notice_pages": schemas.NOTICE_PAGES,
    "backtest_requests": schemas.BACKTEST_REQUESTS,
    "next_raw_prices": schemas.RAW_PRICES,
    "next_vendor_prices": schemas.VENDOR_PRICES,
    "next_notice_pages": schemas.NOTICE_PAGES,
}

# State from previous runs. The first run has none, so a missing table is read as empty.
STATE_SCHEMAS = {
    "listings": schemas.MASTER,
    "price_history": schemas.PRICES,
    "action_rows": schemas.ACTION_ROWS,
    "watermark_files": schemas.WATERMARK_FILES,
    "saved_reports": schemas.SAVED_REPORTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if name in STATE_SCHEMAS:
        return read_parquet_or_empty(spark, path, STATE_SCHEMAS[name])
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    reader = spark.readStream.schema((FEED_SCHEMAS | STATE_SCHEMAS)[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A plain path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
