"""JSON storage for watermarks, which record each ticker's last loaded date.

Example document: ``{"last_updated": "2025-03-28", "tickers": {"7203.T": "2025-03-27"}}``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.documents import parse_json_object
from barloom.functions.text import ISO_DATE_PATTERN, parse_date, ticker_of

_JSON_SCHEMA = "last_updated STRING, tickers MAP<STRING, STRING>"


def _parse_watermark_entries(documents: DataFrame) -> DataFrame:
    entries = documents.select(
        parse_date("last_updated", ISO_DATE_PATTERN).alias("last_updated"),
        F.explode("tickers"),
    )
    return entries.select(
        F.col("key").alias("ticker"),
        parse_date("value", ISO_DATE_PATTERN).alias("latest_date"),
        "last_updated",
    )


def parse_watermark_files(files: DataFrame) -> DataFrame:
    """Return the latest watermark per ticker across the JSON documents in the ``body`` column.

    Malformed documents and invalid dates are skipped, which at worst causes a reload.
    """
    documents = files.select(
        F.inline(F.array(parse_json_object(F.col("body"), _JSON_SCHEMA)))
    )
    return (
        _parse_watermark_entries(documents)
        .filter("latest_date IS NOT NULL")
        .groupBy(ticker_of("ticker").alias("ticker"))
        .agg(
            F.max("latest_date").alias("latest_date"),
            F.max("last_updated").alias("last_updated"),
        )
    )


def write_watermarks(marks: DataFrame, path: str) -> None:
    """Write JSON Lines with one document per ticker, so no task has to hold all watermarks."""
    documents = marks.select(
        "last_updated", F.create_map("ticker", "latest_date").alias("tickers")
    )
    documents.write.json(path, ignoreNullFields=False)


def read_saved_watermarks(spark: SparkSession, path: str) -> DataFrame:
    """Read watermarks written by :func:`write_watermarks`."""
    return _parse_watermark_entries(spark.read.schema(_JSON_SCHEMA).json(path))
