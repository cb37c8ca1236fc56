"""Schema normalization for price files whose headers vary by vendor.

Headers are matched regardless of case and order, and ``Adj Close`` maps to ``adj_close``. Unknown
columns are dropped. Missing bar columns and NaN values become null.
"""

import io
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.numbers import null_if_nan
from barloom.functions.text import ticker_of
from barloom.schemas import BAR_COLUMNS, PRICES
from barloom.sources.folders import source_file_name

_REQUIRED_COLUMNS = ("quote_id", "symbol", "date")


def standardize_extract(extract: DataFrame) -> DataFrame:
    """Convert a vendor extract to ``quote_id``, ``ticker``, ``date`` and the six bar columns."""
    headers = {_normalize_column_name(header): header for header in extract.columns}
    if missing := [name for name in _REQUIRED_COLUMNS if name not in headers]:
        raise ValueError(
            f"The extract lacks {missing[0]!r}; its headers are {extract.columns}"
        )

    def cast_column(name: str, data_type: str) -> Column:
        return (F.col(headers[name]) if name in headers else F.lit(None)).try_cast(
            data_type
        )

    return extract.select(
        cast_column("quote_id", "bigint").alias("quote_id"),
        ticker_of(cast_column("symbol", "string")).alias("ticker"),
        cast_column("date", "date").alias("date"),
        *[null_if_nan(cast_column(name, "double")).alias(name) for name in BAR_COLUMNS],
    )


def standardize_extracts(extracts: Iterable[DataFrame]) -> DataFrame:
    """Convert all extracts to the standard schema and union them."""
    return reduce(DataFrame.unionByName, map(standardize_extract, extracts))


def read_ticker_files(spark: SparkSession, path: str) -> DataFrame:
    """Read bars from ``<ticker>.parquet`` files, each a pandas DataFrame indexed by date.

    Spark's Parquet reader rejects their nanosecond timestamps and columns whose type varies by file.
    """
    files_df = spark.read.load(path, format="binaryFile", pathGlobFilter="*.parquet")
    ticker_files_df = files_df.select(
        ticker_of(source_file_name()).alias("ticker"), "content"
    )
    return ticker_files_df.mapInPandas(_decode_parquet_files, PRICES)


def _normalize_column_name(header: str) -> str:
    return header.strip().lower().replace(" ", "_")


def _decode_parquet_files(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files_pdf in chunks:
        for ticker, content in files_pdf.itertuples(index=False):
            raw_pdf = pd.read_parquet(io.BytesIO(content)).rename(
                columns=_normalize_column_name
            )
            bars_pdf = raw_pdf.reindex(columns=BAR_COLUMNS).astype(float)
            yield bars_pdf.assign(
                ticker=ticker, date=pd.DatetimeIndex(raw_pdf.index).date
            )
