"""Read and write the listing master as UTF-8 CSV."""

from pyspark.sql import DataFrame, SparkSession

from barloom import schemas
from barloom.sources.folders import HadoopPath, create_empty_df

# CSV headers for effective_date, ticker, name, market, sector33 and sector17.
HEADER = ("更新日", "コード", "銘柄名", "市場区分", "33業種区分", "17業種区分")

# RFC 4180 quoting, with no whitespace trimming.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark also reads a quoted empty field as null unless nullValue is set to another string.
_NULL_SENTINEL = "\uffff null \uffff"


def write_master_csv(master: DataFrame, path: str) -> None:
    """Write a new CSV directory, with nulls as empty fields and empty strings as ``""``."""
    master.select(*schemas.MASTER_COLUMNS).toDF(*HEADER).write.options(
        **_CSV_OPTIONS
    ).csv(path)


def read_master_csv(
    spark: SparkSession, path: str, keep_empty_text: bool = False
) -> DataFrame:
    """Read a CSV file or directory, with or without a BOM. A missing path yields no rows.

    Most tools don't distinguish ``""`` from an empty field, so both are read as null by default.
    """
    if not HadoopPath(spark, path).exists():
        return create_empty_df(spark, schemas.MASTER)
    reader = spark.read.schema(schemas.MASTER).options(multiLine=True, **_CSV_OPTIONS)
    return reader.csv(path, nullValue=_NULL_SENTINEL if keep_empty_text else None)
