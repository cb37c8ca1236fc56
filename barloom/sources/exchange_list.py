"""Parse the exchange's instrument list from CSV files or a table of raw CSV lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps the six required fields to their zero-based position and CSV header.
FIELDS = {
    "date_text": (0, "日付"),
    "ticker": (1, "コード"),
    "name": (2, "銘柄名"),
    "market": (3, "市場・商品区分"),
    "sector33": (5, "33業種区分"),
    "sector17": (7, "17業種区分"),
}

_N_FIELDS = 1 + max(position for position, _ in FIELDS.values())
_BYTE_ORDER_MARK = "\ufeff"

# RFC 4180 quoting. A line with more fields than maxColumns would fail the job.
_CSV_OPTIONS = {"escape": '"', "maxColumns": "1000000"}


def _parse_csv_line(line: Column) -> Column:
    schema = ", ".join(f"_{position} STRING" for position in range(_N_FIELDS))
    return F.from_csv(line, schema, _CSV_OPTIONS)


def read_exchange_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the six required fields by header name, as strings. Fails if any is missing."""
    raw_df = spark.read.csv(path, header=True, enforceSchema=False, **_CSV_OPTIONS)
    return raw_df.select(
        [raw_df[header].alias(name) for name, (_, header) in FIELDS.items()]
    )


def parse_exchange_lines(lines: DataFrame) -> DataFrame:
    """Parse the six required fields, skipping blank and header lines. Empty fields become null."""
    records = lines.filter("line != ''").select(
        F.inline(F.array(_parse_csv_line(F.col("line"))))
    )
    renamed_df = records.select(
        [F.col(f"_{position}").alias(name) for name, (position, _) in FIELDS.items()]
    )
    return renamed_df.filter(~F.col("market").eqNullSafe(FIELDS["market"][1]))


def find_files_with_invalid_header(lines: DataFrame) -> DataFrame:
    """Return the files whose first line is missing or lacks the expected headers in position."""
    header = _parse_csv_line(F.ltrim("line", F.lit(_BYTE_ORDER_MARK)))
    actual_headers = F.array(
        [header[f"_{position}"] for position, _ in FIELDS.values()]
    )
    is_valid_header = (F.col("line_no") == 1) & (
        actual_headers == F.lit([text for _, text in FIELDS.values()])
    )
    header_counts = lines.groupBy("file_id").agg(
        F.count_if(is_valid_header).alias("n_good")
    )
    return header_counts.filter("n_good = 0").select("file_id")
