"""Read and write JSON backtest reports, each holding the eight metrics of a run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.documents import parse_json_object
from barloom.functions.numbers import null_if_non_finite
from barloom.schemas import METRIC_KEYS

FILE_SUFFIX = "_result.json"

_JSON_SCHEMA = ", ".join(f"`{key}` DOUBLE" for key in METRIC_KEYS.values())


def _build_metric_columns() -> list[Column]:
    return [
        null_if_non_finite(F.col(key))
        .try_cast("bigint" if name == "n_trades" else "double")
        .alias(name)
        for name, key in METRIC_KEYS.items()
    ]


def parse_report_files(files: DataFrame) -> DataFrame:
    """``ticker``, ``readable`` and the metrics of each ``<ticker>_result.json`` document.

    A metric that is absent or no finite number is null, as are all of an unreadable report.
    """
    ticker = F.left("file_name", F.length("file_name") - len(FILE_SUFFIX))
    report = parse_json_object(F.col("body"), _JSON_SCHEMA)
    return (
        files.filter(F.col("file_name").endswith(FILE_SUFFIX))
        .select(ticker.alias("ticker"), F.explode(F.array(report)).alias("report"))
        .select("ticker", F.isnotnull("report").alias("readable"), "report.*")
        .select("ticker", "readable", *_build_metric_columns())
    )


def parse_valid_reports(files: DataFrame) -> DataFrame:
    """Return the ``ticker`` and metrics of each report file that parses successfully."""
    return parse_report_files(files).filter("readable").drop("readable")


def unreadable_reports(files: DataFrame) -> DataFrame:
    """Return the ``ticker`` of each report file that fails to parse."""
    return parse_report_files(files).filter("NOT readable").select("ticker")


def write_reports(reports: DataFrame, path: str) -> None:
    """Write reports as JSON Lines, since one file per ticker would create too many small files."""
    reports.withColumnsRenamed(METRIC_KEYS).write.json(path, ignoreNullFields=False)


def read_reports(
    spark: SparkSession, path: str, labels: str = "request_id BIGINT"
) -> DataFrame:
    """Read :func:`write_reports` output, including the ``labels`` columns (null if missing)."""
    raw_df = spark.read.schema(f"ticker STRING, {_JSON_SCHEMA}, {labels}").json(path)
    return raw_df.select(
        "ticker", *_build_metric_columns(), *raw_df.columns[1 + len(METRIC_KEYS) :]
    )
