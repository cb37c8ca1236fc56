"""Migrate state from a single-machine setup that stores one small file per ticker."""

from pyspark.sql import DataFrame

from barloom.operators.merging import as_history
from barloom.sources.folders import HadoopPath, read_whole_text_files
from barloom.sources.master_csv import read_master_csv
from barloom.sources.report_json import parse_valid_reports
from barloom.sources.vendor_files import read_ticker_files
from barloom.sources.watermark_json import parse_watermark_files
from barloom.warehouse import Warehouse


def import_files(
    warehouse: Warehouse,
    master_csv: str | None = None,
    price_files: str | None = None,
    watermark_json: str | None = None,
    report_files: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite each table for which a path is given, and return those tables keyed by name.

    The readers treat a missing path as an empty table, so all paths are validated first.
    """
    spark, imported = warehouse.spark, {}
    for path in filter(None, (master_csv, price_files, watermark_json, report_files)):
        if not HadoopPath(spark, path).exists():
            raise FileNotFoundError(path)

    if master_csv:
        imported["listings"] = warehouse.master.replace(
            read_master_csv(spark, master_csv)
        )
    if price_files:
        history = as_history(read_ticker_files(spark, price_files))
        imported["bars"] = warehouse.history.replace(history)
    if watermark_json:
        watermarks = parse_watermark_files(read_whole_text_files(spark, watermark_json))
        imported["watermarks"] = warehouse.watermarks.replace(watermarks)
    if report_files:
        reports = parse_valid_reports(read_whole_text_files(spark, report_files))
        imported["reports"] = warehouse.reports.replace(reports)
    return imported
