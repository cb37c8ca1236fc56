"""Jobs that store, publish and query backtest results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.windows import top_n_per_key
from barloom.operators.requests import with_reports
from barloom.operators.statements import extract_trades
from barloom.schemas import METRIC_COLUMNS
from barloom.sources.versioned import overlay
from barloom.warehouse import Warehouse

_RUN_KEY = ["request_id", "ticker"]


def store_accounts(
    warehouse: Warehouse, tickers: DataFrame, statements: DataFrame
) -> DataFrame:
    """Upsert the equity curves and trades of the distinct ``tickers``, and return the curves.

    A ticker with no tradable days or no trades gets a null placeholder row, which overwrites the
    rows from its earlier runs.
    """
    curves = warehouse.equity_curves.upsert(tickers.join(statements, "ticker", "left"))
    warehouse.trades.upsert(tickers.join(extract_trades(curves), "ticker", "left"))
    return curves.dropna(subset="date")


def store_run_results(warehouse: Warehouse, results: DataFrame) -> None:
    """Store each run's outcome by request, and the metrics of successful runs as JSON."""
    reports = results.filter("error IS NULL").select(*_RUN_KEY, *METRIC_COLUMNS)
    warehouse.request_reports.patch(reports.distinct())
    warehouse.request_outcomes.patch(
        results.select(*_RUN_KEY, "symbol", "submitted_at", "error")
    )


def filter_latest_successful_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Filter ``runs`` to each ticker's latest successful run across all stored requests."""
    successful_runs = warehouse.request_outcomes.read().filter("error IS NULL")
    latest_runs = top_n_per_key(
        successful_runs, ["ticker"], F.desc("submitted_at"), F.desc("request_id")
    )
    return runs.join(latest_runs, _RUN_KEY, "left_semi")


def publish_latest_reports(warehouse: Warehouse, tickers: DataFrame) -> int:
    """Publish the report of the latest successful request, if any, for each of the ``tickers``.

    All stored requests are considered, so the result is independent of run order and reruns.
    Returns the number of published reports.
    """
    latest_reports = filter_latest_successful_runs(
        warehouse, warehouse.request_reports.read()
    )
    reports = latest_reports.join(
        tickers.select("ticker").distinct(), "ticker", "left_semi"
    )
    return warehouse.reports.patch(reports).count()


def get_request_results(
    warehouse: Warehouse, request_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return each symbol's run outcome and current report for the given requests (default: all)."""
    outcomes = warehouse.request_outcomes.read()
    if request_ids is not None:
        outcomes = outcomes.filter(F.col("request_id").isin(*request_ids))
    runs = outcomes.join(warehouse.request_reports.read(), _RUN_KEY, "left").selectExpr(
        *_RUN_KEY,
        "symbol",
        "error AS run_error",
        "if(error IS NULL, return_pct, NULL) AS run_return_pct",
    )
    stored_reports = warehouse.reports.read().withColumnRenamed(
        "request_id", "report_request_id"
    )
    readable = stored_reports.withColumn("readable", F.lit(True))
    unreadable = warehouse.unreadable_reports.read().withColumn(
        "readable", F.lit(False)
    )
    reports = overlay([readable.limit(0).unionByName(unreadable, True), readable])
    return with_reports(runs, reports).selectExpr(
        "request_id",
        "symbol",
        "run_error",
        "run_return_pct",
        "nvl2(report_request_id, 'published', status) AS status",
        "report_request_id",
        *METRIC_COLUMNS,
    )
