"""Command-line interface with one subcommand per job.

Each job reads feeds from an input directory and persists its state in a warehouse directory. It
prints a single-line JSON summary and exits with status 1 on failure.
"""

import argparse
import datetime
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.features import split_by_time
from barloom.operators.listings import build_master_from_exchange
from barloom.operators.selection import create_ticker_df, symbols_to_tickers
from barloom.plans import (
    backfill,
    backtests,
    daily,
    master,
    migration,
    prices,
    research,
    splits,
)
from barloom.plans.holding import release_quarantined_batches
from barloom.plans.recovery import audit_stored_watermarks, recover_missing_days
from barloom.plans.results import get_request_results, publish_latest_reports
from barloom.session import create_session_builder
from barloom.settings import (
    ALL_MARKETS,
    MARKET_CHOICES,
    PERIODS,
    BacktestSettings,
    Period,
)
from barloom.sources.exchange_list import read_exchange_csv
from barloom.sources.inputs import read_table, stream_table
from barloom.streaming import monitoring, signals, upserts
from barloom.warehouse import Warehouse

JobSummary = dict[str, object]

_DEFAULTS = BacktestSettings()
_DATE_ARG_KWARGS = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_STREAMS = ("prices", "actions", "listings", "indicators", "orders", "load-counts")

_OPTIONS = {
    "symbols": {"nargs": "+", "help": "tickers, with or without the exchange suffix"},
    "request_ids": {
        "type": int,
        "nargs": "+",
        "help": "ids of requests that have been run",
    },
    "stream": {"choices": _STREAMS},
    "--run-date": _DATE_ARG_KWARGS | {"required": True, "help": "the day to run for"},
    "--since": _DATE_ARG_KWARGS
    | {"help": "the first day whose notices have not been applied"},
    "--effective-date": _DATE_ARG_KWARGS
    | {"required": True, "help": "the day of the split"},
    "--move-marks": _DATE_ARG_KWARGS
    | {"help": "also advance the watermarks, as of this day"},
    "--run-id": {
        "help": "a name under which the run can be started again without a new fetch"
    },
    "--basis-date": _DATE_ARG_KWARGS
    | {"help": "the vendor has adjusted for the splits up to this day"},
    "--detect-basis": {
        "action": "store_true",
        "help": "work that day out from the stored bars",
    },
    "--start": _DATE_ARG_KWARGS
    | {"required": True, "help": "the first day of the period"},
    "--end": _DATE_ARG_KWARGS | {"required": True, "help": "the day after its last"},
    "--symbols": {"nargs": "+", "default": (), "help": "just these tickers"},
    "--csv": {"help": "read this CSV file instead of the table of its lines"},
    "--master-csv": {"help": "a listing master as CSV"},
    "--watermark-json": {"help": "a file or folder of watermark documents"},
    "--price-files": {"help": "a folder with one <ticker>.parquet per ticker"},
    "--report-files": {"help": "a folder with one <ticker>_result.json per ticker"},
    "--periods": {
        "type": int,
        "nargs": "+",
        "default": PERIODS,
        "help": "look-backs in bars",
    },
    "--market": {"choices": MARKET_CHOICES, "default": ALL_MARKETS},
    "--full-load": {"action": "store_true", "help": "ignore the watermarks"},
    "--screen": {
        "action": "store_true",
        "help": "hold back batches that would damage prices",
    },
    "--test-size": {
        "type": float,
        "default": _DEFAULTS.test_size,
        "help": "share held out",
    },
    "--cash": {"type": float, "default": _DEFAULTS.cash, "help": "for each ticker"},
    "--commission": {
        "type": float,
        "default": _DEFAULTS.commission,
        "help": "share of each fill",
    },
    "--threshold": {
        "type": float,
        "default": _DEFAULTS.threshold,
        "help": "buy above this score",
    },
    "--held-out-only": {
        "action": "store_true",
        "help": "don't trade the training rows",
    },
}
_BACKTEST_OPTIONS = [
    "--run-date",
    *(f"--{name.replace('_', '-')}" for name in asdict(_DEFAULTS)),
]
_BASIS_OPTIONS = ["--basis-date", "--detect-basis"]
_PERIOD_OPTIONS = ["--run-date", "--start", "--end"]
_TRADING_OPTIONS = ["--full-load", "--cash", "--commission", "--threshold"]


@dataclass(frozen=True)
class Call:
    """Arguments, settings and warehouse for a single CLI invocation."""

    args: argparse.Namespace
    settings: BacktestSettings
    period: Period | None
    warehouse: Warehouse

    def table(self, name: str) -> DataFrame:
        """Read an input table as a batch DataFrame."""
        return read_table(self.warehouse.spark, self.args.input, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        return stream_table(self.warehouse.spark, self.args.input, name)


def import_files(ctx: Call) -> JobSummary:
    """Migrate state stored as one small file per ticker into the warehouse."""
    args = ctx.args
    imported = migration.import_files(
        ctx.warehouse,
        args.master_csv,
        args.price_files,
        args.watermark_json,
        args.report_files,
    )
    return {f"n_{name}": df.count() for name, df in imported.items()}


def build_master(ctx: Call) -> JobSummary:
    """Replace the listing master with the domestic stocks on the exchange's list."""
    if ctx.args.csv:
        instruments_df = read_exchange_csv(ctx.warehouse.spark, ctx.args.csv)
        return _summarize_row_count(
            ctx.warehouse.master.replace(build_master_from_exchange(instruments_df))
        )
    return _summarize_row_count(
        master.rebuild_master(ctx.warehouse, ctx.table("exchange_lines"))
    )


def daily_update(ctx: Call) -> JobSummary:
    """Update listings, load new prices, and adjust for the day's splits."""
    args = ctx.args
    feeds = (ctx.table("notice_pages"), ctx.table("vendor_prices"))
    report = daily.run_daily_update(
        ctx.warehouse,
        *feeds,
        args.run_date,
        args.since,
        args.full_load,
        run_id=args.run_id,
    )
    return asdict(report)


def reload_prices(ctx: Call) -> JobSummary:
    """Reload the full price history of a market's listed tickers from the vendor."""
    args = ctx.args
    vendor_df = ctx.table("vendor_prices")
    options = args.market, args.run_id, args.basis_date, args.detect_basis
    return _summarize_row_count(
        prices.reload_market(ctx.warehouse, vendor_df, args.run_date, *options)
    )


def backfill_gaps(ctx: Call) -> JobSummary:
    """Backfill missing trading days within the stored price histories."""
    options = ctx.args.run_date, ctx.args.basis_date, ctx.args.detect_basis
    backfilled_df = backfill.backfill_gaps(
        ctx.warehouse, ctx.table("vendor_prices"), *options
    )
    return _summarize_row_count(backfilled_df) | {
        "n_unserved": ctx.warehouse.unserved_ranges.read().count()
    }


def backfill_period(ctx: Call) -> JobSummary:
    """Backfill a date range for the given tickers, overwriting the stored bars for those days."""
    warehouse = ctx.warehouse
    vendor_df = ctx.table("vendor_prices")
    tickers_df = create_ticker_df(warehouse.spark, symbols_to_tickers(ctx.args.symbols))
    options = ctx.args.run_date, ctx.args.basis_date, ctx.args.detect_basis
    backfilled_df = backfill.backfill_period(
        warehouse, tickers_df, ctx.period, vendor_df, *options
    )
    return _summarize_row_count(backfilled_df) | {
        "n_unserved": warehouse.unserved_ranges.read().count()
    }


def audit_watermarks(ctx: Call) -> JobSummary:
    """Count the watermarks that are in sync with, behind or ahead of the stored bars."""
    return _count_by_status(audit_stored_watermarks(ctx.warehouse), "status")


def recover_lost_days(ctx: Call) -> JobSummary:
    """Roll back watermarks that are ahead of the stored bars and fetch the missing days."""
    options = ctx.args.run_date, ctx.args.basis_date, ctx.args.detect_basis
    return _count_by_status(
        recover_missing_days(ctx.warehouse, ctx.table("vendor_prices"), *options),
        "status",
    )


def merge_prices(ctx: Call) -> JobSummary:
    """Land the input batches in the raw layer and merge them into the price history."""
    landed_df = prices.land_batches(ctx.warehouse, ctx.table("raw_prices"))
    merged_df = prices.rewrite_history(ctx.warehouse, landed_df)
    if ctx.args.move_marks:
        prices.rewrite_watermarks(ctx.warehouse, landed_df, ctx.args.move_marks)
    return _summarize_row_count(merged_df)


def record_actions(ctx: Call) -> JobSummary:
    """Merge all split notices in the fetched pages into the action log."""
    return _count_by_status(
        splits.record_notices(ctx.warehouse, ctx.table("notice_pages")), "change"
    )


def apply_actions(ctx: Call) -> JobSummary:
    """Adjust prices for all pending corporate actions up to the run date."""
    return {"n_applied": splits.apply_pending_actions(ctx.warehouse, ctx.args.run_date)}


def cancel_actions(ctx: Call) -> JobSummary:
    """Cancel the given tickers' splits on an effective date and revert any price adjustments."""
    tickers = symbols_to_tickers(ctx.args.symbols)
    return {
        "n_cancelled": splits.cancel_actions(
            ctx.warehouse, tickers, ctx.args.effective_date
        )
    }


def cancel_withdrawn(ctx: Call) -> JobSummary:
    """Cancel splits logged for the run date that no longer appear in its notice pages."""
    pages_df = ctx.table("notice_pages")
    return {
        "n_cancelled": splits.cancel_withdrawn_actions(
            ctx.warehouse, pages_df, ctx.args.run_date
        )
    }


def build_features(ctx: Call) -> JobSummary:
    """Build indicators and labels from the stored prices, adjusted for the applied splits."""
    bars_df = ctx.warehouse.adjusted_prices(with_basis_date=True)
    return _summarize_row_count(
        research.rebuild_features(ctx.warehouse, bars_df, ctx.args.periods)
    )


def refresh_features(ctx: Call) -> JobSummary:
    """Rebuild features only for tickers whose prices or splits have changed."""
    return {
        "n_rebuilt": research.rebuild_stale_features(
            ctx.warehouse, ctx.args.periods
        ).count()
    }


def train_models(ctx: Call) -> JobSummary:
    """Train and save a random forest per ticker from the stored features."""
    dataset_df = split_by_time(ctx.warehouse.features.read(), ctx.args.test_size)
    models_df = research.train_and_summarize_forests(ctx.warehouse, dataset_df)
    summary_df = models_df.selectExpr(
        "count(*) AS n_models", "min(train_accuracy) AS worst_fit"
    )
    return summary_df.first().asDict()


def score_bars(ctx: Call) -> JobSummary:
    """Score the bars after each stored model's training period, without retraining."""
    scores_df = research.score_bars_since_training(ctx.warehouse)
    return _summarize_row_count(scores_df) | {
        "n_without_forest": ctx.warehouse.without_forest.read().count()
    }


def backtest(ctx: Call) -> JobSummary:
    """Backtest the given tickers, whether or not they are listed."""
    args = ctx.args
    vendor_df = ctx.table("vendor_prices")
    results_df = backtests.run_symbol_backtest(
        ctx.warehouse, vendor_df, args.run_date, args.symbols, ctx.settings
    )
    return {row.ticker: row.asDict() for row in results_df.collect()}


def backtest_market(ctx: Call) -> JobSummary:
    """Backtest every listed ticker in a market."""
    args = ctx.args
    vendor_df = ctx.table("vendor_prices")
    results_df = backtests.run_market_backtest(
        ctx.warehouse, vendor_df, args.run_date, args.market, ctx.settings
    )
    return _count_by_status(results_df, "error")


def backtest_period(ctx: Call) -> JobSummary:
    """Backtest a market or the given tickers over a date range, training on earlier data."""
    args = ctx.args
    vendor_df = ctx.table("vendor_prices")
    results_df = backtests.run_period_backtest(
        ctx.warehouse,
        vendor_df,
        args.run_date,
        ctx.period,
        args.market,
        args.symbols,
        ctx.settings,
    )
    if args.symbols:
        return {
            row.ticker: row.asDict() for row in results_df.drop("predictions").collect()
        }
    return _count_by_status(results_df, "error")


def backtest_requests(ctx: Call) -> JobSummary:
    """Run the input backtest requests and publish each ticker's latest successful result."""
    feeds = ctx.table("backtest_requests"), ctx.table("vendor_prices")
    results_df = backtests.run_requested_backtests(
        ctx.warehouse, *feeds, ctx.args.run_date
    )
    n_published = publish_latest_reports(
        ctx.warehouse, results_df.filter("error IS NULL")
    )
    return _count_by_status(results_df, "error") | {"n_published": n_published}


def nightly(ctx: Call) -> JobSummary:
    """Run the daily update, then backtest the market on the adjusted prices."""
    feeds = (ctx.table("notice_pages"), ctx.table("vendor_prices"))
    run_date = ctx.args.run_date
    results_df = backtests.run_nightly_research(
        ctx.warehouse, *feeds, run_date, ctx.settings
    )
    return _count_by_status(results_df, "error")


def results(ctx: Call) -> JobSummary:
    """Show the stored metrics for each given ticker, or null if it has no report."""
    ticker_by_symbol = {symbol: symbol.partition(".")[0] for symbol in ctx.args.symbols}
    reports_df = ctx.warehouse.reports.read().filter(
        F.col("ticker").isin(*ticker_by_symbol.values())
    )
    report_by_ticker = {row.ticker: row.asDict() for row in reports_df.collect()}
    return {
        symbol: report_by_ticker.get(ticker)
        for symbol, ticker in ticker_by_symbol.items()
    }


def accounts(ctx: Call) -> JobSummary:
    """Show the stored trades and equity curves of the given tickers, without running a backtest."""
    tickers = symbols_to_tickers(ctx.args.symbols)
    warehouse = ctx.warehouse
    tables = {
        "trades": warehouse.trades.read(tickers).orderBy("trade_id"),
        "curve": warehouse.equity_curves.read(tickers).orderBy("date"),
    }
    summary = {ticker: {name: [] for name in tables} for ticker in tickers}
    for name, df in tables.items():
        for row in df.toArrow().to_pylist():
            summary[row.pop("ticker")][name].append(row)
    return summary


def request_results(ctx: Call) -> JobSummary:
    """Show the outcome of each symbol in the given requests, with its ticker's current report."""
    summary = {str(request_id): {} for request_id in ctx.args.request_ids}
    for row in get_request_results(ctx.warehouse, ctx.args.request_ids).collect():
        summary[str(row.request_id)][row.symbol] = row.asDict()
    return summary


def stream(ctx: Call) -> JobSummary:
    """Process the files that have landed in the input directory since this stream last ran."""
    warehouse, args = ctx.warehouse, ctx.args
    match args.stream:
        case "prices":
            output_df = upserts.upsert_prices(
                warehouse, args.input, args.run_date, screen=args.screen
            )
        case "actions":
            output_df = upserts.upsert_actions(
                warehouse, ctx.stream("notice_pages"), args.run_date
            )
        case "listings":
            if args.since is None:
                raise SystemExit(
                    "The listings stream needs --since, the first day that it covers"
                )
            pages_df = ctx.stream("notice_pages")
            output_df = upserts.upsert_listings(
                warehouse, pages_df, args.since, args.run_date
            )
        case "indicators":
            output_df = signals.track_indicators(warehouse, ctx.stream("price_history"))
        case "orders":
            output_df = signals.emit_orders(
                warehouse, ctx.stream("scored_bars"), args.threshold
            )
        case _:
            output_df = monitoring.count_loads(warehouse, ctx.stream("raw_prices"))
    return _summarize_row_count(output_df)


def held_batches(ctx: Call) -> JobSummary:
    """Count the batches quarantined by price stream validation, grouped by failure reason."""
    return _count_by_status(ctx.warehouse.held_batches.read(), "fault")


def release_batches(ctx: Call) -> JobSummary:
    """Merge quarantined batches, preserving the precedence assigned at ingestion."""
    tickers = symbols_to_tickers(ctx.args.symbols) or None
    return {
        "n_released": release_quarantined_batches(
            ctx.warehouse, ctx.args.run_date, tickers
        )
    }


def compact(ctx: Call) -> JobSummary:
    """Compact tables that have patches and list the superseded directories that can be expired."""
    return {"superseded": ctx.warehouse.compact()}


_COMMANDS: dict[Callable[[Call], JobSummary], Sequence[str]] = {
    import_files: [
        "--master-csv",
        "--price-files",
        "--watermark-json",
        "--report-files",
    ],
    build_master: ["--csv"],
    daily_update: ["--run-date", "--since", "--full-load", "--run-id"],
    reload_prices: ["--run-date", "--market", "--run-id", *_BASIS_OPTIONS],
    backfill_gaps: ["--run-date", *_BASIS_OPTIONS],
    backfill_period: ["symbols", *_PERIOD_OPTIONS, *_BASIS_OPTIONS],
    audit_watermarks: [],
    recover_lost_days: ["--run-date", *_BASIS_OPTIONS],
    merge_prices: ["--move-marks"],
    record_actions: [],
    apply_actions: ["--run-date"],
    cancel_actions: ["symbols", "--effective-date"],
    cancel_withdrawn: ["--run-date"],
    build_features: ["--periods"],
    refresh_features: ["--periods"],
    train_models: ["--test-size"],
    score_bars: [],
    backtest: ["symbols", *_BACKTEST_OPTIONS],
    backtest_market: ["--market", *_BACKTEST_OPTIONS],
    backtest_period: ["--market", "--symbols", *_PERIOD_OPTIONS, *_TRADING_OPTIONS],
    backtest_requests: ["--run-date"],
    nightly: _BACKTEST_OPTIONS,
    results: ["symbols"],
    accounts: ["symbols"],
    request_results: ["request_ids"],
    stream: ["stream", "--run-date", "--since", "--threshold", "--screen"],
    held_batches: [],
    release_batches: ["--run-date", "--symbols"],
    compact: [],
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's function name and docstring."""
    parser = argparse.ArgumentParser(prog="barloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the folder that keeps the state"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        overrides = {
            name: getattr(args, name) for name in asdict(_DEFAULTS) if name in args
        }
        settings = BacktestSettings(**overrides)
        period = Period(args.start, args.end) if "start" in args else None
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    warehouse = Warehouse(
        create_session_builder().getOrCreate(), args.warehouse, seed_dir=args.input
    )
    summary = args.job(Call(args, settings, period, warehouse))
    print(json.dumps(summary, ensure_ascii=False, default=str))
    return 0 if summary.get("overall_success", True) else 1


def _summarize_row_count(df: DataFrame) -> JobSummary:
    return {"n_rows": df.count()}


def _count_by_status(df: DataFrame, status_col: str) -> JobSummary:
    return dict(
        sorted(df.fillna("ok", status_col).groupBy(status_col).count().collect())
    )
