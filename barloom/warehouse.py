"""Tables that persist between job runs, stored under a single root directory."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom import schemas
from barloom.operators import actions, merging
from barloom.operators.adjustment import apply_factors
from barloom.operators.features import feature_schema
from barloom.operators.indicators import indicator_schema
from barloom.operators.selection import Tickers
from barloom.settings import PERIODS
from barloom.sources import master_csv, report_json, watermark_json
from barloom.sources.folders import HadoopPath
from barloom.sources.inputs import read_table
from barloom.sources.raw_layer import RawLayer
from barloom.sources.series import TimeSeriesTable
from barloom.sources.versioned import (
    FileFormat,
    VersionedTable,
    overlay,
    parquet_format,
)

_MASTER_CSV_FORMAT = FileFormat(
    schemas.MASTER,
    partial(master_csv.read_master_csv, keep_empty_text=True),
    master_csv.write_master_csv,
)
_WATERMARK_JSON_FORMAT = FileFormat(
    schemas.WATERMARKS,
    watermark_json.read_saved_watermarks,
    watermark_json.write_watermarks,
)
_TICKERS_FORMAT = parquet_format("ticker STRING")


def _make_report_json_format(labels: str) -> FileFormat:
    read = partial(report_json.read_reports, labels=labels)
    return FileFormat(f"{schemas.REPORTS}, {labels}", read, report_json.write_reports)


_REPORT_JSON_FORMAT = _make_report_json_format("request_id BIGINT")
_PERIOD_REPORT_JSON_FORMAT = _make_report_json_format("start_date DATE, end_date DATE")


class Warehouse:
    """Persistent tables. Until a table is written, reads fall back to its data in ``seed_dir``.

    ``seed_dir`` is a read-only input directory. Without one, tables start empty.
    """

    def __init__(
        self, spark: SparkSession, root: str, seed_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root)
        self._seed_dir = seed_dir
        self._tables: dict[str, VersionedTable] = {}

        # Listings
        self.master = self._table("master", _MASTER_CSV_FORMAT, self._seed("listings"))
        self.opening_master = self._table(
            "opening_master", parquet_format(schemas.MASTER)
        )
        self.listing_events = self._table(
            "listing_events", parquet_format(schemas.LISTING_EVENTS)
        )

        # Prices
        union_all = partial(reduce, DataFrame.union)
        index = self._series(
            "raw_index", schemas.BATCH_INDEX, combine=union_all, order="batch_id"
        )
        self.raw = RawLayer(self.root / "raw", index)
        self.held_batches = self._table(
            "held_batches",
            parquet_format(schemas.BATCH_VALIDATION_RESULTS),
            combine=partial(overlay, key=list(schemas.BATCH_KEY)),
            required="fault",
        )
        self.cleaned = self._table("cleaned", parquet_format(schemas.CLEANED_BATCHES))
        self.history = self._series(
            "history",
            schemas.VERSIONED_PRICES,
            initial=self._seed("price_history", merging.as_history),
            combine=merging.merge_histories,
        )
        self.unserved_ranges = self._table(
            "unserved_ranges", parquet_format(schemas.DATE_RANGES)
        )
        self.watermarks = self._table(
            "watermarks",
            _WATERMARK_JSON_FORMAT,
            self._seed("watermark_files", watermark_json.parse_watermark_files),
            required="latest_date",
        )
        self.load_counts = self._table(
            "load_counts",
            parquet_format(schemas.LOAD_COUNTS),
            combine=partial(overlay, key="fetch_date"),
        )

        # Splits
        self.action_log = self._table(
            "action_log",
            parquet_format(schemas.ACTION_LOG),
            self._seed("action_rows", actions.log_from_recorded),
            lambda logs: actions.upsert(*logs),
        )
        self.rejected_notices = self._table(
            "rejected_notices", parquet_format(schemas.REJECTED_ACTIONS)
        )
        self.action_outcomes = self._table(
            "action_outcomes", parquet_format(schemas.ACTION_OUTCOMES)
        )
        self.split_factors = self._series(
            "split_factors",
            schemas.SPLIT_FACTORS,
            required="factor",
            order="effective_date",
        )
        self._factor_receipts = self.root / "factor_receipts"

        # Research
        self.features = self.features_of(PERIODS)
        self.latest_indicators = self._table(
            "latest_indicators",
            parquet_format(
                f"ticker STRING, date DATE, n_bars BIGINT, {indicator_schema()}"
            ),
        )
        self.forests = self._table("forests", parquet_format(schemas.FOREST_MODELS))
        self.scores = self._series("scores", schemas.SCORES)
        self.without_features = self._table("without_features", _TICKERS_FORMAT)
        self.without_forest = self._table("without_forest", _TICKERS_FORMAT)
        self.trades = self._series(
            "trades", schemas.TRADES, required="trade_id", order="trade_id"
        )
        self.equity_curves = self._series(
            "equity_curves", schemas.EQUITY_CURVES, required="date", is_computed=True
        )

        # Results
        self.reports = self._table(
            "reports",
            _REPORT_JSON_FORMAT,
            self._seed("saved_reports", _parse_seed_reports),
        )
        self.unreadable_reports = self._table(
            "unreadable_reports",
            _TICKERS_FORMAT,
            self._seed("saved_reports", report_json.unreadable_reports),
        )
        merge_by_period = partial(overlay, key=["ticker", "start_date", "end_date"])
        self.period_reports = self._table(
            "period_reports", _PERIOD_REPORT_JSON_FORMAT, combine=merge_by_period
        )
        merge_by_request = partial(overlay, key="request_id")
        self.request_reports = self._table(
            "request_reports", _REPORT_JSON_FORMAT, combine=merge_by_request
        )
        self.request_outcomes = self._table(
            "request_outcomes",
            parquet_format(schemas.REQUEST_OUTCOMES),
            combine=merge_by_request,
        )

    def features_of(self, periods: Sequence[int]) -> TimeSeriesTable:
        """Return the feature table for ``periods``. Each choice has its own schema and table."""
        name = "features_" + "_".join(map(str, periods))
        schema = feature_schema(periods)
        combine = partial(overlay, is_bucketed=True)
        return self._series(
            name, schema, combine=combine, required="date", is_computed=True
        )

    def latest_bars(self, tickers: Tickers | None = None) -> DataFrame:
        """Read current bars with their ranks in one scan, optionally filtered to ``tickers``."""
        return merging.latest_bars(self.history.layers(tickers))

    def prices(self, tickers: Tickers | None = None) -> DataFrame:
        """Return the current bars as loaded, without applying split factors."""
        return self.latest_bars(tickers).select(*schemas.PRICE_COLUMNS)

    def adjusted_prices(
        self, tickers: Tickers | None = None, with_basis_date: bool = False
    ) -> DataFrame:
        """Return bars adjusted for all applied actions, with ``factor`` and ``is_adjusted``."""
        bars = self.latest_bars(tickers).select(*schemas.PRICE_COLUMNS, "basis_date")
        ticker_list = None if isinstance(tickers, DataFrame) else tickers
        adjusted_df = apply_factors(bars, self.split_factors.read(ticker_list))
        return adjusted_df if with_basis_date else adjusted_df.drop("basis_date")

    def priced_tickers(self) -> DataFrame:
        """Return the distinct tickers that have bars.

        A patch never deletes all of a ticker's bars, so the layers do not need to be merged.
        """
        tickers = (layer.select("ticker") for layer in self.history.layers())
        return reduce(DataFrame.union, tickers).distinct()

    def has_current_factors(self) -> bool:
        """Return whether the split factors are known to reflect the latest action log version."""
        version = self.action_log.version()
        return not version or (self._factor_receipts / str(version)).exists()

    def confirm_factors(self) -> None:
        """Write a marker recording that the split factors reflect the latest action log version."""
        self._factor_receipts.touch(str(self.action_log.version()))

    def compact(self) -> list[str]:
        """Compact every table that has patches, and return the superseded directories."""
        had_current_factors = self.has_current_factors()
        for table in self._tables.values():
            table.compact()
        if had_current_factors and not self.has_current_factors():
            self.confirm_factors()  # Compaction bumped the log version without changing any action
        return [path for table in self._tables.values() for path in table.superseded()]

    def _table(
        self,
        name: str,
        file_format: FileFormat,
        initial: Callable[[], DataFrame] | None = None,
        combine: Callable[[Sequence[DataFrame]], DataFrame] = overlay,
        required: str | None = None,
    ) -> VersionedTable:
        table = VersionedTable(
            self.root / name, file_format, initial, combine, required
        )
        self._tables[name] = table
        return table

    def _series(self, name: str, schema: str, **options) -> TimeSeriesTable:
        table = self._tables[name] = TimeSeriesTable(
            self.root / name, schema, **options
        )
        return table

    def _seed(
        self, name: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> Callable[[], DataFrame] | None:
        if self._seed_dir is None:
            return None
        return lambda: transform(read_table(self.spark, self._seed_dir, name))


def _parse_seed_reports(files: DataFrame) -> DataFrame:
    return report_json.parse_valid_reports(files).withColumn(
        "request_id", F.lit(None).cast("bigint")
    )
