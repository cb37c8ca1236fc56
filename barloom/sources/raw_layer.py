"""The append-only raw layer: batches are stored as received, and each row is written once.

Each fetch or feed delivery is written to its own landing directory and gets the next ``epoch``. An
index by ticker maps each batch to its landing and to the epoch that sets its precedence, as
described in :mod:`barloom.operators.ordering`. Rows are visible only through that index, so jobs
never list all landings and open only the ones they need.
"""

import datetime
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom import schemas
from barloom.operators import ordering
from barloom.operators.selection import Tickers
from barloom.operators.skew import skew_safe_left_join
from barloom.session import materialize
from barloom.sources.folders import HadoopPath, create_empty_df
from barloom.sources.series import TimeSeriesTable

_STORAGE_SCHEMA = f"{schemas.RAW_PRICES}, basis_date DATE"
_BATCH_KEY_COLUMNS = list(schemas.BATCH_KEY)


class RawLayer:
    """Parquet partitioned as ``load_mode=<mode>/landing=<name>``, so no batch is overwritten."""

    def __init__(self, folder: HadoopPath, index: TimeSeriesTable) -> None:
        self.folder = folder
        self.index = index

    def read(
        self, ticker: str | None = None, load_mode: str | None = None
    ) -> DataFrame:
        """Read stored rows, optionally by ticker or load mode. A missing directory yields none."""
        if ticker is None:
            df = self._read(_get_landing_names(self.index.read()))
        else:
            df = self._read(_get_landing_names(self.index.read([ticker])))
            df = df.filter(F.col("ticker") == ticker)
        return df if load_mode is None else df.filter(F.col("load_mode") == load_mode)

    def last_epoch(self) -> int:
        """Return the latest epoch, an upper bound on the epoch of every batch."""
        return self.index.version()

    def add_fetch(
        self, df: DataFrame, run_date: datetime.date, run_id: str | None = None
    ) -> DataFrame:
        """Store fetched batches under a new highest epoch and return their rows.

        Each batch's ``seq`` must start at 1. A batch already stored by a fetch on the same date
        gets the new epoch but is not written again.
        """
        epoch, landing = self._next_landing()
        refetched_batches = (
            self.index.read()
            .filter(F.col("fetch_date") == run_date)
            .select(*_BATCH_KEY_COLUMNS, "landing")
        )
        if refetched_batches.isEmpty():
            refetched_batches = refetched_batches.limit(0)
        else:
            df = materialize(df)
            refetched_batches = refetched_batches.join(
                df.filter("seq = 1"), _BATCH_KEY_COLUMNS, "left_semi"
            ).distinct()
        self._write(
            df.join(refetched_batches, _BATCH_KEY_COLUMNS, "left_anti"), landing
        )

        new_df = self._read([landing])
        previous_landings = _get_landing_names(refetched_batches)
        if self._paths([landing, *previous_landings]):
            new_entries = new_df.filter("seq = 1").select(
                *_BATCH_KEY_COLUMNS, F.lit(landing).alias("landing")
            )
            self._enter(
                new_entries.union(refetched_batches),
                epoch=epoch,
                fetch_date=run_date,
                run_id=run_id,
            )
        existing_df = self._read(previous_landings).join(
            refetched_batches, _BATCH_KEY_COLUMNS, "left_semi"
        )
        return ordering.with_default_epoch(new_df.unionByName(existing_df), epoch)

    def fetched_by(
        self, run_id: str, run_date: datetime.date | None = None
    ) -> DataFrame | None:
        """Return a run's batches with their original epoch, or None if the run stored none.

        A ``run_id`` may be reused on other dates. Without a ``run_date``, its latest run is used.
        """
        entries = self.index.read().filter(F.col("run_id") == run_id)
        if run_date is not None:
            entries = entries.filter(F.col("fetch_date") == run_date)
        if (latest_entry := entries.orderBy(F.desc("epoch")).first()) is None:
            return None
        entries = entries.filter(F.col("epoch") == latest_entry["epoch"])
        df = self._read(_get_landing_names(entries)).join(
            entries, _BATCH_KEY_COLUMNS, "left_semi"
        )
        return ordering.with_default_epoch(df, latest_entry["epoch"])

    def add_delivery(self, df: DataFrame, batches: DataFrame) -> DataFrame:
        """Append the new rows of the deduplicated ``df`` and return all rows of its ``batches``."""
        if batches.isEmpty():
            return ordering.with_default_epoch(self._read([]))
        epoch, landing = self._next_landing()
        existing_entries = self._overtakers(batches)
        # Update the index before writing the data: an index entry without rows is harmless.
        entries = self._enter(
            ordering.assign_batch_epochs(batches, existing_entries, epoch),
            landing=landing,
        )
        if existing_entries is None:
            self._write(df, landing)
            return ordering.with_default_epoch(self._read([landing]), epoch)

        matched_entries = existing_entries.join(
            entries, _BATCH_KEY_COLUMNS, "left_semi"
        )
        existing_df = self._read(_get_landing_names(matched_entries)).join(
            entries, _BATCH_KEY_COLUMNS, "left_semi"
        )
        self._write(df.join(existing_df, list(schemas.RAW_KEY), "left_anti"), landing)
        return ordering.with_epochs(
            self._read([landing]).unionByName(existing_df), entries, epoch
        )

    def delivered(self, keys: DataFrame, tickers: Tickers | None = None) -> DataFrame:
        """Read the feed batches matching ``keys``, with epochs. ``tickers`` prunes the lookup."""
        entries = (
            self.index.read(tickers)
            .filter("fetch_date IS NULL")
            .join(keys, _BATCH_KEY_COLUMNS, "left_semi")
        )
        epochs = entries.groupBy(_BATCH_KEY_COLUMNS).agg(F.min("epoch").alias("epoch"))
        df = skew_safe_left_join(
            self._read(_get_landing_names(entries)),
            epochs,
            _BATCH_KEY_COLUMNS,
            spread_by="seq",
        )
        return df.filter("epoch IS NOT NULL")

    def rank(self, batches: DataFrame, is_trial: bool = False) -> DataFrame:
        """Assign an ``epoch`` to delivered batches without storing their rows.

        With ``is_trial``, this is a dry run that also leaves the index unchanged.
        """
        epoch = self.last_epoch() + 1 if is_trial else self._next_landing()[0]
        existing_entries = self._overtakers(batches)
        entries = ordering.assign_batch_epochs(batches, existing_entries, epoch)
        if not is_trial:
            entries = self._enter(entries)
        if existing_entries is None:
            return ordering.with_default_epoch(batches, epoch)
        return ordering.with_epochs(batches, entries, epoch)

    def _overtakers(self, batches: DataFrame) -> DataFrame | None:
        """Return feed index entries at or above the lowest id in ``batches``, or None if empty.

        Parquet min/max statistics let the scan skip older parts of the index.
        """
        if not self.index.is_written():
            return None
        [min_batch_id] = batches.agg(F.min("batch_id")).first()
        entries = self.index.read().filter(
            F.isnull("fetch_date") & (F.col("batch_id") >= min_batch_id)
        )
        return None if entries.isEmpty() else entries

    def _next_landing(self) -> tuple[int, str]:
        """Return the next index version as the epoch, and a landing name unique to this attempt."""
        self.index.make_room()
        epoch = self.index.next_version()
        return epoch, f"{epoch:08d}-{uuid.uuid4().hex[:8]}"

    def _enter(self, entries: DataFrame, **labels: object) -> DataFrame:
        return self.index.patch(
            entries.withColumns({k: F.lit(v) for k, v in labels.items()})
        )

    def _write(self, df: DataFrame, landing: str) -> None:
        output_df = df.to(StructType.fromDDL(_STORAGE_SCHEMA)).withColumn(
            "landing", F.lit(landing)
        )
        output_df.write.mode("append").partitionBy("load_mode", "landing").parquet(
            self.folder.path
        )

    def _paths(self, landings: list[str]) -> list[str]:
        return [
            path
            for name in landings
            for path in self.folder.glob(f"*=*/landing={name}")
        ]

    def _read(self, landings: list[str]) -> DataFrame:
        if not (paths := self._paths(landings)):
            return create_empty_df(self.folder.spark, _STORAGE_SCHEMA)
        reader = self.folder.spark.read.schema(f"{_STORAGE_SCHEMA}, landing STRING")
        stored_df = reader.option("basePath", self.folder.path).parquet(*paths)
        # An empty string partition value is read back as null.
        return stored_df.fillna("", "load_mode").selectExpr(
            *schemas.RAW_COLUMNS, "basis_date"
        )


def _get_landing_names(entries: DataFrame) -> list[str]:
    """Collect the distinct landing names in ``entries``, one per fetch or delivery."""
    return [name for (name,) in entries.select("landing").dropna().distinct().collect()]
