"""Time series with many rows per ticker, stored as bucketed Parquet tables.

Windows and joins on the ticker need no shuffle after a read, and a filter on the ticker is pruned
to one bucket. Updating a subset of tickers rewrites only their buckets, and each bucket is read
from the latest version that contains it.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from barloom.session import estimate_source_bytes
from barloom.sources.folders import HadoopPath, get_no_dictionary_options
from barloom.sources.versioned import (
    PART,
    WHOLE,
    VersionedTable,
    overlay,
    parquet_format,
)

# Defaults to the number of shuffle partitions. Incremental writes keep the table's bucket count.
NUM_BUCKETS = "spark.barloom.buckets"

# Target bytes of stored bars per task. The features derived from them are about 40 times larger
# while being sorted for the write.
SOURCE_BYTES_PER_TASK = "spark.barloom.sourceBytesPerTask"
_DEFAULT_SOURCE_BYTES_PER_TASK = 4 * 2**20

_BUCKET_MARKER_PREFIX = "_BUCKETS_"
_BUCKET_ID_PATTERN = re.compile(r"_(\d+)\.c[^/]*$")

# Maps each version directory to the bucket IDs to read from it.
_Sources = dict[str, set[str]]


class TimeSeriesTable(VersionedTable):
    """A versioned table bucketed by ticker, with files sorted by ticker and ``order``.

    Set ``is_computed`` when the double columns hold derived values rather than prices. Such values
    rarely repeat, so dictionary encoding is disabled for them.
    """

    def __init__(
        self,
        folder: HadoopPath,
        schema: str,
        initial: Callable[[], DataFrame] | None = None,
        combine: Callable[[Sequence[DataFrame]], DataFrame] = overlay,
        required: str | None = None,
        order: str = "date",
        is_computed: bool = False,
    ) -> None:
        super().__init__(folder, parquet_format(schema), initial, combine, required)
        self._is_seeded = bool(initial)
        self._order = order
        self._is_computed = is_computed
        self._min_tasks = 1

    @contextmanager
    def deriving_from(self, source_df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``source_df``, partitioned by ticker for deriving and writing rows in the block.

        A write task sorts all of its rows, so a large bucket is split across several tasks, each
        writing one file. Only the narrow source is shuffled for this, and only if it is large.
        """
        conf = self.folder.spark.conf
        n_buckets = self._choose_n_buckets(PART)
        bytes_per_task = int(
            conf.get(SOURCE_BYTES_PER_TASK, str(_DEFAULT_SOURCE_BYTES_PER_TASK))
        )
        self._min_tasks = estimate_source_bytes(source_df) // bytes_per_task + 1
        try:
            n_tasks = self._count_tasks(n_buckets)
            yield (
                source_df.repartition(n_tasks, "ticker")
                if n_tasks > n_buckets
                else source_df
            )
        finally:
            self._min_tasks = 1

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` by ticker without leaving a patch, and return them read from storage."""
        bases, patches = self._current()
        if patches or (self._is_seeded and not bases):
            written_df = self.patch(rows)
            self.compact()
            return written_df
        if not bases:
            return self.replace(rows)
        with self._committing(PART) as version:
            self._write(rows, version)
            written_df = self._read(version)
            if affected := self._sources(bases, self._buckets_in(version)):
                tickers = written_df.select("ticker").distinct()
                self._write(
                    self._scan(affected).join(tickers, "ticker", "left_anti"), version
                )
        return written_df

    def compact(self) -> None:
        """Rewrite the patched buckets, or the full table if the configured bucket count differs."""
        bases, patches = self._current()
        target_n_buckets = int(self.folder.spark.conf.get(NUM_BUCKETS, "0"))
        if not bases:
            super().compact()
        elif target_n_buckets not in (0, self._n_buckets(bases[0])):
            self.replace(self.read())
        elif patches:
            layers = [self._read(patch) for patch in patches]
            if affected := self._sources(
                bases, set().union(*map(self._buckets_in, patches))
            ):
                layers.insert(0, self._scan(affected))
            self._commit(self._combine(layers), PART)

    def _is_whole(self, base: str) -> bool:
        """Treat a partial snapshot with every bucket as full, so readers skip older versions."""
        return super()._is_whole(base) or len(
            self._buckets_in(base)
        ) == self._n_buckets(base)

    def _bases_in_use(self, bases: list[str]) -> list[str]:
        # The first base marks the start of the table, even if all of its buckets are superseded.
        return [*bases[:1], *bases[-1:], *self._sources(bases)]

    def _read_bases(self, bases: list[str]) -> DataFrame:
        sources = self._sources(bases) if len(bases) > 1 else {}
        return (
            self._scan(sources)
            if len(sources) > 1
            else self._read(max(sources or bases))
        )

    def _sources(
        self, bases: list[str], bucket_filter: set[str] | None = None
    ) -> _Sources:
        sources, seen = {}, set()
        for version in reversed(bases):
            buckets = self._buckets_in(version)
            if (
                live_buckets := (
                    buckets if bucket_filter is None else buckets & bucket_filter
                )
                - seen
            ):
                sources[version] = live_buckets
            seen |= buckets
        return sources

    def _scan(self, sources: _Sources) -> DataFrame:
        """Read files from several version directories in a single bucketed scan."""
        globs = [
            f"{name}/part-*_{{{','.join(sorted(ids))}}}.c*"
            for name, ids in sources.items()
        ]
        return self._load(f"{{{','.join(globs)}}}", self._n_buckets(max(sources)))

    def _read(self, version: str) -> DataFrame:
        return self._load(version, self._n_buckets(version))

    def _load(self, path_glob: str, n_buckets: int) -> DataFrame:
        spark = self.folder.spark
        with self._declared(spark, path_glob, n_buckets, {}) as table_name:
            # Spark 4.1 preserves bucket partitioning in a union of projections. In a union of bare
            # scans it reports that partitioning without preserving it, which gives wrong results.
            # This projection is never optimized away.
            return spark.table(table_name).withMetadata(
                "ticker", {"comment": "bucket key"}
            )

    def _write(self, rows: DataFrame, version: str) -> None:
        """Append files to an uncommitted version directory."""
        spark = rows.sparkSession
        version_dir = self.folder / version
        if not version_dir.exists():
            version_dir.touch(
                f"{_BUCKET_MARKER_PREFIX}{self._choose_n_buckets(version)}"
            )
        n_buckets = self._n_buckets(version)
        options = get_no_dictionary_options(rows) if self._is_computed else {}
        with self._declared(spark, version, n_buckets, options) as table_name:
            aligned_df = rows.to(spark.table(table_name).schema)
            aligned_df.repartition(
                self._count_tasks(n_buckets), "ticker"
            ).write.insertInto(table_name)

    def _count_tasks(self, n_buckets: int) -> int:
        """Round the task count up to a multiple of ``n_buckets``, so each task has one bucket."""
        return n_buckets * ceil(self._min_tasks / n_buckets)

    @contextmanager
    def _declared(
        self,
        spark: SparkSession,
        path_glob: str,
        n_buckets: int,
        options: dict[str, object],
    ) -> Iterator[str]:
        """Register an external table for the duration of the block, and yield its name.

        Spark supports bucketing only through the catalog. Dropping the table keeps its files.
        """
        table_name = f"barloom_{uuid.uuid4().hex}"
        location = f"{self.folder.uri()}/{path_glob}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        sql_options = (
            f"'{key}' '{value}'"
            for key, value in (options | {"path": location}).items()
        )
        spark.sql(
            f"""CREATE TABLE {table_name} ({self._format.schema}) USING parquet
                OPTIONS ({", ".join(sql_options)})
                CLUSTERED BY (ticker) SORTED BY (ticker, {self._order}) INTO {n_buckets} BUCKETS"""
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def _choose_n_buckets(self, version: str) -> int:
        bases, patches = self._current()
        if (existing_versions := bases or patches) and not version.endswith(WHOLE):
            return self._n_buckets(existing_versions[0])
        conf = self.folder.spark.conf
        return int(conf.get(NUM_BUCKETS, "0")) or int(
            conf.get("spark.sql.shuffle.partitions")
        )

    def _n_buckets(self, version: str) -> int:
        [marker] = (self.folder / version).glob(f"{_BUCKET_MARKER_PREFIX}*")
        return int(marker.rpartition(_BUCKET_MARKER_PREFIX)[2])

    def _buckets_in(self, version: str) -> set[str]:
        return {
            _BUCKET_ID_PATTERN.search(file)[1]
            for file in (self.folder / version).glob("part-*")
        }
