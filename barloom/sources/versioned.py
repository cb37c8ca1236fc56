"""Atomic updates for tables stored as plain files.

Overwriting in place loses the table if the job fails midway, and Spark cannot overwrite a path
that it is reading. Every write therefore goes to a new version directory, which becomes visible
only once its commit marker exists. Nothing is deleted: :meth:`VersionedTable.superseded` lists the
directories that a retention policy may expire. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import filterfalse
from posixpath import basename, dirname, join
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.selection import Tickers, filter_by_tickers
from barloom.sources.folders import HadoopPath, create_empty_df

_COMMIT_MARKER = "_COMMITTED"
# Version kinds: full snapshot, partial snapshot, patch, and several patches merged into one.
WHOLE = "whole"
PART = "part"
_PATCH = "patch"
_FOLDED = "folded"
_ARCHIVE_NAME = "shelf"

# Later versions are grouped into archive subdirectories of this size, so that readers list only
# the archives in use.
SHELF_SIZE = 100

# Each patch grows a reader's query plan, so patches are merged before they exceed this limit.
MAX_PATCHES = 4


class FileFormat(NamedTuple):
    """The schema, reader and writer for a table's version directories."""

    schema: str
    read: Callable[[SparkSession, str], DataFrame]
    write: Callable[[DataFrame, str], None]


def parquet_format(schema: str) -> FileFormat:
    """Return a Parquet format that reads with an explicit schema."""

    def read(spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(schema).parquet(path)

    def write(rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    return FileFormat(schema, read, write)


def overlay(
    layers: Sequence[DataFrame],
    key: str | list[str] = "ticker",
    is_bucketed: bool = False,
) -> DataFrame:
    """For each value of ``key``, return the rows from the latest layer that contains it.

    Set ``is_bucketed`` if the layers are bucketed by the key. Each bucket is then anti-joined to
    its replaced keys with a shuffled hash join, which avoids a sort.
    """
    *older_layers, merged_df = layers
    replaced_keys = merged_df.select(key)
    for layer in reversed(older_layers):
        keys = (
            replaced_keys.distinct().hint("shuffle_hash")
            if is_bucketed
            else replaced_keys.distinct()
        )
        unchanged_df = layer.join(keys, key, "left_anti").select(layer.columns)
        merged_df = unchanged_df.unionByName(merged_df)
        replaced_keys = replaced_keys.union(layer.select(key))
    return merged_df


class VersionedTable:
    """A table that supports full overwrites and merge-on-read patches.

    Until the first overwrite, its base is ``initial()``. ``combine`` merges the base and its
    patches, oldest first, into the current rows; by default a patch replaces all rows of its
    tickers. A row whose ``required`` column is null is a tombstone: it replaces older rows and is
    excluded from reads.
    """

    def __init__(
        self,
        folder: HadoopPath,
        file_format: FileFormat,
        initial: Callable[[], DataFrame] | None = None,
        combine: Callable[[Sequence[DataFrame]], DataFrame] = overlay,
        required: str | None = None,
    ) -> None:
        self.folder = folder
        self._required = required
        self._format = file_format
        self._initial = initial or (
            lambda: create_empty_df(folder.spark, file_format.schema)
        )
        self._combine = combine

    def read(self, tickers: Tickers | None = None) -> DataFrame:
        """Return a snapshot, optionally filtered to ``tickers``. Later writes do not affect it."""
        layers = self.layers(tickers)
        rows = self._combine(layers) if len(layers) > 1 else layers[0]
        return rows.dropna(subset=self._required) if self._required else rows

    def layers(self, tickers: Tickers | None = None) -> list[DataFrame]:
        """Return the base and each of its patches, oldest first and unmerged."""
        bases, patches = self._current()
        base = self._read_bases(bases) if bases else self._initial()
        return [
            filter_by_tickers(rows, tickers)
            for rows in (base, *map(self._read, patches))
        ]

    def is_written(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return _parse_version_number(
            next(filter(self._is_committed, self._newest_first()), "0")
        )

    def next_version(self) -> int:
        """Return the version number of the next write."""
        return _parse_version_number(next(self._newest_first(), "0")) + 1

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, and return them read from storage."""
        return self._commit(rows, WHOLE)

    def patch(self, rows: DataFrame) -> DataFrame:
        """Commit ``rows`` as a patch, and return them read from storage."""
        self.make_room()
        return self._commit(rows, _PATCH)

    def make_room(self) -> None:
        """Merge the latest patches into one if another patch would exceed ``MAX_PATCHES``.

        The merge starts at the patch that is smallest relative to the total size of those after
        it, so a large patch is rewritten only once the later ones reach a comparable size.
        """
        _, patches = self._current()
        if len(patches) >= MAX_PATCHES:
            sizes = [(self.folder / patch).n_bytes() + 1 for patch in patches]
            start = min(
                range(len(sizes) - 1), key=lambda i: sizes[i] / sum(sizes[i + 1 :])
            )
            merged_df = self._combine([self._read(patch) for patch in patches[start:]])
            self._commit(
                merged_df, f"{_parse_patch_start_version(patches[start]):08d}-{_FOLDED}"
            )

    def compact(self) -> None:
        """Rewrite the table with any patches applied, so that readers need not merge them."""
        _, patches = self._current()
        if patches:
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the version directories that new readers no longer use."""
        bases, patches = self._current()
        in_use = ["", *self._bases_in_use(bases), *patches]
        unused = sorted(set(self._newest_first()) - set(in_use))
        return [(self.folder / name).path for name in unused if name < max(in_use)]

    def _newest_first(
        self, skip: Callable[[str], bool] = lambda name: False, prefix: str = ""
    ) -> Iterator[str]:
        """Yield all versions, committed or not, except versions and archives matching ``skip``."""
        paths = self.folder.glob(
            f"{prefix}*-{{{WHOLE},{PART},{_PATCH},{_FOLDED},{_ARCHIVE_NAME}}}"
        )
        names = sorted((prefix + basename(path) for path in paths), reverse=True)
        for name in filterfalse(skip, names):
            yield from (
                self._newest_first(skip, f"{name}/")
                if name.endswith(_ARCHIVE_NAME)
                else [name]
            )

    def _is_committed(self, version: str) -> bool:
        return (self.folder / version / _COMMIT_MARKER).exists()

    def _current(self) -> tuple[list[str], list[str]]:
        """Return the bases (latest full snapshot and later partial ones) and the patches on top."""
        bases, patches = [], []

        def is_merged(name: str) -> bool:
            return bool(patches) and _parse_version_number(
                name
            ) >= _parse_patch_start_version(patches[0])

        for version in self._newest_first(skip=is_merged):
            is_patch = version.endswith((_PATCH, _FOLDED))
            if (is_patch and bases) or not self._is_committed(version):
                continue
            (patches if is_patch else bases).insert(0, version)
            if not is_patch and self._is_whole(version):
                break
        return bases, patches

    def _is_whole(self, base: str) -> bool:
        return base.endswith(WHOLE)

    def _bases_in_use(self, bases: list[str]) -> list[str]:
        return bases

    def _read_bases(self, bases: list[str]) -> DataFrame:
        return self._read(*bases)

    def _read(self, version: str) -> DataFrame:
        return self._format.read(self.folder.spark, (self.folder / version).path)

    def _write(self, rows: DataFrame, version: str) -> None:
        self._format.write(rows, (self.folder / version).path)

    def _commit(self, rows: DataFrame, kind: str) -> DataFrame:
        with self._committing(kind) as version:
            self._write(rows, version)
        return self._read(version)

    @contextmanager
    def _committing(self, kind: str) -> Iterator[str]:
        """Yield the name of a new version directory, and commit it only if the block succeeds."""
        latest_version = next(self._newest_first(), "0")
        number = _parse_version_number(latest_version) + 1
        archive_dir = dirname(latest_version)
        if number >= _parse_version_number(archive_dir or "0") + SHELF_SIZE:
            archive_dir = f"{number:08d}-{_ARCHIVE_NAME}"
        version = join(archive_dir, f"{number:08d}-{kind}")
        yield version
        (self.folder / version).touch(_COMMIT_MARKER)


def _parse_version_number(version: str) -> int:
    """Return a directory's version number. For an archive, this is its first version."""
    return int(basename(version).split("-")[0])


def _parse_patch_start_version(patch: str) -> int:
    """Return a patch's version number. For a merged patch, this is the first version it covers."""
    return int(basename(patch).split("-")[-2])
