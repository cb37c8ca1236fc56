"""Process a corpus in packs: groups of documents whose arrays are serialized as a few binary values.

With one row per word, Spark's per-row overhead would far exceed the cost of the computation.
Documents are therefore hash-partitioned by id into packs of a few megabytes, and each step runs as
a grouped map over one pack.

``Packing.share_totals`` aggregates hashed keys across all packs and returns to each pack the totals
for its own keys. It uses a tree aggregation with enough levels that no group receives input from
more than ``fan_in`` others. A group therefore holds about one pack's worth of keys, even if every
pack contains the same key.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import (
    ddl_to_arrow_schema,
    lengths_to_offsets,
    to_record_batch,
    stable_argsort,
    run_start_mask,
)
from barloom.llm.tables import columns_except, save_step

# A pack's serialized integer arrays. Multiple parts are concatenated in ``part`` order.
PACKED_SCHEMA = "pack INT, part INT, arrays ARRAY<BINARY>"

_PACKS_PER_TASK = 8

# Takes columns sorted by key and the index of each key's first row; returns per-key aggregates.
CombineFn = Callable[[Sequence[np.ndarray], np.ndarray], list[np.ndarray]]


def sums(columns: Sequence[np.ndarray], group_starts: np.ndarray) -> list[np.ndarray]:
    return [np.add.reduceat(column, group_starts, dtype=np.int64) for column in columns]


def maxima(columns: Sequence[np.ndarray], group_starts: np.ndarray) -> list[np.ndarray]:
    return [np.maximum.reduceat(column, group_starts) for column in columns]


def least_pairs(
    columns: Sequence[np.ndarray], group_starts: np.ndarray
) -> list[np.ndarray]:
    """Return each group's minimum row over two columns, using the second to break ties."""
    primary, secondary = columns
    minima = np.minimum.reduceat(primary, group_starts)
    is_min = primary == np.repeat(minima, np.diff(group_starts, append=len(primary)))
    return [
        minima,
        np.minimum.reduceat(np.where(is_min, secondary, secondary.max()), group_starts),
    ]


class KeyGroups:
    """Indices of an array of unsigned 64-bit hashes, grouped by hash value."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.order = stable_argsort(hashes)
        sorted_hashes = hashes[self.order]
        self.is_head = run_start_mask(sorted_hashes)
        self.heads = np.flatnonzero(self.is_head)
        self.keys = sorted_hashes[self.heads]

    def entries(self, combine: CombineFn, *columns: np.ndarray) -> list[np.ndarray]:
        """Return the distinct keys in ascending order, then ``columns`` aggregated by key."""
        return [
            self.keys,
            *combine([column[self.order] for column in columns], self.heads),
        ]

    def spread(self, totals: np.ndarray) -> np.ndarray:
        """Expand one value per distinct key to one value per input position."""
        values = np.empty(len(self.order), totals.dtype)
        values[self.order] = totals[np.cumsum(self.is_head) - 1]
        return values


@dataclass(frozen=True)
class _Routes:
    """Routing for the tree aggregation. Pack and group ids have ``n_levels`` digits, and a key's
    hash determines the id of the group that aggregates it. Each level replaces one digit of the
    sender's id with the corresponding digit of that id, most significant first."""

    n_levels: int
    base: int

    @classmethod
    def between(cls, n_packs: int, fan_in: int) -> "_Routes":
        n_levels = next(n for n in count(1) if fan_in**n >= n_packs)
        return cls(
            n_levels, next(base for base in count(1) if base**n_levels >= n_packs)
        )

    def parcels(
        self, sender: int, level: int, keys: np.ndarray, *columns: np.ndarray
    ) -> list:
        """Partition a sender's entries by destination group, as ``PACKED_SCHEMA`` columns."""
        stride = self.base ** (self.n_levels - 1 - level)
        prefixes = ((keys >> 32) * self.base ** (level + 1) >> 32).view(np.int64)
        starts = np.flatnonzero(run_start_mask(prefixes))
        receivers = (
            sender
            + (prefixes[starts] % self.base - sender // stride % self.base) * stride
        )
        return [
            receivers,
            [sender] * len(starts),
            _split_and_compress([keys, *columns], [*starts, len(keys)]),
        ]


@dataclass(frozen=True)
class Packing:
    """A partitioning of documents into ``n_packs`` packs. Neither field affects the results."""

    n_packs: int
    fan_in: int

    def pack_of(self, id_column: str) -> Column:
        return (
            F.pmod(F.xxhash64(id_column), F.lit(self.n_packs)).cast("int").alias("pack")
        )

    def apply(
        self, func: Callable[..., list], schema: str, *dfs: DataFrame
    ) -> DataFrame:
        """Cogroup ``dfs`` by pack and call ``func`` with the pack id and one record batch per
        DataFrame. ``func`` must return the columns of ``schema``."""
        arrow_schema = ddl_to_arrow_schema(schema)

        def apply_to_group(group: pa.Table) -> pa.Table:
            structs = (
                column.combine_chunks().drop_null() for column in group.columns[1:]
            )
            batches = map(pa.RecordBatch.from_struct_array, structs)
            return pa.table(
                to_record_batch(func(group["pack"][0].as_py(), *batches), arrow_schema)
            )

        tagged_dfs = [
            df.select(
                "pack", F.struct(*columns_except(df, "pack")).alias(f"table{index}")
            )
            for index, df in enumerate(dfs)
        ]
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
        )
        n_cores = union_df.sparkSession.sparkContext.defaultParallelism
        n_waves = self.n_packs // (n_cores * _PACKS_PER_TASK) + 1
        partitioned_df = union_df.repartitionById(n_cores * n_waves, "pack")
        return partitioned_df.groupBy("pack").applyInArrow(apply_to_group, schema)

    def share_totals(
        self,
        get_entries: Callable[..., list[np.ndarray]],
        combine: CombineFn,
        packs: DataFrame,
        *other_dfs: DataFrame,
    ) -> DataFrame:
        """Return the corpus-wide totals of each pack's keys, in key order, as ``PACKED_SCHEMA``.

        ``packs`` has one row per pack. ``get_entries`` receives that row and the pack's rows from
        ``other_dfs``, and returns the pack's ``KeyGroups.entries``.
        """
        arrow_schema = ddl_to_arrow_schema(PACKED_SCHEMA)
        routes = _Routes.between(self.n_packs, self.fan_in)

        def route_pack(pack: int, *pack_batches: pa.RecordBatch) -> list:
            return routes.parcels(pack, 0, *get_entries(*pack_batches))

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, pack in enumerate(batch["pack"].to_pylist()):
                    yield to_record_batch(
                        route_pack(pack, batch.slice(index, 1)), arrow_schema
                    )

        if other_dfs:
            return self._answer(
                self.apply(route_pack, PACKED_SCHEMA, packs, *other_dfs), 0, combine
            )
        return self._answer(packs.mapInArrow(route_batches, PACKED_SCHEMA), 0, combine)

    def _answer(self, partials: DataFrame, level: int, combine: CombineFn) -> DataFrame:
        """Aggregate the keys in ``partials`` and route their totals back to the senders."""
        routes = _Routes.between(self.n_packs, self.fan_in)

        def combine_and_forward(group: int, received: pa.RecordBatch) -> list:
            keys, *columns = deserialize_pack(received)
            entries = KeyGroups(keys.view(np.uint64)).entries(combine, *columns)
            return routes.parcels(group, level + 1, *entries)

        def scatter_totals(
            group: int, received: pa.RecordBatch, *next_totals: pa.RecordBatch
        ) -> list:
            parts = [
                list(map(_decompress, arrays))
                for arrays in received["arrays"].to_pylist()
            ]
            keys, *columns = map(np.concatenate, zip(*parts))
            groups = KeyGroups(keys.view(np.uint64))
            totals = (
                deserialize_pack(*next_totals)
                if next_totals
                else groups.entries(combine, *columns)[1:]
            )
            offsets = lengths_to_offsets([len(part[0]) for part in parts])
            payloads = _split_and_compress(
                [groups.spread(column) for column in totals], offsets
            )
            return [received["part"], [group] * len(parts), payloads]

        if level == routes.n_levels - 1:
            return save_step(self.apply(scatter_totals, PACKED_SCHEMA, partials))
        partials = save_step(partials)
        next_totals = self._answer(
            self.apply(combine_and_forward, PACKED_SCHEMA, partials), level + 1, combine
        )
        return save_step(
            self.apply(scatter_totals, PACKED_SCHEMA, partials, next_totals)
        )


def serialize_pack(pack: int, arrays: Sequence[np.ndarray] | None) -> list[list]:
    """Return ``PACKED_SCHEMA`` columns with one row, or with no rows if ``arrays`` is None."""
    return (
        [[], [], []]
        if arrays is None
        else [[pack], [0], [list(map(_compress, arrays))]]
    )


def deserialize_pack(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Decode a pack's ``PACKED_SCHEMA`` rows into arrays of signed 64-bit integers."""
    parts = batch.sort_by("part")["arrays"].to_pylist()
    return [np.concatenate(list(map(_decompress, chunks))) for chunks in zip(*parts)]


def _split_and_compress(
    arrays: list[np.ndarray], offsets: Sequence[int]
) -> list[list[bytes]]:
    return [
        [_compress(array[start:stop]) for array in arrays]
        for start, stop in pairwise(offsets)
    ]


def _compress(values: np.ndarray) -> bytes:
    """Encode integers as a byte-plane count followed by the Zstandard-compressed planes."""
    widened = values.astype("<u8")
    n_planes = (int(widened.max(initial=1)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(widened.view(np.uint8).reshape(-1, 8)[:, :n_planes].T)
    return bytes([n_planes]) + zstandard.compress(planes.ravel(), 1)


def _decompress(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    widened = np.zeros((planes.shape[1], 8), np.uint8)
    for index, plane in enumerate(planes):
        widened[:, index] = plane
    return widened.view("<i8").ravel()
