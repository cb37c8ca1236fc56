"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

Rows are numbered in ``doc_id`` order. A keyed permutation maps each row number to a position, and
positions are assigned to shards round-robin. Shard row counts therefore differ by at most one,
slots are contiguous, and the mapping can be computed in either direction from the row count and
the seed, without a lookup table.

Null ids sort last. Rows with the same id are ordered by content hash, and exact duplicates get
consecutive numbers. Output columns overwrite input columns of the same name. A null, empty or very
long text takes one slot like any other, and empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType, StructField

from barloom.llm.tables import columns_except, save_step, unique_column_name
from barloom.llm.words import GOLDEN_RATIO_64, mix64

_ROUNDS = 8
# monotonically_increasing_id() stores the row index in this many low bits, below the partition id.
_LOCAL_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``range(size)``.

    The Feistel network's domain is ``size`` rounded up to a power of four. Out-of-range results are
    permuted again until they are in range (cycle walking), in fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers) -> np.ndarray:
        return self._walk(row_numbers, self._keys())

    def row_numbers(self, positions) -> np.ndarray:
        """Invert the permutation. A row's position is ``slot * n_shards + shard``."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed_hash = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            seed_hash
            + np.arange(1, _ROUNDS + 1, dtype=np.uint64) * np.uint64(GOLDEN_RATIO_64)
        )

    def _walk(self, numbers, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(numbers, np.int64, ndmin=1).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to below {self.size} are permuted"
            )
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_row_numbers(rows: DataFrame, key: str = "doc_id") -> tuple[DataFrame, int]:
    """Return the rows with a contiguous 0-based ``row_number`` in ``key`` order, and the row count.

    Range partitions are numbered in parallel and materialized, so that a task retry cannot change
    their boundaries. The only broadcast table has one row per partition.
    """
    input_cols = columns_except(rows, "row_number")
    hash_col, input_partition_col, id_col, offset_col = (
        unique_column_name(rows, name)
        for name in ("content", "origin", "local", "block")
    )
    keyed = rows.select(
        *input_cols,
        F.xxhash64(
            *map(_to_hashable, input_cols, rows.select(input_cols).schema)
        ).alias(hash_col),
        F.spark_partition_id().alias(input_partition_col),
    )
    # Exact duplicates are interchangeable, so the input partition id can safely split a large run
    # of them across range partitions to limit skew.
    order = [F.asc_nulls_last(key), F.asc(hash_col), F.asc(input_partition_col)]
    sorted_rows = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = save_step(
        sorted_rows.select(*input_cols, F.monotonically_increasing_id().alias(id_col))
    )

    partition_id = F.shiftright(id_col, _LOCAL_BITS)
    counts = stored.groupBy(partition_id.alias("number")).count()
    start_offset = F.sum("count").over(Window.orderBy("number")) - F.col("count")
    offsets = counts.select(
        F.struct("number", start_offset.alias("start")).alias(offset_col)
    )
    row_number = F.col(offset_col)["start"] + F.col(id_col) % 2**_LOCAL_BITS
    numbered = stored.join(
        F.broadcast(offsets), partition_id == F.col(offset_col)["number"]
    )
    return numbered.select(*input_cols, row_number.alias("row_number")), stored.count()


def assign_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add the ``row_number``, ``shard`` and ``slot`` columns."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    numbered, n_rows = assign_row_numbers(
        rows.select(*columns_except(rows, "shard", "slot"))
    )
    permutation = FeistelPermutation(n_rows, seed)

    @F.arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    return numbered.withColumn("slot", permute_row_numbers("row_number")).select(
        *columns_except(numbered),
        (F.col("slot") % n_shards).cast("int").alias("shard"),
        F.call_function("div", F.col("slot"), F.lit(n_shards)).alias("slot"),
    )


def write_shards(rows: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write the rows as Parquet to a new directory, with one ``shard=N`` partition per shard.

    Reading a shard's files in filename order yields its rows in slot order. Large shards are
    written by multiple tasks.
    """
    sharded = assign_shards(rows, n_shards, seed).repartitionByRange("shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _to_hashable(column: Column, field: StructField) -> Column:
    """Prepare a column for Spark's hash, which skips nulls and rejects maps.

    String, binary and numeric columns get a null flag. Other types are serialized as JSON.
    """
    if isinstance(field.dataType, (StringType, BinaryType, NumericType)):
        return F.struct(F.isnull(column), column)
    return F.to_json(F.struct(column))
