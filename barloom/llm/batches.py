"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.llm.tables import columns_except

SLICE_BYTES = 2**20


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, ddl_to_arrow_schema(schema)), schema
    )


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``target_size`` bytes (for strings) or elements (for lists).

    Individual values are never split.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    slice_ids = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // target_size
    boundaries = [*np.flatnonzero(run_start_mask(slice_ids)).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def with_arrow_columns(
    df: DataFrame,
    input_col: Column | str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``compute`` receives a slice of ``input_col`` and returns one array per output column. Only
    ``input_col`` is sent to the Python worker.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield to_record_batch(
                    compute(batch[row_slice]), arrow_schema
                ).to_struct_array()

    # The inline generator blocks pushdown of filters on new columns, which would run the UDF twice.
    return df.select(
        *columns_except(df, *arrow_schema.names),
        F.inline(F.array(compute_udf(input_col)))
    )


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and each position where any column differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a 2 x N array with the start and exclusive end index of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of unsigned integers, several times faster for hash values.

    Each value's index is packed into its low bits before a plain sort. The result is nearly
    sorted, so the final stable sort is cheap.
    """
    hashes, n_bits = hashes.astype(np.uint64, copy=False), len(hashes).bit_length()
    packed = hashes >> n_bits << n_bits | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    approx_order = (packed & 2**n_bits - 1).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_binary(matrix: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in matrix]


def binary_to_matrix(
    values: pa.Array | pa.ChunkedArray, dtype: str, width: int
) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(-1, width)
