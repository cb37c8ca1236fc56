"""Build a sparse document-term matrix from a corpus, as compressed sparse row (CSR) shards.

The dictionary is hash-partitioned into buckets and is never broadcast. Each shard dictionary-encodes
its words locally and sends each bucket its distinct words as one string, so a frequent word such as
"the" is shuffled once per shard. A bucket streams these strings and holds only its own distinct
words in memory. The number of buckets grows with the corpus. If there are too many shards for one
task, their words are first deduplicated in intermediate groups, called relays.

Words are case-sensitive. Every input row becomes a matrix row regardless of its id, and a null or
empty text becomes a row with no entries. An empty table produces no shards or terms. A text is never
split across shards, and needs about twenty times its size in memory.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import (
    ddl_to_arrow_schema,
    to_list_array,
    lengths_to_offsets,
    to_record_batch,
    iter_slices,
    run_start_mask,
)
from barloom.llm.tables import save_step
from barloom.llm.words import Ragged, split_words
from barloom.operators.skew import (
    compute_bucket_size,
    sequence_bucket,
    with_preceding_row_count,
)
from barloom.session import get_cpu_bound_task_count

# Larger shards shuffle fewer words to build the dictionary, but need more memory per task.
DEFAULT_SHARD_BYTES = 4 * 2**20

# The arrays of a shard are stored as little-endian integers of these types.
CSR_DTYPES = {"indptr": "<i8", "indices": "<i8", "data": "<i4"}
_CODE_DTYPE = np.dtype("<i4")
_TEXT_BYTES_PER_BUCKET = 64 * 2**20
_BUCKETS_PER_TASK = 4

# The first row of a shard holds the ``codes`` of all its words, and its distinct words in ``parts``.
_ENCODED_SCHEMA = "place LONG, n_codes LONG, codes BINARY, parts ARRAY<STRUCT<bucket LONG, words STRING>>"
# The ids a bucket assigned to a shard's words, and the words the bucket had not seen before.
_MAPPING_SCHEMA = "shard LONG, bucket LONG, relay LONG, numbers BINARY"
_WORD_IDS_SCHEMA = f"{_MAPPING_SCHEMA}, first_new LONG, n_new LONG, new_words STRING"
_GROUP_KEYS = ["bucket", "relay"]


class TermMatrix(NamedTuple):
    """A sharded matrix whose ``dictionary`` maps each ``word`` to a zero-based column index, ``term``.

    Each row of ``shards`` holds the row labels in ``rows`` and the three CSR arrays ``indptr``,
    ``indices`` and ``data``. Term assignment depends on how the corpus is partitioned.
    """

    dictionary: DataFrame
    shards: DataFrame


def build_matrix(
    docs: DataFrame,
    label_cols: Sequence[Column | str] = ("doc_id",),
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> TermMatrix:
    """Build a matrix of word counts from ``text``, labelling each row with ``label_cols``."""
    [n_bytes] = docs.agg(F.sum(F.octet_length("text"))).first()
    n_buckets = _BUCKETS_PER_TASK * get_cpu_bound_task_count(docs.sparkSession)
    n_buckets += (n_bytes or 0) // _TEXT_BYTES_PER_BUCKET
    encoded_df = save_step(_encode_locally(docs, label_cols, shard_bytes, n_buckets))

    n_relays = encoded_df.filter("place = 0").count() // compute_bucket_size(docs) + 1
    relay = F.pmod(F.xxhash64("shard"), F.lit(n_relays)).alias("relay")
    mappings_df = word_ids_df = save_step(
        _assign_word_ids(encoded_df.select("shard", relay, F.inline("parts")))
    )
    if n_relays > 1:
        word_ids_df, mappings_df = _merge_relay_ids(word_ids_df)

    sizes_df = word_ids_df.groupBy(F.lit(0).alias("all"), "bucket").agg(
        F.sum("n_new").alias("n")
    )
    offsets_df = with_preceding_row_count(
        sizes_df, ["all"], "bucket", sequence_bucket(sizes_df, "bucket")
    )
    explode_relays_expr = f"explode(sequence(0L, {n_relays - 1})) AS relay"
    offsets_df = save_step(
        offsets_df.selectExpr("bucket", explode_relays_expr, "n_before")
    )
    dictionary = (
        word_ids_df.filter("n_new > 0")
        .join(offsets_df, _GROUP_KEYS)
        .select("n_before", "first_new", F.posexplode(F.split("new_words", " ")))
        .selectExpr("col AS word", "n_before + first_new + pos AS term")
    )

    label_type = encoded_df.schema["row"].dataType.simpleString()
    csr_ddl = ", ".join(f"{name} BINARY" for name in CSR_DTYPES)
    terms_df = mappings_df.join(offsets_df, _GROUP_KEYS).select(
        "shard", "bucket", "numbers", "n_before"
    )
    cogrouped = (
        encoded_df.drop("parts").groupBy("shard").cogroup(terms_df.groupBy("shard"))
    )
    shards = cogrouped.applyInArrow(
        _build_shard, f"rows ARRAY<{label_type}>, {csr_ddl}"
    )
    return TermMatrix(dictionary, shards)


def row_totals(shards: DataFrame) -> DataFrame:
    """Return each row's label, sum (``n_words``) and number of nonzero entries (``n_distinct``)."""

    def compute_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_labels, _, counts in _unpack_shards(batches):
            yield pa.record_batch(
                {
                    "row": row_labels,
                    "n_words": counts.sums(counts.values),
                    "n_distinct": counts.lengths(),
                }
            )

    totals_df = shards.mapInArrow(
        compute_totals, f"{_label_field_ddl(shards)}, n_words LONG, n_distinct LONG"
    )
    return totals_df.select("row.*", "n_words", "n_distinct")


def entries(shards: DataFrame) -> DataFrame:
    """Return the matrix in long format: the row label, ``term`` and its count ``n``."""

    def explode_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_labels, terms, counts in _unpack_shards(batches):
            entry_labels = row_labels.take(counts.owners())
            yield pa.record_batch(
                {"row": entry_labels, "term": terms, "n": counts.values}
            )

    entries_df = shards.mapInArrow(
        explode_entries, f"{_label_field_ddl(shards)}, term LONG, n INT"
    )
    return entries_df.select("row.*", "term", "n")


def _encode_locally(
    docs: DataFrame,
    label_cols: Sequence[Column | str],
    shard_bytes: int,
    n_buckets: int,
) -> DataFrame:
    """Dictionary-encode each shard. Shard ids are nondeterministic, so materialize before use."""
    arrow_schema = ddl_to_arrow_schema(_ENCODED_SCHEMA)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], shard_bytes):
                encoded = to_record_batch(
                    _encode_shard(batch["text"][row_slice], n_buckets), arrow_schema
                )
                yield encoded.add_column(0, "row", batch["row"][row_slice])

    labelled_df = docs.select(F.struct(*label_cols).alias("row"), "text")
    schema = (
        f"row {labelled_df.schema['row'].dataType.simpleString()}, {_ENCODED_SCHEMA}"
    )
    shard_id = F.monotonically_increasing_id() - F.col("place")
    return labelled_df.mapInArrow(encode_batches, schema).withColumn("shard", shard_id)


def _encode_shard(texts: pa.Array, n_buckets: int) -> list:
    """Return the ``_ENCODED_SCHEMA`` columns. A word's code is its index in the concatenated parts."""
    words, vocabulary = split_words(texts)
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    buckets = np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.int64) % n_buckets
    order = np.argsort(buckets)
    bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
    bucket_words = to_list_array(
        np.append(bucket_starts, len(order)), vocabulary.take(order)
    )
    parts = pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]],
            "words": pc.binary_join(bucket_words, " "),
        }
    )

    # The high bytes of the codes are nearly all zero, so byte planes compress best.
    codes = (
        _invert_permutation(order)[words.values]
        .view(np.uint8)
        .reshape(-1, _CODE_DTYPE.itemsize)
    )
    return [
        np.arange(len(texts)),
        words.lengths(),
        [zstandard.compress(codes.T.tobytes(), 1), *[None] * (len(texts) - 1)],
        to_list_array([0, *[len(parts)] * len(texts)], parts.to_struct_array()),
    ]


def _assign_word_ids(
    parts_df: DataFrame, group_keys: Sequence[str] = tuple(_GROUP_KEYS)
) -> DataFrame:
    """Assign zero-based word ids per group. Ids depend on arrival order, so materialize before use."""
    arrow_schema = ddl_to_arrow_schema(_WORD_IDS_SCHEMA)

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array([], pa.string())
        for batch in (
            x[row_slice]
            for x in batches
            for row_slice in iter_slices(x["words"], DEFAULT_SHARD_BYTES)
        ):
            words = pc.split_pattern(batch["words"], " ")
            n_seen = len(vocabulary)
            encoded = pa.concat_arrays(
                [vocabulary, words.flatten()]
            ).dictionary_encode()
            vocabulary, offsets = encoded.dictionary, words.offsets.to_numpy()
            word_ids = encoded.indices[n_seen:].to_numpy().astype(_CODE_DTYPE)
            new_offsets = np.maximum.accumulate(np.append(n_seen, word_ids + 1))[
                offsets
            ]
            packed_ids = [
                word_ids[start:stop].tobytes()
                for start, stop in pairwise(offsets.tolist())
            ]
            new_word_cols = [
                new_offsets[:-1],
                np.diff(new_offsets),
                pc.binary_join(to_list_array(new_offsets, vocabulary), " "),
            ]
            yield to_record_batch(
                [
                    *batch.select(["shard", *_GROUP_KEYS]).columns,
                    packed_ids,
                    *new_word_cols,
                ],
                arrow_schema,
            )

    return parts_df.groupBy(*group_keys).applyInArrow(assign_ids, _WORD_IDS_SCHEMA)


def _merge_relay_ids(relay_ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign bucket-level ids to the relays' words, and remap the relay-local ids to them."""
    arrow_schema = ddl_to_arrow_schema(_MAPPING_SCHEMA)

    def remap_ids(relay_table: pa.Table, bucket_table: pa.Table) -> pa.Table:
        lookup = np.frombuffer(
            b"".join(bucket_table.sort_by("shard")["numbers"].to_pylist()), _CODE_DTYPE
        )
        local_ids = (
            np.frombuffer(packed, _CODE_DTYPE)
            for packed in relay_table["numbers"].to_pylist()
        )
        keys = relay_table.select(["shard", *_GROUP_KEYS]).columns
        return pa.table(
            [*keys, [lookup[ids].tobytes() for ids in local_ids]], schema=arrow_schema
        )

    # Reuse the shard column to identify each run of new words by its first relay-local id.
    new_words_df = relay_ids_df.filter("n_new > 0").selectExpr(
        "first_new shard", *_GROUP_KEYS, "new_words AS words"
    )
    word_ids_df = save_step(_assign_word_ids(new_words_df, ["bucket"]))
    relay_groups, bucket_groups = (
        df.select(arrow_schema.names).groupBy(_GROUP_KEYS)
        for df in (relay_ids_df, word_ids_df)
    )
    return word_ids_df, relay_groups.cogroup(bucket_groups).applyInArrow(
        remap_ids, _MAPPING_SCHEMA
    )


def _build_shard(encoded: pa.Table, mappings: pa.Table) -> pa.Table:
    """Build one CSR shard, with the terms of each row in ascending order."""
    encoded = encoded.sort_by("place")
    mappings = mappings.sort_by("bucket")
    word_ids = np.frombuffer(b"".join(mappings["numbers"].to_pylist()), _CODE_DTYPE)
    sizes = pc.binary_length(mappings["numbers"]).to_numpy() // _CODE_DTYPE.itemsize
    terms = np.repeat(mappings["n_before"].to_numpy(), sizes) + word_ids
    order = np.argsort(terms)
    n_terms = max(len(terms), 1)

    planes = np.frombuffer(zstandard.decompress(encoded["codes"][0].as_py()), np.uint8)
    codes = np.frombuffer(
        planes.reshape(_CODE_DTYPE.itemsize, -1).T.tobytes(), _CODE_DTYPE
    )
    words = Ragged(
        _invert_permutation(order)[codes],
        lengths_to_offsets(encoded["n_codes"].to_numpy()),
    )
    flat_indices = np.sort(words.owners() * n_terms + words.values)
    run_starts = np.flatnonzero(run_start_mask(flat_indices))
    csr_arrays = {
        "indptr": np.searchsorted(run_starts, words.offsets),
        "indices": terms[order][flat_indices[run_starts] % n_terms],
        "data": np.diff(run_starts, append=len(flat_indices)),
    }
    packed = {
        name: [array.astype(CSR_DTYPES[name]).tobytes()]
        for name, array in csr_arrays.items()
    }
    row_labels = to_list_array([0, len(encoded)], encoded["row"].combine_chunks())
    return pa.table({"rows": row_labels} | packed)


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), _CODE_DTYPE)
    inverse[order] = np.arange(len(order))
    return inverse


def _unpack_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, Ragged]]:
    """Yield each shard's row labels, terms and per-row counts."""
    for batch in batches:
        for row_labels, *packed in zip(*batch.select(["rows", *CSR_DTYPES]).columns):
            buffers = (array.as_buffer() for array in packed)
            offsets, terms, counts = map(np.frombuffer, buffers, CSR_DTYPES.values())
            yield row_labels.values, terms, Ragged(counts, offsets)


def _label_field_ddl(shards: DataFrame) -> str:
    return f"row {shards.schema['rows'].dataType.elementType.simpleString()}"
