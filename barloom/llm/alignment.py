"""Align the output of two tokenizers and count co-occurring token ids.

Each text is split into groups at the byte offsets where both tokenizers have a token boundary.
Within a group, every A token is linked to every B token. These links support distilling a model
into one with a different vocabulary.

A text has no tokens if it is null or empty, or if either tokenizer cannot encode it losslessly.
Each row is one document: duplicate rows are counted separately and document ids are ignored.
Output columns overwrite existing columns of the same name, and empty input yields empty output.
All pairs tied for the highest count are marked as best. Texts are never split and need on the
order of a hundred times their size in memory. Repeated ids in large groups are deduplicated, so a
group with a billion links materializes only its distinct pairs.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    run_start_mask,
    with_arrow_columns,
)
from barloom.llm.diagonal_runs import find_common_boundaries
from barloom.llm.tables import columns_except, save_step, unique_column_name
from barloom.llm.tokenizer_pair import PairEncoder, TokenizerPair
from barloom.llm.words import Ragged, utf8_bytes

# The most frequent pairs are broadcast, at 17 bytes each. The rest are looked up with a join.
MAX_BROADCAST_PAIRS = 1_000_000

_SLICE_BYTES = 2**19
_LARGE_GROUP_THRESHOLD = 16
_ID_BITS = 32
_SEPARATORS = ",|;"
_ALIGNMENT_SCHEMA = "n_a LONG, n_b LONG, n_groups LONG, n_links LONG, alignment BINARY"
_GROUPS_SCHEMA = (
    "groups ARRAY<STRUCT<start LONG, stop LONG, a_ids ARRAY<INT>, b_ids ARRAY<INT>>>"
)


class Alignments(NamedTuple):
    """Token ids for a batch of texts, ordered by group, with A ids before B ids in each group."""

    ids: Ragged
    is_b: np.ndarray

    def borders(self) -> np.ndarray:
        """Return the start offsets of each group's A ids and B ids, plus the final end offset."""
        return np.append(np.flatnonzero(run_start_mask(self.is_b)), len(self.is_b))

    def pack(self) -> list[bytes]:
        """Serialize each text as its token ids followed by the bit-packed ``is_b`` mask."""
        return [
            self.ids.values[start:stop].tobytes()
            + np.packbits(self.is_b[start:stop]).tobytes()
            for start, stop in pairwise(self.ids.offsets.tolist())
        ]

    @classmethod
    def unpack(cls, packed: pa.Array, id_type: np.dtype) -> "Alignments":
        ids, is_b_masks = [], []
        for data in packed.fill_null(b"").to_pylist():
            n_ids = 8 * len(data) // (8 * id_type.itemsize + 1)
            ids.append(np.frombuffer(data, id_type, n_ids))
            is_b_masks.append(
                np.unpackbits(np.frombuffer(data[ids[-1].nbytes :], np.uint8))[:n_ids]
            )
        offsets = lengths_to_offsets(list(map(len, ids)))
        return cls(
            Ragged(np.concatenate(ids), offsets), np.concatenate(is_b_masks).view(bool)
        )


class LinkCounts(NamedTuple):
    """The distinct linked pairs in each text and their occurrence counts.

    ``numbers`` holds each text's indices into ``pairs``. Each pair is packed into one integer, with
    the A id in the high bits and the B id in the low bits.
    """

    pairs: np.ndarray
    numbers: Ragged
    n_links: np.ndarray


def align_tokenizations(
    docs_df: DataFrame, tokenizers: TokenizerPair, with_digest: bool = False
) -> DataFrame:
    """Add the packed ``alignment`` of each ``text``, along with its token, group and link counts.

    If ``with_digest`` is set, also add ``groups_sha256``: the hash of the ids serialized as
    ``a1,a2|b1;a3|b2,b3``, or an empty string if the text has no tokens.
    """
    n_ids = (
        max(len(tokenizers.a_bytes.offsets), len(tokenizers.b_bytes.offsets))
        if with_digest
        else 0
    )
    id_strings = pa.array(
        [f"{token_id}{sep}" for token_id in range(n_ids) for sep in _SEPARATORS]
    )
    # Each task gets its own copy of this list, so the encoder is initialized once per task.
    encoder_cache = []

    def compute_alignments(texts: pa.Array) -> list:
        if not encoder_cache:
            encoder_cache.append(PairEncoder(tokenizers))
        a_ids, b_ids = encoder_cache[0].encode(texts)
        alignments = align_encodings(a_ids, b_ids, tokenizers)
        boundaries = alignments.borders()
        sizes = np.diff(boundaries)
        links = Ragged(
            sizes[::2] * sizes[1::2],
            np.searchsorted(boundaries[::2], alignments.ids.offsets),
        )
        counts = [
            a_ids.lengths(),
            b_ids.lengths(),
            links.lengths(),
            links.sums(links.values),
        ]
        return [
            *counts,
            alignments.pack(),
            *([_compute_digests(alignments, id_strings)] if with_digest else []),
        ]

    schema = (
        f"{_ALIGNMENT_SCHEMA}, groups_sha256 STRING"
        if with_digest
        else _ALIGNMENT_SCHEMA
    )
    return with_arrow_columns(docs_df, "text", compute_alignments, schema, _SLICE_BYTES)


def with_alignment_groups(
    aligned_df: DataFrame, tokenizers: TokenizerPair
) -> DataFrame:
    """Add a ``groups`` column with the token ids and byte range of each alignment group.

    Byte offsets are relative to the space prepended to the text.
    """

    def compute_groups(packed: pa.Array) -> list:
        ids, is_b = alignments = Alignments.unpack(packed, tokenizers.id_type)
        boundaries = alignments.borders()[::2]
        b_boundaries = lengths_to_offsets(is_b)[boundaries]
        a_ids, b_ids = ids.values[~is_b], ids.values[is_b]
        byte_offsets = lengths_to_offsets(tokenizers.b_bytes.lengths()[b_ids])[
            b_boundaries
        ]
        text_offsets = np.searchsorted(boundaries, ids.offsets)
        text_byte_starts = np.repeat(
            byte_offsets[text_offsets[:-1]], np.diff(text_offsets)
        )
        fields = {
            "start": byte_offsets[:-1] - text_byte_starts,
            "stop": byte_offsets[1:] - text_byte_starts,
            "a_ids": to_list_array(boundaries - b_boundaries, a_ids),
            "b_ids": to_list_array(b_boundaries, b_ids),
        }
        return [to_list_array(text_offsets, pa.record_batch(fields).to_struct_array())]

    return with_arrow_columns(aligned_df, "alignment", compute_groups, _GROUPS_SCHEMA)


def count_pairs(aligned_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Compute the document frequency ``n_docs`` of each linked ``(a_id, b_id)`` pair.

    ``is_best`` flags the most frequent pairs for each A id. The number of pairs per A id is bounded
    by B's vocabulary size.
    """
    id_type = tokenizers.id_type

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["alignment"]):
                pairs, pair_indices, _ = count_links(
                    Alignments.unpack(batch["alignment"][row_slice], id_type)
                )
                yield pa.record_batch(
                    {"pair": pairs, "n_docs": np.bincount(pair_indices.values)}
                )

    partial_counts_df = aligned_df.select("alignment").mapInArrow(
        count_partition, "pair LONG, n_docs LONG"
    )
    counts_df = (
        partial_counts_df.groupBy("pair")
        .agg(F.sum("n_docs").alias("n_docs"))
        .selectExpr(
            f"int(pair >> {_ID_BITS}) AS a_id",
            f"int(pair % {2**_ID_BITS}) AS b_id",
            "n_docs",
        )
    )
    max_n_docs = F.max("n_docs").over(Window.partitionBy("a_id"))
    return counts_df.withColumn("is_best", F.col("n_docs") == max_n_docs)


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    tokenizers: TokenizerPair,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add ``n_best`` (links whose pair is best) and ``count_sum`` (pair counts summed over links).

    ``counts_df`` is the materialized output of :func:`count_pairs`. Pairs missing from it count as
    0. Frequent pairs are broadcast and only rare pairs are joined, so the join has no hot keys.
    ``max_broadcast_pairs`` does not affect the result.
    """
    keyed_df = counts_df.selectExpr(
        f"(bigint(a_id) << {_ID_BITS}) + b_id AS pair", "n_docs", "is_best"
    )
    min_count = _min_broadcast_count(counts_df, max_broadcast_pairs)
    frequent_pairs = (
        keyed_df.filter(F.col("n_docs") >= min_count).toArrow().sort_by("pair")
    )
    lookup = aligned_df.sparkSession.sparkContext.broadcast(
        [x.to_numpy() for x in frequent_pairs.columns]
    )
    id_type = tokenizers.id_type
    rare_col = unique_column_name(aligned_df, "rare")

    def compute_scores(packed: pa.Array) -> list:
        pairs, pair_indices, n_links = count_links(Alignments.unpack(packed, id_type))
        n_docs, is_best = (
            x[pair_indices.values] for x in _lookup_sorted(pairs, *lookup.value)
        )
        unmatched = np.flatnonzero(n_docs == 0)
        rare_fields = {
            "pair": pairs[pair_indices.values[unmatched]],
            "n_links": n_links[unmatched],
        }
        text_offsets = np.searchsorted(unmatched, pair_indices.offsets)
        rare_links = to_list_array(
            text_offsets, pa.record_batch(rare_fields).to_struct_array()
        )
        return [
            pair_indices.sums(n_links * is_best),
            pair_indices.sums(n_links * n_docs),
            rare_links,
        ]

    schema = f"n_best LONG, count_sum LONG, {rare_col} ARRAY<STRUCT<pair LONG, n_links LONG>>"
    scored_df = with_arrow_columns(aligned_df, "alignment", compute_scores, schema)
    if not min_count:
        return scored_df.drop(rare_col)
    return _add_rare_link_scores(
        scored_df, rare_col, keyed_df.filter(F.col("n_docs") < min_count)
    )


def align_encodings(
    a_ids: Ragged, b_ids: Ragged, tokenizers: TokenizerPair
) -> Alignments:
    """Align two encodings of the same texts."""
    a_ends = np.cumsum(tokenizers.a_bytes.lengths()[a_ids.values])
    b_ends = np.cumsum(tokenizers.b_bytes.lengths()[b_ids.values])
    last_indices = np.column_stack(
        [np.flatnonzero(mask) for mask in find_common_boundaries(a_ends, b_ends)]
    )
    is_b = np.repeat(
        np.tile([False, True], len(last_indices)),
        np.diff(last_indices, axis=0, prepend=-1).ravel(),
    )
    ids = np.empty(len(is_b), tokenizers.id_type)
    ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = a_ids.values, b_ids.values
    return Alignments(Ragged(ids, a_ids.offsets + b_ids.offsets), is_b)


def count_links(alignments: Alignments) -> LinkCounts:
    """Count the links in each text, grouped by token id pair."""
    alignments, weights = _deduplicate_group_ids(alignments)
    ids = alignments.ids.values
    boundaries = alignments.borders()
    sizes = np.diff(boundaries)
    fanout = np.repeat(sizes[1::2], sizes[::2])
    a_indices = np.repeat(np.flatnonzero(~alignments.is_b), fanout)
    b_indices = concat_ranges(np.repeat(boundaries[1::2], sizes[::2]), fanout)
    encoded = pc.dictionary_encode(
        (ids[a_indices].astype(np.int64) << _ID_BITS) + ids[b_indices]
    )
    pairs = encoded.dictionary.to_numpy()
    n_pairs = max(len(encoded.dictionary), 1)

    links_by_text = Ragged(
        encoded.indices.to_numpy(), np.searchsorted(a_indices, alignments.ids.offsets)
    )
    text_pair_keys = links_by_text.owners() * n_pairs + links_by_text.values
    sorted_keys = np.sort(text_pair_keys)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    distinct_keys = sorted_keys[run_starts]
    n_links = np.diff(run_starts, append=len(text_pair_keys))
    if weights is not None:
        extra_counts = weights[a_indices] * weights[b_indices] - 1
        repeated = np.flatnonzero(extra_counts)
        np.add.at(
            n_links,
            np.searchsorted(distinct_keys, text_pair_keys[repeated]),
            extra_counts[repeated],
        )
    pair_indices = Ragged(
        distinct_keys % n_pairs, np.searchsorted(run_starts, links_by_text.offsets)
    )
    return LinkCounts(pairs, pair_indices, n_links)


def _compute_digests(alignments: Alignments, id_strings: pa.Array) -> list[str]:
    """Return the SHA-256 hex digest of each text's serialized groups.

    ``id_strings`` contains every combination of id and separator. The separator after each id is
    selected by the A/B transition that follows it.
    """
    ids, is_b = alignments
    sep_indices = (is_b != np.roll(is_b, -1)) * (is_b + np.int32(1))
    data, offsets = utf8_bytes(
        id_strings.take(ids.values * np.int32(len(_SEPARATORS)) + sep_indices)
    )
    spans = pairwise(offsets[ids.offsets].tolist())
    return [
        hashlib.sha256(data[i : j - 1]).hexdigest() if i < j else "" for i, j in spans
    ]


def _deduplicate_group_ids(
    alignments: Alignments,
) -> tuple[Alignments, np.ndarray | None]:
    """Deduplicate ids within each large A or B run, returning occurrence counts as weights."""
    (ids, offsets), boundaries = alignments.ids, alignments.borders()
    sizes = np.diff(boundaries)
    if not len(large_runs := np.flatnonzero(sizes > _LARGE_GROUP_THRESHOLD)):
        return alignments, None
    positions = concat_ranges(boundaries[large_runs], sizes[large_runs])
    dedup_keys = (np.repeat(large_runs, sizes[large_runs]) << _ID_BITS) + ids[positions]
    _, first_indices, counts = np.unique(
        dedup_keys, return_index=True, return_counts=True
    )
    weights = np.ones(len(ids), np.int64)
    weights[positions] = 0
    weights[positions[first_indices]] = counts
    keep_indices = np.flatnonzero(weights)
    deduplicated = Alignments(
        Ragged(ids[keep_indices], np.searchsorted(keep_indices, offsets)),
        alignments.is_b[keep_indices],
    )
    return deduplicated, weights[keep_indices]


def _min_broadcast_count(counts_df: DataFrame, limit: int) -> int:
    """Return the smallest power-of-two ``n_docs`` threshold that at most ``limit`` pairs meet.

    Return 0 if all pairs fit within the limit.
    """
    n_bits = F.length(F.bin("n_docs")).alias("n_bits")
    for bit_length, n_pairs in sorted(
        counts_df.groupBy(n_bits).count().collect(), reverse=True
    ):
        if (limit := limit - n_pairs) < 0:
            return 2**bit_length
    return 0


def _lookup_sorted(
    query_keys: np.ndarray, keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Look up ``query_keys`` in the sorted ``keys`` and return their values, or 0 if missing."""
    positions = np.searchsorted(keys, query_keys)
    matched = np.flatnonzero(positions < len(keys))
    matched = matched[keys[positions[matched]] == query_keys[matched]]
    results = [np.zeros(len(query_keys), column.dtype) for column in columns]
    for result, column in zip(results, columns):
        result[matched] = column[positions[matched]]
    return results


def _add_rare_link_scores(
    scored_df: DataFrame, rare_col: str, counts_df: DataFrame
) -> DataFrame:
    """Join the pairs in ``rare_col`` to their counts and add the scores to each row's totals."""
    row_id_col = unique_column_name(scored_df, "row")
    scores_col = unique_column_name(scored_df, "more")
    indexed_df = save_step(
        scored_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    sums = F.struct(
        F.expr("sum(if(is_best, n_links, 0)) AS n_best"),
        F.expr("sum(n_links * n_docs) AS count_sum"),
    )
    matched_df = indexed_df.select(row_id_col, F.inline(rare_col)).join(
        counts_df, "pair"
    )
    joined_df = indexed_df.drop(rare_col).join(
        matched_df.groupBy(row_id_col).agg(sums.alias(scores_col)), row_id_col, "left"
    )
    totals = {
        name: F.col(name) + F.nvl(F.col(scores_col)[name], F.lit(0))
        for name in ("n_best", "count_sum")
    }
    return joined_df.withColumns(totals).select(columns_except(scored_df, rare_col))
