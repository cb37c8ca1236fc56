"""Exact similarity join over word spans, using prefix and positional filtering.

With shingles sorted rarest first, the overlap of two sets is bounded by the shingles remaining
from their first common one (Xiao et al., 2008). Each shingle of a span therefore has a ``reach``:
the size of the largest set that can still be similar to the span if this is their first common
shingle. Adjacent spans share most of their shingles, so they are stored, joined and compared
together in tiles.
"""

from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.batches import (
    ddl_to_arrow_schema,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_record_batch,
    find_true_runs,
    run_start_mask,
)
from barloom.llm.hubs import find_hot_keys, salted_join
from barloom.llm.regions import Regions
from barloom.llm.tables import deduplicate_by_key, save_step
from barloom.llm.words import Ragged, hash_ngrams

if TYPE_CHECKING:
    from barloom.llm.passages import PassageSearch

# A tile's spans start at consecutive word positions from ``tile``. ``sought`` holds the starts of
# the query spans relative to ``tile``, and ``counts`` the number of other documents per shingle.
TILE_SCHEMA = (
    "doc_id LONG, variant LONG, tile INT, shingles ARRAY<LONG>, counts ARRAY<LONG>, "
    "sought ARRAY<INT>"
)
_PREFIX_SCHEMA = "doc_id LONG, tile INT, shingle LONG, size INT, reach INT"
_MATCH_SCHEMA = (
    "doc_id LONG, variant LONG, tile INT, place INT, similarity DOUBLE, source_id LONG, "
    "shift INT, start INT, stop INT"
)
_PAIR_COLUMNS = ["doc_id", "tile", "source_id", "source_tile"]
_JOIN_KEYS = ["shingle", "is_full", "source_is_full"]

_SPANS_PER_TILE = 256
_TILE_BATCH_SIZE = 2**7
_FIRST_PASS_CANDIDATES = 4
_EPSILON = 1e-9


def find_similar_spans(tiles: DataFrame, search: "PassageSearch") -> DataFrame:
    """Return one row per query span that is similar to a span in an earlier document's tiles.

    Each row has the span's position (``place``), the offset to its source (``shift``), and the
    half-open word range from ``start`` to ``stop`` covered by the shared shingles.

    The first pass checks only the earliest source tiles for each shingle, which resolves most of a
    large duplicate group. The second pass compares the unmatched spans with all other candidates.
    """
    tiles = save_step(tiles)
    hashed_tiles = tiles.withColumn("digest", F.xxhash64("shingles"))
    distinct_tiles = deduplicate_by_key(hashed_tiles, "digest", "doc_id", "tile")
    source_prefixes = save_step(
        _compute_prefixes(distinct_tiles.drop("sought"), search)
    )
    hot_keys = find_hot_keys(source_prefixes, "shingle")
    all_sources = _with_join_keys(
        source_prefixes, "source_is_full", "is_full", search
    ).withColumnsRenamed(
        {"doc_id": "source_id"}
        | {name: f"source_{name}" for name in ("tile", "size", "reach")}
    )

    def find_candidate_pairs(queries: DataFrame, sources: DataFrame) -> DataFrame:
        keyed = _with_join_keys(
            _compute_prefixes(queries, search), "is_full", "source_is_full", search
        )
        joined = salted_join(keyed, sources, _JOIN_KEYS, hot_keys, ["doc_id"])
        candidates = joined.filter(
            "source_id < doc_id AND source_size <= reach AND size <= source_reach"
        )
        return candidates.select(*_PAIR_COLUMNS).distinct()

    rank = F.row_number().over(
        Window.partitionBy(*_JOIN_KEYS).orderBy("source_id", "source_tile")
    )
    earliest_sources = all_sources.withColumn("turn", rank).filter(
        F.col("turn") <= _FIRST_PASS_CANDIDATES
    )
    queries = tiles.filter("size(sought) > 0")
    first_pass_pairs = save_step(find_candidate_pairs(queries, earliest_sources))
    first_pass_matches = save_step(
        _find_best_matches(first_pass_pairs, queries, tiles, search)
    )

    matched = first_pass_matches.groupBy("doc_id", "tile").agg(
        F.expr("collect_list(place - tile) AS done")
    )
    unmatched = (
        queries.join(matched, ["doc_id", "tile"], "left")
        .withColumn("sought", F.coalesce(F.array_except("sought", "done"), "sought"))
        .filter("size(sought) > 0")
        .drop("done")
    )
    new_pairs = save_step(
        find_candidate_pairs(unmatched, all_sources).join(
            first_pass_pairs, _PAIR_COLUMNS, "anti"
        )
    )
    return first_pass_matches.unionByName(
        _find_best_matches(new_pairs, unmatched, tiles, search)
    ).drop("tile")


def build_tiles(
    regions: Regions,
    is_source: np.ndarray,
    is_query: np.ndarray,
    search: "PassageSearch",
) -> list:
    """Build the columns of ``TILE_SCHEMA``. For the span starting at each word, ``is_source`` marks
    whether it can be a match source, and ``is_query`` whether to search for its source.
    """
    excerpts, (run_starts, run_ends) = regions.excerpts, find_true_runs(
        is_source | is_query
    )
    n_tiles = -((run_starts - run_ends) // _SPANS_PER_TILE)
    starts = (
        np.repeat(run_starts, n_tiles)
        + concat_ranges(np.zeros_like(run_starts), n_tiles) * _SPANS_PER_TILE
    )
    sizes = (
        np.minimum(np.repeat(run_ends, n_tiles) - starts, _SPANS_PER_TILE)
        + search.width
        - 1
    )
    shingle_idx = concat_ranges(starts, sizes)
    shingle_offsets = lengths_to_offsets(sizes)
    query_starts = np.flatnonzero(is_query)
    excerpt_idx = excerpts.excerpts_at(starts)
    query_offsets = np.append(np.searchsorted(query_starts, starts), len(query_starts))
    shingles = hash_ngrams(excerpts.words.values, search.shingle_words, shingle_idx)
    return [
        excerpts.doc_ids[excerpt_idx],
        excerpts.variants[excerpt_idx],
        excerpts.positions(starts),
        to_list_array(shingle_offsets, shingles.view(np.int64)),
        to_list_array(shingle_offsets, regions.n_others[shingle_idx]),
        to_list_array(
            query_offsets, query_starts - np.repeat(starts, np.diff(query_offsets))
        ),
    ]


def _to_ragged(lists: pa.ListArray) -> Ragged:
    return Ragged(
        lists.flatten().to_numpy(),
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
    )


def _compute_prefixes(tiles: DataFrame, search: "PassageSearch") -> DataFrame:
    """Return each tile's prefix shingles, with the minimum ``size`` and maximum ``reach`` over its
    spans. If the ``sought`` column is present, only the query spans are considered.

    Spans that can match a full span are aggregated into a separate row. Otherwise, a tile that runs
    from a common passage into a repeated word would get both a small ``size`` and a large ``reach``
    and pass the filter against every candidate.
    """
    schema = ddl_to_arrow_schema(_PREFIX_SCHEMA)
    threshold = search.threshold

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = _to_ragged(batch["shingles"])
        tile_idx = shingles.owners()
        counts = _to_ragged(batch["counts"]).values
        order = np.lexsort((shingles.values, counts, tile_idx))
        is_new = run_start_mask(tile_idx[order], shingles.values[order])
        ranks = np.empty(len(order), np.int32)
        rank_to_idx = order[is_new]
        ranks[order] = np.cumsum(is_new) - 1

        if "sought" in batch.schema.names:
            query_starts = _to_ragged(batch["sought"])
            starts = shingles.offsets[query_starts.owners()] + query_starts.values
        else:
            starts = concat_ranges(
                shingles.offsets[:-1], shingles.lengths() - search.width + 1
            )
        span_ranks = np.sort(sliding_window_view(ranks, search.width)[starts])
        is_distinct = np.diff(span_ranks, prepend=np.int32(-1)) != 0
        n_seen = np.cumsum(is_distinct, axis=1, dtype=np.int32)
        in_prefix = n_seen <= (n_seen[:, -1:] * (1 - threshold) + 1 + _EPSILON).astype(
            np.int32
        )
        span_idx, col_idx = np.nonzero(is_distinct & in_prefix)
        rank = span_ranks[span_idx, col_idx]
        size = n_seen[span_idx, -1]
        n_remaining = size - n_seen[span_idx, col_idx] + 1
        reach = np.minimum(
            n_remaining + n_remaining / threshold - size + _EPSILON, search.width
        )

        bucket = 2 * rank + (reach >= search.width)
        min_size, max_reach = (
            np.full(2 * len(rank_to_idx), value, np.int32)
            for value in (search.width, 0)
        )
        np.minimum.at(min_size, bucket, size)
        np.maximum.at(max_reach, bucket, reach.astype(np.int32))
        selected = np.flatnonzero(
            (max_reach > 0) & np.repeat(counts[rank_to_idx] > 0, 2)
        )
        tile_keys = [
            batch[name].take(tile_idx[rank_to_idx[selected // 2]])
            for name in ("doc_id", "tile")
        ]
        values = shingles.values[rank_to_idx[selected // 2]]
        return to_record_batch(
            [*tile_keys, values, min_size[selected], max_reach[selected]], schema
        )

    return _map_tiles(tiles, process_batch, _PREFIX_SCHEMA)


def _map_tiles(tiles: DataFrame, process_batch: Callable, schema: str) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TILE_BATCH_SIZE):
                yield process_batch(batch.slice(start, _TILE_BATCH_SIZE))

    return tiles.mapInArrow(process_partition, schema)


def _with_join_keys(
    prefixes: DataFrame, flag_col: str, other_flag_col: str, search: "PassageSearch"
) -> DataFrame:
    """Add the flag columns of ``_JOIN_KEYS``. Most spans are full, meaning they have no repeated
    shingles. The flags keep a shingle whose ``reach`` is below that size from joining with them.
    """
    other_flags = F.when(
        F.col("reach") >= search.width, F.lit([False, True])
    ).otherwise(F.lit([False]))
    is_full = F.col("size") == search.width
    return prefixes.select(
        "*", is_full.alias(flag_col), F.explode(other_flags).alias(other_flag_col)
    )


def _find_best_matches(
    pairs: DataFrame, queries: DataFrame, tiles: DataFrame, search: "PassageSearch"
) -> DataFrame:
    """Return the best match for each query span among the source tiles paired with its tile."""
    schema = ddl_to_arrow_schema(_MATCH_SCHEMA)

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = [_to_ragged(batch[name]) for name in ("shingles", "sought", "theirs")]
        matches = [
            _compare_tiles(*(x.of(i) for x in lists), search) for i in range(len(batch))
        ]
        pair_idx = np.repeat(
            np.arange(len(batch)), [len(match["place"]) for match in matches]
        )
        columns = {
            name: batch[name].to_numpy()[pair_idx]
            for name in (*_PAIR_COLUMNS, "variant")
        }
        columns |= {
            name: np.concatenate([match[name] for match in matches])
            for name in matches[0]
        }
        for name in ("place", "start", "stop"):
            columns[name] += columns["tile"]
        columns["shift"] += columns["source_tile"] - columns["tile"]
        return to_record_batch([columns[name] for name in schema.names], schema)

    sources = tiles.selectExpr(
        "doc_id AS source_id", "tile AS source_tile", "shingles AS theirs"
    )
    query_pairs = pairs.join(queries, ["doc_id", "tile"])
    hot_keys = find_hot_keys(pairs, "source_id")
    joined = salted_join(
        query_pairs, sources, ["source_id", "source_tile"], hot_keys, ["doc_id"]
    )
    sort_key = F.struct((-F.col("similarity")).alias("distance"), *schema.names[4:])
    span_cols = schema.names[:4]
    best = (
        _map_tiles(joined, process_batch, _MATCH_SCHEMA)
        .groupBy(span_cols)
        .agg(F.min(sort_key).alias("match"))
    )
    return best.select(*span_cols, "match.*").drop("distance")


def _compare_tiles(
    query_shingles: np.ndarray,
    query_starts: np.ndarray,
    source_shingles: np.ndarray,
    search: "PassageSearch",
) -> dict[str, np.ndarray]:
    """Compare each query span to all source spans by Jaccard similarity. Positions are per tile."""
    vocabulary, codes = np.unique(
        np.concatenate([query_shingles, source_shingles]), return_inverse=True
    )
    a = sliding_window_view(codes[: len(query_shingles)], search.width)[query_starts]
    b = sliding_window_view(codes[len(query_shingles) :], search.width)
    in_a, in_b = (np.zeros((len(side), len(vocabulary)), np.float32) for side in (a, b))
    np.put_along_axis(in_a, a, 1, axis=1)
    np.put_along_axis(in_b, b, 1, axis=1)
    n_common = (in_a @ in_b.T).astype(np.float64)
    similarity = n_common / (in_a.sum(axis=1)[:, None] + in_b.sum(axis=1) - n_common)
    cutoff = np.maximum(similarity.max(axis=1, keepdims=True), search.threshold)
    query_idx, source_idx = np.nonzero(similarity >= cutoff)

    # Break similarity ties by choosing the source span with the fewest positional mismatches.
    order = np.lexsort(((a[query_idx] != b[source_idx]).sum(axis=1), query_idx))
    best = order[run_start_mask(query_idx[order])]
    query_idx = query_idx[best]
    source_idx = source_idx[best]
    positions = query_starts[query_idx]
    is_common = in_b[source_idx[:, None], a[query_idx]]
    return {
        "place": positions,
        "similarity": similarity[query_idx, source_idx],
        "shift": source_idx - positions,
        "start": positions + is_common.argmax(axis=1),
        "stop": positions + search.min_words - is_common[:, ::-1].argmax(axis=1),
    }
