"""Find and remove exact and near-duplicate passages across documents.

A span of ``min_words`` words is a duplicate if a document with a smaller id has a span whose
shingles meet the similarity threshold. Overlapping duplicate spans form a passage.

1. For each of several hash functions, compact windows group a text's spans by MinHash. Spans with
   too many shingles unique to their document to match anything are pruned; see ``regions``.
2. Every window is linked to the first window in the corpus with the same signature, so the number
   of links is linear, not quadratic, in the number of documents that share a passage.
3. An interval join finds the spans that enough hash functions link to earlier documents.
4. These candidates are verified against the words of the linked documents.
5. A span that fails verification although most of its signatures occur earlier may have been linked
   to the wrong documents. Such spans are matched on their exact words, so no exact duplicate is
   missed.
6. Any remaining span that shares at least one signature with an earlier document goes into an exact
   similarity join with the spans of all windows that have its signatures.

Steps 3 to 5 only reduce the work in step 6. A near-duplicate is missed only if it shares no MinHash
with any of its sources: by default, 1 in 4,096 isolated spans at the threshold.

Positions are zero-based word offsets, and matching is case-insensitive for A to Z. Rows with a null
text or id have no passages, and an empty input returns no rows. Rows that share a ``doc_id`` are
treated as one document, using the text with the smallest hash; rows with a different text are left
unchanged. Among sources with identical texts, the one with the smallest id is reported. Each text
is processed whole by a single task, in memory proportional to its length. Result columns overwrite
existing columns of the same name.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.batches import (
    ddl_to_arrow_schema,
    binary_to_matrix,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_record_batch,
    matrix_to_binary,
    find_true_runs,
    iter_slices,
    run_start_mask,
)
from barloom.llm.compact_windows import (
    Intervals,
    clip_intervals,
    find_covered_runs,
    sliding_jaccard,
)
from barloom.llm.hubs import find_hot_keys, salted_join
from barloom.llm.packs import Packing, least_pairs, maxima, deserialize_pack
from barloom.llm.regions import Regions, find_regions, sliding_count
from barloom.llm.stretch_join import TILE_SCHEMA, build_tiles, find_similar_spans
from barloom.llm.tables import (
    columns_except,
    save_step,
    unique_column_name,
    with_group_totals,
)
from barloom.llm.words import hash_ngrams, mix64, utf8_bytes, word_bounds

_PASSAGE_SCHEMA = (
    "start INT, stop INT, source_id LONG, source_start INT, similarity DOUBLE"
)
# Per region: verified passages, spans to check for exact matches, and unverified linked runs.
_VERIFICATION_SCHEMA = (
    f"doc_id LONG, variant LONG, passages ARRAY<STRUCT<{_PASSAGE_SCHEMA}>>, "
    "starts ARRAY<INT>, digests ARRAY<LONG>, unverified ARRAY<STRUCT<start INT, length INT>>"
)
_TRIMMED_TEXT_SCHEMA = "text STRING, n_removed_words LONG"

_PAIR_BATCH_SIZE = 2**11
_BLOCK_WORDS = 128
_NO_SOURCE_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class PassageSearch:
    """Configuration for the duplicate passage search.

    Spans linked by at least ``min_hashes`` of the ``n_hashes`` hash functions are verified first.
    ``pack_bytes`` is the amount of text processed at once, and ``fan_in`` is the number of packs
    aggregated at once. These two affect only the execution plan, not the results.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.75
    n_hashes: int = 6
    min_hashes: int = 3
    pack_bytes: int = 6 * 2**20
    fan_in: int = 1024

    def __post_init__(self) -> None:
        if not (
            1 <= self.min_hashes <= self.n_hashes
            and 1 <= self.shingle_words < self.min_words
        ):
            raise ValueError(
                "min_hashes must fit n_hashes, and shingles be shorter than passages"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if self.pack_bytes < 1 or self.fan_in < 2:
            raise ValueError("pack_bytes must be at least 1, and fan_in at least 2")

    @property
    def width(self) -> int:
        """The number of shingles in a span."""
        return self.min_words - self.shingle_words + 1

    def may_match(
        self, n_others: np.ndarray, is_repeat: np.ndarray, least_size: int
    ) -> np.ndarray:
        """Return whether the span at each word could match a span of another document with at least
        ``least_size`` distinct shingles. The bound assumes the match has every shared shingle.
        """
        n_shared = sliding_count(n_others > 0, self.width)
        n_unique = sliding_count((n_others == 0) & ~is_repeat, self.width)
        return (
            n_shared / (np.maximum(n_shared, least_size) + n_unique) >= self.threshold
        )


class _Links(NamedTuple):
    """Region spans linked to sources. A span's start plus its shift is its source position."""

    spans: Intervals
    source_ids: np.ndarray
    shifts: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Links":
        spans = Intervals(*(column[indexer] for column in self.spans))
        return _Links(spans, self.source_ids[indexer], self.shifts[indexer])

    def leaving(self, regions: Regions) -> "_Links":
        """Return the links that point to a different document."""
        return self.take(self.source_ids != regions.excerpts.doc_ids[self.spans.group])


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row per duplicate passage: ``doc_id``, ``variant`` (the document's text hash), the
    word range ``[start, stop)``, ``source_id``, ``source_start``, and the minimum ``similarity`` of
    its spans. Passages within a document may overlap."""
    packing, packs = find_regions(docs, search)
    first_windows = _find_first_windows(packing, packs, search)
    blocks = _fetch_source_blocks(packing, packs, first_windows, search)

    def verify_pack(
        _pack: int, pack_batch: pa.RecordBatch, *source_batches: pa.RecordBatch
    ) -> list:
        return _build_verification_columns(
            Regions.read(pack_batch), *source_batches, search
        )

    verification_df = save_step(
        packing.apply(verify_pack, _VERIFICATION_SCHEMA, packs, first_windows, blocks)
    )
    verified_df = verification_df.select("doc_id", "variant", F.inline("passages"))
    exact_df = save_step(_find_exact_repeats(verification_df, search))
    near_df = find_similar_spans(
        _build_unresolved_tiles(packing, packs, verification_df, exact_df, search),
        search,
    )
    return verified_df.unionByName(exact_df).unionByName(_merge_adjacent_spans(near_df))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages from ``text`` and add ``n_removed_words``, ``passages`` (those removed)
    and ``shares_passage``, which is also true for documents that keep a first occurrence.
    """
    passages = save_step(passages)
    arrow_schema = ddl_to_arrow_schema(_TRIMMED_TEXT_SCHEMA)
    passage = F.struct(*columns_except(passages, "doc_id", "variant")).alias("passage")
    sources = passages.select(F.col("source_id").alias("doc_id")).distinct()
    temp_col = unique_column_name(docs, "found")
    passages_by_doc = (
        passages.select("doc_id", "variant", passage)
        .unionByName(sources, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("variant").alias("variant"),
            F.collect_list("passage").alias("passages"),
        )
        .select("doc_id", F.struct("variant", "passages").alias(temp_col))
    )

    @F.arrow_udf(_TRIMMED_TEXT_SCHEMA)
    def trim_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in iter_slices(texts):
                yield to_record_batch(
                    _remove_word_ranges(texts[chunk], spans[chunk]), arrow_schema
                ).to_struct_array()

    is_same_text = F.col(temp_col)["variant"] == F.xxhash64("text")
    sorted_passages = F.when(
        is_same_text, F.sort_array(F.col(temp_col)["passages"])
    ).otherwise(F.array())
    annotated_df = docs.join(passages_by_doc, "doc_id", "left").select(
        *columns_except(docs, "n_removed_words", "passages", "shares_passage"),
        F.col(temp_col).isNotNull().alias("shares_passage"),
        sorted_passages.alias("passages"),
    )
    has_passages = F.size("passages") > 0
    return annotated_df.withColumn(
        temp_col, trim_texts(F.when(has_passages, F.col("text")), "passages")
    ).select(
        *columns_except(annotated_df, "text"),
        F.when(has_passages, F.col(temp_col)["text"])
        .otherwise(F.col("text"))
        .alias("text"),
        F.col(temp_col)["n_removed_words"].alias("n_removed_words"),
    )


def _find_first_windows(
    packing: Packing, packs: DataFrame, search: PassageSearch
) -> DataFrame:
    """For each signature in a pack, return the document and position of its first window."""

    def find_first_in_pack(pack_batch: pa.RecordBatch) -> list[np.ndarray]:
        regions = Regions.read(pack_batch)
        return regions.signatures(search).entries(
            least_pairs, *_window_locations(regions)
        )

    return packing.share_totals(find_first_in_pack, least_pairs, packs)


def _window_locations(regions: Regions) -> tuple[np.ndarray, np.ndarray]:
    region_ids = regions.windows.group
    return (
        regions.excerpts.doc_ids[region_ids],
        regions.excerpts.starts[region_ids] + regions.centres,
    )


def _link_windows(
    regions: Regions, first_windows: pa.RecordBatch, search: PassageSearch
) -> _Links:
    """Link each window to the first window with the same signature, excluding self-links."""
    source_ids, source_positions = map(
        regions.signatures(search).spread, deserialize_pack(first_windows)
    )
    doc_ids, positions = _window_locations(regions)
    links = _Links(regions.windows, source_ids, source_positions - regions.centres)
    return links.take((source_ids != doc_ids) | (source_positions != positions))


def _merge_link_intervals(
    links: _Links, search: PassageSearch
) -> tuple[_Links, np.ndarray]:
    """Merge links with the same source and shift into runs. Return the runs that overlap a span
    linked by at least ``min_hashes`` hash functions, and whether that many agree on each source.

    A single function's intervals never overlap within a text, so overlap depth counts functions.
    Runs are merged across short gaps, since those words would be compared anyway.
    """
    links = links.take(np.lexsort((links.shifts, links.source_ids, links.spans.group)))
    (region_ids, firsts, lasts), source_ids, shifts = links
    is_alignment_start = run_start_mask(region_ids, source_ids, shifts)
    runs = find_covered_runs(
        Intervals(np.cumsum(is_alignment_start) - 1, firsts, lasts + search.width), 1
    )
    link_idx = np.flatnonzero(is_alignment_start)[runs.group]
    spans = Intervals(region_ids[link_idx], runs.first, runs.last - search.width)

    def meets_min_hashes(groups: np.ndarray) -> np.ndarray:
        covered = find_covered_runs(
            links.spans._replace(group=groups), search.min_hashes
        )
        overlaps = clip_intervals(spans._replace(group=groups[link_idx]), covered)
        return np.bincount(overlaps.group, minlength=len(link_idx)) > 0

    has_consensus = meets_min_hashes(np.cumsum(run_start_mask(region_ids, source_ids)))
    within_source = spans._replace(first=np.maximum(spans.first, -shifts[link_idx]))
    is_candidate = meets_min_hashes(region_ids) & (within_source.first <= spans.last)
    return (
        _Links(within_source, source_ids[link_idx], shifts[link_idx]).take(
            is_candidate
        ),
        has_consensus[is_candidate],
    )


def _fetch_source_blocks(
    packing: Packing, packs: DataFrame, first_windows: DataFrame, search: PassageSearch
) -> DataFrame:
    """For each pack, return the blocks of hashed source ``words`` that its candidates reference.

    Each block is extracted once, however many packs request it. Words outside the source's regions
    are filled with distinct placeholders, which can only lower the similarity.
    """

    def request_blocks(
        pack: int, pack_batch: pa.RecordBatch, window_batch: pa.RecordBatch
    ) -> list:
        regions = Regions.read(pack_batch)
        links = _link_windows(regions, window_batch, search).leaving(regions)
        (spans, source_ids, shifts), _ = _merge_link_intervals(links, search)
        first_blocks = (spans.first + shifts) // _BLOCK_WORDS
        n_blocks = (
            (spans.last + shifts + search.min_words - 1) // _BLOCK_WORDS
            - first_blocks
            + 1
        )
        blocks = np.stack(
            [concat_ranges(first_blocks, n_blocks), np.repeat(source_ids, n_blocks)]
        )
        blocks = blocks[:, np.lexsort(blocks)]
        blocks = blocks[:, run_start_mask(*blocks)]
        return [np.full(blocks.shape[1], pack), *blocks]

    def extract_blocks(
        _pack: int, pack_batch: pa.RecordBatch, requests: pa.RecordBatch
    ) -> list:
        excerpts = Regions.read(pack_batch).excerpts
        blocks, source_ids = (column.to_numpy()[:, None] for column in requests.columns)
        positions = blocks * _BLOCK_WORDS + np.arange(_BLOCK_WORDS)
        indices = excerpts.places(source_ids, positions)
        placeholders = mix64(positions.view(np.uint64))
        words = np.where(indices < 0, placeholders, excerpts.words.values[indices])
        return [*requests.columns, matrix_to_binary(words)]

    requests_df = save_step(
        packing.apply(
            request_blocks, "pack INT, block INT, source_id LONG", packs, first_windows
        )
    )
    distinct_requests_df = requests_df.select(
        packing.pack_of("source_id"), "block", "source_id"
    ).distinct()
    blocks_df = packing.apply(
        extract_blocks,
        "block INT, source_id LONG, words BINARY",
        packs,
        distinct_requests_df,
    )
    hot_keys = find_hot_keys(requests_df, "source_id")
    return salted_join(
        requests_df, blocks_df, ["source_id", "block"], hot_keys, ["pack"]
    )


def _build_verification_columns(
    regions: Regions,
    first_windows: pa.RecordBatch,
    blocks: pa.RecordBatch,
    search: PassageSearch,
) -> list:
    """Verify a pack's candidates and return the columns of ``_VERIFICATION_SCHEMA``."""
    excerpts = regions.excerpts
    links = _link_windows(regions, first_windows, search)
    cross_doc_links = links.leaving(regions)
    offsets = regions.excerpts.words.offsets
    passages, is_verified = _verify_candidates(regions, cross_doc_links, blocks, search)

    # A span with fewer linked windows than this is the first occurrence of at least
    # ``min_hashes`` signatures, so any copy of it already becomes a candidate.
    exact_candidates = find_covered_runs(
        links.spans, search.n_hashes - search.min_hashes + 1
    )
    indices = np.flatnonzero(regions.stretches_in(exact_candidates) & ~is_verified)
    digests = hash_ngrams(excerpts.words.values, search.min_words, indices).view(
        np.int64
    )
    starts, stops = find_true_runs(
        regions.stretches_in(cross_doc_links.spans) & ~is_verified
    )
    unverified = pa.StructArray.from_arrays(
        [excerpts.positions(starts), stops - starts], ["start", "length"]
    )
    return [
        excerpts.doc_ids,
        excerpts.variants,
        passages,
        to_list_array(np.searchsorted(indices, offsets), excerpts.positions(indices)),
        to_list_array(np.searchsorted(indices, offsets), digests),
        to_list_array(np.searchsorted(starts, offsets), unverified),
    ]


def _verify_candidates(
    regions: Regions,
    cross_doc_links: _Links,
    blocks: pa.RecordBatch,
    search: PassageSearch,
) -> tuple[list[list[tuple]], np.ndarray]:
    """Return each region's passages and a per-word mask of the spans that belong to a passage.

    Sources that enough hash functions agree on are checked first. The rest are checked only against
    the spans that remain unverified.
    """
    words = regions.excerpts.words
    starts = regions.excerpts.starts.tolist()
    blocks = blocks.sort_by([("source_id", "ascending"), ("block", "ascending")])
    source_words = binary_to_matrix(blocks["words"], "u8", _BLOCK_WORDS).ravel()
    block_keys = zip(blocks["source_id"].to_pylist(), blocks["block"].to_pylist())
    block_starts = {key: index * _BLOCK_WORDS for index, key in enumerate(block_keys)}
    passages, (is_verified, is_removed) = [[] for _ in starts], np.zeros(
        (2, len(words.values)), bool
    )

    def get_aligned_words(
        region: int, first: int, last: int, source_id: int, shift: int
    ) -> tuple:
        doc_words = words.of(region)[first : last + search.min_words]
        block, offset = divmod(first + shift, _BLOCK_WORDS)
        return (
            doc_words,
            source_words[block_starts[source_id, block] + offset :][: len(doc_words)],
        )

    def verify_links(links: _Links) -> None:
        link_rows = np.column_stack(
            [*links.spans, links.source_ids, links.shifts]
        ).tolist()
        pairs = [get_aligned_words(*row) for row in link_rows]
        for pair_idx, low, high, start, stop, min_similarity in _find_similar_runs(
            pairs, search
        ):
            region, first, _, source_id, shift = link_rows[pair_idx]
            pack_offset = words.offsets[region] + first
            doc_offset = starts[region] + first
            is_verified[pack_offset + low : pack_offset + high] = True
            if not is_removed[pack_offset + start : pack_offset + stop].all():
                is_removed[pack_offset + start : pack_offset + stop] = True
                passage = (
                    doc_offset + start,
                    doc_offset + stop,
                    source_id,
                    first + shift + start,
                    min_similarity,
                )
                passages[region].append(passage)

    candidates, has_consensus = _merge_link_intervals(cross_doc_links, search)
    verify_links(candidates.take(has_consensus))
    fallbacks = candidates.take(~has_consensus)
    is_pending = regions.stretches_in(fallbacks.spans) & ~is_verified
    pending = clip_intervals(fallbacks.spans, regions.spans_of(is_pending))
    fallbacks = fallbacks.take(pending.group)
    verify_links(
        fallbacks._replace(spans=pending._replace(group=fallbacks.spans.group))
    )
    return passages, is_verified


def _find_similar_runs(
    pairs: list[tuple[np.ndarray, np.ndarray]], search: PassageSearch
) -> Iterator[tuple]:
    """Yield the runs of similar spans in pairs of aligned word arrays. Each tuple holds the pair
    index, the range of span starts, the range of words, and the minimum similarity."""
    unequal_indices = []
    for pair_idx, (doc_words, source_words) in enumerate(pairs):
        if len(doc_words) < search.min_words:
            continue
        if doc_words.tobytes() == source_words.tobytes():
            yield pair_idx, 0, len(doc_words) - search.min_words + 1, 0, len(
                doc_words
            ), 1.0
        else:
            unequal_indices.append(pair_idx)
    for batch in batched(unequal_indices, _PAIR_BATCH_SIZE):
        for batch_idx, *run in _compare_shingles(
            [pairs[pair_idx] for pair_idx in batch], search
        ):
            yield batch[batch_idx], *run


def _compare_shingles(pairs: list[tuple], search: PassageSearch) -> Iterator[tuple]:
    """Yield runs as in ``_find_similar_runs`` by comparing the shingles of the concatenated pairs.
    Spans that cross a pair boundary are ignored."""
    doc_words, source_words = zip(*pairs)
    a, b = (
        hash_ngrams(np.concatenate(side), search.shingle_words)
        for side in (doc_words, source_words)
    )
    offsets = lengths_to_offsets([len(words) for words in doc_words])
    valid_starts = concat_ranges(offsets[:-1], np.diff(offsets) - search.min_words + 1)
    similarities = np.zeros(len(a))
    similarities[valid_starts] = sliding_jaccard(a, b, search.width)[valid_starts]
    runs = np.flatnonzero(
        np.diff(similarities >= search.threshold, prepend=False)
    ).reshape(-1, 2)
    for pair_idx, (low, high) in zip(
        np.searchsorted(offsets, runs[:, 0], "right") - 1, runs.tolist()
    ):
        # A similar span may extend past the copied text. Exclude those words from the passage.
        span = slice(low, high + search.width - 1)
        source_shingles = set(b[span].tolist())
        shared = [
            index
            for index, shingle in enumerate(a[span].tolist(), low)
            if shingle in source_shingles
        ]
        bounds = (
            np.array([low, high, shared[0], shared[-1] + search.shingle_words])
            - offsets[pair_idx]
        )
        yield pair_idx, *bounds.tolist(), similarities[low:high].min()


def _find_exact_repeats(verification_df: DataFrame, search: PassageSearch) -> DataFrame:
    """Return passages built from unverified spans that appear verbatim in an earlier document."""
    spans_df = verification_df.select(
        "doc_id", "variant", F.inline(F.arrays_zip("starts", "digests"))
    )
    matched_df = with_group_totals(
        spans_df.toDF("doc_id", "variant", "start", "digest"),
        "digest",
        "doc_id",
        F.expr("origin.doc_id < latest"),
        origin=(F.min, F.struct("doc_id", "start")),
        latest=(F.max, "doc_id"),
    )
    duplicates_df = matched_df.filter("origin.doc_id < doc_id").withColumns(
        {
            "place": F.col("start"),
            "stop": F.col("start") + search.min_words,
            "source_id": F.col("origin.doc_id"),
            "shift": F.col("origin.start") - F.col("start"),
            "similarity": F.lit(1.0),
        }
    )
    return _merge_adjacent_spans(duplicates_df)


def _build_unresolved_tiles(
    packing: Packing,
    packs: DataFrame,
    verification_df: DataFrame,
    exact_df: DataFrame,
    search: PassageSearch,
) -> DataFrame:
    """Build tiles for the query spans, which still have no source, and for all earlier spans that
    share a signature with one of them, whether or not those are duplicates themselves.

    Most query spans extend past the end of a passage. They share too few shingles to match a span
    whose shingles are all distinct, so they are compared only with spans that repeat a shingle.
    """

    def classify_spans(pack_batch: pa.RecordBatch, spans: pa.RecordBatch) -> tuple:
        regions = Regions.read(pack_batch)
        doc_ids, starts, lengths, is_open = (x.to_numpy(False) for x in spans.columns)
        indices = regions.excerpts.places(doc_ids, starts)
        is_query = regions.stretches_from(indices[is_open], lengths[is_open])
        is_query &= ~regions.stretches_from(indices[~is_open], lengths[~is_open])
        can_match_any = is_query & search.may_match(
            regions.n_others, regions.echoes, search.width
        )
        return (
            regions,
            is_query,
            can_match_any,
            sliding_count(regions.echoes, search.width) > 0,
        )

    def aggregate_signatures(
        pack_batch: pa.RecordBatch, spans: pa.RecordBatch
    ) -> list[np.ndarray]:
        """Per signature, return the last document id for each kind of query, and the bitwise
        complement of the first document id whose span repeats a shingle."""
        regions, *masks = classify_spans(pack_batch, spans)
        doc_ids, _ = _window_locations(regions)
        columns = (
            np.where(regions.windows_with(mask), ids, _NO_SOURCE_ID)
            for mask, ids in zip(masks, (doc_ids, doc_ids, ~doc_ids))
        )
        return regions.signatures(search).entries(maxima, *columns)

    def build_pack_tiles(
        _pack: int,
        pack_batch: pa.RecordBatch,
        spans: pa.RecordBatch,
        totals: pa.RecordBatch,
    ) -> list:
        regions, is_query, can_match_any, has_repeat = classify_spans(pack_batch, spans)
        doc_ids, _ = _window_locations(regions)
        signatures = regions.signatures(search)
        last_query_id, last_match_any_id, first_repeat_id = map(
            signatures.spread, deserialize_pack(totals)
        )
        is_source = regions.stretches_of(last_match_any_id > doc_ids)
        is_source |= has_repeat & regions.stretches_of(last_query_id > doc_ids)
        is_viable_query = can_match_any | is_query & regions.stretches_of(
            ~first_repeat_id < doc_ids
        )
        return build_tiles(regions, is_source, is_viable_query, search)

    unverified_df = verification_df.select(
        "doc_id", F.inline("unverified"), F.lit(True).alias("is_open")
    )
    matched_df = exact_df.selectExpr(
        "doc_id", "start", f"stop - start - {search.min_words - 1}", "false"
    )
    spans_df = unverified_df.union(matched_df).select("*", packing.pack_of("doc_id"))
    totals_df = packing.share_totals(aggregate_signatures, maxima, packs, spans_df)
    return packing.apply(build_pack_tiles, TILE_SCHEMA, packs, spans_df, totals_df)


def _merge_adjacent_spans(spans_df: DataFrame) -> DataFrame:
    """Merge spans that are consecutive in both the document and its source into passages."""
    alignment_cols = ["doc_id", "variant", "source_id", "shift"]
    run_id = F.col("place") - F.row_number().over(
        Window.partitionBy(*alignment_cols).orderBy("place")
    )
    runs = spans_df.withColumn("run", run_id).groupBy(*alignment_cols, "run")
    return runs.agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.min(F.col("start") + F.col("shift")).alias("source_start"),
        F.min("similarity").alias("similarity"),
    ).drop("shift", "run")


def _remove_word_ranges(texts: pa.Array, passages: pa.ListArray) -> list:
    """Remove each passage's words, with their trailing whitespace, and return the columns of
    ``_TRIMMED_TEXT_SCHEMA``."""
    data = utf8_bytes(texts)
    flat_passages = passages.flatten()
    word_starts = word_bounds(data)[0]
    text_ids = pc.list_parent_indices(passages).to_numpy()
    starts, stops = (flat_passages.field(name).to_numpy() for name in ("start", "stop"))
    text_ids, firsts, lasts = find_covered_runs(
        Intervals(text_ids, starts, stops - 1), 1
    )
    word_ranges = (
        np.column_stack([firsts, lasts + 1]) + word_starts.offsets[text_ids, None]
    )
    byte_ranges = np.append(word_starts.values, len(data.values))[word_ranges]
    boundaries = np.minimum(byte_ranges, data.offsets[text_ids + 1, None]).ravel()

    sizes = np.diff(boundaries, prepend=0, append=len(data.values))
    kept_bytes = data.values[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
    range_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    offsets = data.offsets - lengths_to_offsets(sizes[1::2])[range_offsets]
    trimmed = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(kept_bytes)
    )
    return [trimmed, np.diff(lengths_to_offsets(lasts - firsts + 1)[range_offsets])]
