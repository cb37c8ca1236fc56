"""Find candidate regions for duplicate passages and compute their compact windows.

Two spans can only be similar if most of the shingles in each also occur in another document. Each
text is therefore split into words once, the document frequency of every shingle is computed, and
runs of spans that pass this filter are stored in packs. The filter has no false negatives and lets
later stages skip all unique text.
"""

from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    run_start_mask,
)
from barloom.llm.compact_windows import Intervals, find_compact_windows
from barloom.llm.packs import (
    PACKED_SCHEMA,
    KeyGroups,
    Packing,
    serialize_pack,
    sums,
    deserialize_pack,
)
from barloom.llm.tables import deduplicate_by_key, save_step
from barloom.llm.words import (
    Ragged,
    hash_ngrams,
    hash_shingles,
    hash_words_in_place,
    mix64,
)
from barloom.session import passing_scratch, create_scratch_dir

if TYPE_CHECKING:
    from barloom.llm.passages import PassageSearch

# Shingles are counted by the top 48 bits of their hash. A collision can only overestimate a count.
_IGNORED_HASH_BITS = 16


class Excerpts(NamedTuple):
    """Runs of hashed words beginning at ``starts``, sorted by document and position."""

    doc_ids: np.ndarray
    variants: np.ndarray
    starts: np.ndarray
    words: Ragged

    def to_arrays(self) -> list[np.ndarray]:
        encoded = pa.array(self.words.values).dictionary_encode()
        words = [
            encoded.indices.to_numpy(),
            encoded.dictionary.to_numpy(),
            self.words.offsets,
        ]
        return [self.doc_ids, self.variants, self.starts, *words]

    @classmethod
    def from_arrays(cls, arrays: list[np.ndarray]) -> "Excerpts":
        *metadata, codes, vocabulary, offsets = arrays
        return cls(*metadata, Ragged(vocabulary.view(np.uint64)[codes], offsets))

    def shingles(self, width: int) -> np.ndarray:
        """Hash the shingle starting at each word. An excerpt's last ``width - 1`` are invalid."""
        return hash_ngrams(np.pad(self.words.values, (0, width - 1)), width)

    def excerpts_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the index of the excerpt that contains each flat word index."""
        return np.searchsorted(self.words.offsets, indices, "right") - 1

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Convert flat word indices to positions within their documents."""
        return (
            indices + (self.starts - self.words.offsets[:-1])[self.excerpts_at(indices)]
        )

    def places(self, doc_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert document positions to flat word indices, or -1 for words outside all excerpts."""
        keys = np.searchsorted(self.doc_ids, self.doc_ids) << 32 | self.starts
        idx = np.searchsorted(
            keys, np.searchsorted(self.doc_ids, doc_ids) << 32 | positions, "right"
        )
        rel_positions = positions - self.starts[idx - 1]
        in_excerpt = (rel_positions >= 0) & (
            rel_positions < self.words.lengths()[idx - 1]
        )
        in_excerpt &= self.doc_ids[idx - 1] == doc_ids
        return np.where(in_excerpt, self.words.offsets[idx - 1] + rel_positions, -1)


class Regions(NamedTuple):
    """The candidate regions of one pack.

    For the shingle at each word, ``n_others`` counts the other documents that contain it, and
    ``echoes`` flags whether it already occurred within one span length. ``windows`` holds the
    region index and the range of span starts for each compact window. ``centres`` holds the
    position of the window's min-hash, and ``seeds`` the hash seed that produced it.
    """

    excerpts: Excerpts
    n_others: np.ndarray
    echoes: np.ndarray
    windows: Intervals
    centres: np.ndarray
    seeds: np.ndarray

    def to_arrays(self) -> list[np.ndarray]:
        region_ids, firsts, lasts = self.windows
        windows = [
            region_ids,
            self.centres - firsts,
            self.centres - lasts,
            self.centres,
            self.seeds,
        ]
        return [*self.excerpts.to_arrays(), self.n_others, self.echoes, *windows]

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> "Regions":
        (
            *excerpts,
            n_others,
            is_repeat,
            region_ids,
            first_deltas,
            last_deltas,
            centres,
            seeds,
        ) = deserialize_pack(batch)
        windows = Intervals(region_ids, centres - first_deltas, centres - last_deltas)
        seeds = seeds.view(np.uint64)
        return cls(
            Excerpts.from_arrays(excerpts),
            n_others,
            is_repeat > 0,
            windows,
            centres,
            seeds,
        )

    def signatures(self, search: "PassageSearch") -> KeyGroups:
        """Group the windows by min-hash."""
        indices = self.excerpts.words.offsets[self.windows.group] + self.centres
        shingles = hash_ngrams(
            self.excerpts.words.values, search.shingle_words, indices
        )
        return KeyGroups(mix64(shingles ^ self.seeds))

    def stretches_in(self, intervals: Intervals) -> np.ndarray:
        """Return a mask of the words covered by the given region-relative intervals."""
        offsets = self.excerpts.words.offsets[intervals.group]
        return self.stretches_from(
            offsets + intervals.first, intervals.last - intervals.first + 1
        )

    def stretches_from(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by the given ranges of flat word indices."""
        bounds = starts, starts + lengths
        n_starts, n_ends = (
            np.bincount(bound, minlength=len(self.echoes)) for bound in bounds
        )
        return np.cumsum(n_starts - n_ends) > 0

    def stretches_of(self, window_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the span starts covered by the selected windows."""
        return self.stretches_in(
            Intervals(*(column[window_mask] for column in self.windows))
        )

    def spans_of(self, mask: np.ndarray) -> Intervals:
        """Convert a mask of span starts to region-relative intervals, one per consecutive run."""
        run_starts, run_ends = find_true_runs(mask)
        region_ids = self.excerpts.excerpts_at(run_starts)
        offsets = self.excerpts.words.offsets[region_ids]
        return Intervals(region_ids, run_starts - offsets, run_ends - offsets - 1)

    def windows_with(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each window has a span that starts at a word selected by ``mask``."""
        offsets = self.excerpts.words.offsets[self.windows.group]
        prefix_sums = lengths_to_offsets(mask)
        return (
            prefix_sums[offsets + self.windows.last + 1]
            > prefix_sums[offsets + self.windows.first]
        )


def find_regions(docs: DataFrame, search: "PassageSearch") -> tuple[Packing, DataFrame]:
    """Return the document packing and one materialized ``Regions`` row per pack with regions."""
    df = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("variant")
    )
    df = df.filter("doc_id IS NOT NULL")
    sizes = df.groupBy("doc_id").agg(
        F.expr("max(octet_length(text)) n"), F.expr("count(*) k")
    )
    n_bytes, has_duplicate_ids = sizes.selectExpr(
        "nvl(sum(n), 0)", "any(k > 1)"
    ).first()
    if has_duplicate_ids:
        df = deduplicate_by_key(df, "doc_id", "variant")
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    packing = Packing(max(n_bytes // search.pack_bytes + 1, n_cores), search.fan_in)

    def tokenize_pack(pack_id: int, batch: pa.RecordBatch) -> list:
        words = hash_words_in_place(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        order = np.argsort(doc_ids)
        order = order[words.lengths()[order] >= search.min_words]
        metadata = (
            doc_ids[order],
            batch["variant"].to_numpy()[order],
            np.zeros_like(order),
        )
        return serialize_pack(
            pack_id,
            Excerpts(*metadata, words.take(order)).to_arrays() if len(order) else None,
        )

    def count_doc_freqs(batch: pa.RecordBatch) -> list[np.ndarray]:
        texts = Excerpts.from_arrays(deserialize_pack(batch))
        groups = _group_shingles(texts, search)
        is_new_doc = groups.is_head | run_start_mask(texts.words.owners()[groups.order])
        return [groups.keys, *sums([is_new_doc], groups.heads)]

    def extract_regions(
        pack_id: int, batch: pa.RecordBatch, doc_freqs: pa.RecordBatch
    ) -> list:
        regions = _build_regions(
            Excerpts.from_arrays(deserialize_pack(batch)),
            *deserialize_pack(doc_freqs),
            search
        )
        return serialize_pack(pack_id, regions and regions.to_arrays())

    output_dir = create_scratch_dir(docs.sparkSession)
    with passing_scratch():
        texts = save_step(
            packing.apply(
                tokenize_pack, PACKED_SCHEMA, df.select("*", packing.pack_of("doc_id"))
            )
        )
        doc_freqs = packing.share_totals(count_doc_freqs, sums, texts)
        return packing, save_step(
            packing.apply(extract_regions, PACKED_SCHEMA, texts, doc_freqs), output_dir
        )


def sliding_count(mask: np.ndarray, width: int) -> np.ndarray:
    """Count the true values in the window of ``width`` elements starting at each position."""
    prefix_sums = np.cumsum(np.pad(mask, (1, width - 1)), dtype=np.int32)
    return prefix_sums[width:] - prefix_sums[:-width]


def _group_shingles(texts: Excerpts, search: "PassageSearch") -> KeyGroups:
    return KeyGroups(
        texts.shingles(search.shingle_words) >> _IGNORED_HASH_BITS << _IGNORED_HASH_BITS
    )


def _build_regions(
    texts: Excerpts, doc_freqs: np.ndarray, search: "PassageSearch"
) -> Regions | None:
    groups = _group_shingles(texts, search)
    n_others = groups.spread(doc_freqs - 1)
    is_repeat = np.zeros(len(groups.order), bool)
    is_repeat[
        groups.order[
            ~groups.is_head & (np.diff(groups.order, prepend=0) < search.width)
        ]
    ] = True

    is_candidate = search.may_match(n_others, is_repeat, least_size=1)
    ends = texts.words.offsets[1:]
    n_trailing = search.min_words - 1
    is_candidate[concat_ranges(ends - n_trailing, np.full_like(ends, n_trailing))] = (
        False
    )
    run_starts, run_ends = find_true_runs(is_candidate)
    if not len(run_starts):
        return None
    text_idx = texts.excerpts_at(run_starts)
    lengths = run_ends - run_starts + n_trailing
    word_idx = concat_ranges(run_starts, lengths)
    words = Ragged(texts.words.values[word_idx], lengths_to_offsets(lengths))
    excerpts = Excerpts(
        texts.doc_ids[text_idx],
        texts.variants[text_idx],
        texts.positions(run_starts),
        words,
    )
    return Regions(
        excerpts,
        n_others[word_idx],
        is_repeat[word_idx],
        *_compute_windows(words, search)
    )


def _compute_windows(
    words: Ragged, search: "PassageSearch"
) -> tuple[Intervals, np.ndarray, np.ndarray]:
    shingles = hash_shingles(words, search.shingle_words)
    parts = []
    for seed in mix64(np.arange(1, search.n_hashes + 1, dtype=np.uint64)):
        hashes = Ragged(mix64(shingles.values ^ seed), shingles.offsets)
        region_ids, left, centre, right = find_compact_windows(hashes, search.width)
        first = np.maximum(left, centre - search.width + 1)
        last = np.minimum(centre, right - search.width + 1)
        parts.append((region_ids, first, last, centre, np.full(len(centre), seed)))
    *intervals, centres, seeds = map(np.concatenate, zip(*parts))
    return Intervals(*intervals), centres, seeds
