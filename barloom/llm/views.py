"""Two separate feature views of a document, for co-training.

The content view covers a text's words, character frequencies and repetition. The metadata view
covers document size, line and word lengths, and catalogue columns such as source and language. It
is invariant to replacing each word with another of the same length.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import (
    binary_to_matrix,
    to_list_array,
    lengths_to_offsets,
    matrix_to_binary,
    with_arrow_columns,
)
from barloom.llm.words import Ragged, hash_shingles, hash_words, split_lines, utf8_bytes

VIEWS = ("content", "metadata")
VIEW_COLUMNS = ("word_view", "content_view", "layout_view", "catalogue_view")

# A text's distinct words are stored as hash bins, split into pages so each bin fits in two bytes.
_PAGES, _PAGE_BINS = 4, 2**16
WORD_BINS = _PAGES * _PAGE_BINS

_BYTE_BINS = 129
_N_CONTENT_FEATURES = _BYTE_BINS + 5
_N_LAYOUT_FEATURES = 7
_CATALOGUE_BINS = 64
# Knots in each layout feature's linear spline basis, so a linear model can fit nonlinear effects.
_N_KNOTS = 12
_STORAGE_DTYPE = "<f2"


def add_view_columns(
    docs: DataFrame, catalogue_columns: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Add the ``VIEW_COLUMNS``, which are bounded in size but computed from the full text."""
    bins = [
        F.pmod(F.xxhash64(F.lit(name), name), F.lit(_CATALOGUE_BINS))
        for name in catalogue_columns
    ]
    schema = "word_view ARRAY<BINARY>, content_view BINARY, layout_view BINARY"
    views_df = with_arrow_columns(docs, "text", _compute_text_views, schema)
    return views_df.withColumn("catalogue_view", F.array(*bins).cast("array<int>"))


def word_bins(word_view: pa.Array) -> Ragged:
    """Decode ``word_view`` into the hash bins of each text's distinct words."""
    pages = utf8_bytes(pc.list_flatten(word_view))
    low_bits = Ragged(pages.values.view("<u2"), pages.offsets // 2)
    bins = low_bits.owners() % _PAGES * _PAGE_BINS + low_bits.values
    return Ragged(bins, low_bits.offsets[::_PAGES])


def as_matrices(
    content: pa.Array, layout: pa.Array, catalogue: pa.Array
) -> list[np.ndarray]:
    """Build a dense feature matrix for each of the ``VIEWS`` from the non-word ``VIEW_COLUMNS``."""
    layout_features = binary_to_matrix(
        layout, _STORAGE_DTYPE, _N_LAYOUT_FEATURES
    ).astype(np.float32)
    distances = np.abs(
        layout_features[:, :, None] * (_N_KNOTS - 1)
        - np.arange(_N_KNOTS, dtype=np.float32)
    )
    spline_basis = np.maximum(1 - distances, 0).reshape(
        len(layout_features), _N_LAYOUT_FEATURES * _N_KNOTS
    )
    multi_hot = np.zeros((len(layout_features), _CATALOGUE_BINS), np.float32)
    rows = np.repeat(
        np.arange(len(multi_hot)), pc.list_value_length(catalogue).to_numpy()
    )
    multi_hot[rows, pc.list_flatten(catalogue).to_numpy()] = 1
    content_features = binary_to_matrix(
        content, _STORAGE_DTYPE, _N_CONTENT_FEATURES
    ).astype(np.float32)
    return [content_features, np.hstack([spline_basis, multi_hot])]


def _compute_text_views(texts: pa.Array) -> list:
    words, (lines, distinct_lines), text_bytes = (
        hash_words(texts),
        split_lines(texts),
        utf8_bytes(texts),
    )
    line_lengths = Ragged(
        pc.binary_length(distinct_lines).to_numpy()[lines.values], lines.offsets
    )
    layout = _layout_features(text_bytes.lengths(), words.lengths(), line_lengths)
    dense_views = _content_features(text_bytes, words, lines, distinct_lines), layout
    return [
        _build_word_pages(words),
        *(matrix_to_binary(view.astype(_STORAGE_DTYPE)) for view in dense_views),
    ]


def _build_word_pages(words: Ragged) -> pa.Array:
    bins = Ragged((words.values % WORD_BINS).astype(np.int32), words.offsets).distinct()
    n_pages = len(bins.lengths()) * _PAGES
    page_sizes = np.bincount(
        bins.owners() * _PAGES + bins.values // _PAGE_BINS, minlength=n_pages
    )
    pages = np.split(bins.values.astype("<u2"), lengths_to_offsets(page_sizes)[1:-1])
    return to_list_array(np.arange(0, n_pages + 1, _PAGES), matrix_to_binary(pages))


def _content_features(
    text_bytes: Ragged, words: Ragged, lines: Ragged, distinct_lines: pa.Array
) -> np.ndarray:
    # Count newlines as spaces, since they belong to the metadata view. Non-ASCII bytes share a bin.
    bins = np.minimum(
        np.where(text_bytes.values == 0x0A, 0x20, text_bytes.values), _BYTE_BINS - 1
    )
    duplicate_fractions = [
        _duplicate_fraction(x)
        for x in (lines, *(hash_shingles(words, n) for n in (1, 2, 5)))
    ]
    ends_sentence = pc.match_substring_regex(
        distinct_lines, r"""[^.!?][.!?。]["')]?\s*$"""
    )
    n_sentence_ends = lines.sums(
        ends_sentence.to_numpy(zero_copy_only=False)[lines.values]
    )
    sentence_end_fraction = n_sentence_ends / np.maximum(lines.lengths(), 1)
    return np.column_stack(
        [
            _bin_frequencies(text_bytes, bins, _BYTE_BINS) ** 0.5,
            *duplicate_fractions,
            sentence_end_fraction,
        ]
    )


def _layout_features(
    n_bytes: np.ndarray, n_words: np.ndarray, line_lengths: Ragged
) -> np.ndarray:
    """Compute features in [0, 1] from lengths alone. Sizes are log-scaled and saturate near one
    million, or near 20 for bytes per word."""
    n_lines = np.maximum(line_lengths.lengths(), 1)
    max_line_length = np.zeros(len(n_bytes), line_lengths.values.dtype)
    np.maximum.at(max_line_length, line_lengths.owners(), line_lengths.values)
    size_features = (
        np.log1p([n_bytes, n_lines, n_bytes / n_lines, max_line_length]) / 14
    )
    ratio_features = [
        np.log1p(n_bytes / np.maximum(n_words, 1)) / 3,
        line_lengths.sums(line_lengths.values < 30) / n_lines,
        line_lengths.sums(line_lengths.values)
        / n_lines
        / np.maximum(max_line_length, 1),
    ]
    return np.column_stack([*size_features, *ratio_features]).clip(0, 1)


def _bin_frequencies(items: Ragged, bins: np.ndarray, n_bins: int) -> np.ndarray:
    lengths = items.lengths()
    counts = np.bincount(
        items.owners() * n_bins + bins, minlength=len(lengths) * n_bins
    )
    return counts.reshape(-1, n_bins) / np.maximum(lengths, 1)[:, None]


def _duplicate_fraction(items: Ragged) -> np.ndarray:
    return (items.lengths() - items.distinct().lengths()) / np.maximum(
        items.lengths(), 1
    )
