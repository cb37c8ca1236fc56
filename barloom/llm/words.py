"""Vectorised word tokenisation and shingling for batches of texts.

A word is a run of characters other than the space and U+0009 to U+000D. A null text has no words.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barloom.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LATIN_LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Ragged(NamedTuple):
    """Ragged array with one sequence per text. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def of(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, an integer or boolean array aligned with ``values``, for each text."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def distinct(self) -> "Ragged":
        """Return each text's distinct values in ascending order."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = run_start_mask(values)
        is_first[self.offsets[:-1][self.lengths() > 0]] = True
        return Ragged(values[is_first], lengths_to_offsets(is_first)[self.offsets])

    def then(self, other: "Ragged") -> "Ragged":
        """Return these sequences followed by those of ``other``."""
        offsets = np.append(self.offsets, other.offsets[1:] + self.offsets[-1])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the sequences at ``indices``, in the given order."""
        selected = pa.LargeListArray.from_arrays(self.offsets, self.values).take(
            indices
        )
        return Ragged(selected.values.to_numpy(), selected.offsets.to_numpy())

    def expand(self, sequences: "Ragged") -> "Ragged":
        """Treat each value as an index into ``sequences`` and replace it with that sequence."""
        values, offsets = sequences.take(self.values)
        return Ragged(values, offsets[self.offsets])


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the bytes of each text, without copying them if there are no nulls."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective uint64 mix with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def dictionary_encode_lists(
    string_lists: pa.ListArray, mask: pa.Array | None = None
) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode lists of strings, returning each list's indices and the dictionary.

    ``mask`` selects which of the flattened strings to keep. By default, empty strings are dropped.
    """
    if mask is None:
        mask = pc.greater(pc.binary_length(string_lists.flatten()), 0)
    encoded = string_lists.flatten().filter(mask).dictionary_encode()
    offsets = lengths_to_offsets(mask.to_numpy(zero_copy_only=False))[
        string_lists.offsets.to_numpy()
    ]
    return Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary


def dispatch_by_pattern(
    strings: pa.Array,
    pattern: str,
    match_fn: Callable[[pa.Array], Ragged],
    fallback_fn: Callable[[pa.Array], Ragged],
) -> Ragged:
    """Apply ``match_fn`` to matching strings and ``fallback_fn`` to the rest, preserving order."""
    is_match = pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)
    matches_first = match_fn(strings.filter(is_match)).then(
        fallback_fn(strings.filter(~is_match))
    )
    indices = (
        np.where(is_match, np.cumsum(is_match), is_match.sum() + np.cumsum(~is_match))
        - 1
    )
    return matches_first.take(indices)


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's words as vocabulary indices, along with the vocabulary."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts.fill_null("")))


def split_lines(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's non-blank lines as dictionary indices, along with the dictionary."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    return dictionary_encode_lists(
        lines, pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    )


def hash_words(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of each word after ASCII lowercasing."""
    words, vocabulary = split_words(pc.ascii_lower(texts))
    vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
        np.uint64,
        len(vocabulary_bytes),
    )
    return Ragged(hashes[words.values], words.offsets)


def word_bounds(text_bytes: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start and exclusive stop offsets of each text's words in the flat byte buffer."""
    in_word = (text_bytes.values != 0x20) & (
        text_bytes.values - np.uint8(0x09) > 0x0D - 0x09
    )
    continues_word = np.pad(in_word[:-1] & in_word[1:], 1)[: len(in_word) + 1]
    continues_word[text_bytes.offsets] = False
    starts, last_indices = (
        np.flatnonzero(in_word > mask)
        for mask in (continues_word[:-1], continues_word[1:])
    )
    return Ragged(starts, np.searchsorted(starts, text_bytes.offsets)), last_indices + 1


def hash_words_in_place(texts: pa.Array) -> Ragged:
    """Hash words like ``hash_words``, but with different hash values. Reads eight bytes at a time
    instead of building a vocabulary, which is faster for large batches."""
    text_bytes = utf8_bytes(pc.ascii_lower(texts))
    (starts, offsets), stops = word_bounds(text_bytes)
    uint64_windows = np.ndarray(
        len(text_bytes.values), "<u8", np.pad(text_bytes.values, (0, 8)), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_windows[positions] << (
            64 - 8 * np.minimum(n_remaining, 8)
        ).view(np.uint64)
        return mix64(chunks + n_remaining.view(np.uint64) * np.uint64(GOLDEN_RATIO_64))

    hashes = hash_chunks(starts, stops - starts)
    long_words = np.flatnonzero(stops - starts > 8)
    n_extra_chunks = (stops[long_words] - starts[long_words] - 1) // 8
    positions = np.repeat(starts[long_words], n_extra_chunks) + 8 * concat_ranges(
        np.ones_like(long_words), n_extra_chunks
    )
    extra_hashes = hash_chunks(
        positions, np.repeat(stops[long_words], n_extra_chunks) - positions
    )
    hashes[long_words] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return Ragged(hashes, offsets)


def hash_ngrams(
    values: np.ndarray, width: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of ``width`` hashes, or only of those at ``starts``."""
    n_ngrams = max(len(values) - width + 1, 0) if starts is None else len(starts)
    hashes = np.zeros(n_ngrams, np.uint64)
    indexer = slice(n_ngrams) if starts is None else starts
    for offset in range(width):
        hashes *= np.uint64(GOLDEN_RATIO_64)
        hashes += values[offset:][indexer]
    return mix64(hashes)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each text's ``width``-word shingles in order. A shorter non-empty text is one shingle."""
    n_words = words.lengths()
    starts = words.offsets[:-1]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    offsets = lengths_to_offsets(n_shingles)
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    hashes = hash_ngrams(padded, width)[concat_ranges(starts, n_shingles)]
    for text_idx in np.flatnonzero((n_words > 0) & (n_words < width)):
        hashes[offsets[text_idx]] = hash_ngrams(words.of(text_idx), n_words[text_idx])[
            0
        ]
    return Ragged(hashes, offsets)
