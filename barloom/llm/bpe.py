"""Byte-level BPE encoding and decoding with a compiled tokenization automaton.

Output matches the ``tokenizers`` library with ``add_special_tokens=False`` and
``skip_special_tokens=False``, without truncation or padding. The automaton is compiled once and
serialized with the tasks; its size depends only on the vocabulary. No shuffle is required.

Null text is encoded as an empty string, and a null id array decodes to an empty string. Null or
unknown ids are skipped, and invalid UTF-8 bytes decode to U+FFFD. Rows are processed independently,
and output columns overwrite existing columns of the same name. Empty input returns no rows. Each
text or word, however long, is encoded by a single task in linear time and memory.
"""

import functools
import json
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from barloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    with_arrow_columns,
)
from barloom.llm.token_automaton import TokenAutomaton
from barloom.llm.words import (
    LATIN_LETTERS_PATTERN,
    Ragged,
    dispatch_by_pattern,
    dictionary_encode_lists,
    utf8_bytes,
)

# Byte-level pre-tokenization pattern. {L} and {N} are the letter and number character classes.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
# Tokenizer files store these bytes as is and map the rest to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BpeCodec:
    """Byte-level BPE encoder and decoder built from a parsed ``tokenizer.json``."""

    def __init__(self, description: dict) -> None:
        _validate_tokenizer_config(description)
        vocabulary = description["model"]["vocab"]
        self.added = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }

        unprintable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(unprintable_bytes)
        }
        token_bytes = [b""] * (max([*vocabulary.values(), *self.added.values()]) + 1)
        for token, token_id in (vocabulary | self.added).items():
            is_added = token in self.added
            token_bytes[token_id] = (
                token.encode()
                if is_added
                else token.translate(byte_decoder).encode("latin-1")
            )
        pairs = (
            x.split(" ") if isinstance(x, str) else x
            for x in description["model"]["merges"]
        )
        merges = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in pairs]

        self.automaton = TokenAutomaton(token_bytes, merges)
        self.word_pattern = regex.compile(_build_word_pattern(), regex.VERSION1)
        longest_first = map(regex.escape, sorted(self.added, key=len, reverse=True))
        self.added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, unique_segments = _split_at_safe_boundaries(texts)
        single_word_pattern = f"^ ?{LATIN_LETTERS_PATTERN}$"
        ids = segments.expand(
            dispatch_by_pattern(
                unique_segments, single_word_pattern, self._walk, self._split_and_walk
            )
        )
        return to_list_array(ids.offsets, ids.values)

    def decode(self, ids: pa.ListArray) -> list[str]:
        tokens = ids.flatten().fill_null(-1).to_numpy()
        is_known = (tokens >= 0) & (tokens < len(self.automaton.places))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        known_ids = Ragged(tokens[is_known], lengths_to_offsets(is_known)[offsets])
        decoded_bytes = self.automaton.decode(known_ids)
        return [
            decoded_bytes.of(row).tobytes().decode(errors="replace")
            for row in range(len(ids))
        ]

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize a text into words, always treating an added token as a single word."""
        words = []
        for part in self.added_pattern.split(text):
            words += [part] if part in self.added else self.word_pattern.findall(part)
        return words

    def _walk(self, words: pa.Array) -> Ragged:
        return self.automaton.encode(utf8_bytes(words))

    def _split_and_walk(self, texts: pa.Array) -> Ragged:
        """Pre-tokenize each text and encode its words, mapping added tokens directly to their ids."""
        word_lists = pa.array(
            [self._split(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )
        words, unique_words = dictionary_encode_lists(word_lists)
        added_indices = pc.index_in(
            unique_words, pa.array(list(self.added), pa.string())
        )
        added_ids = Ragged(
            np.int32(list(self.added.values())), np.arange(len(self.added) + 1)
        )
        indices = pc.coalesce(
            pc.add(added_indices, len(unique_words)),
            pa.array(np.arange(len(unique_words))),
        )
        return words.expand(self._walk(unique_words).then(added_ids).take(indices))


@functools.lru_cache(maxsize=2)
def load_codec(tokenizer_path: str) -> BpeCodec:
    return BpeCodec(json.loads(Path(tokenizer_path).read_text(encoding="utf-8")))


def encode_texts(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Tokenize the ``text`` column into an ``ids`` column."""
    return with_arrow_columns(
        docs, "text", lambda texts: [codec.encode(texts)], "ids ARRAY<INT>"
    )


def decode_ids(df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column."""
    return with_arrow_columns(
        df, "ids", lambda ids: [codec.decode(ids)], "decoded STRING"
    )


def encode_and_decode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add ``ids`` and the round-tripped ``decoded`` text in a single Python UDF pass."""

    def round_trip(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return with_arrow_columns(
        docs, "text", round_trip, "ids ARRAY<INT>, decoded STRING"
    )


def _split_at_safe_boundaries(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split at guaranteed word boundaries so that most text can skip the pre-tokenization regex.

    Splits before a space that follows a visible Latin character, and before a period or comma
    that follows an ASCII letter.
    """
    data, offsets = utf8_bytes(texts)
    previous, current = data[:-1], data[1:]
    is_visible = (previous > ord(" ")) & (previous <= ord("~"))
    is_visible[1:] |= previous[:-1] == "é".encode()[0]
    is_letter = (previous | 0x20 >= ord("a")) & (previous | 0x20 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (current == ord(" "))
    is_boundary[1:-1] |= is_letter & ((current == ord(".")) | (current == ord(",")))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return dictionary_encode_lists(
        to_list_array(np.searchsorted(boundaries, offsets), segments)
    )


def _build_word_pattern() -> str:
    """Build the pre-tokenization pattern, excluding letters and numbers that are newer than the
    Unicode tables of the ``tokenizers`` library."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    char_classes = {}
    for name, example in (("L", "a"), ("N", "1")):
        members = "".join(regex.findall(rf"\p{{{name}}}+", all_chars))
        unassigned = (char for char in members if unicodedata.category(char) == "Cn")
        unknown = np.array(
            [
                ord(x)
                for x in unassigned
                if pre_tokenizer.pre_tokenize_str(example + x)[1:]
            ]
        )
        is_range_start = run_start_mask(unknown - np.arange(len(unknown)))
        ranges = zip(unknown[is_range_start], unknown[np.roll(is_range_start, -1)])
        excluded = "".join(f"{chr(first)}-{chr(last)}" for first, last in ranges)
        char_classes[name] = (
            rf"[\p{{{name}}}--[{excluded}]]" if excluded else rf"\p{{{name}}}"
        )
    return _WORD_PATTERN.format(**char_classes)


def _validate_tokenizer_config(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    has_unsupported_tokens = any(
        any(token[option] for option in ("single_word", "lstrip", "rstrip"))
        or not regex.fullmatch(r"[<\[][^ .,]+", token["content"])
        for token in description["added_tokens"]
    )
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or description.get("normalizer")
        or any(model.get(option) for option in unsupported_options)
        or has_unsupported_tokens
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported"
        )
