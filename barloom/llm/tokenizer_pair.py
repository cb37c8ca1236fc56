"""Encode the same texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B).

B adds a leading space automatically, so one is also prepended for A, and both token sequences decode
to the same bytes. Special token strings are treated as plain text.

If neither tokenizer has tokens that span a word boundary, each distinct word is encoded once and
cached. This yields the same ids as encoding the whole text, several times faster.
"""

import json
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from barloom.llm.batches import to_list_array, lengths_to_offsets, iter_slices
from barloom.llm.words import Ragged, dictionary_encode_lists, utf8_bytes

_SENTENCEPIECE_SPACE = "▁"
_MAX_KNOWN_BYTES = 3 * 2**20
_WORDS_PER_CALL = 200
# Encoding needs on the order of a hundred bytes of memory per input byte in a call.
_BYTES_PER_CALL = 2**15


class TokenizerPair:
    """Both tokenizers in serializable form, for sending to tasks. Size depends only on the vocabularies.

    ``a_bytes`` and ``b_bytes`` map each token id to its bytes.
    """

    def __init__(self, byte_bpe_path: str, sentencepiece_path: str) -> None:
        self.a_json = Path(byte_bpe_path).read_text(encoding="utf-8")
        self.b_model = Path(sentencepiece_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self.b_model)
        b_labels = [_piece_bytes(processor, token) for token in range(len(processor))]
        self.a_bytes = _pack_labels(_byte_level_labels(json.loads(self.a_json)))
        self.b_bytes = _pack_labels(b_labels)
        n_ids = max(len(self.a_bytes.lengths()), len(b_labels))
        self.id_type = np.dtype("<u2" if n_ids <= 2**16 else "<u4")

        preserves_spaces = (
            processor.normalize(" a  b ").replace(_SENTENCEPIECE_SPACE, " ")
            == "  a  b "
        )
        self.is_wordwise = preserves_spaces and not any(
            re.search(b"[^ ] ", label) for label in b_labels
        )


class PairEncoder:
    """Per-task instances of both tokenizers, with a cache of encoded words."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._pair = pair
        self._a = Tokenizer.from_str(pair.a_json)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=pair.b_model)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's A and B ids. Both are empty if it is null, empty or fails either round trip."""
        texts = texts.cast(pa.string()).fill_null("")
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_replace_slice(texts, 0, 0, " ")
        )
        words, distinct_words = _split_into_words(prefixed, self._pair.is_wordwise)
        words = Ragged(self._learn(distinct_words)[words.values], words.offsets)
        is_lossless = words.sums(self._is_misspelled[words.values]) == 0
        word_mask = np.repeat(is_lossless, words.lengths())
        words = Ragged(
            words.values[word_mask], lengths_to_offsets(words.lengths() * is_lossless)
        )
        return words.expand(self._a_ids), words.expand(self._b_ids)

    def _forget(self) -> None:
        self._places: dict[bytes, int] = {}
        self._n_known_bytes = 0
        self._a_ids = self._b_ids = Ragged(
            np.empty(0, self._pair.id_type), lengths_to_offsets([])
        )
        self._is_misspelled = np.empty(0, bool)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any of the distinct ``words`` not yet cached, and return all cache indices."""
        if self._n_known_bytes > _MAX_KNOWN_BYTES:
            self._forget()
        cache, n_cached = self._places, len(self._places)
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        indices = np.array(
            [cache.setdefault(word, len(cache)) for word in word_bytes], np.int32
        )
        new_words = words.filter(indices >= n_cached)
        self._n_known_bytes += len(utf8_bytes(new_words).values)
        a_ids = self._encode_a(new_words)
        b_ids = self._encode_b(new_words)
        is_lossless = _decodes_to_words(
            a_ids, self._pair.a_bytes, new_words
        ) & _decodes_to_words(b_ids, self._pair.b_bytes, new_words)
        self._a_ids, self._b_ids = self._a_ids.then(a_ids), self._b_ids.then(b_ids)
        self._is_misspelled = np.append(self._is_misspelled, ~is_lossless)
        return indices

    def _encode_a(self, words: pa.Array) -> Ragged:
        """Encode words in concatenated batches, then split the ids back into words by byte offset."""
        data, offsets = utf8_bytes(words)
        is_boundary = ~_follows_non_whitespace(data, offsets)
        is_boundary[::_WORDS_PER_CALL] = is_boundary[-1] = True
        ids = []
        # Pass one text per call so that the tokenizer stays on the task's own core.
        for joined in _build_string_array(data, offsets[is_boundary]).to_pylist():
            [encoding] = self._a.encode_batch_fast([joined], add_special_tokens=False)
            ids.append(np.array(encoding.ids, self._pair.id_type))
        tokens = np.concatenate([self._a_ids.values[:0], *ids])
        token_offsets = lengths_to_offsets(self._pair.a_bytes.lengths()[tokens])
        return Ragged(tokens, np.searchsorted(token_offsets, offsets))

    def _encode_b(self, words: pa.Array) -> Ragged:
        unprefixed = pc.utf8_slice_codeunits(words, 1)
        ids = []
        lengths = []
        for word_slice in iter_slices(unprefixed, _BYTES_PER_CALL):
            encoded = self._b.encode(unprefixed[word_slice].to_pylist(), num_threads=1)
            ids.append(np.fromiter(chain.from_iterable(encoded), self._pair.id_type))
            lengths += map(len, encoded)
        return Ragged(
            np.concatenate([self._b_ids.values[:0], *ids]), lengths_to_offsets(lengths)
        )


def _split_into_words(texts: pa.Array, is_wordwise: bool) -> tuple[Ragged, pa.Array]:
    """Split before each space that starts a word for both tokenizers, but only if ``is_wordwise``."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    if is_wordwise:
        # B cannot encode a lone space, so a text's trailing space stays with the preceding word.
        spaces = np.flatnonzero((data == ord(" ")) & ~is_boundary[1:])
        is_boundary[spaces[_follows_non_whitespace(data, spaces)]] = True
    boundaries = np.flatnonzero(is_boundary)
    return dictionary_encode_lists(
        to_list_array(
            np.searchsorted(boundaries, offsets), _build_string_array(data, boundaries)
        )
    )


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is definitely not whitespace.

    Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    """
    padded = np.append(np.zeros(3, np.uint8), data)
    third_last, second_last, last = (padded[positions + shift] for shift in range(3))
    maybe_whitespace = (second_last == 0xC2) | (
        (third_last >= 0xE1) & (third_last <= 0xE3)
    )
    return (last > ord(" ")) & ~maybe_whitespace


def _build_string_array(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind or pa.large_string(), len(offsets) - 1, buffers)


def _decodes_to_words(ids: Ragged, labels: Ragged, words: pa.Array) -> np.ndarray:
    decoded = _build_string_array(*ids.expand(labels), pa.large_binary())
    return pc.equal(decoded, words.cast(pa.large_binary())).to_numpy(
        zero_copy_only=False
    )


def _pack_labels(labels: list[bytes]) -> Ragged:
    return Ragged(
        np.frombuffer(b"".join(labels), np.uint8),
        lengths_to_offsets(list(map(len, labels))),
    )


def _piece_bytes(processor: SentencePieceProcessor, token: int) -> bytes:
    piece = processor.id_to_piece(token)
    if processor.is_byte(token):
        return bytes([int(piece[1:-1], 16)])
    return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()


def _byte_level_labels(description: dict) -> list[bytes]:
    """Return each token id's bytes. Tokenizer files map non-printable bytes to U+0100 and up."""
    pre_tokenizer = description.get("pre_tokenizer") or {}
    vocabulary = description["model"]["vocab"]
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or description.get("normalizer")
        or not all(token["special"] for token in description["added_tokens"])
        or not all(chr(code_point) in vocabulary for code_point in alphabet)
    ):
        raise ValueError(
            "The first tokenizer must be plain byte-level BPE without a normalizer"
        )
    non_printable = sorted(set(range(256)) - set(alphabet))
    code_point_to_byte = dict(zip(alphabet[-len(non_printable) :], non_printable))
    labels = [b""] * (max(vocabulary.values()) + 1)
    for token_text, token in vocabulary.items():
        labels[token] = token_text.translate(code_point_to_byte).encode("latin-1")
    return labels
