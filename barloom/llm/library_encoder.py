"""Text encoding with ``tokenizers``, cached per distinct word when that gives identical ids."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from barloom.llm.batches import lengths_to_offsets, iter_slices
from barloom.llm.words import (
    LATIN_LETTERS_PATTERN,
    Ragged,
    dispatch_by_pattern,
    split_words,
)

# Pipeline config of the end-of-word-suffix tokenizers that lowercase text and drop whitespace.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDS_PER_CALL = 200
_MAX_CACHED_WORDS = 1_000_000
# Limit the batch size: the library needs on the order of 100 bytes of memory per input byte.
_BYTES_PER_CALL = 2**15


class LibraryEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` for any tokenizer.

    A tokenizer with the pipeline above encodes each word independently of its context. In that
    case only the distinct words are encoded instead of the full texts, which is several times
    faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ends_word = _build_word_end_mask(json.loads(tokenizer_json))
        self._forget()
        if self.ends_word is not None:
            # Lowercase Latin words can skip the normalizers and the split pattern.
            steps = [pre_tokenizers.WhitespaceSplit(), self.tokenizer.pre_tokenizer[1]]
            self._bare = Tokenizer(self.tokenizer.model)
            self._bare.pre_tokenizer = pre_tokenizers.Sequence(steps)

    def encode(self, texts: pa.Array) -> Ragged:
        if self.ends_word is None:
            return self._encode_each(texts.fill_null(""))
        words, vocabulary = split_words(texts)
        # Normalize so that "Word", "word," and "word." share one cache entry for "word".
        normalized = pc.utf8_lower(vocabulary)
        for punctuation in ".,":
            normalized = pc.replace_substring(
                normalized, punctuation, f" {punctuation}"
            )
        is_latin_word = pc.match_substring_regex(
            vocabulary, f"^{LATIN_LETTERS_PATTERN}[.,]?$"
        )
        parts, distinct_parts = split_words(
            pc.if_else(is_latin_word, normalized, vocabulary)
        )
        return words.expand(parts.expand(self._recall(distinct_parts)))

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.string())
        self._known_ids = Ragged(np.empty(0, np.uint32), lengths_to_offsets([]))

    def _recall(self, words: pa.Array) -> Ragged:
        """Return the token ids of the given distinct words, encoding only the cache misses."""
        if len(self._known_words) > _MAX_CACHED_WORDS:
            self._forget()
        n_cached = len(self._known_words)
        all_words = pa.concat_arrays([self._known_words, words.cast(pa.string())])
        dict_encoded = all_words.dictionary_encode()
        self._known_words, new_words = (
            dict_encoded.dictionary,
            dict_encoded.dictionary[n_cached:],
        )
        new_ids = dispatch_by_pattern(
            new_words,
            f"^{LATIN_LETTERS_PATTERN}$",
            self._encode_plain,
            self._encode_each,
        )
        self._known_ids = self._known_ids.then(new_ids)
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _encode_plain(self, words: pa.Array) -> Ragged:
        """Encode letter-only words in space-joined batches, then split the ids at word ends."""
        word_array = words.to_numpy(zero_copy_only=False)
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        joined = pa.array(
            [" ".join(word_array[i : i + _WORDS_PER_CALL]) for i in batch_starts],
            pa.string(),
        )
        ids = self._encode_each(joined, self._bare).values
        return Ragged(ids, np.append(0, np.flatnonzero(self.ends_word[ids]) + 1))

    def _encode_each(
        self, texts: pa.Array, tokenizer: Tokenizer | None = None
    ) -> Ragged:
        tokenizer = tokenizer or self.tokenizer
        ids = [np.empty(0, np.uint32)]
        lengths = []
        for batch_slice in iter_slices(texts, _BYTES_PER_CALL):
            batch = texts[batch_slice].to_pylist()
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.append(np.array(encoding.ids, np.uint32))
                lengths.append(len(encoding))
        return Ragged(np.concatenate(ids), lengths_to_offsets(lengths))


def _build_word_end_mask(config: dict) -> np.ndarray | None:
    """Return a mask of end-of-word token ids, or None if words cannot be encoded independently."""
    suffix = config["model"].get("end_of_word_suffix")
    pre_tokenizer_steps = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    added_tokens = [token["content"] for token in config["added_tokens"]]
    if not (
        suffix
        and (config.get("normalizer") or {}).get("normalizers") == _NORMALIZERS
        and pre_tokenizer_steps[:1] == [_PRE_TOKENIZER]
        and [step["type"] for step in pre_tokenizer_steps[1:]] == ["ByteLevel"]
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
    ):
        return None
    vocabulary = config["model"]["vocab"]
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return ends_word
