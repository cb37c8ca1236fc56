"""Test the automaton against sequential BPE merges and the codec against the tokenizers library."""

import hashlib
import json
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm import bpe, queries
from barloom.llm.token_automaton import TokenAutomaton
from barloom.llm.words import utf8_bytes
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, create_documents_df, get_tokenizer_path
from tests.support import create_df, get_physical_plan, collect_sorted_rows

_TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "'",
    "'s",
    "'ll",
    "a",
    "th",
    "é",
    "1",
    "!",
    "<|endoftext|>",
]
_TEXT_STRATEGY = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def codec() -> bpe.BpeCodec:
    return bpe.load_codec(get_tokenizer_path("byte_bpe_50k.json"))


def apply_merges_sequentially(word: bytes, merges: list[tuple]) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        i = 0
        while i < len(tokens):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges(seed):
    rng = np.random.default_rng(seed)
    vocab = [bytes([n]) for n in range(256)]
    merges = []
    while len(merges) < 25:
        candidate_ids = [
            *b"ab",
            *(n for n in range(256, len(vocab)) if len(vocab[n]) < 4),
        ]
        left, right = rng.choice(candidate_ids, 2).tolist()
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    words = [bytes(word) for size in range(9) for word in product(b"ab", repeat=size)]

    automaton = TokenAutomaton(vocab, merges)
    encoded = automaton.encode(utf8_bytes(pa.array(words)))
    actual = [encoded.of(i).tolist() for i in range(len(words))]
    assert actual == [apply_merges_sequentially(word, merges) for word in words]
    assert automaton.decode(encoded).values.tobytes() == b"".join(words)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(_TEXT_STRATEGY, min_size=1, max_size=20))
def test_encode_matches_library_for_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids) == texts


def test_encode_matches_library_for_every_vocabulary_token(codec, library):
    texts = library.decode_batch([[n] for n in range(library.get_vocab_size())], False)
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_round_trip_digests_match_library(spark, library, corpus_dir):
    result_df = queries.bpe_round_trip(spark, corpus_dir)
    expected = {}
    for row in corpus.read_rows(corpus_dir):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected[row["doc_id"]] = dict(
            zip(result_df.columns, [row["doc_id"], len(ids), *digests])
        )
    assert get_physical_plan(result_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert collect_by_id(result_df) == expected


def test_decode_matches_library_for_arbitrary_ids(spark, codec, library):
    rng = np.random.default_rng(0)
    id_lists = [
        [],
        [50256, 99_999],
        *(rng.integers(0, 400, 30).tolist() for _ in range(50)),
    ]
    ids_df = create_df(
        spark,
        [*enumerate(id_lists), (-1, None), (-2, [None, -5])],
        "n INT, ids ARRAY<INT>",
    )
    expected = [
        "",
        "",
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
    ]
    assert [
        text
        for _, text in collect_sorted_rows(
            bpe.decode_ids(ids_df, codec), "n", "decoded"
        )
    ] == expected


def test_handles_null_ids_duplicates_and_conflicting_columns(spark, codec):
    docs_df = corpus.add_conflicting_columns(
        create_documents_df(spark, corpus.make_invalid_id_documents())
    )
    result_df = bpe.decode_ids(bpe.encode_texts(docs_df, codec), codec)
    expected = collect_sorted_rows(docs_df.fillna("", "text"), "doc_id", "text")
    assert collect_sorted_rows(result_df, "doc_id", "decoded") == expected
    corpus.assert_conflicting_columns_preserved(result_df, "ids", "decoded")


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeCodec(
            json.loads(Path(get_tokenizer_path("word_bpe_49k.json")).read_bytes())
        )
    vocab = [*(bytes([n]) for n in range(256)), b"abc", b"ab"]
    with pytest.raises(ValueError, match="earlier tokens"):
        TokenAutomaton(vocab, [(257, 99, 256), (97, 98, 257)])


def test_encodes_megabyte_word_without_per_token_numpy_calls(
    library, codec, monkeypatch
):
    word = corpus.generate_text(1, 250_000).replace(" ", "")
    monkeypatch.setattr(TokenAutomaton, "has_arc", None)
    encoded = codec.automaton.encode(utf8_bytes(pa.array([word])))
    assert encoded.values.tolist() == library.encode(word, add_special_tokens=False).ids
