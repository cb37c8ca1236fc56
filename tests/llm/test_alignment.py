"""Test token alignment against full-text library tokenization and byte-offset intersections."""

import hashlib
import random
from bisect import bisect_left
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barloom.llm import alignment, diagonal_runs, queries, tokenizer_pair
from barloom.llm.tokenizer_pair import PairEncoder, TokenizerPair
from barloom.llm.words import Ragged
from tests.llm import corpus
from tests.llm.corpus import make_document, create_documents_df, get_tokenizer_path
from tests.support import collect_sorted_rows

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
METRIC_COLUMNS = (
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(get_tokenizer_path(A_FILE), get_tokenizer_path(B_FILE))


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(get_tokenizer_path(A_FILE))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=get_tokenizer_path(B_FILE))


def groups_of(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    a_tokenizer, b_tokenizer = libraries()
    a_encoding = a_tokenizer.encode(" " + text, add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b_ids, b_tokenizer.id_to_piece(b_ids))
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    end_offsets = [
        list(accumulate(map(len, tokens))) for tokens in (a_encoding.tokens, pieces)
    ]
    boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in boundaries]
    for side, ids in enumerate((a_encoding.ids, b_ids)):
        for token, end in zip(ids, end_offsets[side]):
            groups[bisect_left(boundaries, end)][side].append(token)
    return groups


def compute_expected_metrics(texts: list[str | None]) -> list[tuple]:
    groups_per_doc = [groups_of(text) for text in texts]
    links_per_doc = [
        [(x, y) for a, b in groups for x in a for y in b] for groups in groups_per_doc
    ]
    counts = Counter(link for links in links_per_doc for link in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)

    def hash_groups(groups: list) -> str:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return serialized and hashlib.sha256(serialized.encode()).hexdigest()

    return [
        (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
            hash_groups(groups),
        )
        for groups, links in zip(groups_per_doc, links_per_doc)
    ]


def test_metrics_match_reference(spark, corpus_dir):
    rows = corpus.read_rows(corpus_dir)
    expected = zip(rows, compute_expected_metrics([row["text"] for row in rows]))
    result_df = queries.token_alignments(spark, corpus_dir)
    assert result_df.columns == ["doc_id", *METRIC_COLUMNS]
    assert collect_sorted_rows(result_df) == sorted(
        (row["doc_id"], *metrics) for row, metrics in expected
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab=", min_size=1, max_size=6), st.integers(1, 700)),
        max_size=8,
    )
)
def test_common_boundaries_match_set_intersection(runs):
    boundary_markers = np.array(list("".join(pattern * n for pattern, n in runs) + "="))
    a_ends = np.flatnonzero(boundary_markers != "b") + 1
    b_ends = np.flatnonzero(boundary_markers != "a") + 1
    a_common, b_common = diagonal_runs.find_common_boundaries(a_ends, b_ends)
    assert (
        a_ends[a_common].tolist()
        == b_ends[b_common].tolist()
        == np.intersect1d(a_ends, b_ends).tolist()
    )


@pytest.mark.parametrize("is_wordwise", [True, False])
def test_cached_word_encoding_matches_full_text_encoding(
    pair, monkeypatch, is_wordwise
):
    assert pair.is_wordwise
    monkeypatch.setattr(pair, "is_wordwise", is_wordwise)
    monkeypatch.setattr(tokenizer_pair, "_MAX_KNOWN_BYTES", 20_000)
    # Synthetic fragments that deliberately exercise edge cases.
    fragments = [*"   \n\t\r\x85\xa0   　\x1c\0aZ1.'éあ日😀", "'s", "the", "<s>"]
    rng, encoder = random.Random(0), PairEncoder(pair)
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(400)
        ]
        texts += ["a▁b c", "<|endoftext|> <0x41>", None]
        encoded = encoder.encode(pa.array(texts))
        for i, groups in enumerate(map(groups_of, texts)):
            expected = [
                [token for group in groups for token in group[side]] for side in (0, 1)
            ]
            assert [ids.of(i).tolist() for ids in encoded] == expected


def test_groups_contain_token_ids_and_byte_offsets(spark, pair):
    texts = ["Tokenizers disagree: 1234 straße 😀", None, "b"]
    docs_df = create_documents_df(
        spark, [make_document(i, text) for i, text in enumerate(texts)]
    )
    actual = (
        alignment.with_alignment_groups(
            alignment.align_tokenizations(docs_df, pair), pair
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(actual, texts, strict=True):
        assert [(group.a_ids, group.b_ids) for group in row.groups] == groups_of(text)
        for group in row.groups:
            group_bytes = pair.a_bytes.take(np.array(group.a_ids)).values.tobytes()
            assert f" {text}".encode()[group.start : group.stop] == group_bytes


def test_group_with_billions_of_links_materializes_only_distinct_pairs():
    ids = np.array([5, 7] + [5, 6] * 50_000 + [7] * 100_000, np.uint16)
    is_b = np.array([False, True] + [False] * 100_000 + [True] * 100_000)
    links = alignment.count_links(
        alignment.Alignments(Ragged(ids, np.array([0, len(ids)])), is_b)
    )
    pairs = [divmod(pair, 2**32) for pair in links.pairs[links.numbers.values].tolist()]
    assert dict(zip(pairs, links.n_links)) == {(5, 7): 5 * 10**9 + 1, (6, 7): 5 * 10**9}


def test_aligns_ten_megabyte_text_without_truncation(spark, pair):
    chunk = corpus.generate_text(1, 2000)
    n_chunks = 1000
    docs_df = create_documents_df(
        spark, [make_document(1, " ".join([chunk] * n_chunks))]
    )
    expected = tuple(
        n_chunks * metric for metric in compute_expected_metrics([chunk])[0][:4]
    )
    assert collect_sorted_rows(
        alignment.align_tokenizations(docs_df, pair).select(*METRIC_COLUMNS[:4])
    ) == [expected]


@pytest.mark.parametrize("limit", [0, 150, alignment.MAX_BROADCAST_PAIRS])
def test_handles_null_ids_duplicates_and_conflicting_columns_at_any_broadcast_limit(
    spark, pair, limit
):
    rows = corpus.make_invalid_id_documents()
    extra_columns = dict.fromkeys(
        ["row", "rare", "more", "pair", "n_docs", "N_BEST"], F.lit("other")
    )
    docs_df = corpus.add_conflicting_columns(
        create_documents_df(spark, rows)
    ).withColumns(extra_columns)
    aligned_df = alignment.align_tokenizations(docs_df, pair, with_digest=True)
    result_df = alignment.score_links(
        aligned_df, alignment.count_pairs(aligned_df, pair), pair, limit
    )
    assert collect_sorted_rows(result_df, *METRIC_COLUMNS) == sorted(
        compute_expected_metrics([row[1] for row in rows])
    )
    corpus.assert_conflicting_columns_preserved(result_df)


def test_rejects_tokenizer_that_normalizes_text():
    with pytest.raises(ValueError, match="plain byte-level"):
        TokenizerPair(
            get_tokenizer_path("word_bpe_49k.json"), get_tokenizer_path(B_FILE)
        )
