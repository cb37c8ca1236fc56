"""Tests that token files match the tokenizers library, read via Spark or per the format spec."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm import queries, token_files
from barloom.llm.library_encoder import LibraryEncoder
from barloom.llm.token_files import TokenFileLayout
from tests.llm import corpus
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    generate_text,
    get_tokenizer_path,
)
from tests.support import collect_sorted_rows, session_settings

_TEXT_FRAGMENTS = [*" \n '.,!1aJÉßΣ̌", "'s", "Word", "</w>", "<|endoftext|>"]
_TEXT_STRATEGY = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=2), max_size=14
).map("".join)
_WORDS = "word_bpe_49k.json"
_BYTES = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder() -> LibraryEncoder:
    return LibraryEncoder(Path(get_tokenizer_path(_WORDS)).read_text(encoding="utf-8"))


def encode_with_reference_tokenizer(
    name: str, texts: list[str | None], end_id: int
) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]


@settings(max_examples=80, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(_TEXT_STRATEGY, min_size=1, max_size=20))
@example(texts=[f"{chr(code)}a{chr(code)}," for code in range(0x180)])
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    assert encoder.ends_word is not None
    actual = encoder.encode(pa.array(texts))
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [actual.of(i).tolist() for i in range(len(texts))] == [
        x.ids for x in expected
    ]


def test_documents_round_trip_at_expected_offsets(spark, corpus_dir):
    rows = sorted(corpus.read_rows(corpus_dir), key=lambda row: row["doc_id"])
    expected, start = [], 0
    for row, ids in zip(
        rows,
        encode_with_reference_tokenizer(
            _WORDS, [row["text"] for row in rows], end_id=1
        ),
    ):
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_file_round_trip(spark, corpus_dir))
        == expected
    )


@pytest.mark.parametrize(("planes", "plane_bits"), [("byte", 8), ("bit", 1)])
def test_files_match_format_spec(spark, tmp_path, planes, plane_bits):
    texts = [generate_text(n, n * 7 % 90) for n in range(40)]
    output_dir = tmp_path / "it's 100% here"
    docs = create_documents_df(
        spark, [make_document(n, text) for n, text in enumerate(texts)][::-1]
    )
    layout = TokenFileLayout(planes, chunk_ids=37, file_ids=300, file_documents=3)
    end_id = 2**32 - 1
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write_token_files(
            docs, output_dir, get_tokenizer_path(_BYTES), end_id, layout
        )
    expected_ids = np.concatenate(
        encode_with_reference_tokenizer(_BYTES, texts, end_id)
    )

    chunks = pq.read_table(output_dir / "chunks").sort_by("start").to_pylist()
    assert [chunk["file"] for chunk in chunks] == sorted(
        chunk["file"] for chunk in chunks
    )
    assert sum(chunk["n_ids"] for chunk in chunks) == len(expected_ids)
    for chunk, next_chunk in zip(chunks, [*chunks[1:], {}]):
        assert chunk["n_ids"] == 37 or chunk["file"] != next_chunk.get("file")
        data, ids = (output_dir / chunk["file"]).read_bytes()[chunk["offset"] :], 0
        for plane_index, size in enumerate(chunk["plane_bytes"]):
            plane = np.frombuffer(zstandard.decompress(data[:size]), np.uint8)
            plane_values = (
                plane if planes == "byte" else np.unpackbits(plane, bitorder="little")
            )
            ids, data = (
                ids + (plane_values.astype("<u4") << plane_index * plane_bits),
                data[size:],
            )
        assert np.array_equal(
            ids[: chunk["n_ids"]], expected_ids[chunk["start"] :][: chunk["n_ids"]]
        )

    stored_rows = collect_sorted_rows(
        token_files.read_documents(spark, output_dir), "start", "ids"
    )
    assert b"".join(ids for _, ids in stored_rows) == expected_ids.tobytes()
    assert np.array_equal(
        token_files.read_window(spark, output_dir, 30, 700), expected_ids[30:700]
    )


def test_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    write_args = (
        create_documents_df(spark, [make_document(1, "a few words")]),
        tmp_path,
        get_tokenizer_path(_WORDS),
        1,
    )
    token_files.write_token_files(*write_args)
    with pytest.raises(FileExistsError):
        token_files.write_token_files(*write_args)

    [file] = (tmp_path / "ids").iterdir()
    data = file.read_bytes()
    file.write_bytes(data[:-1] + bytes([data[-1] ^ 1]))
    with pytest.raises(ValueError, match="damaged"):
        token_files.read_window(spark, tmp_path, 0, 2)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, tmp_path):
    rows = corpus.make_invalid_id_documents()
    docs = corpus.add_conflicting_columns(create_documents_df(spark, rows))
    token_files.write_token_files(docs, tmp_path, get_tokenizer_path(_WORDS), 1)
    stored_rows = collect_sorted_rows(
        token_files.read_documents(spark, tmp_path), "start", "doc_id", "ids"
    )
    assert [doc_id for _, doc_id, _ in stored_rows] == [
        1,
        1,
        2,
        2,
        None,
        None,
        None,
        None,
    ]
    expected = encode_with_reference_tokenizer(
        _WORDS, [text for _, text, *_ in rows], end_id=1
    )
    assert sorted(ids for *_, ids in stored_rows) == sorted(
        ids.tobytes() for ids in expected
    )
