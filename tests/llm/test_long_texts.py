"""Test that every text operator processes a 10 MB document without truncation."""

import hashlib
import zlib

import pytest

from barloom.llm import queries
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_document, generate_text

N_WORDS = 2_100_000
# The content each operator must detect is at the very end. The email address is synthetic.
EMAIL_ADDRESS = "jo.doe@mail.example"
TEXT_SUFFIX = f"{generate_text(2, 60)} # {EMAIL_ADDRESS} under the MIT license"


@pytest.fixture(scope="module")
def text() -> str:
    return f"{generate_text(1, N_WORDS - 66)} {TEXT_SUFFIX}"


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory, text):
    assert len(text) > 10**7
    rows = [make_document(1, TEXT_SUFFIX), make_document(2, text)]
    data_dir = corpus.write_corpus(
        tmp_path_factory.mktemp("long"), rows, [(1, 0, 0), (2, 1, 0)]
    )
    return lambda query: query(spark, data_dir)


def test_every_word_is_counted(run, text):
    assert collect_by_id(run(queries.host_rule_verdicts))[2]["n_words"] == N_WORDS
    assert collect_by_id(run(queries.source_mix))[2]["size"] == N_WORDS
    assert collect_by_id(run(queries.shuffled_shards))[2]["text_crc32"] == zlib.crc32(
        text.encode()
    )
    n_shingles = len(set(map(hash, corpus.make_ngrams(text.split(), 5))))
    assert (
        collect_by_id(run(queries.near_duplicate_groups))[2]["n_shingles"] == n_shingles
    )


def test_content_at_end_of_document_is_detected(run, text):
    license_row = collect_by_id(run(queries.license_labels))[2]
    # The license scanner splits the email address into four words and ignores the hash sign.
    assert (license_row["n_words"], license_row["last_word"]) == (
        N_WORDS + 2,
        N_WORDS - 2,
    )
    assert collect_by_id(run(queries.repeated_passages))[2]["n_removed_words"] == 66
    pseudonymized = collect_by_id(run(queries.pseudonymized_texts))[2]["text"]
    assert len(pseudonymized) == len(text) and EMAIL_ADDRESS not in pseudonymized[-100:]
    symbol_filter_df = run(queries.filter_interactions).filter(
        "filter_order = 'DABCE' AND step = 1"
    )
    assert symbol_filter_df.first()["removed"] == 2
    scores = collect_by_id(run(queries.quality_scores))
    assert scores[2]["kept"] and not scores[1]["kept"]


def test_every_token_is_encoded(run, text):
    encoded = collect_by_id(run(queries.bpe_round_trip))[2]
    assert encoded["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert collect_by_id(run(queries.token_file_round_trip))[2]["n_tokens"] > N_WORDS
    assert collect_by_id(run(queries.token_alignments))[2]["n_groups"] >= N_WORDS
