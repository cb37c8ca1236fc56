"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barloom.session import materialize
from tests.llm import corpus
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    replace_words,
    generate_text,
    get_tokenizer_path,
)
from tests.support import collect_sorted_rows

# Synthetic address for testing.
EMAIL_ADDRESS = "jo.doe@mail.example"


def test_output_token_ids_reflect_every_stage(spark, tmp_path):
    rows = [make_document(n, generate_text(n, 100), "b") for n in range(10, 16)]
    rows += [
        make_document(1, generate_text(1, 49), "a"),
        make_document(2, f"{generate_text(2, 99)} {EMAIL_ADDRESS}", "a"),
        make_document(3, replace_words(generate_text(2, 100), 50), "a"),
        make_document(4, "buy it now " * 40, "b"),
    ]
    original_conf = spark.conf.getAll
    actual = corpus_pipeline.run(spark, corpus.write_corpus(tmp_path, rows)).collect()
    assert spark.conf.getAll == original_conf

    # Source a's quota is 500 of the 700 words, but it is capped at 3 copies of its 100 words.
    # Source b supplies the remaining 400.
    copy_counts = Counter(row.doc_id for row in actual)
    assert (
        copy_counts.pop(2) == 3
        and list(copy_counts.values()) == [1] * 4
        and min(copy_counts) >= 10
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for row in actual:
        text = tokenizer.decode(row.ids)
        assert (
            text.startswith(generate_text(row.doc_id, 99)) and EMAIL_ADDRESS not in text
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_stages_handle_edge_case_rows_and_preserve_schema(spark):
    rows = corpus.make_edge_case_documents() + corpus.make_invalid_id_documents()
    docs = materialize(corpus.add_conflicting_columns(create_documents_df(spark, rows)))
    results = {
        name: materialize(stage(spark, docs, ""))
        for name, stage in corpus_pipeline.STAGES
    }
    assert collect_sorted_rows(results.pop("bpe"), "doc_id") == collect_sorted_rows(
        docs, "doc_id"
    )
    for result in results.values():
        assert result.dtypes == docs.dtypes
        assert set(collect_sorted_rows(result, "doc_id", "text")) <= set(
            collect_sorted_rows(docs, "doc_id", "text")
        )
        corpus.assert_conflicting_columns_preserved(result)


def test_cli_requires_surrogate_secret(spark, empty_corpus, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        corpus_pipeline.main([empty_corpus, str(tmp_path / "ids")])
    assert (
        "surrogateSecret" in capsys.readouterr().err and not (tmp_path / "ids").exists()
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
