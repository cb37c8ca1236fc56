"""Test the document-term matrix and the filter audit against SQL and pure-Python references."""

from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barloom.llm import filter_audit, queries, term_matrix
from barloom.llm.filter_audit_sql import FILTER_INTERACTIONS_SQL
from barloom.session import MAX_GROUP_ROWS
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    collect_by_id,
    make_document,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    session_settings,
    shuffle_reads,
)


def make_numbered_words(n_words: int, n_distinct: int) -> str:
    return " ".join(f"w{i % n_distinct}" for i in range(n_words))


def test_audit_matches_reference_sql(spark, corpus_dir):
    tables = {
        name: pq.read_table(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    }
    expected = run_sql(FILTER_INTERACTIONS_SQL, **tables)
    assert_same_rows(queries.filter_interactions(spark, corpus_dir), expected)


@pytest.mark.parametrize("shard_bytes", [1, term_matrix.DEFAULT_SHARD_BYTES])
def test_shards_share_one_dictionary_with_contiguous_term_ids(
    spark, shard_bytes, all_groups_hot
):
    rows = corpus.make_edge_case_documents()
    matrix = term_matrix.build_matrix(
        create_documents_df(spark, rows), shard_bytes=shard_bytes
    )
    vocab = dict(collect_sorted_rows(matrix.dictionary, "term", "word"))
    expected = Counter((row[0], word) for row in rows for word in split_words(row[1]))
    assert list(vocab) == list(range(len({word for _, word in expected})))

    entries = term_matrix.entries(matrix.shards).collect()
    assert len(entries) == len(expected)
    assert {(doc_id, vocab[term]): n for doc_id, term, n in entries} == expected
    assert all(
        prev.term < curr.term
        for prev, curr in zip(entries, entries[1:])
        if prev.doc_id == curr.doc_id
    )


def test_each_filter_fails_just_past_its_threshold(spark):
    valid_text = make_numbered_words(100, 100)
    failures_by_text = {
        valid_text: "",
        make_numbered_words(99, 99): "a",
        make_numbered_words(100, 80): "",
        make_numbered_words(100, 79): "b",
        "Aééééééééé": "a",
        "Aéééééééé": "ac",
        f"{valid_text}|": "d",
        "word " * 2**21: "b",
    }
    rows = [
        make_document(i, text)
        for i, text in enumerate([*failures_by_text, valid_text, None, ""])
    ]
    flagged = collect_by_id(
        filter_audit.flag_documents(create_documents_df(spark, rows))
    )
    actual = [
        "".join(letter for letter in "abcde" if flagged[i][f"fails_{letter}"])
        for i in range(len(rows))
    ]
    assert actual == [*failures_by_text.values(), "e", "a", "ae"]


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    rows = [
        *corpus.make_invalid_id_documents(),
        make_document(3, generate_text(6, 60)),
        (4, "#", None),
        (5, "#", ""),
    ]
    labels = [
        (1, 1, 0),
        (1, 1, 1),
        (2, None, None),
        (None, 1, 1),
        (5, 0, 1),
        (99, 1, 1),
    ]
    docs_df = corpus.add_conflicting_columns(
        create_documents_df(spark, rows)
    ).withColumns(
        dict.fromkeys(["part", "row", "digest", "n_docs", "fails_a"], F.lit("other"))
    )
    tables = {
        "documents": create_arrow_table(rows, DOCUMENTS_SCHEMA),
        "labels": create_arrow_table(labels, LABELS_SCHEMA),
    }
    audit_df = filter_audit.audit_filters(
        docs_df, corpus.add_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA))
    )
    assert_same_rows(audit_df, run_sql(FILTER_INTERACTIONS_SQL, **tables))


def test_custom_filter_audit_matches_sequential_filtering(spark):
    divisors = {"x": 2, "y": 3, "z": 4}
    flagged_df = spark.range(60).selectExpr(
        "id AS doc_id", "'all' AS part", "1L AS n_docs"
    )
    filters = {letter: F.col("doc_id") % n == 0 for letter, n in divisors.items()}
    expected = []
    for order in permutations(divisors):
        remaining = set(range(60))
        for step, letter in enumerate(order, 1):
            removed = {doc_id for doc_id in remaining if doc_id % divisors[letter] == 0}
            remaining -= removed
            expected.append(("".join(order), step, len(remaining), len(removed)))
    audit_df = filter_audit.audit_filter_orders(
        flagged_df, filters, create_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        collect_sorted_rows(audit_df, "filter_order", "step", "kept", "removed")
        == expected
    )
    assert (
        sum(n for _, n in set(collect_sorted_rows(audit_df, "filter", "shapley")))
        == 6 * 40
    )
    with pytest.raises(ValueError, match="one letter"):
        filter_audit.audit_filter_orders(flagged_df, {"long": F.lit(True)}, flagged_df)


def test_skewed_words_and_texts_are_distributed_across_tasks(spark):
    ids_df = spark.range(2400, numPartitions=16)
    docs_df = ids_df.selectExpr("id AS doc_id", "'the' AS text", "'en' AS lang")
    with session_settings(spark, {MAX_GROUP_ROWS: "500"}), shuffle_reads(
        spark
    ) as max_shuffle_reads:
        shards_df = term_matrix.build_matrix(docs_df, shard_bytes=1).shards
        assert term_matrix.row_totals(shards_df).filter("n_words = 1").count() == 2400
        assert filter_audit.flag_documents(docs_df).filter("fails_e").count() == 2399
    assert max(max_shuffle_reads) < 1200
