"""Test rule metrics against a Python reference, and host filtering against hand-computed values."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.llm import host_rules, queries
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    make_document,
    create_documents_df,
    generate_text,
    make_ngrams,
    split_words,
)
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)


def compute_expected_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = make_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_reference(spark, corpus_dir):
    actual = collect_by_id(queries.host_rule_verdicts(spark, corpus_dir))
    expected = {
        row["doc_id"]: compute_expected_metrics(row["text"])
        for row in corpus.read_rows(corpus_dir)
    }
    assert actual.keys() == expected.keys()
    for doc_id, row in actual.items():
        assert expected[doc_id].items() <= row.items()
        assert row["kept"] == (not row["base_failed"] and not row["host_rejected"])


def test_drops_all_pages_of_low_quality_host_but_keeps_small_hosts(spark):
    good_text, symbol_text = generate_text(0, 80), generate_text(0, 80).replace(
        " ", "### "
    )
    texts_by_host = {f"fine{n}": [good_text] * 18 + ["short"] * 2 for n in range(12)}
    texts_by_host |= {
        "farm": [good_text] * 6 + [symbol_text] * 34,
        "tiny": [symbol_text],
        None: [good_text, *["short"] * 9],
    }
    rows = [(host, text) for host, texts in texts_by_host.items() for text in texts]
    docs_df = create_documents_df(
        spark, [make_document(i, text, host) for i, (host, text) in enumerate(rows)]
    )

    counts_by_host = Counter(
        source
        for (source,) in collect_sorted_rows(
            host_rules.drop_rejected(docs_df), "source"
        )
    )
    assert counts_by_host == {f"fine{n}": 18 for n in range(12)} | {"tiny": 1, None: 1}


def test_text_metrics_are_not_recomputed_after_host_scoring(spark):
    docs_df = create_documents_df(
        spark,
        [make_document(1, generate_text(0, 80), "a"), make_document(2, "short", "b")],
    )
    filtered_df = host_rules.drop_rejected(docs_df)
    assert "Python" not in get_physical_plan(filtered_df) and collect_sorted_rows(
        filtered_df
    ) == collect_sorted_rows(docs_df.filter("doc_id = 1"))


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = np.append(rng.integers(1, 60, 5000), 10**7)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts_df = create_df(
        spark, zip(sizes.tolist(), failures.tolist()), "n_docs LONG, n_failed LONG"
    )
    assert host_rules.fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.12)
    assert host_rules.fit_beta_prior(hosts_df.limit(0)) == (0, 1000)


def test_skewed_host_join_is_distributed_across_partitions(spark):
    checked_df = spark.range(8000).selectExpr(
        "id AS doc_id",
        "'one' AS source",
        "9L AS word_chars",
        "id % 9 = 0 AS rule_failed",
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_join_conf):
        result_df = host_rules.apply_host_rules(
            checked_df.withColumn("base_failed", F.lit(False))
        )
        partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(
            F.count("host_rate").alias("n")
        )
        partition_sizes = [n for (n,) in collect_sorted_rows(partition_counts_df, "n")]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 3000


def test_extracts_host_from_url(spark):
    urls = [
        ("https://WWW.Example.org:80/a?b",),
        ("http://m.a.example/",),
        ("no url",),
        (None,),
    ]
    actual = (
        create_df(spark, urls, "url STRING")
        .select(host_rules.extract_host("url"))
        .collect()
    )
    assert [host for (host,) in actual] == ["example.org", "a.example", None, None]


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    docs_df = corpus.add_conflicting_columns(
        create_documents_df(spark, corpus.make_invalid_id_documents())
    )
    filtered_df = host_rules.drop_rejected(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == collect_sorted_rows(
        docs_df.dropna(subset="text"), "doc_id", "text"
    )
    corpus.assert_conflicting_columns_preserved(filtered_df)
    flagged_df = host_rules.apply_host_rules(host_rules.apply_document_rules(docs_df))
    corpus.assert_conflicting_columns_preserved(flagged_df, "n_words", "kept")
