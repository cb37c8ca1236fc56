"""Test that salting hot keys changes how joins are partitioned without changing their results."""

import pytest
from pyspark.sql import functions as F

from barloom.llm import hubs, near_duplicates
from barloom.session import MAX_GROUP_ROWS
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.llm.test_near_duplicates import compute_expected_clusters
from tests.llm.test_passages import deduplicate_passages
from tests.support import collect_sorted_rows, session_settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_GROUP_ROWS: "5000",
}


def test_salted_join_splits_hot_key_across_partitions_without_aqe(spark):
    skewed_df = spark.range(9000).selectExpr("if(id < 8000, 7, id) AS key", "id")
    lookup_df = spark.range(9000).selectExpr("int(id) AS key", "-id AS value")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        assert hubs.find_hot_keys(skewed_df, "id") is None
        joined_df = hubs.salted_join(
            skewed_df, lookup_df, ["key"], hubs.find_hot_keys(skewed_df, "key"), ["id"]
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 3000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_for_null_unmatched_and_unsalted_keys(
    spark, all_groups_hot, monkeypatch, how
):
    monkeypatch.setattr(hubs, "MAX_HUBS", 3)
    skewed_df = spark.range(200).selectExpr(
        "nullif(int(sqrt(id)), 13) AS key", "id AS piece"
    )
    lookup_df = spark.range(12).selectExpr("int(id) AS key", "-id AS value")
    joined_df = hubs.salted_join(
        skewed_df,
        lookup_df,
        ["key"],
        hubs.find_hot_keys(skewed_df, "key"),
        ["piece"],
        how,
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_near_duplicate_clusters_match_reference_when_all_keys_are_hot(
    spark, all_groups_hot
):
    base_text = generate_text(1, 100)
    long_text_words = generate_text(2, 300).split()
    texts = [
        replace_words(base_text, position) for position in range(0, 100, 4)
    ] * 2 + [base_text] * 5
    texts += [
        " ".join(long_text_words[start : start + 100]) for start in range(0, 60, 12)
    ]
    docs_df = create_documents_df(
        spark, [make_document(*row) for row in enumerate(texts)]
    )
    assert collect_sorted_rows(
        near_duplicates.find_near_duplicates(docs_df)
    ) == compute_expected_clusters(dict(enumerate(texts)))


def test_hot_key_passage_is_kept_only_in_first_document(spark, all_groups_hot):
    deduplicated = deduplicate_passages(
        spark, [f"start{n} {generate_text(1, 80)} end{n}" for n in range(40)]
    )
    assert deduplicated[0]["n_removed_words"] == 0
    assert all(deduplicated[n]["text"] == f"start{n} end{n}" for n in range(1, 40))
