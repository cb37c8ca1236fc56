"""Tests for Feistel permutation properties and for sharding against a round-robin reference."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barloom.llm import queries, sharding
from barloom.llm.sharding import FeistelPermutation
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_document, create_documents_df
from tests.support import create_df, collect_sorted_rows, session_settings


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=-7)
    row_numbers = np.arange(size)
    positions = permutation.positions(row_numbers)
    assert np.array_equal(np.sort(positions), row_numbers)
    assert np.array_equal(permutation.row_numbers(positions), row_numbers)
    with pytest.raises(ValueError):
        permutation.positions([size])


def test_permutation_decorrelates_adjacent_rows_and_depends_on_seed():
    row_numbers = np.arange(20_000)
    first, second = (
        FeistelPermutation(10**13, seed).positions(row_numbers) for seed in (0, 1)
    )
    for other in (row_numbers, second, np.roll(first, 1)):
        assert abs(np.corrcoef(first, other)[0, 1]) < 0.03


def test_shard_and_slot_are_derived_from_doc_id_order(spark, corpus_dir):
    rows = sorted(corpus.read_rows(corpus_dir), key=lambda row: row["doc_id"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_by_id(queries.shuffled_shards(spark, corpus_dir))
    assert len(actual) == len(rows)
    for row, position in zip(
        rows, FeistelPermutation(len(rows)).positions(range(len(rows)))
    ):
        data = (row["text"] or "").encode()
        expected = (
            len(data) + 16,
            zlib.crc32(data),
            "rows",
            position % 40,
            position // 40,
            None,
        )
        assert tuple(actual[row["doc_id"]].values())[1:7] == expected


def test_size_and_checksum_are_computed_after_shard_assignment(
    spark, tmp_path, monkeypatch
):
    assign_shards = sharding.assign_shards

    def assign_shards_and_corrupt_text(df, n_shards):
        return assign_shards(df, n_shards).withColumn(
            "text", F.concat("text", F.lit("!"))
        )

    # Simulate text corruption during shard assignment.
    monkeypatch.setattr(sharding, "assign_shards", assign_shards_and_corrupt_text)
    actual = queries.shuffled_shards(
        spark, corpus.write_corpus(tmp_path, [make_document(1, "abc")])
    )
    assert collect_sorted_rows(actual, "size", "text_crc32") == [
        (20, zlib.crc32(b"abc!"))
    ]


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    docs = create_documents_df(
        spark, [make_document(n, f"text {n}") for n in range(100)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharding.write_shards(docs, f"{tmp_path}/shards", n_shards=3, seed=5)
    for shard, n_slots in enumerate([34, 33, 33]):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        ids = [
            n
            for file in files
            for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert len(files) > 1
        positions = 3 * np.arange(n_slots) + shard
        assert ids == FeistelPermutation(100, 5).row_numbers(positions).tolist()


def test_row_numbering_spreads_skewed_key_across_partitions(spark):
    df = spark.range(0, 6000, numPartitions=12).selectExpr("7L AS doc_id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df, n_rows = sharding.assign_row_numbers(df)
    assert collect_sorted_rows(numbered_df, "row_number") == [
        (n,) for n in range(n_rows)
    ]
    assert (
        max(
            collect_sorted_rows(
                numbered_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )[0]
        < 4000
    )


def test_row_numbering_breaks_ties_on_null_and_map_columns(spark):
    rows = [(1, "a", None, {}), (1, None, "a", {}), (1, "a", None, {"key": 1})]
    schema = "doc_id LONG, text STRING, title STRING, tags MAP<STRING, INT>"
    dfs = (
        create_df(spark, ordered_rows, schema).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    first, second = (
        sharding.assign_row_numbers(df)[0].orderBy("row_number").collect() for df in dfs
    )
    assert first == second


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = corpus.add_conflicting_columns(
        create_documents_df(spark, corpus.make_invalid_id_documents())
    )
    sharded_df, repartitioned_df = (
        sharding.assign_shards(df, 3) for df in (docs, docs.repartition(5))
    )
    assert collect_sorted_rows(sharded_df, "shard", "slot") == sorted(
        (n % 3, n // 3) for n in range(8)
    )
    ordered_rows = collect_sorted_rows(sharded_df, "row_number", "doc_id", "text")
    assert [doc_id for _, doc_id, _ in ordered_rows] == [
        1,
        1,
        2,
        2,
        None,
        None,
        None,
        None,
    ]
    assert (
        collect_sorted_rows(repartitioned_df, "row_number", "doc_id", "text")
        == ordered_rows
    )
    corpus.assert_conflicting_columns_preserved(
        sharded_df, "row_number", "Shard", "slot"
    )
