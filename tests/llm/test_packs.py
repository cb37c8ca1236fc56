"""Test per-key aggregation across packs against an in-memory count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm.batches import ddl_to_arrow_schema, to_record_batch, stable_argsort
from barloom.llm.packs import (
    PACKED_SCHEMA,
    KeyGroups,
    Packing,
    least_pairs,
    serialize_pack,
    sums,
    deserialize_pack,
)
from barloom.llm.words import mix64


def pack_to_record_batch(pack_id: int, *arrays: np.ndarray) -> pa.RecordBatch:
    return to_record_batch(
        serialize_pack(pack_id, arrays), ddl_to_arrow_schema(PACKED_SCHEMA)
    )


def test_pack_serialization_round_trip(spark):
    arrays = [
        np.array(x, np.int64)
        for x in ([], [0, 0], [255, 256], [-(2**63), -1, 2**63 - 1])
    ]
    assert all(
        map(np.array_equal, deserialize_pack(pack_to_record_batch(0, *arrays)), arrays)
    )


def test_argsort_is_stable_when_hashes_differ_only_in_low_bits():
    rng = np.random.default_rng(0)
    hashes = mix64(rng.integers(0, 9, 5000, np.uint64)) ^ rng.integers(
        0, 4, 5000, np.uint64
    )
    assert np.array_equal(stable_argsort(hashes), np.argsort(hashes, kind="stable"))


def test_least_pairs_returns_lexicographic_minimum_per_group():
    columns = np.array([5, 3, 3, 7]), np.array([0, 9, 4, 1])
    assert [x.tolist() for x in least_pairs(columns, np.array([0, 3]))] == [
        [3, 7],
        [4, 1],
    ]


@pytest.mark.parametrize("fan_in", [3, 20])
def test_hot_key_is_aggregated_with_bounded_fan_in(spark, monkeypatch, fan_in):
    rng = np.random.default_rng(1)
    keys = [
        mix64(np.uint64([0, *rng.integers(1, 400, 7 * pack_id)]))
        for pack_id in range(20)
    ]
    table = pa.Table.from_batches(
        [
            pack_to_record_batch(pack_id, pack_keys)
            for pack_id, pack_keys in enumerate(keys)
        ]
    )
    group_sizes, original_apply = [], Packing.apply

    def spy_apply(packing, function, schema, *dfs):
        group_sizes.extend(
            n for df in dfs for _, n in df.groupBy("pack").count().collect()
        )
        return original_apply(packing, function, schema, *dfs)

    def count_keys(batch: pa.RecordBatch) -> list[np.ndarray]:
        [hashes] = deserialize_pack(batch)
        return KeyGroups(hashes.view(np.uint64)).entries(sums, np.ones_like(hashes))

    monkeypatch.setattr(Packing, "apply", spy_apply)
    packs_df = spark.createDataFrame(table, PACKED_SCHEMA)
    totals = Packing(20, fan_in).share_totals(count_keys, sums, packs_df).toArrow()
    expected = Counter(np.concatenate(keys).tolist())
    for pack_id, pack_keys in enumerate(keys):
        [counts] = deserialize_pack(totals.filter(totals["pack"].to_numpy() == pack_id))
        assert counts.tolist() == [
            expected[key] for key in sorted(set(pack_keys.tolist()))
        ]
    assert max(group_sizes) == fan_in
