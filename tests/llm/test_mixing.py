"""Test mix targets against iterative reallocation and thresholds against sort-based sampling."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from barloom.llm import mixing, queries
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    make_document,
    create_documents_df,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows, session_settings


def compute_expected_allocation(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def lopsided(spark):
    sources = ["big"] * 9 + ["middle", "middle", None]
    rows = [make_document(n, "w " * (n % 17), sources[n % 12]) for n in range(9000)]
    return create_documents_df(spark, [*rows, make_document(-1, "a few words", "a")])


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, corpus_dir):
    actual = collect_by_id(queries.source_mix(spark, corpus_dir))
    sizes = defaultdict(dict)
    for row in corpus.read_rows(corpus_dir):
        sizes[row["source"]][row["doc_id"]] = len(split_words(row["text"]))
    totals = {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}
    assert len(actual) == sum(map(len, sizes.values()))

    for source, target in compute_expected_allocation(totals).items():
        for doc_id, size in sizes[source].items():
            row = actual[doc_id]
            assert (row["size"], row["source_size"]) == (size, totals[source])
            assert row["target"] == pytest.approx(target)
            assert row["taken"] in (0, size, 2 * size, 3 * size)
        sampled_size = sum(actual[doc_id]["taken"] for doc_id in sizes[source])
        assert abs(sampled_size - target) <= max(sizes[source].values()) / 2 + 1e-6


def test_thresholds_match_sort_based_sampling_and_samples_are_nested(lopsided):
    plan = mixing.plan_mix(
        lopsided, mixing.cyclic_weights(5, 2, 1), budgets=(0.1, 0.5, 1.0)
    )
    mixes = [
        collect_by_id(mixing.with_copy_counts(lopsided, plan, budget))
        for budget in plan.budgets
    ]
    for smaller, larger in zip(mixes, mixes[1:]):
        assert all(
            row["copies"] <= larger[doc_id]["copies"] for doc_id, row in smaller.items()
        )
    assert mixes[2][-1]["copies"] == 3

    hashed_df = lopsided.selectExpr(
        "shiftrightunsigned(xxhash64(0, doc_id), 4)", "doc_id"
    )
    ids_in_hash_order = [doc_id for _, doc_id in collect_sorted_rows(hashed_df)]
    quotas = plan.quotas.collect()
    assert len(quotas) == 12
    for quota in quotas:
        mix = mixes[plan.budgets.index(quota.budget)]
        remaining = quota.target - quota.epochs * quota.source_size
        for row in (
            mix[doc_id]
            for doc_id in ids_in_hash_order
            if mix[doc_id]["source"] == quota.source
        ):
            assert row["taken"] == row["size"] * (
                quota.epochs + (2 * remaining >= row["size"])
            )
            remaining -= row["size"]


def test_sampling_avoids_shuffle_and_is_independent_of_partitioning(lopsided):
    weights = {"big": 1, None: 1}
    plan = mixing.plan_mix(lopsided, weights)
    assert collect_sorted_rows(
        mixing.plan_mix(lopsided.repartition(5), weights).quotas
    ) == collect_sorted_rows(plan.quotas)
    mix_df = mixing.sample_mix(lopsided, plan)
    assert "Sort" not in get_physical_plan(
        mix_df
    ) and "hashpartitioning" not in get_physical_plan(mix_df)
    assert set(collect_sorted_rows(mix_df, "source")) == {("big",), (None,)}


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = corpus.add_conflicting_columns(
        create_documents_df(spark, corpus.make_invalid_id_documents())
    )
    plan = mixing.plan_mix(docs, {"web": 1}, budgets=[2, 0.5])
    upsampled_df = mixing.sample_mix(docs, plan)
    assert upsampled_df.dtypes == docs.dtypes
    assert Counter(collect_sorted_rows(upsampled_df, "doc_id", "text")) == Counter(
        collect_sorted_rows(docs, "doc_id", "text") * 2
    )
    corpus.assert_conflicting_columns_preserved(upsampled_df)
    half_budget_df = mixing.with_copy_counts(docs, plan, 0.5)
    assert (
        sum(
            sampled_size
            for (sampled_size,) in collect_sorted_rows(half_budget_df, "taken")
        )
        == 240
    )
    corpus.assert_conflicting_columns_preserved(
        half_budget_df, "size", "target", "copies"
    )


def test_mix_is_unchanged_when_quotas_exceed_broadcast_limit(
    spark, lopsided, all_groups_hot, monkeypatch
):
    docs = corpus.add_conflicting_columns(
        lopsided.union(create_documents_df(spark, [make_document(-2, "no name", "")]))
    )
    expected = collect_by_id(
        mixing.with_copy_counts(docs, queries.plan_training_mix(docs))
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_QUOTAS", 3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = queries.plan_training_mix(docs)
        assert not plan.is_broadcast and plan.hubs.count() == 3
        assert collect_by_id(mixing.with_copy_counts(docs, plan)) == expected


def test_rejects_invalid_weights_and_budgets(lopsided):
    with pytest.raises(ValueError, match="Weights must not be negative"):
        mixing.plan_mix(lopsided, {"a": -1})
    with pytest.raises(ValueError, match="must be budgets"):
        mixing.plan_mix(lopsided, {"a": 1}, budgets=[-1])
    with pytest.raises(ValueError, match="has the budgets"):
        mixing.sample_mix(lopsided, mixing.plan_mix(lopsided, {}), 0.5)
