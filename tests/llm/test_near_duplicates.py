"""Test HyperMinHash sketches against their definition and clusters against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from barloom.llm import hyperminhash, near_duplicates, queries
from barloom.llm.components import find_connected_components
from barloom.llm.near_duplicates import SimilaritySettings
from barloom.llm.words import Ragged
from barloom.session import MAX_GROUP_ROWS
from tests.llm import corpus
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    replace_words,
    split_lowercase_words,
    generate_text,
    make_ngrams,
)
from tests.support import create_df, collect_sorted_rows, session_settings


def roots_of(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return {node: min(component) for node, component in components.items()}


def compute_expected_clusters(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        shingles = shingle_sets[doc_id] = set(
            make_ngrams(words, 5) or filter(None, [tuple(words)])
        )
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        for other_id, n_common in overlaps.items():
            if 100 * n_common >= 75 * (
                len(shingles) + len(shingle_sets[other_id]) - n_common
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in roots_of(shingle_sets, edges).items()
    )


def build_sketches(*hash_sets: np.ndarray) -> np.ndarray:
    offsets = np.cumsum([0, *map(len, hash_sets)])
    return hyperminhash.compute_registers(
        Ragged(np.concatenate(hash_sets), offsets).distinct()
    )


def test_register_encodes_leading_zeros_and_next_ten_bits_of_min_hash():
    hashes = np.random.default_rng(0).integers(0, 2**64, 700, np.uint64)
    expected = [0] * 256
    for bits in sorted((f"{value:064b}" for value in hashes), reverse=True):
        leading_zeros = bits[8:].index("1")
        expected[int(bits[:8], 2)] = (leading_zeros + 1) * 1024 + int(
            bits[9 + leading_zeros :][:10], 2
        )
    assert build_sketches(hashes, hashes[:0]).tolist() == [expected, [0] * 256]


@pytest.mark.parametrize("n_union", [8, 200, 4000])
def test_jaccard_estimates_and_band_match_rate_track_true_similarity(n_union):
    unions = np.random.default_rng(1).integers(0, 2**64, (400, n_union), np.uint64)
    size = n_union * 7 // 8
    left = build_sketches(*unions[:, :size])
    right = build_sketches(*unions[:, -size:])
    estimates, _ = hyperminhash.estimate_jaccard(left, right, *np.full((2, 400), size))
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    band_matches = hyperminhash.compute_band_keys(
        left, 48, 4
    ) == hyperminhash.compute_band_keys(right, 48, 4)
    assert (
        band_matches.mean() == pytest.approx(0.75**4, abs=0.02)
        and band_matches.any(axis=1).all()
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = build_sketches(
        *np.random.default_rng(2).integers(0, 2**64, (300, 3000), np.uint64)
    )
    collisions = [
        (registers == np.roll(registers, shift, 0)).sum(1).mean()
        for shift in range(1, 100)
    ]
    [expected] = hyperminhash.expected_collisions(np.array([3000]), np.array([3000]))
    assert np.mean(collisions) == pytest.approx(expected, rel=0.1)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(900, 990)), (5000, 5000)]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(160)]
    roots = roots_of({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(
        create_df(spark, edges * 2, "x LONG, y LONG")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_clusters_match_brute_force(spark, corpus_dir):
    expected = compute_expected_clusters(
        {row["doc_id"]: row["text"] for row in corpus.read_rows(corpus_dir)}
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, corpus_dir))
        == expected
    )


@pytest.mark.parametrize(
    "small_bucket, group_rows", [(2, 250_000), (16, 250_000), (2, 200)]
)
def test_no_false_negatives_in_large_buckets_or_at_threshold(
    spark, small_bucket, group_rows
):
    rng = random.Random(3)
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 60)
    long_text_words = generate_text(3, 400).split()
    positions = range(0, 150, 11)
    texts = [
        replace_words(base_text, *rng.sample(positions, rng.randint(3, 9)))
        for _ in range(250)
    ]
    texts += [
        f"{boilerplate} {generate_text(100 + n, rng.randint(8, 25))}"
        for n in range(150)
    ]
    texts += [
        " ".join(long_text_words[start : start + 100]) for start in range(0, 150, 12)
    ]
    texts += [
        generate_text(4, 44),
        generate_text(4, 34),
        generate_text(5, 45),
        generate_text(5, 34),
        "A b",
        "a\tB\n",
        "É",
        "é",
    ]
    texts_by_id = dict(zip(rng.sample(range(10_000), len(texts)), texts))

    docs = create_documents_df(
        spark, [make_document(*row) for row in texts_by_id.items()]
    )
    with session_settings(spark, {MAX_GROUP_ROWS: str(group_rows)}):
        clusters_df = near_duplicates.find_near_duplicates(
            docs, SimilaritySettings(small_bucket=small_bucket)
        )
    assert collect_sorted_rows(clusters_df) == compute_expected_clusters(texts_by_id)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    duplicates = [
        make_document(5, replace_words(generate_text(6, 60), 0)),
        make_document(None, generate_text(6, 60)),
    ]
    docs = corpus.add_conflicting_columns(
        create_documents_df(spark, corpus.make_invalid_id_documents() + duplicates)
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (1,),
        (2,),
        *[(None,)] * 5,
    ]
    corpus.assert_conflicting_columns_preserved(deduplicated_df)
