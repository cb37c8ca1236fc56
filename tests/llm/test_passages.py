"""Test compact windows against a Cartesian tree and passage deduplication against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import passages, queries
from barloom.llm.compact_windows import (
    Intervals,
    find_compact_windows,
    find_covered_runs,
    sliding_jaccard,
)
from barloom.llm.regions import Regions, find_regions
from barloom.llm.stretch_join import TILE_SCHEMA, build_tiles, find_similar_spans
from barloom.llm.words import Ragged, hash_words_in_place
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    make_document,
    create_documents_df,
    replace_words,
    split_lowercase_words,
    generate_text,
    make_ngrams,
)
from tests.support import collect_sorted_rows


def build_tree_windows(
    values: list[int], left: int, right: int, min_width: int
) -> list[tuple]:
    if right - left + 1 < min_width:
        return []
    min_index = values.index(min(values[left : right + 1]), left)
    left_windows = build_tree_windows(values, left, min_index - 1, min_width)
    return [
        *left_windows,
        (left, min_index, right),
        *build_tree_windows(values, min_index + 1, right, min_width),
    ]


def jaccard(a, b) -> float:
    return len(set(a) & set(b)) / len(set(a) | set(b))


def deduplicate_passages(
    spark, texts: list[str], search=passages.PassageSearch()
) -> dict[int, dict]:
    docs = create_documents_df(
        spark, [make_document(*row) for row in enumerate(texts)][::-1]
    )
    return collect_by_id(
        passages.remove_passages(docs, passages.find_repeated_passages(docs, search))
    )


def find_span_sources(texts: list[str]) -> dict[tuple[int, int], list[frozenset]]:
    """Map each duplicate span's (doc_id, start) to the similar spans in earlier documents."""
    sources, earlier_spans = {}, set()
    for doc_id, text in enumerate(texts):
        spans = [
            frozenset(window)
            for window in make_ngrams(make_ngrams(split_lowercase_words(text), 5), 46)
        ]
        for start, span in enumerate(spans):
            if similar := [
                x
                for x in earlier_spans
                if 7 * len(span & x) >= 3 * (len(span) + len(x))
            ]:
                sources[doc_id, start] = similar
        earlier_spans.update(spans)
    return sources


def find_duplicate_spans(texts: list[str]) -> set[tuple[int, int]]:
    return set(find_span_sources(texts))


def make_chained_near_duplicates() -> list[str]:
    """Generate synthetic chains of near-duplicates by replacing, inserting or deleting words."""
    rng = np.random.default_rng(3)
    texts = [
        generate_text(1, 70),
        f"{generate_text(2, 17)} " * 3 + generate_text(3, 20),
        "la " * 60,
        generate_text(4, 330),
    ]
    for source_index in [
        3,
        *rng.integers(0, 3, 9),
        *rng.integers(5, 14, 20),
        *rng.integers(14, 34, 20),
    ]:
        words = texts[source_index].split()
        for pos in rng.integers(0, len(words), 2):
            words[pos : pos + rng.integers(3)] = ["new"] * rng.integers(3)
        texts.append(" ".join(words))
    return texts[::-1]


@pytest.mark.parametrize(
    ("n_values", "width"), [(1, 4), (3, 5), (10**9, 1), (10**9, 7)]
)
def test_compact_windows_match_cartesian_tree_nodes_of_at_least_min_width(
    n_values, width
):
    lengths = [0, 3, 120, 7, 0, 60]
    values = (
        np.random.default_rng(0).integers(0, n_values, sum(lengths), np.uint64) << 32
    )
    hashes = Ragged(values, np.cumsum([0, *lengths]))
    expected = [
        (text_index, *window)
        for text_index, length in enumerate(lengths)
        for window in build_tree_windows(
            hashes.of(text_index).tolist(), 0, length - 1, width
        )
    ]
    assert list(zip(*find_compact_windows(hashes, width))) == expected


def test_covered_runs_and_sliding_jaccard_match_brute_force():
    rng = np.random.default_rng(1)
    groups = rng.integers(0, 4, 60)
    starts = rng.integers(0, 50, 60)
    intervals = Intervals(groups, starts, starts + rng.integers(0, 9, 60))
    depths = np.zeros((4, 60))
    for group, first, last in zip(*intervals):
        depths[group, first : last + 1] += 1
    runs = list(zip(*find_covered_runs(intervals, 3)))
    covered_positions = [
        [group, pos] for group, first, last in runs for pos in range(first, last + 1)
    ]
    assert covered_positions == np.argwhere(depths >= 3).tolist()
    assert all(depths[group, last + 1] < 3 for group, _, last in runs)

    a, b = rng.integers(0, 12, (2, 80))
    expected = [jaccard(a[pos : pos + 9], b[pos : pos + 9]) for pos in range(72)]
    assert sliding_jaccard(a, b, 9).tolist() == expected


@pytest.mark.parametrize(
    "texts", [[], [None], [*corpus.EDGE_CASE_TEXTS, "ONE", "\0 \0\0", "a" * 9]]
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes = hash_words_in_place(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_lowercase_words(text)]
    assert hashes.lengths().tolist() == [
        len(split_lowercase_words(text)) for text in texts
    ]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_removes_all_exact_duplicates_and_every_removal_has_a_source(spark, corpus_dir):
    actual = collect_by_id(queries.repeated_passages(spark, corpus_dir))
    texts = {row["doc_id"]: row["text"] for row in corpus.read_rows(corpus_dir)}
    words_by_id = {n: split_lowercase_words(text) for n, text in sorted(texts.items())}
    seen_hashes = set()
    assert actual.keys() == texts.keys()

    for doc_id, words in words_by_id.items():
        row, removed_mask = actual[doc_id], np.zeros(len(words), bool)
        for passage in row["passages"]:
            passage_words = words[passage["start"] : passage["stop"]]
            source_words = words_by_id[passage["source_id"]][passage["source_start"] :][
                : len(passage_words)
            ]
            assert (
                passage["source_id"] < doc_id
                and actual[passage["source_id"]]["shares_passage"]
            )
            assert passage["similarity"] >= 0.75
            assert (
                jaccard(make_ngrams(passage_words, 5), make_ngrams(source_words, 5))
                > 0.6
            )
            removed_mask[passage["start"] : passage["stop"]] = True
        assert row["n_removed_words"] == removed_mask.sum()
        assert split_lowercase_words(row["text"]) == [
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        ]
        assert row["passages"] or row["text"] == texts[doc_id]

        span_hashes = list(map(hash, make_ngrams(words, 50)))
        assert all(
            removed_mask[pos : pos + 50].all()
            for pos, x in enumerate(span_hashes)
            if x in seen_hashes
        )
        seen_hashes.update(span_hashes)


def test_keeps_common_passage_only_in_first_document(spark):
    passage = generate_text(1, 51)
    contexts = [
        (
            generate_text(100 + n, n % 70) + f" a{n}",
            f"b{n} " + generate_text(900 + n, 9),
        )
        for n in range(300)
    ]
    actual = deduplicate_passages(
        spark, [f"{prefix}\n{passage} {suffix}" for prefix, suffix in contexts]
    )
    assert actual[0]["shares_passage"] and actual[0]["n_removed_words"] == 0
    assert all(actual[n]["text"] == "\n".join(contexts[n]) for n in range(1, 300))


def test_removes_near_duplicates_but_keeps_short_and_intra_document_repeats(spark):
    passage = generate_text(1, 200)
    with_insertion = passage.replace(" ", " inserted ", 90).replace(
        " inserted ", " ", 89
    )
    texts = [passage, replace_words(passage, 30, 80, 130, 180).upper(), with_insertion]
    texts += [
        f"{generate_text(1, 40)} other {generate_text(2, 99)}",
        f"{generate_text(3, 80)} {generate_text(3, 80)}",
        "la " * 500,
    ]
    actual = deduplicate_passages(spark, [*texts, texts[4], "la " * 70])
    removed_counts = [actual[n]["n_removed_words"] for n in range(8)]
    assert removed_counts == [0, 200, 201, 0, 0, 0, 160, 70]


def test_finds_exact_duplicate_when_all_shingles_first_occur_elsewhere(spark):
    words = generate_text(1, 55).split()
    fragment_texts = [
        f"{generate_text(100 * start + n, 50)} {' '.join(words[start : start + 8])} {generate_text(n + 50, 3)}"
        for start in range(2, 50, 4)
        for n in range(25)
    ]
    actual = deduplicate_passages(
        spark, [*fragment_texts, " ".join(words), " ".join(["new", *words])]
    )
    assert [n for n, row in actual.items() if row["passages"]] == [
        len(fragment_texts) + 1
    ]
    assert actual[len(fragment_texts) + 1]["text"] == "new "


def test_removes_near_duplicate_of_revision_when_shingles_first_occur_in_original(
    spark,
):
    # Synthetic triples: an original, a revision (Jaccard 0.64 to the original) and a
    # near-duplicate (Jaccard 0.80 to the revision).
    revisions = [
        (generate_text(n, 50), replace_words(generate_text(n, 50), 10, 25))
        for n in range(40)
    ]
    actual = deduplicate_passages(
        spark, [x for pair in revisions for x in (*pair, replace_words(pair[1], 40))]
    )
    assert [actual[n]["n_removed_words"] for n in range(120)] == [0, 0, 50] * 40
    for n in range(2, 120, 3):
        assert [tuple(x.values()) for x in actual[n]["passages"]] == [
            (0, 50, n - 1, 0, 41 / 51)
        ]


def test_source_passage_can_itself_be_a_duplicate(spark, all_groups_hot):
    # Synthetic chain: each text differs from the previous one by a single word.
    texts = [generate_text(1, 50)]
    for n in range(30):
        texts.append(replace_words(texts[-1], 5 + 7 * n % 40, mark=f"v{n}"))
    actual = deduplicate_passages(spark, texts)
    source_ids = [[x["source_id"] for x in actual[n]["passages"]] for n in range(31)]
    assert source_ids == [[], *([n] for n in range(30))]


def test_span_similarity_join_matches_brute_force(spark):
    texts = make_chained_near_duplicates()
    search = passages.PassageSearch()
    docs = create_documents_df(spark, [make_document(*row) for row in enumerate(texts)])
    packing, packs_df = find_regions(docs, search)

    def build_all_tiles(_pack_id, batch):
        regions = Regions.read(batch)
        all_spans = regions.stretches_in(regions.windows)
        return build_tiles(regions, all_spans, all_spans, search)

    tiles_df = packing.apply(build_all_tiles, TILE_SCHEMA, packs_df)
    similar_spans_df = find_similar_spans(tiles_df, search)
    assert collect_sorted_rows(similar_spans_df, "doc_id", "place") == sorted(
        find_duplicate_spans(texts)
    )


@pytest.mark.parametrize("plan", [{}, {"pack_bytes": 2_500, "fan_in": 3}])
def test_end_to_end_deduplication_matches_brute_force(spark, plan):
    texts = make_chained_near_duplicates()
    texts += [
        f"{generate_text(50 + n, 30)} {text} {generate_text(90 + n, 30)}"
        for n, text in enumerate(texts[:9])
    ]
    actual = deduplicate_passages(spark, texts, passages.PassageSearch(**plan))
    sources = find_span_sources(texts)
    assert len(sources) > 1000

    for doc_id, text in enumerate(texts):
        removed_positions = {
            pos
            for x in actual[doc_id]["passages"]
            for pos in range(x["start"], x["stop"])
        }
        shingles, removable_positions = (
            make_ngrams(split_lowercase_words(text), 5),
            set(),
        )
        for start in (start for span_doc_id, start in sources if span_doc_id == doc_id):
            shared_positions_per_source = [
                [pos for pos in range(start, start + 46) if shingles[pos] in source]
                for source in sources[doc_id, start]
            ]
            assert any(
                removed_positions >= set(range(shared[0], shared[-1] + 5))
                for shared in shared_positions_per_source
            )
            removable_positions.update(range(start, start + 50))
        assert removed_positions <= removable_positions


def test_span_with_unique_words_matches_source_with_repeated_shingles(spark):
    # The last text shares 39 shingles: too few to match a source with 46 distinct shingles, but
    # enough for this source, which has only 39.
    body = generate_text(1, 38).split()
    fragment_texts = [
        f"{generate_text(60 + pos, 50)} {' '.join(body[pos : pos + 8])}"
        for pos in range(0, 34, 4)
    ]
    source = ["la"] * 12 + body
    near_duplicate = ["la"] * 5 + body + generate_text(2, 7).split()
    texts = [*fragment_texts, " ".join(source), " ".join(near_duplicate)]
    assert find_duplicate_spans(texts) == {(len(texts) - 1, 0)}
    [passage] = deduplicate_passages(spark, texts)[len(texts) - 1]["passages"]
    assert (passage["source_id"], passage["stop"], passage["similarity"]) == (
        9,
        43,
        39 / 46,
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    duplicates = [
        make_document(doc_id, generate_text(6, 60)) for doc_id in (5, 5, None)
    ]
    docs = corpus.add_conflicting_columns(
        create_documents_df(spark, corpus.make_invalid_id_documents() + duplicates)
    )
    deduplicated_df = passages.remove_passages(
        docs, passages.find_repeated_passages(docs)
    )
    expected = [*[(1, 0)] * 2, *[(2, 0)] * 2, *[(5, 60)] * 2, *[(None, 0)] * 5]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "n_removed_words") == expected
    corpus.assert_conflicting_columns_preserved(deduplicated_df, "passages")
