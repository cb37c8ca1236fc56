"""Test the quality classifier on held-out labels, and pseudo-label exchange between its views."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.llm import cotraining, queries, views
from barloom.llm.cotraining import CoTrainingSettings, TrainingExamples
from tests.brute_force import compute_roc_auc
from tests.llm import corpus
from tests.llm.corpus import (
    LABELS_SCHEMA,
    collect_by_id,
    make_document,
    create_documents_df,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows


def test_held_out_scores_are_accurate_and_calibrated(spark, market_dir):
    docs_df = queries.read_corpus_table(spark, market_dir)
    labels_df = queries.read_corpus_table(spark, market_dir, "labels")
    predictions = collect_by_id(
        cotraining.classify_quality(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out = [
        row for row in corpus.read_rows(market_dir, "labels") if row["doc_id"] % 2
    ]
    y_true = np.array([row["quality"] for row in held_out])
    scores = {
        name: np.array([predictions[row["doc_id"]][name] for row in held_out])
        for name in ("content_score", "metadata_score", "quality_score", "kept")
    }
    assert len(predictions) == docs_df.count()
    assert np.mean(scores["kept"] == y_true) > 0.93 > y_true.mean()
    assert np.mean((scores["quality_score"] - y_true) ** 2) < y_true.var() / 2
    for name in ("content_score", "metadata_score", "quality_score"):
        assert compute_roc_auc(scores[name], y_true) > 0.8


def test_content_view_learns_unlabelled_spam_from_pseudo_labels(spark):
    """All labelled spam is uppercase and from one source. That source also has unlabelled numeric
    spam, which the content view can only learn from the metadata view's pseudo-labels.
    """

    def generate_numeric_spam(seed: int) -> str:
        rng = random.Random(seed)
        return "".join(
            rng.choice("0123456789") if char in "aeiou" else char
            for char in generate_text(seed, 60)
        )

    rows = [make_document(n, generate_text(n, 60), "press") for n in range(300)]
    rows += [
        make_document(n, generate_text(n, 60).upper(), "farm") for n in range(300, 400)
    ]
    rows += [
        make_document(n, generate_numeric_spam(n), "farm") for n in range(400, 600)
    ]
    labels_df = create_df(
        spark, [(n, int(n < 300)) for n in range(200, 400)], LABELS_SCHEMA
    )
    examples = cotraining.prepare_examples(create_documents_df(spark, rows), labels_df)
    unseen_rows = [
        make_document(0, generate_numeric_spam(0)),
        make_document(1, generate_text(999, 60)),
    ]
    unseen_df = views.add_view_columns(create_documents_df(spark, unseen_rows))

    def compute_content_scores(settings: CoTrainingSettings) -> list[float]:
        model = cotraining.co_train(examples, settings)
        assert all(n <= settings.n_exchanges * 100 for n in model.n_pseudo_labels)
        return [
            score
            for _, score in collect_sorted_rows(
                cotraining.score_documents(unseen_df, model), "doc_id", "content_score"
            )
        ]

    baseline_scores = compute_content_scores(CoTrainingSettings(n_exchanges=0))
    cotrained_scores = compute_content_scores(
        CoTrainingSettings(max_pseudo_labels=100, confidence=0.98, n_exchanges=2)
    )
    assert cotrained_scores[0] < 0.5 < baseline_scores[0] and cotrained_scores[1] > 0.5


def test_metadata_view_is_invariant_to_same_length_word_substitution(spark):
    text = "\n".join(f"{generate_text(line, 12)}." for line in range(9))
    masked_text = "".join(char if char.isspace() else "x" for char in text)
    features = collect_by_id(
        views.add_view_columns(
            create_documents_df(
                spark, [make_document(0, text), make_document(1, masked_text)]
            )
        )
    )
    are_equal = [features[0][name] == features[1][name] for name in views.VIEW_COLUMNS]
    assert are_equal == [False, False, True, True]


def test_content_view_learns_marker_words_in_large_vocabulary(spark):
    # The marker words use the same syllables as all other words.
    marker_words = ["bacodifu", "gehikolu", "menopare", "situvoze"]
    words = [
        generate_text(n, 9).replace(" ", "")[:8] if n % 3 else marker_words[n % 4]
        for n in range(900)
    ]
    rows = [
        make_document(n, f"{generate_text(n, 300)} {word}")
        for n, word in enumerate(words)
    ]
    labels_df = create_df(
        spark, [(n, int(n % 3 > 0)) for n in range(600)], LABELS_SCHEMA
    )
    settings = CoTrainingSettings(n_exchanges=0)
    predictions = collect_by_id(
        cotraining.classify_quality(
            create_documents_df(spark, rows), labels_df, settings=settings
        )
    )
    assert (
        np.mean([predictions[n]["kept"] == (n % 3 > 0) for n in range(600, 900)]) > 0.97
    )


def fit_reference_model(x, y, weights, ridge: float, prior) -> np.ndarray:
    x = np.column_stack([x, np.ones(len(x))])
    coefs = np.array(prior, float)
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ coefs))
        gradient = x.T @ (weights * (p - y)) + ridge * (coefs - prior)
        hessian = x.T @ (x * (weights * p * (1 - p))[:, None]) + ridge * np.eye(
            len(coefs)
        )
        coefs -= 0.2 * np.linalg.solve(hessian, gradient)
    return coefs


def plain_margins(
    features: np.ndarray, has_term: np.ndarray | None, train_set: list[tuple]
) -> np.ndarray:
    """Fit one view on (row index, label, weight) tuples and return its log-odds for all rows."""
    rows, y, weights = map(np.array, zip(*train_set))
    train_features = features[rows]
    if has_term is not None:
        residuals = weights * (y - (y @ weights + 1) / (weights.sum() + 2))

        def summarize_term_scores(row: int, train_mask: np.ndarray) -> list[float]:
            shared_terms = has_term[rows][:, has_term[row]] * train_mask[:, None]
            term_scores = residuals @ shared_terms / (weights @ shared_terms + 10)
            return [term_scores.mean(), term_scores.min(), term_scores.max()]

        train_features = np.hstack(
            [train_features, [summarize_term_scores(row, rows != row) for row in rows]]
        )
        features = np.hstack(
            [
                features,
                [summarize_term_scores(row, rows >= 0) for row in range(len(features))],
            ]
        )
    coefs = fit_reference_model(
        train_features, y, weights, 0.1, np.zeros(train_features.shape[1] + 1)
    )
    return features @ coefs[:-1] + coefs[-1]


def test_scores_match_reference_co_training(spark):
    def make_row(n: int) -> tuple:
        text = generate_text(n, 20 + n % 30)
        source = "farm" if (n % 3 == 0) != (n % 11 == 0) else "press"
        return make_document(n, text.upper() if n % 3 == 0 and n % 7 else text, source)

    labels_df = create_df(
        spark, [(n, int(n % 3 > 0)) for n in range(80)], LABELS_SCHEMA
    )
    examples = cotraining.prepare_examples(
        create_documents_df(spark, list(map(make_row, range(200)))), labels_df
    )
    model = cotraining.co_train(examples, CoTrainingSettings(n_exchanges=2))
    predictions = collect_by_id(cotraining.score_documents(examples.described, model))

    joined_df = examples.described.join(examples.labels, "doc_id", "left")
    table = joined_df.orderBy(
        F.xxhash64(F.lit(0), "doc_id", *views.VIEW_COLUMNS)
    ).toArrow()
    words, *dense_columns = (
        table[name].combine_chunks() for name in views.VIEW_COLUMNS
    )
    bins = views.word_bins(words)
    features = views.as_matrices(*dense_columns)
    y = table["label"].to_numpy()
    has_term = np.array(
        [np.isin(np.unique(bins.values), bins.of(row)) for row in range(200)]
    )
    labelled = np.flatnonzero(y >= 0)
    unlabelled = set(np.flatnonzero(np.isnan(y)))
    held_out = labelled[3::4]
    train_sets = [
        [(row, y[row], 1) for row in labelled if row not in held_out] for _ in range(2)
    ]
    margins = np.array(list(map(plain_margins, features, (has_term, None), train_sets)))
    for _ in range(2):
        votes = np.sign(margins) * (np.abs(margins) >= np.log(9))
        for row in [row for row in unlabelled if votes[:, row].sum()]:
            unlabelled.remove(row)
            for teacher in np.flatnonzero(votes[:, row]):
                train_sets[1 - teacher].append((row, votes[teacher, row] > 0, 0.5))
        margins = np.array(
            list(map(plain_margins, features, (has_term, None), train_sets))
        )

    calibration = np.array(
        [
            fit_reference_model(view_margins[held_out], y[held_out], 1, 1, [1, 0])
            for view_margins in margins
        ]
    )
    log_odds = margins.T * calibration[:, 0] + calibration[:, 1]
    *blend_weights, intercept = fit_reference_model(
        log_odds[held_out], y[held_out], 1, 1, [0.5, 0.5, 0]
    )
    scores = [
        predictions[doc_id]["quality_score"] for doc_id in table["doc_id"].to_pylist()
    ]
    assert (
        model.n_pseudo_labels
        == [len(train_set) - 60 for train_set in train_sets]
        > [30, 30]
    )
    assert scores == pytest.approx(
        1 / (1 + np.exp(-log_odds @ blend_weights - intercept)), abs=0.005
    )


def test_keeps_all_documents_without_labels(spark, odd_corpus, empty_corpus):
    scores_df = queries.quality_scores(spark, odd_corpus)
    assert collect_sorted_rows(scores_df, "quality_score", "kept") == [
        (0.5, True)
    ] * len(corpus.make_edge_case_documents())
    assert queries.quality_scores(spark, empty_corpus).isEmpty()


def test_handles_edge_case_rows_invalid_labels_and_conflicting_columns(spark):
    rows = corpus.make_edge_case_documents() + corpus.make_invalid_id_documents()
    docs_df = corpus.add_conflicting_columns(create_documents_df(spark, rows))
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (0, 1),
        (0, 0),
        (3, None),
        (6, 7),
        (None, 0),
        (77, 0),
        (-9, 0),
    ]
    examples = cotraining.prepare_examples(
        docs_df,
        corpus.add_conflicting_columns(create_df(spark, label_rows, LABELS_SCHEMA)),
    )
    valid_labels = set(collect_sorted_rows(examples.labels, "doc_id", "label"))
    assert valid_labels == {(1, 1), (2, 1), (0, 0), (-9, 0)}

    settings = CoTrainingSettings(max_labelled=5, n_exchanges=1)
    repartitioned = TrainingExamples(
        examples.described.repartition(3), examples.labels.repartition(2)
    )
    model, repartitioned_model = (
        cotraining.co_train(dataset, settings) for dataset in (examples, repartitioned)
    )
    assert all(map(np.array_equal, model.views, repartitioned_model.views))
    scored_df = cotraining.score_documents(views.add_view_columns(docs_df), model)
    scores = collect_sorted_rows(scored_df, "quality_score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for (score,) in scores)
    corpus.assert_conflicting_columns_preserved(scored_df, "kept")
