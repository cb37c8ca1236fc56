"""Test license scanning against a reference scan with no keyword prefilter and labeled notices."""

import random
import re
from functools import cache
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barloom.llm import licenses, queries
from barloom.llm.license_rules import RULES, SPDX_IDS, LicenseRule, label_of
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_document, create_documents_df
from tests.support import get_physical_plan, collect_sorted_rows

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Synthetic notices mapped to their expected license labels.
NOTICES = {
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: MIT-0": "mit-0",
    "// SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2,mit",
    "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception OR MIT": "apache-2,mit",
    "/* SPDX-License-Identifier: (GPL-2.0-or-later OR MIT) */": "gpl-2,mit",
    "# SPDX-License-Identifier: BSD-3-Clause AND Zlib": "bsd-3-clause,zlib",
    "# SPDX-License-Identifier: GPL-2.0-only OR BSD-2-Clause": "bsd-2-clause,gpl-2",
    'license = "MIT OR Apache-2.0"': "apache-2,mit",
    'license = "Apache-2.0 OR MIT"': "apache-2,mit",
    'license = "Unlicense OR MIT"': "mit,unlicense",
    'license = "GPL-2.0 OR MIT"': "gpl-2,mit",
    'license = "ISC OR Apache-2.0"': "apache-2,isc",
    '{"license": "ISC"}': "isc",
    'license = "Zlib OR Apache-2.0 OR MIT"': "apache-2,mit,zlib",
    "SPDX-License-Identifier: CC-BY-NC-SA-4.0 AND ODbL-1.0 AND CC0-1.0": "cc-by-nc-sa,cc0,odbl",
    "SPDX-License-Identifier: LicenseRef-Own-Terms OR GPL-2.0 WITH Classpath-exception-2.0 OR "
    "EUPL-1.2": "eupl-1.2,gpl-2",
    "SPDX-License-Identifier: MIT\nBuilt with OpenSSL and zlib": "mit",
    'Licensed under the Apache License,\n * Version 2.0 (the "License")': "apache-2",
    "See https://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "under the terms of the GNU Lesser General Public License as published by the Free Software "
    "Foundation; either version 2.1 of the License": "lgpl-2.1",
    "Distributed under the GNU Affero GPL v3": "agpl-3",
    "Dual licensed: GPLv2 or the 3-clause BSD license": "bsd-3-clause,gpl-2",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    "Photo: CC BY 2.0": "cc-by",
    "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License": "cc-by-nc-nd",
    "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "Namensnennung - Nicht-kommerziell - Keine Bearbeitung": "cc-by-nc-nd",
    "licence Creative Commons Attribution - Pas d’Utilisation Commerciale": "cc-by-nc",
    "© 2020 Exemple. Tous droits réservés.": "all-rights-reserved",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "This tool is not licensed under the MIT License. All rights reserved.": "all-rights-reserved",
    "Mozilla Public License 2.0, which is compatible with the GNU GPL": "mpl-2",
    "It is not distributed under the terms of the Mozilla Public License 2.0.": "",
    "The fonts aren't licensed under the GPL, and the logo isn’t released under CC BY-SA.": "",
    "This file is not subject to the terms of the GNU Lesser General Public License.": "",
    "The book is not in the public domain.": "",
    "Er kam mit Lizenz und Pass. She took artistic license. Send a cc by mail.": "",
    "thunder the mit license2 and écc by nc": "",
}


def split_lowercase_tokens(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


@cache
def compiled(pattern: str) -> re.Pattern:
    return re.compile(f" (?:{pattern.lower().replace('()', '(?P<after>)')})(?= )")


def compute_expected_detections(text: str | None) -> list[tuple]:
    """Run every rule on the text and resolve overlapping detections by pairwise comparison."""
    padded_text = f" {' '.join(split_lowercase_tokens(text))} "
    candidates = []
    accepted = []
    for rule_index, (_, priority, pattern) in enumerate(RULES):
        for match in compiled(pattern).finditer(padded_text):
            span = match.start("after" if "()" in pattern else 0), match.end()
            start, stop = (padded_text.count(" ", 0, offset) for offset in span)
            candidates.append(
                (-priority, start - stop, rule_index, set(range(start, stop)))
            )
    detections = []
    for rank, _, rule_index, positions in sorted(candidates, key=lambda x: x[:3]):
        is_suppressed = any(
            positions <= x or (positions & x and other_rank < rank)
            for other_rank, x in accepted
        )
        if not is_suppressed:
            accepted.append((rank, positions))
        detections.append(
            (
                min(positions),
                len(positions),
                rule_index,
                *RULES[rule_index][:2],
                is_suppressed,
            )
        )
    return sorted(detections)


def compute_expected_metrics(text: str | None) -> dict:
    words = split_lowercase_tokens(text)
    base_matches = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos, ngram in enumerate(corpus.make_ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    base_labels = {label for _, label in base_matches}
    accepted = [
        (x[3], x[4]) for x in compute_expected_detections(text) if x[3] and not x[5]
    ]
    return {
        "n_words": len(words),
        "n_base": len(base_matches),
        "first_word": min((pos for pos, _ in base_matches), default=None),
        "last_word": max((pos for pos, _ in base_matches), default=None),
        "base_labels": ",".join(sorted(base_labels)),
        "labels": ",".join(sorted(base_labels | {label for label, _ in accepted})),
        "score": max((priority for _, priority in accepted), default=0) / 100,
    }


def assert_labels_match_reference(spark, data_dir: str) -> None:
    rows = corpus.read_rows(data_dir)
    expected = {
        x["doc_id"]: {"doc_id": x["doc_id"]} | compute_expected_metrics(x["text"])
        for x in rows
    }
    assert collect_by_id(queries.license_labels(spark, data_dir)) == expected


def test_metrics_match_reference_scan_without_prefilter(spark, corpus_dir):
    assert_labels_match_reference(spark, corpus_dir)


def test_base_phrases_are_counted_in_any_context(spark, tmp_path):
    texts = [*NOTICES, " ".join(NOTICES), "cc_by_nc CC\0BY\tNC cc by"]
    texts += ["nc", "under the MİT license"]
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    assert_labels_match_reference(spark, corpus.write_corpus(tmp_path, rows))


def test_labels_known_notices_without_shuffle(spark):
    scanned_df = licenses.scan_licenses(
        create_documents_df(spark, [make_document(1, text) for text in NOTICES])
    )
    assert {row.text: ",".join(row.licenses) for row in scanned_df.collect()} == NOTICES
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_spdx_expression_terms_do_not_suppress_each_other():
    names = """MIT ISC Zlib Unlicense Apache-2.0 BSD-2-Clause BSD-3-Clause GPL-2.0 GPL-3.0 LGPL-2.1
        LGPL-3.0 AGPL-3.0 MPL-2.0 EPL-2.0"""
    pairs = list(permutations(names.split(), 2))
    tags = pa.array(
        [f"SPDX-License-Identifier: {first} OR {second}" for first, second in pairs]
    )
    for pair, detections in zip(pairs, licenses.LicenseScanner().scan(tags)[1]):
        labels = {name.lower().removesuffix(".0") for name in pair}
        assert {x.label for x in detections if not x.is_suppressed} == labels


@pytest.mark.parametrize("form", ["// SPDX-License-Identifier: {}", 'license = "{}"'])
def test_detects_every_term_of_long_spdx_expression(form):
    rng = random.Random(0)
    terms = [rng.sample(SPDX_IDS, rng.randint(2, 8)) for _ in range(1000)]
    texts = [form.format(rng.choice([" OR ", " AND "]).join(ids)) for ids in terms]
    for ids, detections in zip(
        terms, licenses.LicenseScanner().scan(pa.array(texts))[1]
    ):
        assert {x.label for x in detections if not x.is_suppressed} == set(
            map(label_of, ids)
        ), ids


def test_huge_spdx_expression_avoids_catastrophic_backtracking():
    text = "zlib SPDX-License-Identifier: " + "LicenseRef-a-only OR " * 20_000 + "ISC"
    [detections] = licenses.LicenseScanner().scan(pa.array([text]))[1]
    assert [(x.label, x.first_word, x.n_words) for x in detections] == [
        ("isc", 80_004, 1)
    ]


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 50))
def test_keyword_prefilter_has_no_false_negatives(first, data):
    rule_indices = range(len(RULES))[first : first + 50]
    alphabet = st.sampled_from(" abcdefghijklmnopqrstuvwxyz0123456789áéêóúüż’")
    patterns = (RULES[rule_index].pattern.lower() for rule_index in rule_indices)
    texts = [
        data.draw(st.from_regex(x, fullmatch=True, alphabet=alphabet)) for x in patterns
    ]
    for rule_index, detections in zip(
        rule_indices, licenses.LicenseScanner().scan(pa.array(texts))[1]
    ):
        assert rule_index in [detection.rule for detection in detections], RULES[
            rule_index
        ]


def test_overlap_resolution_matches_brute_force():
    rng = random.Random(0)
    tokenized_notices = [split_lowercase_tokens(notice) for notice in NOTICES]
    texts = [
        " ".join(
            word
            for tokens in rng.choices(tokenized_notices, k=6)
            for word in tokens[rng.randrange(4) :]
        )
        for _ in range(100)
    ]
    assert licenses.LicenseScanner().scan(pa.array(texts))[1] == [
        compute_expected_detections(text) for text in texts
    ]


def test_ties_are_broken_by_rule_order():
    rules = [LicenseRule(label, 50, "own TERMS") for label in ("first", "second")]
    [detections] = licenses.LicenseScanner(rules).scan(pa.array(["Our own terms"]))[1]
    assert [(x.label, x.is_suppressed) for x in detections] == [
        ("first", False),
        ("second", True),
    ]


@pytest.mark.parametrize("pattern", ["no keyword", "(OPTIONAL )?word", "EITHER|or"])
def test_rejects_rule_without_required_keyword(pattern):
    with pytest.raises(ValueError, match="needs keywords"):
        licenses.LicenseScanner([LicenseRule("x", 50, pattern)])


def test_detects_notice_at_end_of_10mb_document(spark):
    docs = create_documents_df(spark, [make_document(1, "word " * 2**21 + "CC BY-NC")])
    [row] = licenses.scan_licenses(docs).drop("text").collect()
    assert (row.n_words, row.detections[0].first_word) == (2**21 + 3, 2**21)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = corpus.add_conflicting_columns(
        create_documents_df(spark, corpus.make_invalid_id_documents())
    )
    scanned_df = licenses.scan_licenses(docs.withColumn("Score", docs["text"]))
    assert collect_sorted_rows(scanned_df, "doc_id", "text") == collect_sorted_rows(
        docs, "doc_id", "text"
    )
    assert set(collect_sorted_rows(scanned_df, "score")) == {(0,)}
    corpus.assert_conflicting_columns_preserved(scanned_df, "n_words")
