"""Licence detection with ordered signature rules.

Each text is normalized to words separated by single spaces, with ASCII letters lowercased. A word
is a run of a-z, digits and non-ASCII characters. A rule's regex only runs on texts that contain all
of its keywords, so most texts skip regex matching entirely.

Overlaps are then resolved by priority, length and rule order. A detection is suppressed if it is
contained in an unsuppressed detection or overlaps one with a higher priority. So "CC BY-NC-SA" is
not also reported as "CC BY", and "not licensed under the GPL" yields no licence. Each term of an
expression such as "MIT OR Zlib" is a separate detection, regardless of the number of terms.

A null text has zero words. Rows are scanned independently with no shuffle, so duplicates are
preserved and empty input produces empty output. Output columns overwrite existing columns of the
same name. Each text is scanned in full, in linear time and with roughly 20x its size in memory.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import with_arrow_columns
from barloom.llm.license_rules import RULES, LicenseRule
from barloom.llm.words import utf8_bytes

_KEYWORD_REGEX = re.compile(r"[0-9]*[A-Z][A-Z0-9]*")
_DETECTIONS_SCHEMA = (
    "detections ARRAY<STRUCT<first_word LONG, n_words LONG, rule INT, label STRING, priority INT, "
    "is_suppressed BOOLEAN>>"
)


class Detection(NamedTuple):
    """A span of words matched by a rule. ``rule`` is the index into the rule list."""

    first_word: int
    n_words: int
    rule: int
    label: str | None
    priority: int
    is_suppressed: bool = False


class LicenseScanner:
    """Rule matcher with a keyword prefilter. Each task compiles only the patterns it runs."""

    def __init__(self, rules: Sequence[LicenseRule] = RULES) -> None:
        self.rules = tuple(rules)
        self.patterns = [_build_rule_pattern(rule) for rule in rules]
        rule_keywords = [extract_keywords(rule) for rule in rules]
        keywords = sorted(set().union(*rule_keywords))
        self.keywords = pa.array(keywords, pa.large_binary())
        self.needs = [
            [keywords.index(word) for word in required] for required in rule_keywords
        ]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[Detection]]]:
        """Return each text's word count and its overlap-resolved detections, sorted by position."""
        words = _tokenize_lowercase(texts)
        detections = [[] for _ in range(len(texts))]
        for text_idx, rule_ids in self._open_gates(words):
            normalized_text = pc.binary_join(
                words[text_idx : text_idx + 1], pa.scalar(b" ", pa.large_binary())
            )
            detections[text_idx] = resolve_overlaps(
                self._match(b" %b " % normalized_text[0].as_py(), rule_ids)
            )
        return pc.list_value_length(words).to_numpy(), detections

    def _open_gates(self, words: pa.LargeListArray) -> Iterator[tuple[int, list[int]]]:
        """Yield (text index, rule indices) for each text containing all keywords of some rule."""
        keyword_ids = pc.index_in(words.values, self.keywords).fill_null(-1).to_numpy()
        positions = np.flatnonzero(keyword_ids >= 0)
        has_keyword = np.zeros((len(self.keywords), len(words)), bool)
        has_keyword[
            keyword_ids[positions],
            np.searchsorted(words.offsets, positions, "right") - 1,
        ] = True
        is_candidate = np.array(
            [has_keyword[required].all(axis=0) for required in self.needs]
        )
        for text_idx in np.flatnonzero(is_candidate.any(axis=0)).tolist():
            yield text_idx, np.flatnonzero(is_candidate[:, text_idx]).tolist()

    def _match(self, text: bytes, rule_ids: list[int]) -> list[Detection]:
        matches = [
            (rule_id, match)
            for rule_id in rule_ids
            for match in re.finditer(self.patterns[rule_id], text)
        ]
        if not matches:
            return []
        space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
        spans = np.searchsorted(
            space_offsets, [(x.start("start"), x.end()) for _, x in matches]
        ).tolist()
        return [
            Detection(
                start,
                stop - start,
                rule_id,
                self.rules[rule_id].label,
                self.rules[rule_id].priority,
            )
            for (rule_id, _), (start, stop) in zip(matches, spans)
        ]


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Scan ``text`` and add ``n_words`` and ``detections``, including suppressed detections.

    ``licenses`` holds the sorted labels of the unsuppressed, labelled detections. ``score`` is
    their highest priority divided by 100, or 0 if there are none.
    """
    scanned_df = with_arrow_columns(
        docs, "text", LicenseScanner(rules).scan, f"n_words LONG, {_DETECTIONS_SCHEMA}"
    )
    active_detections = F.filter(
        "detections", lambda x: ~x["is_suppressed"] & x["label"].isNotNull()
    )
    score = F.nvl(F.array_max(active_detections["priority"]), F.lit(0)) / 100
    return scanned_df.withColumns(
        {"licenses": distinct_labels(active_detections), "score": score}
    )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels from an array of detections."""
    return F.sort_array(F.array_distinct(detections["label"]))


def extract_keywords(rule: LicenseRule) -> set[str]:
    """Return the pattern's uppercase words, lowercased. Matches must contain each as a whole word."""
    pattern, n_groups = rule.pattern, 1
    while n_groups:
        pattern, n_groups = re.subn(r"\([^()]*\)", "", pattern)
    keywords = _KEYWORD_REGEX.findall(rule.pattern)
    if not keywords or "|" in pattern or _KEYWORD_REGEX.findall(pattern) != keywords:
        raise ValueError(
            f"A rule needs keywords, and none in a group or a choice: {rule.pattern}"
        )
    return {keyword.lower() for keyword in keywords}


def resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Flag detections suppressed by an overlap and return all detections sorted by position."""
    if len(detections) < 2:
        return detections
    # Per word, track the highest priority and end position of unsuppressed detections covering it.
    max_priority, max_end = np.zeros(
        (2, max(x.first_word + x.n_words for x in detections)), np.int64
    )
    resolved = []
    for detection in sorted(
        detections, key=lambda x: (-x.priority, -x.n_words, x.rule, x.first_word)
    ):
        span = slice(detection.first_word, detection.first_word + detection.n_words)
        is_suppressed = bool(
            max_end[span.start] >= span.stop
            or max_priority[span].max() > detection.priority
        )
        if not is_suppressed:
            max_priority[span] = np.maximum(max_priority[span], detection.priority)
            max_end[span] = np.maximum(max_end[span], span.stop)
        resolved.append(detection._replace(is_suppressed=is_suppressed))
    return sorted(resolved)


def _build_rule_pattern(rule: LicenseRule) -> bytes:
    """Build the rule's whole-word regex, with an empty ``start`` group after any context."""
    context, _, body = f" {rule.pattern.lower()}(?= )".rpartition("()")
    return f"{context}(?P<start>){body}".encode()


def _tokenize_lowercase(texts: pa.Array) -> pa.LargeListArray:
    """Split each text into UTF-8 encoded words, lowercasing ASCII letters only."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    in_word = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(np.flatnonzero(is_word_start), offsets), words
    )
