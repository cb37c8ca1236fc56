"""Document-level and host-level quality filters.

Two base rules reject a document outright: too few words and too much repetition. Two soft rules,
high symbol ratio and high duplicate line ratio, only count towards the host's failure rate, because
a single table or listing is harmless but a site full of them is not. Each host's failure rate is
shrunk towards a beta prior fitted on all hosts, so a small host is not rejected for one bad page.

A null text has zero words and fails. Documents with a null host are filtered by the base rules
only. Duplicate rows are each counted and get the same result. Output columns overwrite existing
columns of the same name. Empty input produces empty output. Each text is processed in full by a
single task, using memory proportional to its length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import concat_ranges, with_arrow_columns
from barloom.llm.tables import (
    columns_except,
    salt_column,
    salted_totals,
    save_step,
    unique_column_name,
)
from barloom.llm.words import Ragged, split_lines, split_words

METRICS_SCHEMA = (
    "n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG, "
    "n_lines LONG"
)
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Per-document thresholds, the maximum smoothed failure rate per host, and the (min, max)
    strength of the prior, expressed as an equivalent number of documents."""

    min_words: int = 50
    max_repeat_pct: int = 50
    max_symbol_pct: int = 10
    max_dup_line_pct: int = 30
    max_host_rate: float = 0.5
    prior_strength: tuple[float, float] = (2.0, 1000.0)


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.`` or ``m.``, or null if missing."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def apply_document_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add the ``METRICS_SCHEMA`` columns, ``base_failed`` and ``rule_failed`` (any of the 4 rules).

    ``n_lines`` counts lines with at least one word, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts words in any trigram that is repeated within the text.
    """
    base_failed = (F.col("n_words") < thresholds.min_words) | _exceeds_pct(
        "n_repeat_words", thresholds.max_repeat_pct, "n_words"
    )
    soft_failed = _exceeds_pct(
        "n_symbols", thresholds.max_symbol_pct, "word_chars"
    ) | _exceeds_pct("n_dup_lines", thresholds.max_dup_line_pct, "n_lines")
    return with_arrow_columns(docs, "text", measure_texts, METRICS_SCHEMA).withColumns(
        {"base_failed": base_failed, "rule_failed": base_failed | soft_failed}
    )


def apply_host_rules(
    flagged_df: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``host_rate``, ``host_rejected`` and ``kept`` to the output of ``apply_document_rules``.

    ``flagged_df`` is read twice. The aggregation and the join are salted to avoid skew on large
    hosts.
    """
    salt = salt_column(flagged_df, "doc_id", "word_chars")
    failures_df = flagged_df.filter(F.col(host_col).isNotNull()).select(
        F.col(host_col).alias("host"),
        salt.alias("salt"),
        F.col("rule_failed").cast("long"),
    )
    host_counts_df = save_step(
        salted_totals(
            failures_df,
            "host",
            n_docs=(F.sum, F.lit(1)),
            n_failed=(F.sum, "rule_failed"),
        )
    )
    alpha, beta = fit_beta_prior(host_counts_df.drop("salt").distinct(), thresholds)
    smoothed_rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)

    stats_col = unique_column_name(flagged_df, "verdict")
    host_stats_df = host_counts_df.select(
        F.struct("host", "salt", smoothed_rate.alias("rate")).alias(stats_col)
    )
    host_stats = F.col(stats_col)
    is_rejected = F.coalesce(
        host_stats["rate"] > thresholds.max_host_rate, F.lit(False)
    )
    join_condition = (F.col(host_col) == host_stats["host"]) & (
        salt == host_stats["salt"]
    )
    return flagged_df.join(host_stats_df, join_condition, "left").select(
        *columns_except(flagged_df, "host_rate", "host_rejected", "kept"),
        host_stats["rate"].alias("host_rate"),
        is_rejected.alias("host_rejected"),
        (~F.col("base_failed") & ~is_rejected).alias("kept"),
    )


def drop_rejected(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass the base and host rules, unchanged.

    Metrics are computed once per text. The intermediate result stores the full row and its flags
    for documents that pass the base rules, and only the flags for the rest.
    """
    row_struct = F.struct(*columns_except(docs)).alias("document")
    packed_df = docs.select("doc_id", "text", F.col(host_col).alias("host"), row_struct)
    candidate_doc = F.when(~F.col("base_failed"), F.col("document")).alias("document")
    flagged_df = apply_document_rules(packed_df, thresholds).select(
        "doc_id", "host", "word_chars", "base_failed", "rule_failed", candidate_doc
    )
    return (
        apply_host_rules(save_step(flagged_df), "host", thresholds)
        .filter("kept")
        .select("document.*")
    )


def fit_beta_prior(
    host_counts_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> tuple[float, float]:
    """Fit a beta prior (alpha, beta) to true host failure rates from ``n_docs`` and ``n_failed``.

    Uses the method of moments with all hosts weighted equally, so that a very large host cannot
    dominate the prior. Variance due to sampling noise is subtracted first.
    """
    failure_rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, sampling_noise = host_counts_df.agg(
        F.avg(failure_rate), F.var_samp(failure_rate), F.avg(1 / F.col("n_docs"))
    ).first()
    # Round for determinism: floating-point sums vary slightly with row order.
    mean = round(mean or 0.0, 10)
    min_strength, strength = thresholds.prior_strength
    if variance and sampling_noise < 1 and 0 < mean < 1:
        correlation = round(
            (variance / (mean * (1 - mean)) - sampling_noise) / (1 - sampling_noise), 10
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return mean * strength, (1 - mean) * strength


def measure_texts(texts: pa.Array) -> list[np.ndarray]:
    """Compute the quality metrics for a batch of texts, one array per ``METRICS_SCHEMA`` column."""
    words, vocabulary = split_words(texts)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    symbol_counts = sum(
        pc.count_substring(vocabulary, symbol).to_numpy() for symbol in _SYMBOLS
    )
    lines, _ = split_lines(texts)
    return [
        words.lengths(),
        words.sums(word_lengths[words.values]),
        words.sums(symbol_counts[words.values]),
        lines.lengths() - lines.distinct().lengths(),
        words.sums(_repeated_window_mask(words)),
        lines.lengths(),
    ]


def _repeated_window_mask(words: Ragged) -> np.ndarray:
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.lengths() - _REPEAT_WINDOW + 1, 0)
    )
    # Dictionary-encode prefixes one word at a time to compare windows exactly, without hashing.
    window_ids = words.owners()[starts]
    for offset in range(_REPEAT_WINDOW):
        prefix_keys = pa.array(window_ids << 32 | words.values[starts + offset])
        window_ids = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(words.values), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask


def _exceeds_pct(count_col: str, max_pct: int, total_col: str) -> Column:
    return 100 * F.col(count_col) > max_pct * F.col(total_col)
