"""Audit how many documents each filter removes under every possible filter order.

Whether a document fails a filter does not depend on the order, so documents are aggregated once by
the set of filters they fail, and the results for all orders are derived from those counts.

Null text and null ``part`` values are treated as empty strings. Every row is counted, including
duplicates. Among identical texts, all rows with the smallest id pass filter E, as do rows with a
null id. A document is good, or toxic, if any of its labels marks it as such. Empty input returns no
rows, extra columns are ignored, and texts are never truncated.
"""

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.tables import save_step, with_group_totals
from barloom.llm.term_matrix import build_matrix, row_totals

MIN_WORDS = 100
MIN_DISTINCT_PCT = 80
MAX_CAPITALS_PCT = 10
SYMBOL_PATTERN = "[#$%&*|]"
# Seven filters already have 5,040 permutations.
MAX_FILTERS = 7


def audit_filters(
    docs: DataFrame, labels: DataFrame, group_column: str = "lang"
) -> DataFrame:
    """Audit the five filters of :func:`flag_documents` for each value of ``group_column``."""
    filters = {letter: F.col(f"fails_{letter.lower()}") for letter in "ABCDE"}
    return audit_filter_orders(flag_documents(docs, group_column), filters, labels)


def flag_documents(docs: DataFrame, group_column: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``part``, five flags and ``n_docs`` per distinct id, part and text.

    ``fails_a`` flags short documents and ``fails_b`` a low ratio of distinct words, both computed
    from the document-term matrix. ``fails_c`` flags too many capitals, ``fails_d`` any symbol, and
    ``fails_e`` an exact duplicate (by SHA-256) of a document with a smaller id in any part.
    """
    text = F.nvl("text", F.lit(""))
    n_capitals = F.regexp_count(text, F.lit("[A-Z]"))
    n_chars = F.length(text)
    doc_columns = [
        "doc_id",
        F.nvl(F.col(group_column).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * n_capitals.cast("long") > MAX_CAPITALS_PCT * n_chars.cast("long")).alias(
            "fails_c"
        ),
        text.rlike(SYMBOL_PATTERN).alias("fails_d"),
    ]
    flags = row_totals(build_matrix(docs, doc_columns).shards).selectExpr(
        "doc_id",
        "part",
        "digest",
        f"n_words < {MIN_WORDS} AS fails_a",
        f"100 * n_distinct < {MIN_DISTINCT_PCT} * n_words AS fails_b",
        "fails_c",
        "fails_d",
    )
    flag_counts = save_step(
        flags.groupBy(flags.columns).agg(F.count("*").alias("n_docs"))
    )
    with_first_id = with_group_totals(
        flag_counts, "digest", "doc_id", first_id=(F.min, "doc_id")
    )
    return with_first_id.selectExpr(
        "* EXCEPT (digest, first_id)", "nvl(doc_id > first_id, false) AS fails_e"
    )


def audit_filter_orders(
    flagged: DataFrame, filters: Mapping[str, Column], labels: DataFrame
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step`` for filters keyed by one letter.

    Each row of ``flagged`` represents ``n_docs`` documents. A filter's column is true on failure,
    and null counts as a pass. ``removed`` counts the documents dropped at the step, including
    ``good_lost`` and ``toxic_lost``, and ``kept`` counts those remaining. ``redundant`` counts
    failing documents that an earlier step already removed, and ``unique_fails`` those that fail
    only this filter. ``shapley`` is the filter's total ``removed`` across all orders, which equals
    its Shapley value times the number of orders.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(f"Give 1 to {MAX_FILTERS} filters, each named by one letter")
    orders = F.split(F.lit(" ".join(map("".join, permutations(filters)))), " ")
    failed_steps = F.transform(
        "failures", lambda letter: F.instr("filter_order", letter)
    )
    steps = (
        _count_by_failures(flagged, filters, labels)
        .withColumn("filter_order", F.explode(orders))
        .withColumn("last_step", F.array_min(failed_steps))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("filter", F.substring("filter_order", "step", 1))
        .withColumn("fails", F.array_contains("failures", F.col("filter")))
    )
    metrics = {
        "kept": ("n_docs", "nvl(last_step > step, true)"),
        "removed": ("n_docs", "last_step = step"),
        "redundant": ("n_docs", "fails AND last_step < step"),
        "unique_fails": ("n_docs", "fails AND size(failures) = 1"),
        "good_lost": ("n_good", "last_step = step"),
        "toxic_lost": ("n_toxic", "last_step = step"),
    }
    audit = steps.groupBy("part", "filter_order", "step", "filter").agg(
        *(
            F.expr(f"sum(if({condition}, {column}, 0)) AS {name}")
            for name, (column, condition) in metrics.items()
        )
    )
    shapley = (
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
    )
    return audit.select("part", "filter_order", "step", *metrics, shapley, "filter")


def _count_by_failures(
    flagged: DataFrame, filters: Mapping[str, Column], labels: DataFrame
) -> DataFrame:
    """Count total, good and toxic documents per ``part`` and set of ``failures``."""
    failures = F.array_compact(
        F.array(*(F.when(fails, name) for name, fails in filters.items()))
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 1) AS is_good"),
        F.expr("bool_or(toxic = 1) AS is_toxic"),
    )
    # Aggregate before the join to avoid skew from null or duplicate ids.
    grouped = flagged.groupBy("doc_id", "part", failures.alias("failures"))
    labelled = grouped.agg(F.sum("n_docs").alias("n_docs")).join(
        doc_labels, "doc_id", "left"
    )
    return labelled.groupBy("part", "failures").agg(
        F.sum("n_docs").alias("n_docs"),
        F.expr("sum(if(is_good, n_docs, 0)) AS n_good"),
        F.expr("sum(if(is_toxic, n_docs, 0)) AS n_toxic"),
    )
