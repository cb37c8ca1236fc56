"""Parse listing, delisting and split notices from fetched web pages.

Each page is parsed independently. ``(page_id, row_pos)`` identifies a notice and increases with
publication order. ``date_filter`` is an optional predicate on ``effective_date``, applied early to
avoid cleaning the text of notices that are filtered out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions import html
from barloom.functions.text import (
    HYPHEN_DATE_PATTERN,
    SLASH_DATE_PATTERN,
    parse_date,
    parse_ratio,
    remove_spaces,
    remove_substrings,
)
from barloom.session import repartition_small_input

NEW_LISTING = "new_listing"
DELISTING = "delisting"
ACTION_KINDS = ("split", "reverse_split")

# Boilerplate to strip from company names: "Co., Ltd." and the text of an interview link.
COMPANY_MARKER = "（株）"
INTERVIEW_LINK_TEXT = "代表者インタビュー"

# Split feed pagination: a crawl reads up to three pages and stops after one with under 20 records.
MAX_PAGES = 3
FULL_PAGE_RECORDS = 20

_ACTION_CELLS = 7


def parse_new_listings(
    pages: DataFrame, date_filter: Column | None = None
) -> DataFrame:
    """Parse new listings. After two header rows, each record spans two table rows."""
    rows = html.extract_table_cells("html", first_table_only=True)
    records = (
        _filter_by_kind(pages, NEW_LISTING)
        .select("page_id", rows.alias("cells"))
        .withColumn("next_cells", F.expr("slice(cells, 2, size(cells))"))
        .selectExpr(
            "page_id", "posexplode(arrays_zip(cells, next_cells)) AS (row_pos, pair)"
        )
        .select("page_id", "row_pos", "pair.*")
        .filter("row_pos >= 2 AND row_pos % 2 = 0 AND size(cells) >= 3")
    )
    # The first cell contains the listing date followed by the approval date.
    listing_date = F.substring_index(_cell_text(0), " ", 1)
    return _parse_record_dates(
        records, listing_date, [SLASH_DATE_PATTERN], date_filter
    ).select(
        "page_id",
        "row_pos",
        "effective_date",
        remove_substrings(_cell_text(1), [COMPANY_MARKER, INTERVIEW_LINK_TEXT]).alias(
            "name"
        ),
        _cell_text(2).alias("ticker"),
        html.spaced_text(F.get("next_cells", 0)).alias("market"),
    )


def parse_delistings(pages: DataFrame, date_filter: Column | None = None) -> DataFrame:
    """Parse delistings and their reasons."""
    records = _extract_records(
        _filter_by_kind(pages, DELISTING), min_cells=5, first_table_only=True
    )
    parsed = _parse_record_dates(
        records, _cell_text(0), [SLASH_DATE_PATTERN], date_filter
    )
    texts = F.col("texts")
    return parsed.withColumn("texts", F.transform("cells", html.spaced_text)).select(
        "page_id",
        "row_pos",
        "effective_date",
        remove_substrings(texts[1], [COMPANY_MARKER]).alias("name"),
        texts[2].alias("ticker"),
        texts[3].alias("market"),
        texts[4].alias("reason"),
    )


def parse_action_notices(
    pages: DataFrame, date_filter: Column | None = None
) -> DataFrame:
    """Parse the split and reverse split feeds. Invalid dates or ratios become null and the row is kept."""
    records = _extract_records(
        _filter_by_kind(pages, *ACTION_KINDS), _ACTION_CELLS, first_table_only=False
    )
    parsed = _parse_record_dates(
        records,
        html.joined_text(F.get("cells", 0)),
        [SLASH_DATE_PATTERN, HYPHEN_DATE_PATTERN],
        date_filter,
    )
    texts = F.col("texts")
    notices = parsed.withColumn("texts", F.transform("cells", html.joined_text)).select(
        "page_id",
        "row_pos",
        "kind",
        "effective_date",
        texts[1].alias("ticker"),
        texts[2].alias("name"),
        texts[3].alias("market"),
        remove_spaces(F.concat(texts[4], texts[5], texts[6])).alias("ratio_text"),
    )
    return notices.withColumn("ratio", parse_ratio("ratio_text"))


def count_action_records(pages: DataFrame) -> DataFrame:
    """Count the records on each split feed page as ``n_records``, which is 0 for a failed fetch."""
    rows = html.extract_table_cells(
        F.coalesce("html", F.lit("")), first_table_only=False
    )
    records = F.filter(
        rows, lambda cells, pos: (pos > 0) & (F.size(cells) >= _ACTION_CELLS)
    )
    return _filter_by_kind(pages, *ACTION_KINDS).select(
        "page_id",
        "crawl_id",
        "kind",
        "page_no",
        F.size(records).cast("bigint").alias("n_records"),
    )


def apply_paging_rule(page_counts: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Add ``kept``, true for pages reached by a crawl that stops at its first partial or missing page."""
    crawl_keys = ["crawl_id", "kind"]
    page_no = F.col("page_no")
    full_pages = (
        page_counts.filter(
            page_no.between(1, max_pages) & (F.col("n_records") >= FULL_PAGE_RECORDS)
        )
        .groupBy(crawl_keys)
        .agg(F.collect_set(page_no).alias("full_pages"))  # Bounded by max_pages
    )
    n_full_before = F.array_size(
        F.filter("full_pages", lambda full_page_no: full_page_no < page_no)
    )
    is_kept = page_no.between(1, max_pages) & (
        F.coalesce(n_full_before, F.lit(0)) + 1 == page_no
    )
    return page_counts.join(full_pages, crawl_keys, "left").select(
        *page_counts.columns, is_kept.alias("kept")
    )


def _filter_by_kind(pages: DataFrame, *kinds: str) -> DataFrame:
    return repartition_small_input(pages.filter(F.col("kind").isin(*kinds)), "page_id")


def _extract_records(
    pages: DataFrame, min_cells: int, first_table_only: bool
) -> DataFrame:
    """Extract the ``cells`` of each non-header table row with at least ``min_cells`` cells."""
    rows = F.posexplode(html.extract_table_cells("html", first_table_only)).alias(
        "row_pos", "cells"
    )
    is_record = f"row_pos > 0 AND size(cells) >= {min_cells}"
    return pages.select("page_id", "kind", rows).filter(is_record)


def _parse_record_dates(
    records: DataFrame,
    date_text: Column,
    date_patterns: list[str],
    date_filter: Column | None,
) -> DataFrame:
    parsed = records.withColumn("date_text", date_text).withColumn(
        "effective_date", parse_date("date_text", *date_patterns)
    )
    return parsed if date_filter is None else parsed.filter(date_filter)


def _cell_text(index: int) -> Column:
    return html.spaced_text(F.get("cells", index))
