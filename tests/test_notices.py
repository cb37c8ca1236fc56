"""Tests for parsing notices from HTML pages. All pages here are synthetic."""

from barloom import schemas
from barloom.operators import listings, notices
from tests.odd_tables import (
    GROWTH,
    TODAY,
    make_delisting_page,
    make_html_table,
    make_listing_page,
    make_page,
    make_split_page,
)
from tests.support import day, create_df, collect_sorted_rows


def test_parser_ignores_markup_resembling_table_cells(spark):
    html = f"""<!-- <table><tr><td>old</td></tr></table> -->
        <TABLE summary="a > b"><tr><th>header</th></tr><track>
        <tr><td title='1 > 0'>{TODAY}</td ><td>A&#38;B&#x3000;&yen;<br/> 1 < 2 &amp;amp;</td>
            <!-- <td>gone</td> --><td><b>01</b>23</td><td></td><td>R&D</td></TR></TABLE>"""
    pages_df = create_df(spark, [make_page(1, "delisting", html)], schemas.NOTICE_PAGES)
    expected = (1, 1, day(0), "A&B ¥ 1 < 2 &amp;", "0123", "", "R&D")
    assert collect_sorted_rows(notices.parse_delistings(pages_df)) == [expected]


def test_large_page_is_parsed_without_truncation(spark):
    long_name = " <i>x</i>" * 30_000
    rows = [[TODAY, str(number), "name", "", "1", ":", "2"] for number in range(5_000)]
    html = make_html_table(*rows, [TODAY, "last", long_name, "", "1", ":", "4"])
    notices_df = notices.parse_action_notices(
        create_df(spark, [make_page(1, "split", html)], schemas.NOTICE_PAGES)
    )
    records = collect_sorted_rows(notices_df, "row_pos", "ticker", "name", "ratio")
    assert len(records) == 5_001
    assert records[-1] == (5_001, "last", "x" * 30_000, 0.25)


def test_pagination_stops_after_first_partial_page(spark):
    page_sizes_by_crawl = {1: (20, 20, 20, 20), 2: (20, 7, 20), 3: (20, 0, 20)}
    record = (TODAY, "0123", "1", "2")
    pages = [
        make_split_page(
            10 * crawl_id + page_no,
            *[record] * size,
            crawl_id=crawl_id,
            page_no=page_no,
        )
        for crawl_id, sizes in page_sizes_by_crawl.items()
        for page_no, size in enumerate(sizes, 1)
    ]
    page_counts_df = notices.count_action_records(
        create_df(spark, pages, schemas.NOTICE_PAGES)
    )
    crawl_totals_df = (
        notices.apply_paging_rule(page_counts_df)
        .filter("kept")
        .groupBy("crawl_id")
        .sum("n_records")
    )
    assert collect_sorted_rows(crawl_totals_df) == [(1, 60), (2, 27), (3, 20)]


def test_listings_are_applied_before_delistings(spark):
    master_df = create_df(
        spark,
        [(day(-9), ticker, "old", None, "x", "y") for ticker in "AB"],
        schemas.MASTER,
    )
    pages = [
        make_listing_page(
            1, *[(TODAY, ticker, "new") for ticker in "BCD"], ("2025/3/29", "E", "new")
        ),
        make_delisting_page(2, *[(TODAY, ticker) for ticker in "ADZ"]),
    ]
    events_df = listings.listing_events(
        create_df(spark, pages, schemas.NOTICE_PAGES), day(0), day(0)
    )
    expected = [
        (day(-9), "B", "old", None, "x", "y"),
        (day(0), "C", "new", GROWTH, None, None),
    ]
    assert collect_sorted_rows(listings.apply_events(master_df, events_df)) == expected
    updated_master_df = create_df(spark, expected, schemas.MASTER)
    assert (
        collect_sorted_rows(listings.apply_events(updated_master_df, events_df))
        == expected
    )
