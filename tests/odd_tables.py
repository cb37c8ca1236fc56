"""Small input tables that cover edge cases.

All data here, including the malformed pages and documents, is synthetic.
"""

import datetime
import json
import math

import numpy as np

from tests.support import NAN, make_bar, make_batch, day, generate_random_walk

PRIME = "プライム"
STANDARD = "スタンダード"
GROWTH = "グロース"
EXCHANGE_HEADER = (
    "\ufeff日付,コード,銘柄名,市場・商品区分,33業種コード,33業種区分,"
    "17業種コード,17業種区分,規模コード,規模区分"
)
TODAY = "2025/03/28"
HEADER_ROW = "<tr><th>見出し</th></tr>"


def make_html_table(*rows: list[str], n_headers: int = 1) -> str:
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<table>{HEADER_ROW * n_headers}{body}</table>"


def make_page(
    page_id: int, kind: str, html: str | None, page_no: int = 1, crawl_id: int = 0
) -> tuple:
    return (page_id, crawl_id or page_id, kind, page_no, day(0), html)


def make_listing_page(page_id: int, *records: tuple[str, str, str]) -> tuple:
    """Build a new-listing page from (date, ticker, name) records."""
    rows = [
        row
        for date, ticker, name in records
        for row in ([f"{date}<br>\n（2025/1/6）", name, ticker], [GROWTH, "100"])
    ]
    return make_page(page_id, "new_listing", make_html_table(*rows, n_headers=2))


def make_delisting_page(page_id: int, *records: tuple[str, str]) -> tuple:
    """Build a delisting page from (date, ticker) records."""
    rows = [[date, "名前（株）", ticker, PRIME, "合併"] for date, ticker in records]
    return make_page(page_id, "delisting", make_html_table(*rows))


def make_split_page(
    page_id: int, *records: tuple, kind: str = "split", **page_kwargs
) -> tuple:
    """Build a stock split page from (date, ticker, old shares, new shares) records."""
    rows = [
        [date, ticker, "名前", PRIME, old, ":", new]
        for date, ticker, old, new in records
    ]
    return make_page(page_id, kind, make_html_table(*rows), **page_kwargs)


def make_vendor_quotes(*bars: dict) -> list[dict]:
    """Convert bars to vendor quotes, adding the ".T" suffix to every other symbol."""
    return [
        row | {"quote_id": 7 * index - 20, "symbol": row["ticker"] + ".T" * (index % 2)}
        for index, row in enumerate(bars)
    ]


def make_request(request_id: int, symbols: list, **settings) -> dict:
    submitted_at = datetime.datetime(2025, 3, 27, 9)
    return {
        "request_id": request_id,
        "submitted_at": submitted_at,
        "symbols": symbols,
    } | settings


def _make_price_history() -> list[dict]:
    dirty_bars = generate_random_walk("0123", 260, seed=1)
    for index, overrides in {
        0: {"close": None},
        1: {"close": NAN},
        70: {"close": 0.0},
        140: {"volume": NAN},
        150: {"close": 9999.0},
        160: {"high": 1.0, "adj_close": None},
        170: {"open": 0.0},
        **dict.fromkeys(range(200, 208), {"close": 1000.0}),
    }.items():
        dirty_bars[index] |= overrides
    del dirty_bars[100:103]
    return [
        *dirty_bars,
        *generate_random_walk("130A", 130, seed=2),
        *generate_random_walk("2061", 61, seed=3),
        *generate_random_walk("2062", 62, seed=4),
        *generate_random_walk("2063", 63, seed=5),
        *[make_bar("FLAT", offset, 50.0) for offset in range(-90, -10)],
        *[make_bar("VOID", offset, None, volume=None) for offset in range(-25, -20)],
        *[
            make_bar("7001", offset, close)
            for offset, close in [(-40, 400), (-30, 200), (-20, 100), (0, 9)]
        ],
        make_bar("7002", -18, -5.0),
        make_bar("", -18, 1.0),
    ]


def _make_raw_prices() -> list[dict]:
    mixed_mode_batch = make_batch("MIX", 9, "incr", (-3, 5), (-2, 6))
    mixed_mode_batch[1]["load_mode"] = "full"
    dirty_batch = make_batch(
        "0123",
        3,
        "incr",
        (-15, None),
        (-17, 10),
        (-16, 20),
        (-14, NAN),
        (-16, 21),
        (-60, 0),
    )
    return [
        *dirty_batch,
        *dirty_batch[1:3] * 3,
        *make_batch("0123", 2, "incr", (-17, 99), (-18, None)),
        *make_batch("0123", 70, "incr", (-19, None)),
        *make_batch("7001", 4, "incr", (-1, 1)),
        *make_batch("7001", 5, "full", (-30, 201), (-29, 202)),
        *make_batch("7001", 6, "FULL", (-29, 203), (-28, 204)),
        *make_batch("7002", -4, "", (-18, -5)),
        *make_batch("MIX", 8, "incr", (-9, 4)),
        *mixed_mode_batch,
        *make_batch("", 1, "full", (-2, 2)),
    ]


def _make_scored_bars() -> list[dict]:
    scores = np.random.default_rng(6).choice(
        [0.1, 0.45, 0.5, 0.55, 0.9, 1.5, NAN, None], 500
    )
    noisy_bars = [
        row | {"prediction": p}
        for row, p in zip(generate_random_walk("0123", 500, seed=7), scores)
    ]
    for index, overrides in {
        5: {"open": 0.0},
        9: {"close": NAN},
        20: {"open": None},
    }.items():
        noisy_bars[index] |= overrides
    high_price_cases = [(5e5, 1), (2e6, 0), (2e6, 1), (9e5, 0), (9.5e5, 1), (3e6, 1)]
    return [
        *noisy_bars,
        *[
            row | {"prediction": 0.8}
            for row in generate_random_walk("LONG", 30, seed=8, last_day=-100)
        ],
        *[
            row | {"prediction": 0.5}
            for row in generate_random_walk("IDLE", 10, seed=9)
        ],
        *[
            make_bar("DEAR", offset, close, prediction=p)
            for offset, (close, p) in enumerate(high_price_cases)
        ],
        *[
            make_bar("MOON", offset, close, open=1, prediction=1)
            for offset, close in enumerate([1, 900])
        ],
        make_bar("ONCE", -3, 10.0, prediction=0.9),
        make_bar("VOID", -3, None, prediction=0.9),
    ]


def _make_notice_pages() -> list[tuple]:
    full_page = [("2024/1/5", f"9{number:03d}", "1", "2") for number in range(20)]
    messy_listing = (
        f'<TABLE class="x">{HEADER_ROW}<tr><td>a</td><td>b</td><td>c</td></tr>'
        "<TR><TD>\n2025/3/28\u3000（未定）</TD><td>（株）\u3000A&amp;B&nbsp; <b>&quot;C&quot;</b>\n"
        "<a href='/v'>代表者インタビュー</a></td><td> 8005 </td></TR><tr><th>x</th></tr>"
        "<tr><td>note</td></tr><tr><td>2025/03/28</td><td>shifted</td><td>8006</td></tr>"
        f"<tr><td>{TODAY}</td><td></td><td>8007</td></tr></TABLE>"
    )
    messy_split = [
        " 2025-3-28 ",
        "130A",
        "A <b> &amp;lt; </b>&nbsp;B\u3000C",
        "",
        "１ ０",
        "：",
        "1",
    ]
    return [
        make_listing_page(
            1,
            (TODAY, "8001", "first"),
            (TODAY, "0123", "known"),
            (TODAY, "8002", "gone"),
        ),
        make_listing_page(
            2,
            (TODAY, "8001", "second"),
            ("2025/3/29", "8003", "x"),
            ("2025/2/30", "8", ""),
        ),
        make_listing_page(
            3, ("2025/3/20", "2061", "again"), ("2025/3/13", "8001", "earlier")
        ),
        make_listing_page(
            4, ("2025/3/12", "8004", "brief"), ("2025/3/11", "8008", "too early")
        ),
        make_page(
            5,
            "new_listing",
            messy_listing + make_html_table([TODAY, "other table", "8009"]),
        ),
        make_delisting_page(
            6, (TODAY, "8002"), (TODAY, "7002"), (TODAY, "none"), ("2025-03-28", "130A")
        ),
        make_delisting_page(
            7, ("2025/3/14", "2061"), ("2025/3/15", "8004"), (TODAY + " 予定", "0123")
        ),
        make_page(
            8,
            "delisting",
            make_html_table([TODAY, "short", "2062"], [TODAY, "", "", "", "", "extra"]),
        ),
        make_split_page(
            9,
            (TODAY, "0123", "1", "3"),
            (TODAY, "7001", "1", "2"),
            (TODAY, "none", "1", "2"),
        ),
        make_split_page(
            10,
            (TODAY, "0123", "1", "2"),
            (TODAY, "0123", "0", "1"),
            (TODAY, "2062", "1", "0"),
        ),
        make_split_page(
            11,
            (TODAY, "0123", "1.5", "1"),
            ("未定", "0123", "2", "1"),
            kind="reverse_split",
        ),
        make_split_page(
            12, ("2025/2/26", "7001", "1", "2"), ("2024/12/2", "130A", "1", "3")
        ),
        make_page(
            13,
            "split",
            make_html_table(["note"]) + make_html_table(messy_split, n_headers=0),
        ),
        *[
            make_split_page(20 + page_no, *full_page, crawl_id=20, page_no=page_no)
            for page_no in (1, 2, 3, 4)
        ],
        *[
            make_split_page(
                30 + page_no,
                *full_page[: 27 - 7 * page_no],
                crawl_id=30,
                page_no=page_no,
            )
            for page_no in (1, 2, 3)
        ],
        *[
            make_split_page(40 + page_no, *full_page, crawl_id=40, page_no=page_no)
            for page_no in (0, 2, 3)
        ],
        *[
            make_page(50 + n, "split", html)
            for n, html in enumerate([None, "", "<p>none</p>"])
        ],
        make_page(60, "new_listing", None),
        make_page(61, "Split", make_html_table([TODAY, "2063", "", "", "1", ":", "9"])),
    ]


def _make_action_rows() -> list[tuple]:
    ratios = ["1:2", "１\u3000：\u3000４", "2.5 : 1"]
    ratios += ["1:0", "0:1", "1:", "-1:2", "1:2:3", "1:.5", "1:2\n", None]
    dates = [
        "2025/02/30",
        " 2025/1/6",
        "2025/1-6",
        "２０２５/1/6",
        "2025/1/6\n",
        "20250106",
        "",
        None,
    ]
    notices = [
        *[("0123", "2024/12/2", "split", ratio) for ratio in ratios],
        *[("0123", date, "split", "1:2") for date in dates],
        ("0123", "2024-12-02", "reverse_split", "10:1"),
        ("0123", "2025/3/29", "split", "1:5"),
        ("7001", "2025/2/26", "split", "1:2"),
        ("7001", TODAY, "split", "1:10"),
        ("130A", "2024/12/2", "split", "1:2"),
        *[
            ("130A", f"{day(-150 + 3 * n):%Y/%m/%d}", "reverse_split", "1.1:1")
            for n in range(40)
        ],
    ]
    return [
        (row_id, ticker, date, None, None, kind, ratio)
        for row_id, (ticker, date, kind, ratio) in enumerate(notices)
    ]


def _make_watermark_files() -> list[tuple]:
    watermarks = {
        "0123.T": "2025-03-10",
        "130A": "2025-03-27",
        "2061.T": "2025-03-26",
        "2062": None,
    }
    older_watermarks = {"0123": "2025-03-01", "2063": "2025-3-10", "FLAT": "2025-02-30"}
    older_watermarks["old.x.y"] = "2020-01-06"
    newer_json = json.dumps(
        {"last_updated": "2025-03-27", "tickers": {"0123": "2025-03-25"}}
    )
    bodies = [
        json.dumps({"last_updated": "2025-03-11", "tickers": watermarks}, indent=2),
        json.dumps(
            {
                "tickers": older_watermarks | {"7001": 20250310},
                "last_updated": "2025-03-12",
                "x": [1],
            }
        ),
        json.dumps(
            {
                "last_updated": "soon",
                "tickers": {"7001": "2025-04-01", " 7001": "2025-01-06"},
            }
        ),
        *[
            newer_json[:-1],
            newer_json + " x",
            newer_json + newer_json,
            f"[{newer_json}]",
            newer_json.replace('"', "'"),
        ],
        *["", "null", "{}", '{"tickers": null}', '{"tickers": ["0123"]}'],
    ]
    return list(enumerate(bodies))


def _make_saved_reports() -> list[tuple]:
    valid_report = {"Return": 4.5, "Max Drawdown": -2, "# Trades": 3}
    valid_report |= {"Win Rate": 50.0, "Sharpe Ratio": 1.5}
    bodies = {
        "0123": json.dumps(valid_report, indent=2),
        "130A": json.dumps(
            valid_report
            | {"Return": -1, "SQN": NAN, "Sortino Ratio": -math.inf, "メモ": [1]}
        ),
        "2061": json.dumps(
            {"Return": "7.5", "SQN": {"a": 1}, "Win Rate": True, "Sharpe Ratio": 2}
        ),
        "2062": json.dumps(valid_report)[:-1],
        "2063": json.dumps(
            {"return": 1, "Sharpe Ratio": math.inf, "# Trades": 4.0, "SQN": None}
        ),
        "7001": json.dumps(valid_report | {"Return": 0, "# Trades": NAN}),
        "7002": json.dumps(valid_report) + "}",
        "FLAT": "{}",
        "unlisted": json.dumps(valid_report | {"Return": 1e3}),
        "list": json.dumps([valid_report]),
    }
    files = [(f"{ticker}_result.json", body) for ticker, body in bodies.items()]
    return [*files, ("notes.json", json.dumps(valid_report))]


def _make_exchange_lines() -> list[tuple]:
    prime_segment = f"{PRIME}（内国株式）"
    lines = [
        EXCHANGE_HEADER,
        *[f'20250228,0123,"A, ""B"" \\",{prime_segment},1,海運,2,運輸,-,-'] * 2,
        f'20250230,130A, padded ,{GROWTH}（内国株式）,1,,2,"",-,-,extra',
        f"2025228,2061,short,{STANDARD}（内国株式）",
        f"20250228,,nameless,{prime_segment},1,a,2,b,-,-",
        f",#9,comment,{prime_segment},1,a,2,b,-,-",
        f"20250228,3001,padded, {prime_segment},1,a,2,b,-,-",
        "20250228,3002,fund,ETF・ETN,-,-,-,-,-,-",
        "",
    ]
    return [(1, line_no, line) for line_no, line in enumerate(lines, 1)]


def make_edge_case_tables() -> dict[str, list]:
    """Return the edge-case rows for every input table, keyed by table name."""
    listing_date = day(-200)
    return {
        "price_history": _make_price_history(),
        "raw_prices": _make_raw_prices(),
        "scored_bars": _make_scored_bars(),
        "notice_pages": _make_notice_pages(),
        "action_rows": _make_action_rows(),
        "watermark_files": _make_watermark_files(),
        "saved_reports": _make_saved_reports(),
        "exchange_lines": _make_exchange_lines(),
        "vendor_prices": make_vendor_quotes(
            *generate_random_walk("0123", 100, seed=10, last_day=0),
            make_bar("0123", -5, NAN),
            make_bar("130A", -1, 5.0),
            *[make_bar("2061", offset, 900.0 - offset) for offset in (-2, -1)],
            *generate_random_walk("8001", 80, seed=11, last_day=-1),
            make_bar("8001", -20176, 1.0),
            make_bar("7002", -2, 3.0),
            make_bar("FLAT", -2, None),
        ),
        "listings": [
            *[(listing_date, "0123", 'A, "B" \\', PRIME, "海運", "運輸")] * 2,
            (listing_date, "130A", " two\r\nlines\u3000", GROWTH, "海運", "運輸"),
            (None, "130A", "", PRIME, None, "情報"),
            (listing_date, "2061", None, STANDARD, "", ""),
            (listing_date, "2062", "#", None, None, None),
            *[
                (listing_date, ticker, ticker, "地方", "a", "情報")
                for ticker in ("2063", "7001", "7002", "FLAT")
            ],
            (listing_date, "１２３", "wide", PRIME, None, None),
        ],
        "backtest_requests": [
            make_request(
                1, ["0123", "0123.T", "0123", None, " 0123", "", "130A", "2062"]
            ),
            make_request(2, []),
            make_request(
                3,
                ["0123", "DEAR", "VOID", "FLAT"],
                cash=900.0,
                commission=0.0,
                test_size=0.5,
            ),
            make_request(
                4, ["0123", "8001.T", "2063", "7002"], full_load=True, commission=0.02
            ),
            make_request(5, ["0123"], test_size=30.0),
            make_request(6, ["0123"], test_size=NAN),
            *[
                make_request(10 + n, ["130A"], cash=cash)
                for n, cash in enumerate([0.0, NAN, math.inf])
            ],
            *[
                make_request(20 + n, ["LONG"], commission=fee)
                for n, fee in enumerate([-0.1, 1.0, NAN])
            ],
        ],
    }
