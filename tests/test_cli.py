"""In-process tests for the command-line interface."""

import json

import pandas as pd
import pytest

from barloom import cli
from barloom.sources.master_csv import HEADER
from barloom.warehouse import Warehouse
from tests.odd_tables import (
    EXCHANGE_HEADER,
    GROWTH,
    PRIME,
    make_edge_case_tables,
    make_request,
)
from tests.support import day, collect_sorted_rows, write_tables

RUN_DATE_ARGS = ("--run-date", "2025-03-28")


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys):
    def run_cli(*argv, data_dir=odd_dir, status=0):
        path_args = ["--input", data_dir, "--warehouse", tmp_path / "state"]
        assert cli.main([str(argument) for argument in (*argv, *path_args)]) == status
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_daily_update_fails_on_empty_master(run, empty_dir):
    report = run("daily-update", *RUN_DATE_ARGS, data_dir=empty_dir, status=1)
    assert report["listing_update"] and not report["stock_data_fetch"]


def test_invalid_settings_exit_with_usage_error(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("backtest", "0123", "--cash", "-5", *RUN_DATE_ARGS)
    assert "cash must be finite and positive" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="2"):
        run(
            "backtest-period",
            "--start",
            "2025-03-01",
            "--end",
            "2025-03-01",
            *RUN_DATE_ARGS,
        )
    assert "must end after its start" in capsys.readouterr().err


def test_repair_commands_are_noops_on_empty_warehouse(run, empty_dir):
    for command in (
        ["audit-watermarks"],
        ["recover-lost-days", *RUN_DATE_ARGS],
        ["held-batches"],
    ):
        assert run(*command, data_dir=empty_dir) == {}
    assert run("release-batches", *RUN_DATE_ARGS, data_dir=empty_dir) == {
        "n_released": 0
    }
    cancel_split_args = ["cancel-actions", "0123.T", "--effective-date", "2025-03-28"]
    for command in (cancel_split_args, ["cancel-withdrawn", *RUN_DATE_ARGS]):
        assert run(*command, data_dir=empty_dir) == {"n_cancelled": 0}


def test_market_backtest_stores_queryable_results(run):
    assert run(
        "backtest-market", "--market", GROWTH, "--cash", "1", *RUN_DATE_ARGS
    ) == {"ok": 1}
    reports = run("results", "130A.T", "unknown")
    assert (reports["130A.T"]["n_trades"], reports["unknown"]) == (0, None)
    account, unknown = run("accounts", "130A.T", "unknown").values()
    assert {row["equity"] for row in account["curve"]} == {1} and account[
        "trades"
    ] == []
    assert unknown == {"trades": [], "curve": []}
    assert any("reports" in path for path in run("compact")["superseded"])
    assert run("results", "130A.T", "unknown") == reports


def test_looks_up_request_results_by_ticker_and_request_id(run, tmp_path):
    newer = make_request(2, ["0123.T", "nobody"], cash=1.0)
    older = make_request(1, ["0123"])
    for name, row in (("newer", newer), ("older", older)):
        (tmp_path / name).mkdir()
        data_dir = write_tables(
            tmp_path / name, **make_edge_case_tables() | {"backtest_requests": [row]}
        )
        assert (
            run("backtest-requests", *RUN_DATE_ARGS, data_dir=data_dir)["n_published"]
            == 1
        )

    report = run("results", "0123")["0123"]
    assert (report["request_id"], report["n_trades"]) == (2, 0)
    assert {row["cash"] for row in run("accounts", "0123")["0123"]["curve"]} == {1}
    first, second, unknown = run("request-results", 1, 2, 3).values()
    assert first["0123"]["run_return_pct"] > first["0123"]["return_pct"] == 0
    assert (second["nobody"]["run_error"], unknown) == ("no_features", {})


def test_backfills_and_backtests_period(run):
    period_args = ("--start", "2025-02-15", "--end", "2025-03-28", *RUN_DATE_ARGS)
    summary = run("backfill-period", "0123.T", "unknown", *period_args)
    assert summary["n_rows"] > 0 and summary["n_unserved"] == 1
    assert run("backfill-gaps", *RUN_DATE_ARGS)["n_unserved"] > 0
    [result] = run(
        "backtest-period", "--symbols", "0123.T", "--threshold", "1", *period_args
    ).values()
    assert (result["error"], result["n_trades"]) == (None, 0)


def test_reload_prices_records_vendor_basis_date(spark, run, tmp_path):
    run(
        "reload-prices",
        "--market",
        PRIME,
        "--run-id",
        "a",
        "--basis-date",
        "2025-03-27",
        *RUN_DATE_ARGS,
    )
    raw = Warehouse(spark, tmp_path / "state").raw.fetched_by("a")
    assert set(collect_sorted_rows(raw, "load_mode", "basis_date")) == {
        ("full", day(-1))
    }


def test_pipeline_from_raw_batches_to_model_scores(run):
    assert run("merge-prices") == run("stream", "prices", *RUN_DATE_ARGS)
    assert run("build-features")["n_rows"] > 100
    assert run("train-models")["n_models"] == 3
    assert run("score-bars") == (summary := run("score-bars"))
    assert summary["n_rows"] > 30 and summary["n_without_forest"] > 0


def test_build_master_maps_csv_columns_by_header_name(spark, run, tmp_path):
    listing_line = f"20250328,0123,name,{PRIME}（内国株式）,1,fine,2,coarse,-,-"
    lines = [
        ",".join(line.lstrip("\ufeff").split(",")[::-1])
        for line in (EXCHANGE_HEADER, listing_line)
    ]
    (tmp_path / "list.csv").write_text("\n".join(lines), "utf-8-sig")
    assert run("build-master", "--csv", tmp_path / "list.csv") == {"n_rows": 1}
    master = Warehouse(spark, tmp_path / "state").master.read()
    assert collect_sorted_rows(master) == [
        (day(0), "0123", "name", PRIME, "fine", "coarse")
    ]


@pytest.mark.parametrize("zone", [None, "Asia/Tokyo"])
def test_imports_per_ticker_files(spark, run, tmp_path, zone):
    (tmp_path / "prices").mkdir()
    dates = pd.DatetimeIndex(["2025-03-28"], tz=zone, name="Date")
    pd.DataFrame({"Close": 1.5, "Volume": 7}, dates).to_parquet(
        tmp_path / "prices/0123.parquet"
    )
    pd.DataFrame({"Adj Close": 2.5}, dates).to_parquet(tmp_path / "prices/130A.parquet")
    (tmp_path / "master.csv").write_text(
        ",".join(HEADER) + "\n2025-03-28,0123,a,b,c,d\n"
    )
    (tmp_path / "marks.json").write_text(
        json.dumps({"tickers": {"0123.T": "2025-03-28"}}, indent=2)
    )
    (tmp_path / "0123_result.json").write_text(json.dumps({"Return": 4.5}, indent=2))

    counts = run(
        "import-files",
        *(
            "--master-csv",
            tmp_path / "master.csv",
            "--price-files",
            tmp_path / "prices",
        ),
        *(
            "--watermark-json",
            tmp_path / "marks.json",
            "--report-files",
            tmp_path / "*.json",
        ),
    )
    assert counts == {"n_listings": 1, "n_bars": 2, "n_watermarks": 1, "n_reports": 1}
    prices = Warehouse(spark, tmp_path / "state").prices()
    assert collect_sorted_rows(
        prices, "ticker", "date", "close", "adj_close", "volume"
    ) == [
        ("0123", day(0), 1.5, None, 7),
        ("130A", day(0), None, 2.5, None),
    ]
    with pytest.raises(FileNotFoundError):
        run("import-files", "--master-csv", tmp_path / "misspelt.csv")


def test_features_are_refreshed_once_after_reload(run):
    assert run("reload-prices", "--detect-basis", *RUN_DATE_ARGS)["n_rows"] > 0
    assert run("refresh-features")["n_rebuilt"] > 0
    assert run("refresh-features")["n_rebuilt"] == 0
