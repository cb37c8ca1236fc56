"""Brute-force reference implementations used to verify the Spark operators."""

import math
from itertools import groupby
from operator import itemgetter

import numpy as np

from barloom.schemas import BAR_COLUMNS


def is_present(value: float | None) -> bool:
    return value is not None and not math.isnan(value)


def clean_batch(rows: list[dict]) -> dict:
    """Forward-fill then backfill a batch, and return the latest bar for each date."""
    rows = sorted(rows, key=itemgetter("seq"))
    bars = {}
    for index, row in enumerate(rows):
        fill_candidates = rows[index::-1] + rows[index:]
        bars[row["date"]] = tuple(
            next(
                (other[name] for other in fill_candidates if is_present(other[name])),
                None,
            )
            for name in BAR_COLUMNS
        )
    return bars


def merge(history: list[dict], raw: list[dict]) -> list[tuple]:
    """Merge raw batches into the history one at a time and return the sorted bars."""
    stored = {}
    for row in history:
        bar = tuple(
            row[name] if is_present(row[name]) else None for name in BAR_COLUMNS
        )
        stored.setdefault(row["ticker"], {})[row["date"]] = bar
    batch_key = itemgetter("ticker", "batch_id")
    for (ticker, _), group in groupby(sorted(raw, key=batch_key), batch_key):
        rows = list(group)
        is_full_load = any(row["load_mode"] == "full" for row in rows)
        stored[ticker] = ({} if is_full_load else stored.get(ticker, {})) | clean_batch(
            rows
        )
    bars = [
        (ticker, date, *bar)
        for ticker in stored
        for date, bar in stored[ticker].items()
    ]
    return sorted(bars, key=itemgetter(0, 1))


class ReferenceBatchStore:
    """In-memory store that keeps each ticker's batches in merge order."""

    def __init__(self) -> None:
        self.queues: dict[str, list[tuple[int | None, list[dict]]]] = {}

    def deliver(self, batches: list[list[dict]]) -> None:
        """Insert each new batch before the first feed batch with a higher id, or append it."""
        for rows in batches:
            queue, batch_id = (
                self.queues.setdefault(rows[0]["ticker"], []),
                rows[0]["batch_id"],
            )
            ids = [queued_id for queued_id, _ in queue]
            higher_indices = (
                i
                for i, queued_id in enumerate(ids)
                if queued_id is not None and queued_id > batch_id
            )
            if batch_id not in ids:
                queue.insert(next(higher_indices, len(queue)), (batch_id, rows))

    def fetch(self, quotes: list[dict], full_load: bool) -> None:
        last_dates = {} if full_load else dict(bar[:2] for bar in self.bars())
        for ticker, ticker_quotes in groupby(quotes, itemgetter("ticker")):
            last_date = last_dates.get(ticker)
            rows = [
                row
                | {"seq": row["quote_id"], "load_mode": "incr" if last_date else "full"}
                for row in ticker_quotes
                if not last_date or row["date"] > last_date
            ]
            self.queues.setdefault(ticker, []).append((None, rows))

    def bars(self) -> list[tuple]:
        raw = [
            row | {"batch_id": index}
            for queue in self.queues.values()
            for index, (_, rows) in enumerate(queue)
            for row in rows
        ]
        return merge([], raw)


def compute_equity_curve(
    bars: list[dict], cash: float, commission: float
) -> list[float]:
    """Return a single ticker's equity at the close of each tradable bar."""
    curve = []
    shares = 0
    is_long = False
    long_signal = False
    for bar in sorted(bars, key=itemgetter("date")):
        if not all(
            is_present(bar[name]) and bar[name] > 0 for name in ("open", "close")
        ):
            continue
        if long_signal and not is_long:
            shares = math.floor(cash / (bar["open"] * (1 + commission)) + 1e-9)
            cash -= shares * bar["open"] * (1 + commission)
        elif is_long and not long_signal:
            cash = cash + shares * bar["open"] * (1 - commission)
            shares = 0
        is_long = long_signal
        long_signal = is_present(bar["prediction"]) and bar["prediction"] > 0.5
        curve.append(cash + shares * bar["close"])
    return curve


def compute_roc_auc(scores, targets) -> float | None:
    """Return the fraction of positive/negative pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores)
    targets = np.asarray(targets)
    pair_signs = np.sign(scores[targets == 1, None] - scores[targets == 0])
    return (pair_signs.mean() + 1) / 2 if pair_signs.size else None
