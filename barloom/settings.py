"""Domain constants and backtest settings."""

import datetime
import math
from dataclasses import dataclass

# The three Tokyo Stock Exchange market segments: Prime, Standard and Growth.
MARKETS = ("プライム", "スタンダード", "グロース")
ALL_MARKETS = "ALL"
MARKET_CHOICES = (ALL_MARKETS, *MARKETS)

# Indicator lookback periods, in bars.
PERIODS = (5, 10, 20, 60)
TRADING_DAYS_PER_YEAR = 252

# Model and trading defaults.
N_TREES = 100
SEED = 42
DEFAULT_TEST_SIZE = 0.3
DEFAULT_THRESHOLD = 0.5
DEFAULT_CASH = 1_000_000.0
DEFAULT_COMMISSION = 0.001


def validate_test_size(test_size: float) -> None:
    """Raise ``ValueError`` unless ``test_size`` is strictly between 0 and 1."""
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")


def validate_cash_and_commission(cash: float, commission: float) -> None:
    """Raise ``ValueError`` unless cash is finite and positive and commission is in [0, 1)."""
    if not 0 < cash < math.inf:
        raise ValueError(f"cash must be finite and positive, not {cash}")
    if not 0 <= commission < 1:
        raise ValueError(f"commission must be at least 0 and below 1, not {commission}")


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime.date
    end: datetime.date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"A period must end after its start, {self.start}, not on {self.end}"
            )


@dataclass(frozen=True)
class BacktestSettings:
    """Load, training and trading settings for an end-to-end backtest.

    By default every scored row is traded, including training rows, which inflates the metrics.
    Set ``held_out_only`` to trade only out-of-sample rows.
    """

    full_load: bool = False
    test_size: float = DEFAULT_TEST_SIZE
    cash: float = DEFAULT_CASH
    commission: float = DEFAULT_COMMISSION
    threshold: float = DEFAULT_THRESHOLD
    held_out_only: bool = False

    def __post_init__(self) -> None:
        validate_test_size(self.test_size)
        validate_cash_and_commission(self.cash, self.commission)
        if not 0 <= self.threshold <= 1:
            raise ValueError(f"threshold must be a probability, not {self.threshold}")
