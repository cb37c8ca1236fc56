"""Parse and normalize the symbols, names, dates and split ratios in the source feeds."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The vendor's suffix for the Tokyo exchange.
EXCHANGE_SUFFIX = ".T"

# Supported date formats.
ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
SLASH_DATE_PATTERN = "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"
HYPHEN_DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
COMPACT_DATE_PATTERN = "[0-9]{8}"

_DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Java's ``$`` would accept a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def strip_whitespace(text: Column | str) -> Column:
    """Trim Unicode whitespace, including U+3000 and U+00A0, which ``trim`` does not remove."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def ticker_of(symbol: Column | str) -> Column:
    """Extract the ticker before the first dot, so ``7203.T`` and ``7203`` both map to ``7203``."""
    return F.substring_index(symbol, ".", 1)


def symbol_of(ticker: Column) -> Column:
    """Return the vendor symbol: all-digit tickers get the exchange suffix, ``130A`` does not."""
    suffixed = F.concat(ticker, F.lit(EXCHANGE_SUFFIX))
    return F.when(is_full_match(ticker, "[0-9]+"), suffixed).otherwise(ticker)


def remove_substrings(text: Column, substrings: Iterable[str]) -> Column:
    """Remove all occurrences of the given substrings and trim the result."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return strip_whitespace(text)


def parse_date(text: Column | str, *patterns: str) -> Column:
    """Parse a date that fully matches one of ``patterns``. Return null if unmatched or invalid."""
    ymd_pattern = r"\A([0-9]{4})[/-]?([0-9]{1,2})[/-]?([0-9]{1,2})\z"
    date = F.regexp_replace(text, ymd_pattern, "$1-$2-$3").try_cast("date")
    return F.when(is_full_match(text, f"(?!0000)(?:{'|'.join(patterns)})"), date)


def remove_spaces(text: Column | str) -> Column:
    """Remove ASCII and full-width spaces."""
    return F.translate(text, " \u3000", "")


def parse_ratio(text: Column | str) -> Column:
    """Parse an ``old:new`` share ratio into a price multiplier, e.g. ``1:2`` becomes 0.5.

    Return null if the ratio is malformed or ``new`` is 0.
    """
    normalized = F.translate(
        remove_spaces(text), "０１２３４５６７８９：", "0123456789:"
    )
    old_shares, new_shares = (
        F.substring_index(normalized, ":", side).try_cast("double") for side in (1, -1)
    )
    return F.when(
        is_full_match(normalized, f"{_DECIMAL_PATTERN}:{_DECIMAL_PATTERN}"),
        F.try_divide(old_shares, new_shares),
    )
