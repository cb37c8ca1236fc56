"""Build and update the listing master, and select ticker universes from it."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.text import (
    COMPACT_DATE_PATTERN,
    parse_date,
    symbol_of,
    remove_substrings,
)
from barloom.functions.windows import top_n_per_key
from barloom.operators import notices
from barloom.schemas import MASTER_COLUMNS
from barloom.settings import ALL_MARKETS, MARKET_CHOICES, MARKETS

# Market name suffix that distinguishes domestic stocks from funds and foreign stocks in the exchange list.
DOMESTIC_MARKER = "（内国株式）"

_EVENT_COLUMNS = (
    "ticker",
    "effective_date",
    "kind",
    "name",
    "market",
    "page_id",
    "row_pos",
)


def filter_domestic_stocks(instruments: DataFrame) -> DataFrame:
    """Filter the exchange list to domestic stocks in the three supported markets."""
    return instruments.filter(
        F.col("market").isin([name + DOMESTIC_MARKER for name in MARKETS])
    )


def strip_domestic_marker(instruments: DataFrame) -> DataFrame:
    """Remove the domestic stock marker from the market name."""
    return instruments.withColumn(
        "market", remove_substrings(F.col("market"), [DOMESTIC_MARKER])
    )


def build_master_from_exchange(instruments: DataFrame) -> DataFrame:
    """Build the master from the exchange list. Invalid dates become null and duplicates are kept."""
    stocks = strip_domestic_marker(filter_domestic_stocks(instruments))
    parsed = stocks.withColumn(
        "effective_date", parse_date("date_text", COMPACT_DATE_PATTERN)
    )
    return parsed.select(*MASTER_COLUMNS)


def listing_events(
    pages: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return the new listings and delistings effective between two dates, inclusive."""
    date_filter = F.col("effective_date").between(start_date, end_date)
    new_listings = notices.parse_new_listings(pages, date_filter).withColumn(
        "kind", F.lit(notices.NEW_LISTING)
    )
    delistings = notices.parse_delistings(pages, date_filter).withColumn(
        "kind", F.lit(notices.DELISTING)
    )
    return new_listings.selectExpr(*_EVENT_COLUMNS).union(
        delistings.selectExpr(*_EVENT_COLUMNS)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest announcement of each."""
    return top_n_per_key(
        events, ["ticker", "effective_date", "kind"], "page_id", "row_pos"
    )


def apply_events(master: DataFrame, events: DataFrame) -> DataFrame:
    """Apply events to the master as if replayed daily: insert missing tickers, then delete.

    No loop over days is needed. A ticker's last delisting supersedes everything before it, and
    the first subsequent listing, if any, is kept.
    """
    is_delisting = F.col("kind") == notices.DELISTING
    last_delistings = (
        events.filter(is_delisting)
        .groupBy("ticker")
        .agg(F.max("effective_date").alias("last_day"))
    )
    retained = master.join(last_delistings, "ticker", "left_anti")
    candidates = (
        events.filter(~is_delisting)
        .join(last_delistings, "ticker", "left")
        .filter("last_day IS NULL OR effective_date > last_day")
    )
    inserts = (
        top_n_per_key(candidates, ["ticker"], "effective_date", "page_id", "row_pos")
        .join(distinct_tickers(retained), "ticker", "left_anti")
        .select("effective_date", "ticker", "name", "market")
    )
    return retained.unionByName(inserts, allowMissingColumns=True).select(
        *MASTER_COLUMNS
    )


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct tickers."""
    return df.select("ticker").distinct()


def explode_market_choices(master: DataFrame) -> DataFrame:
    """Emit each row with ``choice`` set to ``ALL_MARKETS``, and again for its market if supported."""
    market = F.col("market")
    all_markets = F.lit(ALL_MARKETS)
    choices = F.when(market.isin(*MARKETS), F.array(all_markets, market))
    return master.withColumn(
        "choice", F.explode(choices.otherwise(F.array(all_markets)))
    )


def build_universes(master: DataFrame, *choices: str) -> DataFrame:
    """Return the tickers for each market choice, with company name and vendor symbol.

    The master excludes delisted stocks, so backtests on these universes have survivorship bias.
    """
    if unknown := [choice for choice in choices if choice not in MARKET_CHOICES]:
        raise ValueError(f"Unknown market {unknown[0]!r}; choose from {MARKET_CHOICES}")
    return (
        explode_market_choices(master)
        .filter(F.col("choice").isin(*choices))
        .groupBy("choice", "ticker")
        .agg(F.min("name").alias("name"))
        .withColumn("symbol", symbol_of(F.col("ticker")))
    )


def reconcile_master(master: DataFrame, exchange: DataFrame) -> DataFrame:
    """Classify each ticker as master-only, exchange-only, or in both with the same or changed attributes."""
    combined = master.withColumn("stored", F.lit(True)).unionByName(
        exchange.withColumn("stored", F.lit(False))
    )
    source_counts = (
        combined.filter("ticker IS NOT NULL")
        .groupBy("ticker", "name", "market", "sector33", "sector17")
        .agg(
            F.expr("count_if(stored) AS stored"),
            F.expr("count_if(NOT stored) AS fresh"),
        )
    )
    return source_counts.groupBy("ticker").agg(
        F.sum("stored").alias("n_master"),
        F.sum("fresh").alias("n_exchange"),
        F.expr("""CASE WHEN sum(fresh) = 0 THEN 'only_master'
                    WHEN sum(stored) = 0 THEN 'only_exchange'
                    WHEN every(stored > 0 AND fresh > 0) THEN 'same'
                    ELSE 'changed' END AS status"""),
    )
