"""The corporate action log: splits and reverse splits, unique by ticker, date and kind.

A ratio is the price multiplier for earlier bars. Each entry records its source notice as
``(page_id, row_pos)``, so merging notices is idempotent and order-independent. ``applied_by``
names the job that applied the action to the prices, and is null while the action is pending.

An action is cancelled by a tombstone: a notice with ratio 1 that ranks after every row of the page
that last announced it. Only a later page can reinstate the action; a redelivered page cannot.
"""

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.text import (
    HYPHEN_DATE_PATTERN,
    SLASH_DATE_PATTERN,
    parse_date,
    parse_ratio,
)
from barloom.functions.windows import cumulative_frame
from barloom.operators.skew import skew_safe_left_join
from barloom.schemas import ACTION_KEY

NOTICE_COLUMNS = (*ACTION_KEY, "ratio", "page_id", "row_pos")
DAILY, CAUGHT_UP = "daily", "caught_up"
APPLIED = "applied"
INVALID_RATIO = "invalid_ratio"
NO_BARS = "no_bars"

# A ratio of 0 would zero out all prices, so it is rejected like a missing ratio.
_REJECT_REASON_SQL = """CASE WHEN effective_date IS NULL THEN 'bad_date'
                 WHEN nvl(ratio, 0) = 0 THEN 'bad_ratio' END"""

_SAME_RATIO_TOLERANCE = 1e-12
_MAX_ROW_POS = 2**31 - 1
_LOG_ENTRY_COLUMNS = (
    *ACTION_KEY,
    "notice.ratio",
    "notice.page_id",
    "notice.row_pos",
    "applied_by",
)


def filter_valid_notices(notices: DataFrame) -> DataFrame:
    """Return the notices with a non-null date and a positive ratio."""
    return notices.filter("effective_date IS NOT NULL AND ratio > 0")


def filter_invalid_notices(notices: DataFrame) -> DataFrame:
    """Return the invalid notices, with the rejection reason in ``fault``."""
    return notices.withColumn("fault", F.expr(_REJECT_REASON_SQL)).filter(
        "fault IS NOT NULL"
    )


def parse_recorded_notices(action_rows: DataFrame) -> DataFrame:
    """Parse the dates and ratios of notices that earlier runs recorded as text."""
    return action_rows.select(
        "action_id",
        "ticker",
        "kind",
        parse_date("date_text", SLASH_DATE_PATTERN, HYPHEN_DATE_PATTERN).alias(
            "effective_date"
        ),
        parse_ratio("ratio_text").alias("ratio"),
    )


def classify_recorded_notices(action_rows: DataFrame) -> DataFrame:
    """Assign each recorded notice a ``status``: bad_date, bad_ratio, superseded or valid."""
    parsed = parse_recorded_notices(action_rows)
    latest_ids = (
        filter_valid_notices(parsed)
        .groupBy(*ACTION_KEY)
        .agg(F.max("action_id").alias("action_id"))
    )
    # Join on the unique id to avoid skew from heavily duplicated notices.
    valid_ids = latest_ids.select("action_id", F.lit("valid").alias("status"))
    status = F.coalesce(F.expr(_REJECT_REASON_SQL), "status", F.lit("superseded"))
    return parsed.join(valid_ids, "action_id", "left").withColumn("status", status)


def log_from_recorded(action_rows: DataFrame) -> DataFrame:
    """Build an action log from recorded notices. Any valid crawled notice takes precedence."""
    return (
        filter_valid_notices(parse_recorded_notices(action_rows))
        .groupBy(*ACTION_KEY)
        .agg(F.max_by("ratio", "action_id").alias("ratio"))
        .selectExpr(
            "*",
            "bigint(NULL) AS page_id",
            "int(NULL) AS row_pos",
            "string(NULL) AS applied_by",
        )
    )


def upsert(*sources: DataFrame) -> DataFrame:
    """Merge logs and notices into a single log.

    The latest notice with a valid ratio wins, and an action that was applied stays applied.
    """
    entries = reduce(DataFrame.union, map(_to_log_entries, sources))
    return (
        entries.groupBy(*ACTION_KEY)
        .agg(*_merge_aggregates())
        .select(*_LOG_ENTRY_COLUMNS)
    )


def get_changed_entries(log: DataFrame, notices: DataFrame) -> DataFrame:
    """Return only the entries that :func:`upsert` would insert or update, with their new values."""
    existing = _to_log_entries(log).withColumn(
        "before", F.struct("notice", "applied_by")
    )
    return (
        existing.unionByName(_to_log_entries(notices), allowMissingColumns=True)
        .groupBy(*ACTION_KEY)
        .agg(*_merge_aggregates(), F.max("before").alias("before"))
        .filter("NOT before <=> struct(notice, applied_by)")
        .select(*_LOG_ENTRY_COLUMNS)
    )


def mark_applied(
    entries: DataFrame, job: str, due_by: datetime.date = datetime.date.max
) -> DataFrame:
    """Set ``applied_by`` to ``job`` for entries effective by ``due_by``, and to null otherwise."""
    applied_by = F.when(F.col("effective_date") <= due_by, job).alias("applied_by")
    return entries.select(*NOTICE_COLUMNS, applied_by)


def is_cancelled() -> Column:
    """Return a predicate that is true for cancelled log entries."""
    return F.col("row_pos").eqNullSafe(_MAX_ROW_POS)


def filter_active_entries(log: DataFrame) -> DataFrame:
    """Return the entries that have not been cancelled."""
    return log.filter(~is_cancelled())


def build_cancellations(entries: DataFrame) -> DataFrame:
    """Build tombstones for ``entries``, skipping those that are already cancelled."""
    return filter_active_entries(entries).withColumns(
        {"ratio": F.lit(1.0), "row_pos": F.lit(_MAX_ROW_POS)}
    )


def find_withdrawn_entries(log: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the log entries missing from newly crawled ``notices``.

    Only the dates and kinds present in ``notices`` are checked, so a failed fetch withdraws
    nothing. A notice with an invalid ratio still counts as present.
    """
    feed_key = ["effective_date", "kind"]
    notice_keys = notices.select(*ACTION_KEY).distinct()
    missing = log.join(notice_keys, list(ACTION_KEY), "left_anti")
    crawled_feeds = (
        notice_keys.select(feed_key).distinct().withColumn("was_crawled", F.lit(True))
    )
    return (
        skew_safe_left_join(missing, crawled_feeds, feed_key, "ticker")
        .filter("was_crawled")
        .select(log.columns)
    )


def diff_logs(old_log: DataFrame, new_log: DataFrame) -> DataFrame:
    """Label each entry of the new log as inserted, updated or unchanged, and add its old ratio."""
    old_ratios = old_log.select(*ACTION_KEY, F.col("ratio").alias("old_ratio"))
    return new_log.join(old_ratios, list(ACTION_KEY), "left").selectExpr(
        *ACTION_KEY,
        "ratio",
        "old_ratio",
        f"""CASE WHEN old_ratio IS NULL THEN 'inserted'
                 WHEN abs(ratio - old_ratio) > {_SAME_RATIO_TOLERANCE}D * old_ratio THEN 'updated'
                 ELSE 'unchanged' END AS change""",
    )


def with_outcome(log: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``outcome``: an action fails if its ratio is invalid or its ticker has no bars."""
    tickers_with_bars = (
        prices.select("ticker").distinct().withColumn("outcome", F.lit(APPLIED))
    )
    outcome = F.when(F.col("ratio") > 0, F.coalesce("outcome", F.lit(NO_BARS)))
    return log.join(tickers_with_bars, "ticker", "left").select(
        *NOTICE_COLUMNS, outcome.otherwise(INVALID_RATIO).alias("outcome")
    )


def compute_action_effects(log: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each action's ``status``, number of earlier bars, and closes before and after it.

    To avoid a range join, actions are unioned with the bars and sorted ahead of the same day's bar.
    """
    bars = prices.selectExpr("ticker", "date AS effective_date", "struct(close) AS bar")
    timeline = log.unionByName(bars, allowMissingColumns=True)
    sort_cols = [F.col("effective_date"), F.isnotnull("bar")]
    by_ticker = Window.partitionBy("ticker")
    preceding = cumulative_frame(by_ticker.orderBy(sort_cols))
    following = cumulative_frame(by_ticker.orderBy(*map(F.desc, sort_cols)))
    with_adjacent_bars = timeline.withColumns(
        {
            "n_bars_before": F.count("bar").over(preceding),
            "last_bar": F.last("bar", ignorenulls=True).over(preceding),
            "next_bar": F.last("bar", ignorenulls=True).over(following),
        }
    )
    return with_adjacent_bars.filter("bar IS NULL").selectExpr(
        *ACTION_KEY,
        "ratio",
        f"""CASE WHEN row_pos = {_MAX_ROW_POS} THEN 'cancelled'
                 WHEN applied_by IS NULL THEN 'pending'
                 WHEN last_bar IS NULL AND next_bar IS NULL THEN '{NO_BARS}'
                 ELSE applied_by END AS status""",
        "n_bars_before",
        "last_bar.close AS close_before",
        "next_bar.close AS close_after",
    )


def _to_log_entries(source: DataFrame) -> DataFrame:
    """Project a log or notices to the merge schema, where the greatest ``notice`` struct wins."""
    applied_by = (
        "applied_by" if "applied_by" in source.columns else "string(NULL) AS applied_by"
    )
    notice = "struct(nvl(ratio, 0) > 0 AS is_usable, page_id, row_pos, ratio) AS notice"
    return source.selectExpr(*ACTION_KEY, notice, applied_by)


def _merge_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in ("notice", "applied_by")]
