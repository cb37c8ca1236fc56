"""Mix sources to target weights using hash-threshold sampling.

Every document gets a deterministic 60-bit hash. A source is repeated for as many full epochs as
its target allows, plus a partial epoch of the documents whose hash is below a threshold. The
threshold comes from a histogram of word counts by hash bucket, in which only the bucket that
straddles the budget is refined further. Documents are never sorted by hash, and the mix for a
smaller budget is a subset of the mix for any larger one.

Quotas are kept in a DataFrame, so there may be any number of sources. Documents are shuffled only
if the quotas are too large to broadcast, in which case large sources are salted across many tasks.

A null text has size 0, and a null source is treated like any other source. Rows with the same
``doc_id`` share a hash, and rows without one are hashed by text. Empty input gives an empty mix.
Texts are never split or truncated, so a source can miss its target by one text.
Output columns replace input columns of the same name.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.batches import create_small_dataframe
from barloom.llm.hubs import find_hot_keys, salted_join
from barloom.llm.sharding import assign_row_numbers
from barloom.llm.tables import columns_except, save_step, unique_column_name
from barloom.llm.words import WORD_PATTERN

MAX_BROADCAST_QUOTAS = 200_000

_HASH_BITS = 60
_BUCKET_BITS = 10
# Unlike sums of doubles, sums of decimals don't depend on row order.
_WEIGHT_TYPE = "decimal(38, 18)"

# Either a mapping from source to weight, or a function that adds a ``weight`` column to a
# DataFrame of ``source`` and ``source_size``.
Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixPlan:
    """``quotas`` has a row per ``budget`` and ``source``, with its ``source_size`` and ``target``.
    Each document is sampled ``epochs`` times, plus once if its hash is below ``threshold``.
    """

    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int
    is_broadcast: bool
    hubs: DataFrame | None


def cyclic_weights(*pattern: float) -> Callable[[DataFrame], DataFrame]:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = assign_row_numbers(sources, "source")
        pattern_index = (F.col("row_number") % len(pattern)).cast("int")
        return numbered.withColumn("weight", F.lit(list(pattern))[pattern_index])

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Compute every source's hash threshold for each budget, given as a fraction of all words.

    Sources without a weight are excluded. Each source ends up within half a document of its target.
    """
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    if not budgets or min(budgets) < 0:
        raise ValueError("There must be budgets, and none of them negative")
    doc_sizes = save_step(
        docs.select("source", _draw(seed).alias("draw"), _word_count().alias("size"))
    )
    sources = _attach_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    n_sources, n_words, min_weight = sources.agg(
        F.count("*"), F.sum("source_size"), F.min("weight")
    ).first()
    if n_sources and min_weight < 0:
        raise ValueError("Weights must not be negative")

    allocations = (
        allocate_targets(budget * (n_words or 0), sources, max_epochs).withColumn(
            "budget", F.lit(budget)
        )
        for budget in budgets
    )
    quotas = reduce(DataFrame.union, allocations).selectExpr(
        "budget",
        "source",
        "source_size",
        "target",
        "int(target / greatest(source_size, 1)) AS epochs",
        "0L AS threshold",
        "target - epochs * source_size AS missing",
    )
    is_broadcast = n_sources * len(budgets) <= MAX_BROADCAST_QUOTAS
    hot_keys = None if is_broadcast else find_hot_keys(doc_sizes, _source_join_key())
    plan = MixPlan(quotas, budgets, seed, is_broadcast, hot_keys)
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        if plan.quotas.filter("missing > 0").isEmpty():
            break
        plan = replace(
            plan,
            quotas=save_step(
                _refine_thresholds(doc_sizes.filter("size > 0"), plan, shift)
            ),
        )
    return replace(plan, quotas=plan.quotas.drop("missing"))


def allocate_targets(words: float, sources: DataFrame, max_epochs: int) -> DataFrame:
    """Add each source's ``target``, its share of ``words`` in proportion to ``weight``.

    Targets are capped at ``max_epochs`` epochs, and the excess is redistributed to the other
    sources until none exceeds its cap. Each iteration runs one aggregation over the sources.
    """
    weight = F.col("weight")
    capacity = max_epochs * F.col("source_size")
    target = F.lit(0.0)
    is_capped = F.lit(False)
    prev_n_capped = -1
    while True:
        aggs = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = (
            sources.filter(weight > 0).agg(*aggs).first()
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", target)
        share = (
            (words - (capped_words or 0))
            * weight.cast("double")
            / float(uncapped_weight)
        )
        target = F.least(share, capacity)
        is_capped = share >= capacity
        prev_n_capped = n_capped


def with_copy_counts(
    docs: DataFrame, plan: MixPlan, budget: float | None = None
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` to every document.

    ``budget`` must be one of the plan's budgets and defaults to the first.
    """
    budget = plan.budgets[0] if budget is None else budget
    if budget not in plan.budgets:
        raise ValueError(f"The plan has the budgets {plan.budgets}, not {budget}")
    quota_name = unique_column_name(docs, "quota")
    doc_hash = _draw(plan.seed)
    quota = F.col(quota_name)
    copies = F.coalesce(
        quota["epochs"] + (doc_hash < quota["threshold"]).cast("int"), F.lit(0)
    )
    return _with_quota(
        docs, plan, F.col("budget") == budget, quota_name, doc_hash
    ).select(
        *columns_except(docs, "size", "source_size", "target", "taken", "copies"),
        _word_count().alias("size"),
        quota["source_size"].alias("source_size"),
        quota["target"].alias("target"),
        (_word_count() * copies).alias("taken"),
        copies.alias("copies"),
    )


def sample_mix(
    docs: DataFrame, plan: MixPlan, budget: float | None = None
) -> DataFrame:
    """Return the sampled mix, with each row unchanged and repeated according to its copy count."""
    row_struct = F.struct(*columns_except(docs)).alias("document")
    counted = with_copy_counts(
        docs.select("doc_id", "text", "source", row_struct), plan, budget
    )
    return counted.select(F.inline(F.array_repeat("document", F.col("copies"))))


def _attach_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Return ``source``, ``source_size`` and ``weight``, with missing weights defaulting to 0."""
    if callable(weights):
        weighted = weights(sources)
    else:
        rows = [
            {"named": source, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        weights_df = create_small_dataframe(
            sources.sparkSession, rows, "named STRING, weight DOUBLE"
        )
        weighted = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("named")), "left"
        )
    weight = F.coalesce("weight", F.lit(0)).cast(_WEIGHT_TYPE)
    return save_step(weighted.select("source", "source_size", weight.alias("weight")))


def _refine_thresholds(doc_sizes: DataFrame, plan: MixPlan, shift: int) -> DataFrame:
    """Split each unresolved quota's boundary bucket and raise its threshold to the new boundary.

    A quota is unresolved while ``missing`` is positive. It is resolved once its boundary bucket
    holds a single hash value, which is included if that brings the total closer to the target.
    """
    is_unresolved = F.col("missing") > 0
    bucket = F.shiftright(F.col("draw") - F.col("quota.threshold"), shift)
    histogram = (
        _with_quota(doc_sizes, plan, is_unresolved, "quota", F.col("draw"))
        .filter(bucket.between(0, 2**_BUCKET_BITS - 1))
        .select("quota.*", "draw", "size", bucket.alias("bucket"))
        .groupBy(*plan.quotas.columns, "bucket")
        .agg(
            F.sum("size").alias("words"),
            (F.min("draw") == F.max("draw")).alias("is_single"),
        )
    )
    running_total = F.sum("words").over(
        Window.partitionBy("budget", "source").orderBy("bucket")
    )
    shortfalls = histogram.withColumn(
        "missing", F.col("missing") - (running_total - F.col("words"))
    )
    n_buckets = F.expr("bucket + int(is_single AND 2 * missing >= words)")
    refined = shortfalls.filter("missing > 0 AND missing <= words").withColumns(
        {
            "threshold": F.col("threshold") + F.shiftleft(n_buckets, shift),
            "missing": F.expr("if(is_single, 0D, missing)"),
        }
    )
    return plan.quotas.filter(~is_unresolved).union(
        refined.select(*plan.quotas.columns)
    )


def _with_quota(
    rows: DataFrame, plan: MixPlan, quota_filter: Column, name: str, salt_by: Column
) -> DataFrame:
    """Left join the quotas matching ``quota_filter`` by source, as a struct column ``name``."""
    join_key = unique_column_name(rows, "source_key")
    quotas = plan.quotas.filter(quota_filter).select(
        _source_join_key().alias(join_key), F.struct("*").alias(name)
    )
    if plan.is_broadcast:
        quotas = F.broadcast(quotas)
    keyed = rows.withColumn(join_key, _source_join_key())
    return salted_join(keyed, quotas, [join_key], plan.hubs, [salt_by], "left")


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _word_count() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )


def _draw(seed: int) -> Column:
    fallback_key = F.when(F.col("doc_id").isNull(), F.col("text"))
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", fallback_key), 64 - _HASH_BITS
    )
