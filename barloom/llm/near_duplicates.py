"""Near-duplicate document detection with HyperMinHash.

Two documents share an edge if the Jaccard similarity of their word shingle sets meets a threshold,
and each connected component is a group of near-duplicates. Every edge is verified on the full sets.

1. Documents with identical shingle sets are collapsed into the one with the smallest id.
2. LSH banding of the registers assigns the rest to buckets. With the default bands, a pair at the
   threshold has less than a one-in-a-million chance of sharing no bucket.
3. Each bucket's members are compared with its leader, the most representative member. This
   connects most of a large component at a cost linear in its size.
4. Only buckets that still span several components need more work. In small buckets, members of
   different components are compared pairwise. Large buckets use prefix filtering on the rarest
   shingles instead, which has no false negatives.

Candidate pairs are filtered by their sketches first, and their texts are compared only if the
estimated similarity is high enough.

A text that is null or has no words matches nothing. Rows with the same ``doc_id`` are treated as
one document, using the text with the smallest hash. A row without an id matches nothing, has no
component and is kept. Empty input gives no rows. Each text is shingled in full by a single task,
using memory proportional to its length. Other columns are ignored, whatever their names, and
``drop_near_duplicates`` passes them through unchanged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm import hyperminhash
from barloom.llm.batches import (
    binary_to_matrix,
    to_list_array,
    matrix_to_binary,
    iter_slices,
    with_arrow_columns,
)
from barloom.llm.components import compose_roots, relabel, find_connected_components
from barloom.llm.hubs import find_hot_keys, salted_join
from barloom.llm.tables import (
    columns_except,
    deduplicate_by_key,
    save_step,
    with_group_totals,
)
from barloom.llm.words import Ragged, hash_shingles, hash_words

_SKETCH_SCHEMA = "n_shingles LONG, fingerprint BINARY, registers BINARY"
_PAIR_SCHEMA = "a LONG, b LONG"


@dataclass(frozen=True)
class SimilaritySettings:
    """``estimate_margin`` is in standard errors. Buckets of up to ``small_bucket`` members are
    compared pairwise, and larger ones use prefix filtering."""

    shingle_words: int = 5
    threshold_pct: int = 75
    n_bands: int = 48
    band_size: int = 4
    estimate_margin: float = 5.5
    small_bucket: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.n_bands * self.band_size <= hyperminhash.N_BUCKETS:
            raise ValueError(
                f"The bands must fit into {hyperminhash.N_BUCKETS} registers"
            )
        if not 0 < self.threshold_pct <= 100 or self.shingle_words < 1:
            raise ValueError(
                "threshold_pct must be from 1 to 100, and shingle_words at least 1"
            )

    def sets(self, texts: pa.Array) -> Ragged:
        return hash_shingles(hash_words(texts), self.shingle_words).distinct()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept``."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    all_sketches = save_step(_compute_sketches(texts, similarity))
    sketches = deduplicate_by_key(all_sketches, "doc_id", "variant")

    nonempty_sketches = sketches.filter("n_shingles > 0")
    exact_duplicates = save_step(_find_identical_sets(nonempty_sketches))
    members = save_step(
        _find_shared_buckets(
            nonempty_sketches.join(exact_duplicates, "doc_id", "anti"), similarity
        )
    )
    weights = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    candidate_texts = deduplicate_by_key(
        texts.join(weights, "doc_id"), "doc_id", F.xxhash64("text")
    )
    candidate_docs = save_step(
        candidate_texts.join(sketches.drop("variant", "fingerprint"), "doc_id")
    )

    edges, _ = _verify_pairs(_pair_with_leaders(members), candidate_docs, similarity)
    components = find_connected_components(edges)
    pairs = _find_cross_group_pairs(members, components, candidate_docs, similarity)
    edges, hot_keys = _verify_pairs(pairs, candidate_docs, similarity)
    merges = find_connected_components(
        relabel(relabel(edges, "a", components, hot_keys), "b", components, hot_keys)
    )

    singletons = sketches.select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    result = relabel(
        singletons,
        "component_id",
        compose_roots(exact_duplicates, compose_roots(components, merges)),
    )
    null_id_rows = all_sketches.filter("doc_id IS NULL").select(
        "doc_id", "n_shingles", "doc_id"
    )
    return result.union(null_id_rows).withColumn(
        "kept", F.expr("doc_id <=> component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one unchanged row from each group of near-duplicates."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    row_hash = F.xxhash64(F.to_json(F.struct(*columns_except(docs, "text"))))
    unique_by_id = deduplicate_by_key(docs, "doc_id", F.xxhash64("text"), row_hash)
    deduplicated = unique_by_id.join(save_step(duplicate_ids), "doc_id", "anti").select(
        *columns_except(docs)
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def sketch_batch(text_batch: pa.Array) -> list:
        shingle_sets = similarity.sets(text_batch)
        fingerprints = [
            xxhash.xxh3_128_digest(shingle_sets.of(row))
            for row in range(len(text_batch))
        ]
        return [
            shingle_sets.lengths(),
            fingerprints,
            matrix_to_binary(hyperminhash.compute_registers(shingle_sets)),
        ]

    hashed = texts.withColumn("variant", F.xxhash64("text"))
    return with_arrow_columns(hashed, "text", sketch_batch, _SKETCH_SCHEMA).drop("text")


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate to ``first``, the smallest id with the same shingle set."""
    fingerprints = sketches.select("doc_id", "fingerprint")
    aggs = {"first": (F.min, "doc_id"), "last": (F.max, "doc_id")}
    grouped = with_group_totals(
        fingerprints, "fingerprint", "doc_id", F.expr("first < last"), **aggs
    )
    return grouped.filter("first < doc_id").select("doc_id", "first")


def _find_shared_buckets(
    sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and bucket ``size`` for LSH buckets with multiple members."""

    def compute_bucket_keys(registers: pa.Array) -> list[pa.Array]:
        keys = hyperminhash.compute_band_keys(
            _to_register_matrix(registers), similarity.n_bands, similarity.band_size
        )
        return [
            to_list_array(np.arange(0, keys.size + 1, similarity.n_bands), keys.ravel())
        ]

    banded = with_arrow_columns(
        sketches, "registers", compute_bucket_keys, "buckets ARRAY<LONG>"
    )
    members = save_step(banded.select("doc_id", F.explode("buckets").alias("bucket")))
    return with_group_totals(
        members, "bucket", "doc_id", F.col("size") > 1, size=(F.sum, F.lit(1))
    )


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's leader, the member with the largest total bucket size.

    Among variants of one text, this is the least modified one, which the others are closest to.
    """
    weight = F.sum("size").over(Window.partitionBy("doc_id"))
    ranked = members.select(
        "bucket", "doc_id", F.struct(-weight, "doc_id").alias("standing")
    )
    with_leader = with_group_totals(
        ranked, "bucket", "doc_id", leader=(F.min, "standing")
    )
    return with_leader.selectExpr("doc_id AS a", "leader.doc_id AS b").filter("a != b")


def _find_cross_group_pairs(
    members: DataFrame,
    components: DataFrame,
    candidate_docs: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Find pairs that could still merge two components. Buckets of two were already compared."""
    unresolved = members.filter("size > 2").withColumn("group", F.col("doc_id"))
    labelled = relabel(unresolved, "group", components)
    aggs = {"low": (F.min, "group"), "high": (F.max, "group")}
    mixed_buckets = with_group_totals(
        labelled, "bucket", "doc_id", F.expr("low < high"), **aggs
    )
    mixed_buckets = save_step(mixed_buckets.drop(*aggs))

    is_small = F.col("size") <= similarity.small_bucket
    small_buckets = mixed_buckets.filter(is_small).select("bucket", "doc_id", "group")
    self_joined = small_buckets.toDF("bucket", "a", "low").join(
        small_buckets.toDF("bucket", "b", "high"), "bucket"
    )
    small_bucket_pairs = self_joined.filter("low < high").select("a", "b")
    if mixed_buckets.filter(~is_small).isEmpty():
        return small_bucket_pairs
    large_bucket_docs = (
        mixed_buckets.filter(~is_small)
        .select("doc_id", "group")
        .distinct()
        .join(candidate_docs, "doc_id")
    )
    return small_bucket_pairs.union(_prefix_filter_pairs(large_bucket_docs, similarity))


def _prefix_filter_pairs(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Find all candidate pairs across components using prefix and positional filtering.

    With shingles ordered rarest first, the overlap of two sets is bounded by what remains from
    their first common shingle onwards (Xiao et al., 2008). Each position in a set therefore has a
    ``reach``: the maximum size of a similar set whose first common shingle is at that position.
    For the smaller set of a similar pair, the reach is at least its own size.
    """

    def compute_shingle_sets(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = similarity.sets(texts)
        return [to_list_array(shingle_sets.offsets, shingle_sets.values.view(np.int64))]

    shingle_sets = with_arrow_columns(
        docs, "text", compute_shingle_sets, "shingles ARRAY<LONG>"
    )
    shingle_sets = save_step(
        shingle_sets.select("doc_id", "group", "weight", "n_shingles", "shingles")
    )
    shingles = shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shared_shingles = with_group_totals(
        shingles, "shingle", "doc_id", F.col("n_docs") > 1, n_docs=(F.sum, F.lit(1))
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("n_docs"), "shingle")
    pct = similarity.threshold_pct
    prefixes = save_step(
        shared_shingles.withColumn(
            "n_left", F.row_number().over(frequency_window).cast("long")
        )
        .join(shingle_sets.drop("shingles"), "doc_id")
        .filter(f"100 * n_left >= {pct} * n_shingles")
        .withColumn("reach", F.expr(f"{100 + pct} * n_left div {pct} - n_shingles"))
    )
    postings = with_group_totals(
        prefixes,
        "shingle",
        "doc_id",
        F.expr("low < high"),
        low=(F.min, "group"),
        high=(F.max, "group"),
        smallest=(F.min, "n_shingles"),
        farthest=(F.max, "reach"),
        main=(F.max, F.struct("weight", "group")),
    ).filter("reach >= smallest AND n_shingles <= farthest")
    posting_struct = F.struct("doc_id", "group", "n_shingles", "reach").alias("place")
    postings = save_step(
        postings.select(
            "shingle", F.expr("group = main.group AS in_main"), posting_struct
        )
    )

    # A shingle's main group may be huge, so never self-join it, and salt its joins with the others.
    hot_keys = find_hot_keys(postings, "shingle")
    in_main = F.col("in_main")

    def join_on_shingle(left: DataFrame, right: DataFrame, salt_by: str) -> DataFrame:
        non_main = right.filter(~in_main).drop("in_main")
        return salted_join(left, non_main, ["shingle"], hot_keys, [salt_by]).select(
            "a", "b"
        )

    larger = postings.withColumnRenamed("place", "a")
    smaller = postings.filter("place.reach >= place.n_shingles").withColumnRenamed(
        "place", "b"
    )
    joined = join_on_shingle(larger, smaller, "a.doc_id").union(
        join_on_shingle(smaller.filter(in_main), larger, "b.doc_id")
    )
    pairs = joined.filter(
        "a.group != b.group AND a.n_shingles <= b.reach AND b.n_shingles <= a.reach "
        "AND (b.n_shingles, b.doc_id) < (a.n_shingles, a.doc_id)"
    )
    return pairs.selectExpr("a.doc_id AS a", "b.doc_id AS b")


def _verify_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pairs that meet the similarity threshold, and the hot keys among the input pairs.

    One document may appear as ``b`` in a very large number of pairs, so ``b`` is joined last: its
    text is shuffled once per salt value rather than once per pair.
    """
    threshold = similarity.threshold_pct / 100
    pairs = save_step(pairs.distinct())
    hot_keys = find_hot_keys(pairs, "a", "b")

    def join_pair_values(df: DataFrame, value: Column) -> DataFrame:
        for side in ("a", "b"):
            values = candidate_docs.select("doc_id", value).toDF(side, f"{side}_value")
            df = salted_join(df, values, [side], hot_keys, ["a", "b"])
        return df.select("a", "b", "a_value", "b_value")

    def filter_by_estimated_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers, sizes = zip(
                batch["a_value"].flatten(), batch["b_value"].flatten()
            )
            estimates, n_filled = hyperminhash.estimate_jaccard(
                *map(_to_register_matrix, registers),
                *(side_sizes.to_numpy() for side_sizes in sizes),
            )
            std_error = np.sqrt(threshold * (1 - threshold) / n_filled)
            is_candidate = (
                estimates + similarity.estimate_margin * std_error + 1 / n_filled
                >= threshold
            )
            yield batch.select(["a", "b"]).filter(is_candidate)

    def filter_by_exact_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["a_value"]):
                chunk = batch[row_slice]
                is_similar = _are_similar(
                    chunk["a_value"], chunk["b_value"], similarity
                )
                yield chunk.select(["a", "b"]).filter(is_similar)

    sketch_pairs = join_pair_values(pairs, F.struct("registers", "n_shingles"))
    likely_pairs = sketch_pairs.mapInArrow(filter_by_estimated_jaccard, _PAIR_SCHEMA)
    return (
        join_pair_values(likely_pairs, F.col("text")).mapInArrow(
            filter_by_exact_jaccard, _PAIR_SCHEMA
        ),
        hot_keys,
    )


def _are_similar(
    left: pa.Array, right: pa.Array, similarity: SimilaritySettings
) -> list[bool]:
    texts = pa.concat_arrays([left, right]).dictionary_encode()
    shingle_sets = similarity.sets(texts.dictionary)
    results = []
    for left_index, right_index in texts.indices.to_numpy().reshape(2, -1).T:
        a = shingle_sets.of(left_index)
        b = shingle_sets.of(right_index)
        n_common = len(np.intersect1d(a, b, assume_unique=True))
        results.append(
            100 * n_common >= similarity.threshold_pct * (len(a) + len(b) - n_common)
        )
    return results


def _to_register_matrix(registers: pa.Array) -> np.ndarray:
    return binary_to_matrix(registers, "<u2", hyperminhash.N_BUCKETS)
