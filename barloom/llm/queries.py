"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

Each query returns a compact summary of its operator's result for every row of an input table.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import (
    alignment,
    bpe,
    cotraining,
    filter_audit,
    host_rules,
    licenses,
    mixing,
    multi_index,
    near_duplicates,
    passages,
    pii,
    sharding,
    token_files,
)
from barloom.llm.license_rules import BASE_RULES
from barloom.llm.tables import save_step
from barloom.llm.tokenizer_pair import TokenizerPair
from barloom.session import materialize, create_scratch_dir

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_SECRET_CONF = "spark.barloom.surrogateSecret"
SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 40
N_NEIGHBOURS = 5
QUERY_ID_MODULUS = 50
END_OF_DOCUMENT_ID = 1

_FALLBACK_SURROGATE_KEY = "a public key, for trials only"
_BYTE_TOKENIZER = "byte_bpe_50k.json"
_WORD_TOKENIZER = "word_bpe_49k.json"
_PIECE_TOKENIZER = "piece_bpe_32k.model"
_RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. If unset, warn and fall back to a publicly known key."""
    key = spark.conf.get(SURROGATE_SECRET_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo the surrogates", SURROGATE_SECRET_CONF
        )
    return key or _FALLBACK_SURROGATE_KEY


def plan_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with the corpus's word count, using ``SOURCE_WEIGHTS`` and at most 3 epochs."""
    return mixing.plan_mix(docs, mixing.cyclic_weights(*SOURCE_WEIGHTS), max_epochs=3)


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``ids``, the token count, and digests of the ids and the decoded text."""
    codec = bpe.load_codec(_resolve_tokenizer_path(_BYTE_TOKENIZER, tokenizer_dir))
    return bpe.encode_and_decode(docs.select("doc_id", "text"), codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict document quality probabilities with two co-trained classifiers and their ensemble."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return cotraining.classify_quality(read_corpus_table(spark, data_dir), labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of about 50 words or more that also occur in an earlier document."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return passages.remove_passages(docs, passages.find_repeated_passages(docs))


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids as compressed planes, then read back and checksum each document."""
    docs = read_corpus_table(spark, data_dir)
    path = create_scratch_dir(spark)
    tokenizer_path = _resolve_tokenizer_path(_WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(docs, path, tokenizer_path, END_OF_DOCUMENT_ID)
    stored = token_files.read_documents(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_corpus_table(spark, data_dir)
    mixed = mixing.with_copy_counts(docs, plan_training_mix(docs))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, along with their positions."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return pii.replace_personal_data(docs, get_surrogate_key(spark))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE ids and of the decoded text."""
    return encode_with_digests(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return multi_index.nearest_neighbours(vectors, queries, N_NEIGHBOURS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicates.find_near_duplicates(read_corpus_table(spark, data_dir))


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and filter result, using its source as the host."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    rule_results = host_rules.apply_document_rules(docs).drop("text")
    return host_rules.apply_host_rules(materialize(rule_results)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule_failed",
        "host_rate",
        "host_rejected",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by row count, so ``grown_shard`` is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return sharding.assign_shards(docs, N_SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per language what five filters remove at each step of all 120 filter orderings."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return filter_audit.audit_filters(read_corpus_table(spark, data_dir), labels)


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each text's byte-level and SentencePiece tokens, and score the links by frequency."""
    filenames = (_BYTE_TOKENIZER, _PIECE_TOKENIZER)
    pair = TokenizerPair(
        *(_resolve_tokenizer_path(name, tokenizer_dir) for name in filenames)
    )
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    aligned = save_step(
        alignment.align_tokenizations(docs, pair, with_digest=True).drop("text")
    )
    scored = alignment.score_links(
        aligned, save_step(alignment.count_pairs(aligned, pair)), pair
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels.

    Matches of the three base phrases are included even when another rule overrides them.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"] < len(BASE_RULES)
    )
    base_labels = licenses.distinct_labels(base_matches)
    return licenses.scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, "licenses")), ",").alias(
            "labels"
        ),
        "score",
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
