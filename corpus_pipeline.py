"""Convert raw documents into token IDs for a training mix.

    spark-submit --conf spark.checkpoint.dir=... --conf spark.barloom.surrogateSecret=... \\
        corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one, and all but the last preserve their input
columns. Every stage handles texts of any length without truncation, and returns empty output for
empty input. See each operator for how it handles nulls and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barloom.llm import host_rules, mixing, near_duplicates, pii, queries
from barloom.llm.tables import save_step
from barloom.session import passing_scratch, create_scratch_dir, create_session_builder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive documents, and all documents from rejected sources."""
    return host_rules.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near duplicates: the document with the smallest ID."""
    return near_duplicates.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped."""
    return pii.pseudonymize(docs, queries.get_surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Oversampled documents appear as duplicate rows."""
    return mixing.sample_mix(docs, queries.plan_training_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token IDs with digests of the IDs and the decoded text."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("mix_sources", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, saving intermediate results as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        stage_dir = create_scratch_dir(spark)
        with passing_scratch():
            docs = save_step(stage(spark, docs, sf_dir), stage_dir)
    return final_stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args(argv)
    spark = create_session_builder().getOrCreate()
    if not spark.conf.get(queries.SURROGATE_SECRET_CONF, None):
        parser.error(
            f"set {queries.SURROGATE_SECRET_CONF}, or anyone could undo the surrogates"
        )
    run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
