"""Small test corpora and pure-Python reference implementations of the text operators."""

import os
import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
LABELS_SCHEMA = "doc_id LONG, quality INT, toxic INT"
EMBEDDINGS_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT"

# Names that collide with output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "a b block content copies decoded document draw found group host ids kept label local margins "
    "n_entities n_words origin others passages place quota root row_number salt Shard size slot "
    "hub piece source_key target variant verdict weight odd.`name"
).split()

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words joined by odd\x1cspaces\x85here",
    "I'm sure it's 'quoted', they'll've  two spaces\n\n\nand lines \n",
    "ÀÉÎ straße İstanbul ΟΔΟΣ é J̌ ́x 日本語のテキスト １２３ ½ 😀👍🏽",
    "a  <|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w> word</w>",
    "nul\x00byte ﻿� a՘b \U00010d50\U000323b0",
    "a" * 3001 + " " + "ab" * 700 + "!" * 999,
    "#*$%&|<> line\nline\n#*$%&|<> line\n \n \nline\r\nline",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words, varied enough that word 5-grams practically never repeat."""
    rng = random.Random(seed)
    syllables = "ba co di fu ge hi ko lu me no pa re si tu vo ze".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> tuple:
    return doc_id, text, "en", source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Return edge-case, typical and very long documents, with nulls in every column but the id."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(2, 49),
        generate_text(3, 60_000),
    ]
    sources = ["web", None, "Web", "", "é"]
    rows = [
        make_document(3 * i - 9, text, sources[i % 5]) for i, text in enumerate(texts)
    ]
    return [*rows[::-1], (2**62, generate_text(4, 70), None, None, None)]


def make_invalid_id_documents() -> list[tuple]:
    """Return rows with null ids, duplicate rows, and two different texts that share an id."""
    rows = [
        make_document(None, generate_text(5, 60)),
        make_document(None, None),
        make_document(1, generate_text(6, 60)),
    ] * 2
    return [
        *rows,
        make_document(2, generate_text(7, 60)),
        make_document(2, generate_text(8, 60)),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns set to their own name, plus a map column, which Spark cannot hash or sort."""
    extra_columns = [
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    rows = result_df.toArrow().to_pylist()
    assert rows
    for row in rows:
        assert all(
            row[name] == name
            for name in CONFLICTING_COLUMN_NAMES
            if name not in overwritten_columns
        )


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert max(Counter(row["doc_id"] for row in rows).values(), default=1) == 1
    return {row["doc_id"]: row for row in rows}


def write_corpus(output_dir, docs=(), labels=(), embeddings=()) -> str:
    tables = [("documents", docs, DOCUMENTS_SCHEMA), ("labels", labels, LABELS_SCHEMA)]
    for name, rows, schema in [*tables, ("embeddings", embeddings, EMBEDDINGS_SCHEMA)]:
        pq.write_table(create_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def split_lowercase_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in split_words(text)]


def make_ngrams(words: list, n: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(n))))
