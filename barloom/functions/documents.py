"""Strict parsing of JSON documents stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard JSON, plus the unquoted NaN and Infinity that Python's encoder writes.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def is_json_object(body: Column) -> Column:
    """Check whether ``body`` is exactly one complete JSON object.

    ``from_json`` returns partial results for truncated documents and ignores trailing text. To
    detect both, the document is wrapped in an array and followed by a sentinel element, which the
    parser only reaches if the document ends cleanly. The sentinel contains the hash of the input,
    so the input cannot spoof it.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit("["), body, F.lit(', {"end": "'), sentinel, F.lit('"}]'))
    items = F.from_json(wrapped, "ARRAY<STRUCT<end: STRING>>", _JSON_OPTIONS)
    return body.rlike(r"\A\s*\{") & F.get(items, 1)["end"].eqNullSafe(sentinel)


def parse_json_object(body: Column, schema: str) -> Column:
    """Parse ``body`` into a struct, or return null if it is not a complete JSON object.

    A type mismatch nulls only the affected field.
    """
    return F.when(is_json_object(body), F.from_json(body, schema, _JSON_OPTIONS))
