"""Replace personally identifiable information (PII) with realistic surrogates.

Covers email, street, IP and hardware addresses; phone, card, account and national ID numbers;
credentials; and person names. All spellings of an entity map to the same surrogate, and distinct
entities map to distinct surrogates. The mapping is determined by the key alone, so no shuffle is
needed and no PII lookup table is ever stored.

Texts without PII are unchanged, null texts stay null, and an empty input returns no rows. Rows are
processed independently, so duplicate rows remain identical. Texts and values of any length are
processed whole, in linear time and memory. Result columns overwrite existing columns of the same
name, and ``n_chars``, if present, is updated to match the new text.
"""

import re
from collections.abc import Iterable
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import with_arrow_columns
from barloom.llm.entities import IDENTIFIER_PREFILTER, find_mentions
from barloom.llm.people import PERSON_PREFILTER, Mention
from barloom.llm.surrogates import Entity, Surrogates, normalize_entity, match_format
from barloom.llm.tables import columns_except

_RESULT_SCHEMA = (
    "text STRING, n_entities INT, n_collisions INT, "
    "replacements ARRAY<STRUCT<kind STRING, start INT, stop INT>>"
)
_IDENTIFIER_ATTEMPTS = range(2, 64)


def replace_personal_data(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``n_entities``, ``n_collisions`` and ``replacements``.

    ``replacements`` lists each surrogate's kind and its code point range in the new text.
    """
    surrogates = Surrogates(key)

    def rewrite_batch(texts: pa.Array) -> list:
        prefilter_masks = [
            pc.match_substring_regex(texts, x)
            for x in (IDENTIFIER_PREFILTER, PERSON_PREFILTER)
        ]
        rows = [
            (
                replace_mentions(text, find_mentions(text, *flags), surrogates)
                if any(flags)
                else (text, 0, 0, [])
            )
            for text, *flags in zip(
                *(column.to_pylist() for column in (texts, *prefilter_masks))
            )
        ]
        return list(zip(*rows))

    rewritten_df = with_arrow_columns(docs, "text", rewrite_batch, _RESULT_SCHEMA)
    if "n_chars" not in docs.columns:
        return rewritten_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    is_changed = F.col("n_entities") > 0
    return rewritten_df.withColumn(
        "n_chars", F.when(is_changed, length).otherwise(F.col("n_chars"))
    )


def pseudonymize(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Return the documents with PII replaced, keeping only the input columns."""
    updated_cols = [name for name in ("text", "n_chars") if name in docs.columns]
    passthrough = F.struct(*columns_except(docs, *updated_cols)).alias("others")
    rewritten_df = replace_personal_data(docs.select(*updated_cols, passthrough), key)
    return rewritten_df.select(
        *(
            name if name in updated_cols else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def replace_mentions(
    text: str, mentions: list[Mention], surrogates: Surrogates
) -> tuple:
    """Replace the mentions in one text and return its ``_RESULT_SCHEMA`` row."""
    entities = [
        normalize_entity(x.kind, text[x.start : x.stop], x.gender) for x in mentions
    ]
    has_names = any(entity.kind.endswith("_name") for entity in entities)
    words = re.findall(r"[^\W\d]+", text.lower()) if has_names else ()
    mapping, n_collisions = choose_surrogates(entities, surrogates, words)
    parts, replacements, cursor, shift = [], [], 0, 0
    for (start, stop, kind, _), entity in zip(mentions, entities):
        surrogate = match_format(text[start:stop], kind, mapping[entity])
        parts += [text[cursor:start], surrogate]
        replacements.append((kind, start + shift, start + shift + len(surrogate)))
        cursor = stop
        shift = shift + len(surrogate) - (stop - start)
    return "".join([*parts, text[cursor:]]), len(mapping), n_collisions, replacements


def choose_surrogates(
    entities: Iterable[Entity], surrogates: Surrogates, words: Iterable[str] = ()
) -> tuple[dict[Entity, str], int]:
    """Return distinct surrogates for one document's entities, and the number of collisions.

    An entity's first choice collides if it equals an original value, one of the document's
    ``words``, or an earlier entity's surrogate. It is then retried until the result is none of
    those and is not any entity's first choice. Retries for names are unbounded and always succeed.
    If the document exhausts an identifier format, the identifier keeps its first choice, which is
    unique among identifiers.
    """
    mapping = {entity: surrogates.propose(entity) for entity in dict.fromkeys(entities)}
    originals = {entity.value for entity in mapping}.union(words)
    reserved = originals | set(mapping.values())
    assigned = set()
    n_collisions = 0
    for entity, value in mapping.items():
        if value in originals or value in assigned:
            n_collisions += 1
            attempts = (
                count(2) if entity.kind.endswith("_name") else _IDENTIFIER_ATTEMPTS
            )
            alternatives = (surrogates.propose(entity, attempt) for attempt in attempts)
            mapping[entity] = value = next(
                (x for x in alternatives if x not in reserved), value
            )
        reserved.add(value)
        assigned.add(value)
    return mapping, n_collisions
