"""Extract rows and cells from non-nested HTML tables with explicit closing tags.

Uses regular expressions because Spark's ``xpath`` rejects ordinary HTML such as ``<br>``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.text import strip_whitespace

# Matches the rest of a tag after its name. Quoted attribute values may contain '>'.
_TAG_END_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_TAG_PATTERN = f"</?[A-Za-z!]{_TAG_END_PATTERN}"
_COMMENT_PATTERN = "(?s)<!--.*?-->"


def _element_pattern(tag: str) -> str:
    """Build a regex that captures the inner HTML of a ``tag`` element in group 1."""
    return rf"(?i)<{tag}(?=[\s>]){_TAG_END_PATTERN}((?:[^<]++|<(?!/{tag}\s*+>))*+)</{tag}\s*+>"


def extract_table_cells(html: Column | str, first_table_only: bool) -> Column:
    """Extract the inner HTML of each ``td``, grouped by ``tr``, from the first or all tables."""
    page = F.regexp_replace(html, _COMMENT_PATTERN, "")
    if first_table_only:
        tables = F.regexp_extract(page, _element_pattern("table"), 1)
    else:
        tables = F.array_join(
            F.regexp_extract_all(page, F.lit(_element_pattern("table"))), ""
        )
    rows = F.regexp_extract_all(tables, F.lit(_element_pattern("tr")))
    return F.transform(
        rows, lambda row: F.regexp_extract_all(row, F.lit(_element_pattern("td")))
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML character references.

    Uses Apache Commons Text, which ships with Spark, so decoding stays in the JVM.
    """
    decoded = F.try_reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        F.replace(text, F.lit("&apos;"), F.lit("'")),
    )
    return F.coalesce(F.when(text.contains("&"), decoded), text)


def spaced_text(cell: Column) -> Column:
    """Return a cell's display text, with tags stripped and whitespace collapsed."""
    text = decode_entities(F.regexp_replace(cell, _TAG_PATTERN, ""))
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def joined_text(cell: Column) -> Column:
    """Trim each text node in a cell and concatenate them without a separator."""
    text_nodes = F.transform(
        F.split(cell, _TAG_PATTERN),
        lambda node: strip_whitespace(decode_entities(node)),
    )
    # Skip the split for plain-text cells (the common case): it recompiles its regex for every cell.
    return F.when(cell.rlike(r"(?U)[<&\s]"), F.array_join(text_nodes, "")).otherwise(
        cell
    )
