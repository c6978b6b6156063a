"""Expressions for parsing fields from fixed-width and hand-edited text."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, regexp_replace, when

Span = tuple[int, int]

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"
# The lookbehind keeps matching linear-time on lines with long runs of inner whitespace.
OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"


def extract_span(line: Column, span: Span) -> Column:
    """Return the substring at ``span``, a 1-based inclusive ``(start, end)`` range."""
    start, end = span
    return line.substr(start, end - start + 1)


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces and tabs, returning null if the result is empty."""
    return nullif(btrim(text, lit(" \t")), lit(""))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, OUTER_WHITESPACE_PATTERN, "")


def parse_field(line: Column, span: Span, data_type: str) -> Column:
    """Parse a padded field as ``string``, ``double``, ``int`` or ``bigint``; null if invalid.

    Numeric fields must be plain numbers. A cast alone would also accept ``1e3``, ``NaN`` or ``7d``.
    """
    text = trim_to_null(extract_span(line, span))
    if data_type == "string":
        return text
    pattern = DECIMAL_PATTERN if data_type == "double" else INTEGER_PATTERN
    return when(text.rlike(pattern), text.try_cast(data_type))
