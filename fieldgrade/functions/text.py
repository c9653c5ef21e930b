"""Text normalization and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    initcap,
    lit,
    regexp_replace,
    replace,
    trim,
    when,
)

_WHITE_SPACE = r"\p{IsWhite_Space}+"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD_START_WITHOUT_SPACE = rf"([^ {_CASED}])(?=[{_CASED}])"
# Fast path: most values are already normalized, and one regex match is much cheaper than rewriting.
_PLAIN_WORD = "(?:[A-Z][a-z]*+|[0-9]++)"
_NORMALIZED_TEXT_PATTERN = rf"\A{_PLAIN_WORD}(?: {_PLAIN_WORD})*+\z"


def normalize_title(text: Column) -> Column:
    """Convert to title case, collapsing and trimming whitespace. Null becomes an empty string.

    Any uncased character is a word boundary, so "o'neil 3rd" becomes "O'Neil 3Rd". ``initcap``
    splits only on spaces, so a temporary tab-and-space delimiter is inserted at other boundaries.
    This is safe because any tabs in the input have already been replaced.
    """
    collapsed = trim(regexp_replace(coalesce(text, lit("")), _WHITE_SPACE, " "))
    delimited = regexp_replace(collapsed, _WORD_START_WITHOUT_SPACE, "$1\t ")
    normalized = replace(initcap(delimited), lit("\t "))
    return when(text.rlike(_NORMALIZED_TEXT_PATTERN), text).otherwise(normalized)


def combine_location(ward: Column, village: Column) -> Column:
    """Format a location as "ward, village", keeping the comma even if either is null or empty."""
    return concat_ws(", ", coalesce(ward, lit("")), coalesce(village, lit("")))


def format_plain_number(value: Column, digits: int | None = None) -> Column:
    """Format a number without scientific notation, thousands separators or negative zero.

    Uses exactly ``digits`` decimal places, or by default as many as needed (at least one).
    """
    decimals = "0" + "#" * 19 if digits is None else "0" * digits
    pattern = f"0.{decimals}" if decimals else "0"
    return call_function("format_number", value + 0.0, lit(pattern))


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and hyphens literally."""
    return "`" + name.replace("`", "``") + "`"
