"""Column expressions for words and spans (structs with a ``start`` and an exclusive ``end``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("bigint")


def normalize_text(text: Column) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(text), r"\s{2,}|[\x09-\x0D]", " "))


def total(numbers: Column) -> Column:
    """Sum an integer array, returning 0 for a null array."""
    zero = lit(0).cast("bigint")
    return coalesce(aggregate(numbers, zero, lambda acc, x: acc + x), zero)


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def empty_spans() -> Column:
    return array().cast("array<struct<start:int,end:int>>")


def covered_length(spans: Column | str) -> Column:
    return total(transform(spans, lambda s: s["end"] - s["start"]))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans``. No span may be strictly contained in another."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            has_gap = (
                get(sorted_spans, index)["start"] > get(sorted_spans, index - 1)["end"]
            )
            return coalesce(has_gap, lit(True))

        first_spans = F.filter(sorted_spans, lambda _, index: has_gap_before(index))
        last_spans = F.filter(sorted_spans, lambda _, index: has_gap_before(index + 1))
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["end"]),
        )

    return let(sort_array(spans), merge_sorted)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in ``[0, length)`` left by ``spans``, which must be sorted and disjoint."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    gaps = zip_with(starts, ends, lambda start, end: span(start, end))
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])
