"""Flags and display labels for report columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from fieldgrade.forms import UNKNOWN
from fieldgrade.functions.branching import all_of, map_value
from fieldgrade.functions.numbers import sum_columns, null_as_zero
from fieldgrade.functions.text import format_plain_number

NOT_APPLICABLE = "N/A"
NOT_AVAILABLE = "Not available"
DONT_KNOW = "I don't know"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def any_selected(items: Iterable[Column]) -> Column:
    """Return 1 if the checklist items sum to at least 1, else 0. Nulls count as 0."""
    return flag(sum_columns(null_as_zero(item).cast("bigint") for item in items) >= 1)


def all_zero_flag(counts: Iterable[Column]) -> Column:
    """Return 1 if every count is non-null and zero, else 0."""
    return flag(all_of(count == 0 for count in counts))


def yes_if(condition: Column, otherwise: str = "No") -> Column:
    """Return "Yes" if the condition is true, or ``otherwise`` if it is false or null."""
    return when(condition, "Yes").otherwise(otherwise)


def answered_label(answer: Column) -> Column:
    """Return "Yes" for a non-null answer, else "N/A"."""
    return yes_if(answer.isNotNull(), NOT_APPLICABLE)


def yes_no_label(answer: Column) -> Column:
    """Map 1 to "Yes", 0 to "No" and anything else to "N/A"."""
    return map_value(answer, {1: "Yes", 0: "No"}, NOT_APPLICABLE)


def yes_no_unknown_label(answer: Column, unknown_label: str = DONT_KNOW) -> Column:
    """Like :func:`yes_no_label`, but map the "don't know" code to ``unknown_label``."""
    return map_value(
        answer, {1: "Yes", 0: "No", UNKNOWN: unknown_label}, NOT_APPLICABLE
    )


def number_label(value: Column, digits: int | None = None) -> Column:
    """Format a number in plain decimal notation, or return "N/A" if it is null."""
    return coalesce(format_plain_number(value, digits), lit(NOT_APPLICABLE))


def show_if_known(known_flag: Column, value: Column) -> Column:
    """Return the value if the respondent reported knowing it, else null."""
    return when(known_flag == 1, value)
