"""Scoring expressions that convert answers to points."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, split, try_divide, when

from fieldgrade.functions.branching import case_when, map_value
from fieldgrade.functions.numbers import sum_columns

FULL_POINTS = 100.0


def score_choice(answer: Column, points_by_code: Mapping[int, float]) -> Column:
    """Return the points for the selected code, or 0 for null or unmapped codes."""
    return map_value(
        answer, {code: float(points) for code, points in points_by_code.items()}, 0.0
    )


def score_yes(answer: Column) -> Column:
    """Return full points for yes, or 0 for no, "don't know" and null."""
    return score_choice(answer, {1: FULL_POINTS})


def score_present(answer: Column) -> Column:
    """Return full points for any non-null answer, including 0."""
    return when(answer.isNotNull(), FULL_POINTS).otherwise(0.0)


def score_checklist(items: Iterable[tuple[Column, float]]) -> Column:
    """Return the weighted sum of answers; null if any answer is null, even with zero weight."""
    return sum_columns(answer * float(points) for answer, points in items)


def score_first_match(
    answer: Column,
    points_by_code: Mapping[int, float],
    null_points: float = 0.0,
    whole_tokens: bool = False,
) -> Column:
    """Return the points for the first listed code found in a space-separated answer, else 0.

    Uses substring matching unless ``whole_tokens`` is set, so "12" matches code 2.
    """

    def contains_code(code: int) -> Column:
        if whole_tokens:
            return array_contains(split(answer, " "), str(code))
        return answer.contains(str(code))

    cases = [
        (contains_code(code), float(points)) for code, points in points_by_code.items()
    ]
    return case_when([(answer.isNull(), float(null_points)), *cases], 0.0)


def score_share(parts: Sequence[tuple[Column, Column]], base: Column) -> Column:
    """Return the mean percentage of ``base`` over the applicable ``(count, applies)`` parts.

    The result is not capped at 100. Returns 0 if no part applies; otherwise returns null if an
    applicable count is null or ``base`` is null or zero.
    """
    num_applicable = sum_columns(
        when(applies, 1.0).otherwise(0.0) for _, applies in parts
    )
    total = sum_columns(when(applies, count).otherwise(0.0) for count, applies in parts)
    return when(num_applicable == 0, 0.0).otherwise(
        try_divide(total, num_applicable * base) * 100.0
    )
