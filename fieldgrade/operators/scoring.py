"""Scoring interviews against a scorecard. A row's score depends on no other row."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fieldgrade.functions import points
from fieldgrade.functions.bands import band, band_thirds, cap_score, gate_status
from fieldgrade.functions.numbers import sum_columns, null_as_zero, round_half_even
from fieldgrade.operators.cleaning import skipped_as_zero
from fieldgrade.operators.reshape import (
    Derivation,
    apply_derivations,
    require_columns,
    unpivot_to_rows,
)
from fieldgrade.scorecard import (
    BAND_CUTS,
    COLOURS,
    Category,
    QuestionKind,
    Question,
    Rule,
    Scorecard,
)

# Report wording for the low, middle and high band.
PERFORMANCE_LABELS = ("Basic Performance", "Moderate Performance", "Top Performance")
SCORE_THIRD_LABELS = ("Bottom 1/3", "Middle 1/3", "Top 1/3")
BAND_DESCRIPTIONS = (
    "Very immature, needs basic systems and mgmt practices",
    "Average application of mgmt systems and practices, can improve operational and financial performance",
    "Top performer, areas for improvement",
)


def compute_scores(df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add every step from raw answers to the final score; unused steps cost nothing.

    * ``<question>_sc`` and ``<question>_scw``: points and weighted points, unrounded.
    * ``<category>_categ_scw``: the weighted category score, to one decimal.
    * ``total_sc``: the sum of the rounded category scores.
    * ``total_sc_final`` and ``total_sc_categ``: the total after the gates, and its colour.
    """
    require_columns(df, scorecard.columns, "the scorecard")
    return apply_derivations(df, scores(scorecard))


@lru_cache(maxsize=32)
def scores(scorecard: Scorecard) -> Derivation:
    """The columns of :func:`score`; kept, because each of their many parts takes a JVM call."""
    weighted = {
        q.weighted_column: col(q.points_column) * q.weight for q in scorecard.questions
    }
    categories = {}
    for category in scorecard.categories:
        earned = sum_columns(
            null_as_zero(weighted[q.weighted_column]) for q in category.questions
        )
        categories[category.column] = round_half_even(earned * category.weight, 1)
    total = total_score(map(col, categories))
    final = final_score(total, scorecard)
    colour = band(final, BAND_CUTS, COLOURS)
    return (
        {
            question.points_column: question_points(question)
            for question in scorecard.questions
        },
        {**weighted, **categories},
        {"total_sc": total, "total_sc_final": final, "total_sc_categ": colour},
    )


def derive_score_labels(scorecard: Scorecard) -> Derivation:
    """A scored row's gate verdicts, and its bands in words.

    ``score_band`` and ``score_third`` describe the total before the gates, and the other two
    the final score. All bands are fixed ranges of the scale, not shares of the cohort.
    """
    total = col("total_sc")
    final = col("total_sc_final")
    verdicts = {
        gate.status_column: gate_status(
            total, col(gate.answer), scorecard.cap, gate.reason
        )
        for gate in scorecard.gates
    }
    bands = {
        "score_band": band(total, BAND_CUTS, PERFORMANCE_LABELS),
        "score_third": band(total, BAND_CUTS, SCORE_THIRD_LABELS),
        "total_sc_grouping": band_thirds(final, PERFORMANCE_LABELS),
        "total_sc_desc": band(final, BAND_CUTS, BAND_DESCRIPTIONS),
    }
    return [{**verdicts, **bands}]


def points_by_question(df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """One row per interview and question, with its points and weighted points."""
    questions = (
        {
            "question": question.name,
            "category": category.name,
            "points": col(question.points_column),
            "weighted_points": col(question.weighted_column),
        }
        for category, question in scorecard.entries
    )
    return unpivot_to_rows(compute_scores(df, scorecard), ["row_id"], questions)


def rule_answer(rule: Rule) -> Column:
    """A raw answer as the rule reads it, after its zero fill and skip logic."""
    answer = null_as_zero(rule.column) if rule.fill_zero else col(rule.column)
    return skipped_as_zero(answer, rule.zero_if) if rule.zero_if else answer


@lru_cache(maxsize=1024)
def question_points(question: Question) -> Column:
    """The points that a row's raw answers earn for one question."""
    rules = question.rules
    if question.kind is QuestionKind.CHECKLIST:
        return points.score_checklist(
            (rule_answer(rule), rule.points) for rule in rules
        )
    if question.kind is QuestionKind.SHARE:
        parts = [(rule_answer(rule), _rule_applies(rule)) for rule in rules]
        return points.score_share(parts, col(question.base))

    answer = rule_answer(rules[0])
    if question.kind is QuestionKind.PRESENT:
        return points.score_present(answer)
    if question.kind is QuestionKind.PRECOMPUTED:
        return answer.cast("double")

    worth: dict[int, float] = {}
    for rule in rules:
        worth.setdefault(rule.code, rule.points)
    if question.kind is QuestionKind.CHOICE:
        return points.score_choice(answer, worth)
    if question.kind is QuestionKind.FIRST_MATCH:
        return points.score_first_match(answer, worth, null_points=points.FULL_POINTS)
    return points.score_first_match(answer, worth, whole_tokens=True)


def category_points(category: Category) -> Column:
    """The sum of a scored row's weighted points in one category; missing points add nothing."""
    return sum_columns(
        null_as_zero(question.weighted_column) for question in category.questions
    )


def total_score(category_scores: Iterable[Column]) -> Column:
    """The total of category scores that are already rounded."""
    return round_half_even(sum_columns(category_scores), 1)


def final_score(total: Column, scorecard: Scorecard) -> Column:
    """A total after the scorecard's gates."""
    return cap_score(
        total, [col(gate.answer) for gate in scorecard.gates], scorecard.cap
    )


def _rule_applies(rule: Rule) -> Column:
    return col(rule.applies_if) == 1 if rule.applies_if else lit(True)
