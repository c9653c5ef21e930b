"""Load scorecards from a table with one row per rule."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from fieldgrade.operators.reshape import require_columns
from fieldgrade.scorecard import Category, QuestionKind, Question, Rule, Scorecard
from fieldgrade.sources.settings import collect_settings

RULE_COLUMNS = {
    "rule_id": "bigint",
    "form": "string",
    "category": "string",
    "category_weight": "double",
    "question": "string",
    "question_weight": "double",
    "rule_kind": "string",
    "input_column": "string",
    "code": "int",
    "points": "double",
    "fill_zero": "boolean",
    "zero_if": "string",
    "applies_if": "string",
    "base_column": "string",
}


def load_scorecards(rules_df: DataFrame) -> dict[str, Scorecard]:
    """Load each form's scorecard. ``rule_id`` sets the matching and summation order."""
    require_columns(rules_df, RULE_COLUMNS, "the scorecard table")
    typed_df = rules_df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in RULE_COLUMNS.items())
    )
    rows = sorted(
        collect_settings(typed_df, "the scorecard table"), key=lambda row: row.rule_id
    )
    return {
        form: Scorecard(
            tuple(map(_parse_category, _group_rows_by(form_rows, "category").values()))
        )
        for form, form_rows in _group_rows_by(rows, "form").items()
    }


def _group_rows_by(rows: Iterable[Row], column: str) -> dict[str, list[Row]]:
    groups: dict[str, list[Row]] = {}
    for row in rows:
        groups.setdefault(row[column], []).append(row)
    return groups


def _parse_category(rows: list[Row]) -> Category:
    questions = tuple(map(_parse_question, _group_rows_by(rows, "question").values()))
    return Category(rows[0].category, rows[0].category_weight, questions)


def _parse_question(rows: list[Row]) -> Question:
    first_row = rows[0]
    kind = QuestionKind(first_row.rule_kind)
    rules = tuple(
        Rule(
            column=row.input_column,
            points=row.points,
            code=row.code if kind.is_coded else None,
            fill_zero=bool(row.fill_zero),
            zero_if=row.zero_if or None,
            applies_if=row.applies_if or None,
        )
        for row in rows
    )
    return Question(
        first_row.question,
        first_row.question_weight,
        kind,
        rules,
        first_row.base_column or None,
    )
