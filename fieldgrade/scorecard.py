"""Scorecard model: scoring rules, weighted questions and categories, and gates that cap totals."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

# Customer service, performance tracking, planning, risk and engagement, operations and finance.
CATEGORIES = ("cs", "pts", "pp", "rm", "ofp")

# Inclusive upper bounds of the low and middle score bands.
BAND_CUTS = (33.0, 66.0)
COLOURS = ("Red", "Yellow", "Green")


def category_column(category: str) -> str:
    """Return the name of a category's weighted score column."""
    return f"{category}_categ_scw"


CATEGORY_COLUMNS = tuple(category_column(category) for category in CATEGORIES)
TOTAL_COLUMNS = ("total_sc", "total_sc_final", "total_sc_categ")


class QuestionKind(str, Enum):
    """How a question converts answers to points; see :mod:`fieldgrade.functions.points`."""

    CHOICE = "choice"
    CHECKLIST = "checklist"
    PRESENT = "present"
    SHARE = "share"
    # Codes match as substrings, and a missing answer scores full points.
    FIRST_MATCH = "first_match"
    # Codes match whole tokens only, and a missing answer scores no points.
    FIRST_TOKEN = "first_token"
    # The rule's column already holds the points, computed by a caller-defined expression.
    PRECOMPUTED = "precomputed"

    @property
    def is_coded(self) -> bool:
        """Whether the question's rules list the codes of a single answer column."""
        return self in (
            QuestionKind.CHOICE,
            QuestionKind.FIRST_MATCH,
            QuestionKind.FIRST_TOKEN,
        )


@dataclass(frozen=True)
class Rule:
    """A scoring rule: an answer column and the points it is worth.

    The answer is treated as 0 if it is null and ``fill_zero`` is set, or if the ``zero_if``
    column is 0. In a share question, the rule applies only where the ``applies_if`` column is 1.
    """

    column: str
    points: float = 100.0
    code: int | None = None
    fill_zero: bool = False
    zero_if: str | None = None
    applies_if: str | None = None


@dataclass(frozen=True)
class Question:
    """A scored question. ``base`` is the denominator column of a share question."""

    name: str
    weight: float
    kind: QuestionKind
    rules: tuple[Rule, ...]
    base: str | None = None

    def __post_init__(self) -> None:
        if not self.rules:
            raise ValueError(f"question {self.name} has no rules")
        if self.kind is QuestionKind.SHARE and not self.base:
            raise ValueError(
                f"question {self.name} is a share but names no base column"
            )
        distinct_inputs = {
            (rule.column, rule.fill_zero, rule.zero_if) for rule in self.rules
        }
        if len(distinct_inputs) > 1 and self.kind not in (
            QuestionKind.CHECKLIST,
            QuestionKind.SHARE,
        ):
            raise ValueError(
                f"the rules of question {self.name} must read the same answer"
            )

    @property
    def columns(self) -> list[str]:
        """All input columns required by the question."""
        rule_columns = [
            name for r in self.rules for name in (r.column, r.zero_if, r.applies_if)
        ]
        return [name for name in (*rule_columns, self.base) if name]

    @property
    def points_column(self) -> str:
        return f"{self.name}_sc"

    @property
    def weighted_column(self) -> str:
        return f"{self.name}_scw"


@dataclass(frozen=True)
class Category:
    """A weighted group of questions, summed in order; reordering can change how ties round."""

    name: str
    weight: float
    questions: tuple[Question, ...]

    @property
    def column(self) -> str:
        return category_column(self.name)


@dataclass(frozen=True)
class ScoreGate:
    """A practice that a business must follow to score above the cap."""

    status_column: str
    answer: str
    reason: str


# Dashboards match on these exact reason strings in the reports, including the misspelling.
GATES = (
    ScoreGate("cc_bk", "pts_bk", "does not do bookkeeping"),
    ScoreGate("cc_reg", "ee_reg", "not officially registred"),
)


@dataclass(frozen=True)
class Scorecard:
    """The complete scoring configuration for one form."""

    categories: tuple[Category, ...]
    gates: tuple[ScoreGate, ...] = GATES
    cap: float = 66.0

    def __post_init__(self) -> None:
        names = [question.name for question in self.questions]
        if not names or len(names) != len(set(names)):
            raise ValueError("a scorecard needs questions, each with a name of its own")

    @property
    def questions(self) -> list[Question]:
        return [question for _, question in self.entries]

    @property
    def entries(self) -> list[tuple[Category, Question]]:
        """All ``(category, question)`` pairs."""
        return [
            (category, q) for category in self.categories for q in category.questions
        ]

    @property
    def rules(self) -> list[Rule]:
        return [rule for question in self.questions for rule in question.rules]

    @property
    def columns(self) -> list[str]:
        """The distinct input columns required for scoring."""
        question_columns = [
            name for question in self.questions for name in question.columns
        ]
        return list(
            dict.fromkeys([*question_columns, *(gate.answer for gate in self.gates)])
        )

    def answer_columns(self, *kinds: QuestionKind) -> list[str]:
        """Return the distinct answer columns, optionally filtered by question kind."""
        questions = [q for q in self.questions if not kinds or q.kind in kinds]
        return list(dict.fromkeys(rule.column for q in questions for rule in q.rules))

    def question(self, name: str) -> Question:
        """Look up a question by name."""
        return {question.name: question for question in self.questions}[name]

    def with_question(self, question: Question) -> Scorecard:
        """Return a copy in which ``question`` replaces the question with the same name."""
        existing = self.question(question.name)
        categories = tuple(
            replace(
                c,
                questions=tuple(question if q is existing else q for q in c.questions),
            )
            for c in self.categories
        )
        return replace(self, categories=categories)
