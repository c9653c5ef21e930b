"""Conditional expression helpers."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from fieldgrade.forms import FORMS, Form


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN from ``(condition, result)`` pairs, falling back to ``default``."""
    first, *rest = cases
    expr = reduce(lambda acc, case: acc.when(*case), rest, when(*first))
    return expr if default is None else expr.otherwise(default)


def map_value(value: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up a value in a small mapping, returning ``default`` for null or unmapped values."""
    return case_when(
        ((value == key, result) for key, result in mapping.items()), default
    )


def by_form(build_expr: Callable[[Form], Any]) -> Column:
    """Select a form-specific expression based on the row's ``form`` column."""
    return map_value(col("form"), {form.name: build_expr(form) for form in FORMS})


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false for empty input."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true for empty input."""
    return reduce(operator.and_, conditions, lit(True))
