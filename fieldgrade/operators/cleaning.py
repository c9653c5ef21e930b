"""Filtering interviews by cohort and consent, and cleaning their answers."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from fieldgrade.forms import Form
from fieldgrade.functions.branching import all_of
from fieldgrade.functions.clock import interview_date, years_before
from fieldgrade.functions.text import combine_location, normalize_title
from fieldgrade.operators.reshape import Derivation
from fieldgrade.scorecard import Scorecard

# Unscored columns where null means "no"; not every version of a form has them.
_BLANK_MEANS_NO = (
    "pts_records",
    *(f"pts_records{number}" for number in range(1, 6)),
    "pts_ledger",
    "rm_insurance",
    "rm_question",
    "rm_insurance97",
)
# Staff columns where null means "none".
_BLANK_MEANS_NO_STAFF = (
    "manager",
    "manager_men",
    "manager_women",
    "empl_unpaid_men",
    "empl_unpaid_women",
)


def select_cohort(df: DataFrame, cohort: Mapping[str, str | None]) -> DataFrame:
    """Filter to rows whose raw values match ``cohort`` exactly, using null-safe equality."""
    return df.where(all_of(col(key).eqNullSafe(value) for key, value in cohort.items()))


def is_refusal() -> Column:
    """Return whether consent was refused. A missing answer is not a refusal."""
    return col("consent").eqNullSafe(0)


def drop_refusals(df: DataFrame) -> DataFrame:
    """Drop rows where consent was refused, as they must not be scored or published."""
    return df.where(~is_refusal())


def normalize_text_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Normalize name and location columns to title case with single spaces."""
    return df.withColumns({name: normalize_title(col(name)) for name in columns})


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fill nulls with 0 in ``columns``, ignoring any that are missing from ``df``."""
    return df.fillna(0, sorted(set(columns) & set(df.columns)))


def skipped_as_zero(answer: Column, parent: str) -> Column:
    """Return the follow-up answer, or 0 if its parent question was answered no."""
    return when(col(parent) == 0, 0).otherwise(answer)


def fill_missing_answers(form: Form, scorecard: Scorecard, df: DataFrame) -> Derivation:
    """Zero-fill the null or skipped answers in ``df`` that scores and indicators treat as 0.

    This keeps the labels consistent with the points. Gate answers are excluded, since a null
    there must not be treated as a no. String columns keep their type and are filled with "0".
    """
    fill_values = {
        name: "0" if sql_type == "string" else 0 for name, sql_type in df.dtypes
    }
    scored_columns = [rule.column for rule in scorecard.rules if rule.fill_zero]
    staff_columns = [f"{form.staff_prefix}_{name}" for name in _BLANK_MEANS_NO_STAFF]
    fill_columns = (
        name
        for name in (*scored_columns, *staff_columns, *_BLANK_MEANS_NO)
        if name in fill_values
    )
    answers = {name: coalesce(name, lit(fill_values[name])) for name in fill_columns}
    for child, parent in {
        r.column: r.zero_if for r in scorecard.rules if r.zero_if
    }.items():
        answers[child] = skipped_as_zero(answers.get(child, col(child)), parent)
    gate_columns = {gate.answer for gate in scorecard.gates}
    return [
        {
            name: answers[name]
            for name in answers
            if name in fill_values and name not in gate_columns
        }
    ]


def clean_text_and_dates(
    form: Form, run_date: date, kept_raw: Collection[str] = ()
) -> Derivation:
    """Normalize text columns and derive the interview dates, location and bank account year.

    Columns in ``kept_raw`` are unchanged, and their normalized values go to ``<column>_tidy``.
    """
    normalized = {
        f"{name}_tidy" if name in kept_raw else name: normalize_title(col(name))
        for name in form.tidied
    }
    derived = {
        "startdate": interview_date(col("starttime")),
        "enddate": interview_date(col("endtime")),
        "location_combine": combine_location(col("admin3_final"), col("admin4_final")),
        "bankyear": years_before(run_date, col("ofp_bankacct_years")),
    }
    return normalized, derived
