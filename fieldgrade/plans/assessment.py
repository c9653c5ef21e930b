"""Assessment pipelines that compute final scores and the full report from raw submissions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cache, partial, reduce

from pyspark.sql import DataFrame

from fieldgrade.cluster import checkpoint
from fieldgrade.codebook import Codebook
from fieldgrade.forms import Form
from fieldgrade.operators import benchmarks, cleaning, indicators, scoring
from fieldgrade.operators.display import for_display
from fieldgrade.operators.joins import Lookup, join_on
from fieldgrade.operators.labelling import (
    decoded_variables,
    with_labels,
    yes_no_variables,
)
from fieldgrade.operators.reshape import Derivation, apply_derivations, require_columns
from fieldgrade.scorecard import TOTAL_COLUMNS, Scorecard

_RESPONDENT_NAME_COLUMN = "primary_resp_name_final"


def final_scores(
    submissions_df: DataFrame,
    form: Form,
    scorecard: Scorecard,
    id_columns: Sequence[str] = ("row_id", "submission_key"),
) -> DataFrame:
    """Return the IDs, raw cohort keys, respondent, scores and colour of each consenting row."""
    scored_df = scoring.compute_scores(
        cleaning.normalize_text_columns(
            cleaning.drop_refusals(submissions_df), _RESPONDENT_NAME_COLUMN
        ),
        scorecard,
    )
    category_columns = (category.column for category in scorecard.categories)
    return scored_df.select(
        *id_columns,
        *form.cohort,
        form.respondent_key,
        _RESPONDENT_NAME_COLUMN,
        *category_columns,
        *TOTAL_COLUMNS,
    )


def full_report(
    submissions_df: DataFrame,
    form: Form,
    scorecard: Scorecard,
    codebook: Codebook,
    run_date: date,
    cohort_aggregates: Lookup | None = None,
) -> DataFrame:
    """Build the report of answers, points, indicators, benchmarks and labels per consenting row.

    Step order matters: scoring reads a profit of 0 before the trend step sets it to null, the
    cash reserve is benchmarked before its nulls are filled with 0, and labels are applied before
    the sentinel value. Cohort columns stay raw so that normalization never merges two cohorts.

    The wide rows only go through projections and a lookup join with ``cohort_aggregates``. If
    omitted, these are computed from ``submissions_df`` by :func:`compute_cohort_aggregates`.
    """
    cohort_aggregates = cohort_aggregates or compute_cohort_aggregates(
        submissions_df, form, scorecard
    )
    df = apply_derivations(
        cleaning.drop_refusals(submissions_df),
        # Fill nulls in the same projection as scoring. Filling them afterwards makes Spark's
        # optimizer duplicate each checklist's sum for every subset of its filled items.
        cleaning.fill_missing_answers(form, scorecard, submissions_df),
        cleaning.clean_text_and_dates(form, run_date, kept_raw=form.cohort),
        indicators.derive_practice_flags(scorecard),
        scoring.scores(scorecard),
        *_benchmarked_indicators(form),
        indicators.derive_areas(form, submissions_df.columns),
        indicators.derive_staffing(form),
        indicators.truck_labels(form),
    )
    df = df.drop(
        *{
            *cohort_aggregates.figures.columns,
            *indicators.TREND_INPUT_COLUMNS,
        }.difference(form.cohort)
    )
    df = cohort_aggregates.onto(df.select("*", indicators.cohort_trend_terms(form)))

    df = apply_derivations(
        df, scoring.derive_score_labels(scorecard), indicators.derive_cohort_trend()
    )
    df = cleaning.fill_zero(
        df.drop(*indicators.TREND_INPUT_COLUMNS), ["monthscashreserve"]
    )
    decoded_columns = decoded_variables(df, form, codebook)
    df = with_labels(
        df, [*yes_no_variables(df, codebook), *decoded_columns], form, codebook
    )
    return rename_report_columns(for_display(df, form, decoded_columns), form)


def rename_report_columns(df: DataFrame, form: Form) -> DataFrame:
    """Rename derived columns to the names used in the form's reports."""
    return df.withColumnsRenamed(dict(form.report.names))


def compute_cohort_aggregates(
    submissions_df: DataFrame, form: Form, scorecard: Scorecard
) -> Lookup:
    """Compute the report's cohort aggregates in one scan, keeping about twenty metrics per row."""
    require_columns(
        submissions_df, [*form.required, *scorecard.columns], f"the {form.job} report"
    )
    keys = form.cohort
    consenting_df = cleaning.drop_refusals(submissions_df)
    scored_df = apply_derivations(
        consenting_df, scoring.scores(scorecard), *_benchmarked_indicators(form)
    )
    metrics_df = checkpoint(
        scored_df.select(
            *keys,
            *(category.column for category in scorecard.categories),
            *TOTAL_COLUMNS,
            *(benchmark.indicator for benchmark in form.benchmarks),
            "ofp_asset_truck",
            indicators.cohort_trend_terms(form),
        )
    )
    measures = [
        benchmarks.category_measure(category.name) for category in scorecard.categories
    ]
    measures.append(benchmarks.TOTAL)
    frequencies_df = benchmarks.score_frequencies(metrics_df, keys, measures)
    truck_aggregates = (
        [indicators.cohort_truck_label()] if form.report.cohort_truck_flag else []
    )
    aggregate_dfs = [
        benchmarks.cohort_benchmarks(frequencies_df, keys, measures).drop(
            "respondents"
        ),
        benchmarks.indicator_benchmarks(metrics_df, keys, form.benchmarks),
        metrics_df.groupBy(*keys).agg(
            *indicators.cohort_trend_aggregates(), *truck_aggregates
        ),
    ]
    return Lookup(reduce(partial(join_on, keys=keys), aggregate_dfs), keys)


@cache
def _benchmarked_indicators(form: Form) -> tuple[Derivation, ...]:
    loyalty = indicators.loyalty_ratios(form)
    trends = indicators.financial_trends(form)
    return loyalty, trends, indicators.derive_cash_reserve()
