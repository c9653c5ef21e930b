"""Data quality checks for fieldwork and survey answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldgrade.analysis import answers, fieldwork, identity
from fieldgrade.analysis.revisions import changed_answers
from fieldgrade.forms import COHORT_KEYS, Form
from fieldgrade.operators import review
from fieldgrade.operators.cleaning import drop_refusals
from fieldgrade.operators.labelling import decoded_variables, labelled_answers
from fieldgrade.operators.reshape import union_forms
from fieldgrade.operators.scoring import compute_scores
from fieldgrade.plans.portfolio import Portfolio
from fieldgrade.sources.codebooks import parse_codebook_entries


def qc_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interview's duration with its cohort and enumerator means, including refusals."""
    interviews = Portfolio(spark, data_dir).interviews(
        "enumerator", *review.NAMES, "duration"
    )
    output_columns = review.review_columns("respondent_key")["duration"]
    durations = review.with_mean_durations(interviews, COHORT_KEYS)
    return durations.select("form", "row_id", "project", "phase_pl", *output_columns)


def enumerator_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each enumerator's workload, refusal rate, typical duration and scores vs. peers."""
    return fieldwork.summarize_enumerators(
        Portfolio(spark, data_dir).scored("enumerator", "duration")
    )


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interviews whose duration is an outlier within their cohort."""
    interviews = Portfolio(spark, data_dir).interviews("enumerator", "duration")
    return fieldwork.duration_outliers(interviews)


def overlapping_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interviews by the same enumerator that overlap in time, including refusals."""
    interviews = Portfolio(spark, data_dir).interviews(
        "enumerator", "starttime", "endtime"
    )
    return fieldwork.overlapping_interviews(interviews)


def colocated_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interviews within 30 metres of another respondent's, which may indicate fabrication."""
    required_columns = ("enumerator", "location_latitude", "location_longitude")
    return fieldwork.colocated_interviews(
        Portfolio(spark, data_dir).interviews(*required_columns)
    )


def copied_answer_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enumerators who submitted identical scored answers for different respondents."""
    portfolio = Portfolio(spark, data_dir)
    return union_forms(
        lambda form: fieldwork.find_duplicate_answer_sets(
            portfolio.submissions(form), form, portfolio.scorecard(form)
        )
    )


def repeated_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find respondents scored more than once in a cohort, as duplicates distort its benchmarks."""
    return fieldwork.find_duplicate_respondents(Portfolio(spark, data_dir).scored())


def respondent_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group respondent keys linked by shared phone numbers to detect duplicate enrolments."""
    interviews = Portfolio(spark, data_dir).interviews(*identity.PHONE_COLUMNS)
    return identity.identity_groups(drop_refusals(interviews))


def answer_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per interview and violated rule that the scores and indicators rely on."""
    portfolio = Portfolio(spark, data_dir)
    return union_forms(
        lambda form: answers.find_rule_violations(portfolio.consenting(form), form)
    )


def item_nonresponse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scored answer's nonresponse rate per cohort with the form's overall rate."""
    portfolio = Portfolio(spark, data_dir)

    def count_missing(form: Form) -> DataFrame:
        columns = portfolio.scorecard(form).answer_columns()
        return answers.missing_counts(portfolio.consenting(form), form.cohort, columns)

    return answers.nonresponse_rates(union_forms(count_missing))


def codebook_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answer codes without a valid label, and codebook codes that are never used."""
    portfolio = Portfolio(spark, data_dir)

    def check_coverage(form: Form) -> DataFrame:
        rows = portfolio.consenting(form)
        codebook = portfolio.codebook(form)
        variables = decoded_variables(rows, form, codebook)
        entries = parse_codebook_entries(portfolio.label_sheet(form), form)
        return answers.codebook_coverage(
            labelled_answers(rows, ["project"], variables, form, codebook).drop(
                "label"
            ),
            entries.where(col("variable_name").isin(variables)),
        )

    return union_forms(check_coverage)


def answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled answer's frequency and mean score per cohort and coded question."""
    portfolio = Portfolio(spark, data_dir)

    def score_and_label_answers(form: Form) -> DataFrame:
        rows = portfolio.consenting(form)
        codebook = portfolio.codebook(form)
        variables = decoded_variables(rows, form, codebook)
        passthrough_columns = [*form.cohort, "total_sc_final"]
        return labelled_answers(
            compute_scores(rows, portfolio.scorecard(form)),
            passthrough_columns,
            variables,
            form,
            codebook,
        )

    return answers.answer_frequencies(union_forms(score_and_label_answers), COHORT_KEYS)


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every answer changed by a revision with the final score delta, including refusals."""
    portfolio = Portfolio(spark, data_dir)
    scorecards = portfolio.scorecards
    return portfolio.for_both_forms(
        lambda form: changed_answers(portfolio.submissions(form), scorecards[form.name])
    )
