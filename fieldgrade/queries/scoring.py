"""Per-interview scoring queries and scorecard audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldgrade.analysis import scorecard_audit
from fieldgrade.forms import Form
from fieldgrade.operators.reshape import (
    apply_derivations,
    derived_column_names,
    union_forms,
)
from fieldgrade.operators.scoring import (
    points_by_question,
    compute_scores,
    derive_score_labels,
)
from fieldgrade.plans.portfolio import Portfolio
from fieldgrade.scorecard import CATEGORY_COLUMNS, TOTAL_COLUMNS


def question_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted and weighted points for each interview and question."""
    portfolio = Portfolio(spark, data_dir)
    return union_forms(
        lambda form: points_by_question(
            portfolio.consenting(form), portfolio.scorecard(form)
        )
    )


def respondent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interview's category scores, total, final score after gates, and colour band."""
    respondents = Portfolio(spark, data_dir).respondents()
    return respondents.select(
        "form", "row_id", "respondent_key", *CATEGORY_COLUMNS, *TOTAL_COLUMNS
    )


def score_gates_and_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report labels for each score: both gate statuses, bands and description."""
    portfolio = Portfolio(spark, data_dir)

    def label_scores(form: Form) -> DataFrame:
        labels = derive_score_labels(portfolio.scorecard(form))
        labelled_df = apply_derivations(
            compute_scores(portfolio.consenting(form), portfolio.scorecard(form)),
            labels,
        )
        return labelled_df.select(
            "row_id", "total_sc", "total_sc_final", *derived_column_names(labels)
        )

    return union_forms(label_scores)


def financing_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scores that change if financing codes match whole tokens and missing answers score 0."""
    portfolio = Portfolio(spark, data_dir)
    return union_forms(
        lambda form: scorecard_audit.token_match_changes(
            portfolio.consenting(form), portfolio.scorecard(form), "ofp_current_fin"
        )
    )


def checklist_null_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points lost per cohort because one null item voids an entire checklist."""
    portfolio = Portfolio(spark, data_dir)
    return union_forms(
        lambda form: scorecard_audit.checklist_losses(
            portfolio.consenting(form), form.cohort, portfolio.scorecard(form)
        )
    )


def improvement_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three questions per interview where coaching could gain the most points."""
    portfolio = Portfolio(spark, data_dir)

    def rank_priorities(form: Form) -> DataFrame:
        interviews_df = portfolio.consenting(form).withColumnRenamed(
            form.respondent_key, "respondent_key"
        )
        id_columns = ["row_id", "respondent_key"]
        ranked_df = scorecard_audit.improvement_priorities(
            interviews_df, id_columns, portfolio.scorecard(form)
        )
        return ranked_df.select(
            "row_id", "priority", "respondent_key", "question", "category", "gain"
        )

    return union_forms(rank_priorities)


def category_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return colour changes per cohort, weighting each category in turn 0.4 and the others 0.15."""
    portfolio = Portfolio(spark, data_dir)
    return union_forms(
        lambda form: scorecard_audit.weight_sensitivity(
            portfolio.consenting(form), form.cohort, portfolio.scorecard(form)
        )
    )


def scorecard_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's item-rest correlation and each category's internal consistency."""
    portfolio = Portfolio(spark, data_dir)
    return union_forms(
        lambda form: scorecard_audit.reliability(
            portfolio.consenting(form), portfolio.scorecard(form)
        )
    )
