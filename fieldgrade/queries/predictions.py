"""Model queries, trained per form on the latest version of each interview, excluding refusals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldgrade.cluster import new_shared_path
from fieldgrade.forms import Form
from fieldgrade.models import loans, sales
from fieldgrade.models.segments import fit_segments
from fieldgrade.operators.cleaning import drop_refusals
from fieldgrade.operators.versions import get_latest_versions
from fieldgrade.plans.portfolio import Portfolio
from fieldgrade.sources.outputs import PartitionedTable


def maturity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into four coaching segments per form and write the segment profiles."""
    latest_interviews = drop_refusals(
        get_latest_versions(Portfolio(spark, data_dir).scored())
    )
    assignments, profiles = fit_segments(latest_interviews)
    PartitionedTable(new_shared_path(spark, "segment-profiles"), ("form",)).replace(
        profiles
    )
    return assignments


def loan_access_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each business's probability of obtaining a loan, to identify financing candidates."""
    portfolio = Portfolio(spark, data_dir)
    root = new_shared_path(spark, "loan-models")
    scorecards = portfolio.scorecards

    def predict_probabilities(form: Form) -> DataFrame:
        rows = loans.with_predictors(portfolio.submissions(form), scorecards[form.name])
        return loans.train_and_score(
            drop_refusals(get_latest_versions(rows)), f"{root}/{form.name}"
        )

    return portfolio.for_both_forms(predict_probabilities)


def sales_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's sales, imputing missing values from size, currency and practices."""
    portfolio = Portfolio(spark, data_dir)

    def impute_form_sales(form: Form) -> DataFrame:
        rows = sales.with_predictors(portfolio.submissions(form), form)
        return sales.impute_sales(drop_refusals(get_latest_versions(rows)))

    return portfolio.for_both_forms(impute_form_sales)
