"""Queries for each part of the full report: cleaning, indicators, labels and display fills."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from fieldgrade import presets
from fieldgrade.forms import COHORT_KEYS, FARMER, MONEY_SERIES, RETAILER, SALES, Form
from fieldgrade.functions.clock import run_date
from fieldgrade.operators import benchmarks, cleaning, display, indicators, labelling
from fieldgrade.operators.joins import join_lookup
from fieldgrade.operators.reshape import (
    Derivation,
    apply_derivations,
    derived_column_names,
    union_forms,
    unpivot_to_rows,
)
from fieldgrade.operators.review import metadata_view
from fieldgrade.operators.running import order_by_identifier, with_row_numbers
from fieldgrade.plans.assessment import rename_report_columns
from fieldgrade.plans.portfolio import Portfolio
from fieldgrade.queries import RUN_TIMESTAMP

_ROW_ID_COLUMNS = ("row_id", "project", "phase_pl")


def clean_submissions(
    spark: SparkSession, data_dir: str, run_timestamp: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Normalize names and places, and derive interview dates, combined location and bank year."""
    portfolio = Portfolio(spark, data_dir)
    as_of_date = run_date(run_timestamp)
    return _select_derived_columns(
        portfolio, lambda form: cleaning.clean_text_and_dates(form, as_of_date)
    )


def numbered_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interview metadata, numbered from 1 in source order within each cohort."""
    portfolio = Portfolio(spark, data_dir)
    output_columns = (
        "submission_key",
        "respondent_key",
        "submissiondate",
        "deviceid",
        "formdef_version",
        "location_latitude",
        "location_longitude",
    )

    def select_metadata(form: Form) -> DataFrame:
        view = metadata_view(portfolio.consenting(form), form)
        return view.withColumnRenamed(form.respondent_key, "respondent_key").select(
            *_ROW_ID_COLUMNS, *output_columns
        )

    numbered = with_row_numbers(
        union_forms(select_metadata),
        COHORT_KEYS,
        order_by_identifier("row_id"),
        "interview_no",
    )
    return numbered.select("form", *_ROW_ID_COLUMNS, "interview_no", *output_columns)


def practice_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive yes/no flags for apps, ledgers, stock checks, ledger updates, records and goals."""
    portfolio = Portfolio(spark, data_dir)
    return _select_derived_columns(
        portfolio,
        lambda form: indicators.derive_practice_flags(portfolio.scorecard(form)),
    )


def farmer_loyalty_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each farmer's loyalty percentages by sex, with the cohort mean and top quartile."""
    return _loyalty_ratios(Portfolio(spark, data_dir), FARMER)


def retailer_loyalty_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retailer's customer loyalty by sex, with the cohort mean and top quartile."""
    return _loyalty_ratios(Portfolio(spark, data_dir), RETAILER)


def financial_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-year indicators, one row per interview and measure (sales, profit or loss)."""
    portfolio = Portfolio(spark, data_dir)
    measures = [
        {
            "measure": series.measure,
            "data_years": col(f"{series.measure}_data_years"),
            "per_head": col(f"{series.measure}_per_head"),
            "amount_avg": None if series is SALES else col(f"{series.measure}_avg"),
            **{
                period: col(f"{series.measure}_trend_{period}")
                for period in indicators.CHANGE_PERIODS
            },
            "trend_avg": col(f"{series.measure}_trend_avg"),
            "trend_desc": col(f"{series.measure}_trend_desc"),
        }
        for series in MONEY_SERIES
    ]

    def compute_trends(form: Form) -> DataFrame:
        rows = apply_derivations(
            portfolio.consenting(form), indicators.financial_trends(form)
        )
        return unpivot_to_rows(rows, ["row_id"], measures)

    return union_forms(compute_trends)


def cohort_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive sales per cohort head and the cohort trend from each row and its cohort's totals."""
    portfolio = Portfolio(spark, data_dir)

    def compute_trend_terms(form: Form) -> DataFrame:
        trends = indicators.financial_trends(form, [form.cohort_trend_series])
        rows = apply_derivations(portfolio.consenting(form), trends)
        return rows.select(*_ROW_ID_COLUMNS, indicators.cohort_trend_terms(form))

    rows = union_forms(compute_trend_terms)
    rows_with_totals = join_lookup(
        rows,
        rows.groupBy(*COHORT_KEYS).agg(*indicators.cohort_trend_aggregates()),
        COHORT_KEYS,
    )
    return apply_derivations(rows_with_totals, indicators.derive_cohort_trend()).drop(
        *indicators.TREND_INPUT_COLUMNS
    )


def sales_per_head_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's mean and exact top quartile of sales per network farmer or customer."""
    rows = cleaning.drop_refusals(Portfolio(spark, data_dir).interviews(SALES.nearest))
    rows = rows.withColumn("sales_per_head", indicators.amount_per_head(SALES, "heads"))
    return benchmarks.indicator_summaries(rows, COHORT_KEYS, ["sales_per_head"]).select(
        *COHORT_KEYS,
        col("rows").alias("respondents"),
        col("valued").alias("with_value"),
        *benchmarks.benchmark_columns_by_form(lambda form: form.sales_benchmark),
    )


def cash_reserve_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash reserves in months of expenses, with the cohort mean and top quartile.

    A reserve that cannot be computed is reported as 0 but excluded from the benchmarks.
    """
    interviews = Portfolio(spark, data_dir).interviews(
        "ofp_cash_amnt", "ofp_monthlyexp"
    )
    rows = apply_derivations(
        cleaning.drop_refusals(interviews), indicators.derive_cash_reserve()
    )
    rows = rows.select("form", *_ROW_ID_COLUMNS, "monthscashreserve")
    cohort_benchmarks = benchmarks.indicator_summaries(
        rows, COHORT_KEYS, ["monthscashreserve"]
    ).select(
        *COHORT_KEYS,
        *benchmarks.benchmark_columns_by_form(lambda form: form.reserve_benchmark),
    )
    return join_lookup(
        cleaning.fill_zero(rows, ["monthscashreserve"]), cohort_benchmarks, COHORT_KEYS
    )


def land_and_shed_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shed and land areas in square metres, and the sizes respondents reported as known."""
    portfolio = Portfolio(spark, data_dir)
    return _select_derived_columns(
        portfolio,
        lambda form: indicators.derive_areas(form, portfolio.submissions(form).columns),
    )


def staffing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid staff by sex, with a flag and a label for each staff type a business lacks."""
    portfolio = Portfolio(spark, data_dir)

    def compute_staffing(form: Form) -> DataFrame:
        derivation = indicators.derive_staffing(form)
        rows = apply_derivations(portfolio.consenting(form), derivation).select(
            "row_id", *derived_column_names(derivation)
        )
        return rows.toDF(
            *(name.removeprefix(f"{form.staff_prefix}_") for name in rows.columns)
        )

    return union_forms(compute_staffing)


def truck_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format truck counts as report labels and indicate whether anyone in the cohort owns one."""
    rows = _select_derived_columns(
        Portfolio(spark, data_dir),
        indicators.truck_labels,
        [*_ROW_ID_COLUMNS, "ofp_asset_truck"],
    )
    cohort_labels = rows.groupBy(*COHORT_KEYS).agg(indicators.cohort_truck_label())
    return join_lookup(rows.drop("ofp_asset_truck"), cohort_labels, COHORT_KEYS)


def decode_answer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every coded answer with its codebook label and the code displayed in the report."""
    portfolio = Portfolio(spark, data_dir)

    def decode_answers(form: Form) -> DataFrame:
        rows = portfolio.consenting(form)
        codebook = portfolio.codebook(form)
        variables = labelling.decoded_variables(rows, form, codebook)
        uses_sentinel = col("variable_name").isin(
            sorted(display.sentinel_variables(form, variables))
        )
        answers = labelling.labelled_answers(
            rows, ["row_id"], variables, form, codebook
        )
        report_code = coalesce("code", when(uses_sentinel, display.SENTINEL))
        return answers.withColumn("report_code", report_code)

    return union_forms(decode_answers)


def yes_no_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and label answers to the codebook's yes/no and yes/no/don't-know questions."""
    portfolio = Portfolio(spark, data_dir)

    def label_answers(form: Form) -> DataFrame:
        rows = portfolio.consenting(form)
        codebook = portfolio.codebook(form)
        rows = apply_derivations(
            rows, cleaning.fill_missing_answers(form, portfolio.scorecard(form), rows)
        )
        variables = labelling.yes_no_variables(rows, codebook)
        return labelling.labelled_answers(rows, ["row_id"], variables, form, codebook)

    return union_forms(label_answers)


def report_display_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the farmer table for display and select one representative column per fill rule."""
    portfolio = Portfolio(spark, data_dir)
    rows = portfolio.consenting(FARMER)
    codebook = portfolio.codebook(FARMER)
    rows = apply_derivations(
        rows,
        cleaning.fill_missing_answers(FARMER, presets.FARMER_SCORECARD, rows),
        indicators.derive_cash_reserve(),
        indicators.financial_trends(FARMER, [SALES]),
    )
    variables = labelling.decoded_variables(rows, FARMER, codebook)
    rows = cleaning.normalize_text_columns(rows, "businessname_final")
    rows = labelling.with_labels(rows, variables, FARMER, codebook)
    return rename_report_columns(
        display.for_display(rows, FARMER, variables), FARMER
    ).select(
        "row_id",
        "pts_ledger_update",
        "ofp_borrowed_issues",
        "pts_fs_audit",
        "cms_credit_1",
        "cms_inputcredit_1",
        "app_acct",
        "cms_manager",
        "ofp_cash_amnt",
        "land_ag_um",
        "pp_goals",
        "open_notes",
        "mfid_key",
        "ofp_current_fin",
        "ofp_borrowed_issues_label",
        "pts_ledger_update_label",
        "businessname_final",
        "sales_per_nfarmer",
    )


def _select_derived_columns(
    data: Portfolio,
    build_derivation: Callable[[Form], Derivation],
    kept: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Union both forms' consenting rows, selecting the ``kept`` columns and the derived columns."""

    def derive_columns(form: Form) -> DataFrame:
        derivation = build_derivation(form)
        return apply_derivations(data.consenting(form), derivation).select(
            *kept, *derived_column_names(derivation)
        )

    return union_forms(derive_columns)


def _loyalty_ratios(data: Portfolio, form: Form) -> DataFrame:
    ratio_columns = (ratio.name for ratio in form.loyalty_ratios)
    rows = apply_derivations(
        data.consenting(form), indicators.loyalty_ratios(form)
    ).select(*_ROW_ID_COLUMNS, *ratio_columns)
    cohort_benchmarks = benchmarks.indicator_benchmarks(
        rows, form.cohort, form.loyalty_benchmarks
    )
    return rename_report_columns(
        join_lookup(rows, cohort_benchmarks, form.cohort), form
    )
