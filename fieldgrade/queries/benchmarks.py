"""Queries for cohort benchmarks, peer comparisons and progress across project phases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldgrade.analysis import comparisons, estimates, progress
from fieldgrade.forms import COHORT_KEYS, MONEY_SERIES
from fieldgrade.operators import benchmarks
from fieldgrade.operators.benchmarks import CATEGORY_MEASURES, FINAL, TOTAL
from fieldgrade.operators.cleaning import drop_refusals
from fieldgrade.operators.reshape import union_forms
from fieldgrade.plans.portfolio import Portfolio


def cohort_score_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded mean, min, max, median, variance and top quartile by cohort and score."""
    respondents = Portfolio(spark, data_dir).respondents()
    frequencies = benchmarks.score_frequencies(
        respondents, COHORT_KEYS, [*CATEGORY_MEASURES, TOTAL]
    )
    return benchmarks.score_benchmarks(frequencies, COHORT_KEYS)


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded summary statistics of each cohort's category scores and final score."""
    respondents = Portfolio(spark, data_dir).respondents()
    frequencies = benchmarks.score_frequencies(
        respondents, COHORT_KEYS, [*CATEGORY_MEASURES, FINAL]
    )
    return benchmarks.describe_scores(frequencies, COHORT_KEYS)


def respondent_vs_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report card per interview: score, cohort benchmarks, rank and weakest category."""
    return comparisons.build_report_cards(Portfolio(spark, data_dir).respondents())


def size_tercile_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark scores by size tercile (farmers or customers served) within each cohort."""
    return comparisons.size_terciles(Portfolio(spark, data_dir).respondents())


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring distinct respondents in each cohort."""
    return comparisons.top_performers(
        Portfolio(spark, data_dir).scored("primary_resp_name_final")
    )


def portfolio_band_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up band counts, capped scores and mean score by form, client, project and phase."""
    return comparisons.band_rollup(Portfolio(spark, data_dir).respondents("client_pl"))


def regional_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score benchmarks per district across projects, along with the country mean."""
    region_columns = ("country_pl", "admin1_final", "admin2_final")
    return comparisons.regional_benchmarks(
        Portfolio(spark, data_dir).respondents(*region_columns)
    )


def gender_score_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender score gap and its standard error per cohort and category."""
    return comparisons.gender_gap(Portfolio(spark, data_dir).respondents("resp_sex_pl"))


def phase_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each respondent across baseline, midline and endline, including drop-outs."""
    return progress.phase_progress(Portfolio(spark, data_dir).scored())


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents' colour band transitions from baseline to endline per project."""
    return progress.band_transitions(phase_progress(spark, data_dir))


def practice_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute project adoption rates per record, ledger, app, risk practice and income source."""
    portfolio = Portfolio(spark, data_dir)
    return union_forms(
        lambda form: progress.practice_adoption(
            portfolio.consenting(form), portfolio.scorecard(form)
        )
    )


def raked_endline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute endline means raked to the baseline distribution to correct for attrition bias."""
    return progress.raked_endline(Portfolio(spark, data_dir).respondents("resp_sex_pl"))


def approx_money_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of sales, profit and loss per head for each cohort in a single pass."""
    amount_columns = (series.nearest for series in MONEY_SERIES)
    return estimates.money_quartiles(
        drop_refusals(Portfolio(spark, data_dir).interviews(*amount_columns))
    )


def approx_respondent_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct respondent count per client, per year and overall."""
    interviews = Portfolio(spark, data_dir).interviews("client_pl")
    return estimates.respondent_reach(drop_refusals(interviews))
