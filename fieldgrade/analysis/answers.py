"""Data quality checks and answer distributions. Inputs are one form's consenting rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    explode_outer,
    expr,
    isnull,
    when,
)

from fieldgrade import schemas
from fieldgrade.forms import SALES, UNKNOWN, Form
from fieldgrade.functions.branching import any_of
from fieldgrade.functions.clock import parse_epoch_seconds
from fieldgrade.functions.numbers import null_as_zero
from fieldgrade.operators.benchmarks import mean_score
from fieldgrade.operators.joins import with_group_aggregates


def consistency_rules(form: Form) -> dict[str, Column]:
    """Return the violation predicate for each rule that scores and indicators rely on."""
    col, staff_prefix = F.col, form.staff_prefix
    plan_cols = ("pp_ap", "pp_written", "pp_ap_budget")
    return {
        "loyal_above_heads": any_of(
            col(name) > col(form.heads) for name in form.loyal_counts
        ),
        "women_above_loyal": any_of(
            col(f"{name}_women") > col(name) for name in form.loyal_counts
        ),
        "zero_heads": col(form.heads) == 0,
        "unpaid_above_staff": any_of(
            col(f"{staff_prefix}_empl_unpaid_{sex}") > col(f"{staff_prefix}_empl_{sex}")
            for sex in ("men", "women")
        ),
        "plan_without_goals": (col("pp_goals") == 0)
        & any_of(col(name) == 1 for name in plan_cols),
        "sheds_not_exported": col("shed_num_count") > schemas.DECLARED_SHEDS,
        "refused_but_given": (col(SALES.refused) == UNKNOWN)
        & (col(SALES.nearest) != 0),
        "negative_duration": col("duration") < 0,
        "missing_identity": any_of(map(isnull, (*form.cohort, form.respondent_key))),
        "unreadable_time": any_of(
            parse_epoch_seconds(col(name)).isNull() for name in ("starttime", "endtime")
        ),
    }


def find_rule_violations(df: DataFrame, form: Form) -> DataFrame:
    """Return one row per interview and violated rule. Null comparisons are not violations."""
    violated_rules = array(
        *(
            when(is_violated, name)
            for name, is_violated in consistency_rules(form).items()
        )
    )
    exploded = df.select(
        "row_id",
        explode_outer(violated_rules).alias("check_name"),
        "project",
        "enumerator",
    )
    return exploded.where(F.col("check_name").isNotNull())


def missing_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count ``respondents`` and null answers per cohort and ``input_column``."""
    counts = df.groupBy(*keys).agg(
        count("*").alias("respondents"),
        *(expr(f"count(*) - count({name}) AS {name}") for name in columns),
    )
    unpivoted = counts.unpivot(
        [*keys, "respondents"], list(columns), "input_column", "missing"
    )
    return unpivoted.select(*keys, "input_column", "respondents", "missing")


def nonresponse_rates(counts: DataFrame) -> DataFrame:
    """Add cohort-level and form-level missing rates to both forms' :func:`missing_counts`."""
    form_rate = (F.sum("missing") / F.sum("respondents")).alias("form_missing_rate")
    rates = counts.withColumn("missing_rate", F.col("missing") / F.col("respondents"))
    return with_group_aggregates(rates, ["form", "input_column"], form_rate)


def codebook_coverage(answers: DataFrame, codebook: DataFrame) -> DataFrame:
    """Compare the codes in ``answers`` with the ``codebook`` entries for the same variables."""
    join_keys = ["variable_name", "code"]
    observed_codes = (
        answers.where(F.col("code").isNotNull())
        .groupBy(*join_keys)
        .agg(count("*").alias("answers"), count_distinct("project").alias("projects"))
    )
    status = (
        when(isnull("rejected"), "unlisted")
        .when(F.col("rejected"), "conflict")
        .when(isnull("label"), "no_label")
        .when(isnull("answers"), "unused")
        .otherwise("ok")
    )
    count_cols = (null_as_zero(name).alias(name) for name in ("answers", "projects"))
    joined = observed_codes.join(
        codebook.where(F.col("code").isNotNull()), join_keys, "full"
    )
    return joined.select(*join_keys, *count_cols, status.alias("status"))


def answer_frequencies(answers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each code's count, share of non-null answers and mean score.

    ``answers`` must include labels and scores.
    """
    variable_keys = [*keys, "variable_name"]
    code_stats = answers.groupBy(*variable_keys, "code", "label").agg(
        count("*").alias("respondents"), mean_score().alias("score_mean")
    )
    answer_count = when(F.col("code").isNotNull(), F.col("respondents"))
    share = (answer_count / F.col("answering")).alias("share_of_answers")
    return with_group_aggregates(
        code_stats, variable_keys, F.sum(answer_count).alias("answering")
    ).select(*variable_keys, "code", "label", "respondents", share, "score_mean")
