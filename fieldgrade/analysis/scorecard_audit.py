"""Scorecard diagnostics on real answers: scoring edge cases, sensitivity and reliability.

Inputs are one form's consenting rows, with their raw answers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_samp,
    isnotnull,
    lit,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from fieldgrade.functions.bands import band
from fieldgrade.functions.branching import any_of
from fieldgrade.functions.numbers import sum_columns, null_as_zero, round_half_even
from fieldgrade.functions.points import FULL_POINTS, score_checklist
from fieldgrade.operators.benchmarks import mean_score
from fieldgrade.operators.reshape import unpivot_to_rows
from fieldgrade.operators.scoring import (
    category_points,
    final_score,
    question_points,
    compute_scores,
    total_score,
)
from fieldgrade.scorecard import BAND_CUTS, QuestionKind, Scorecard


def token_match_changes(
    df: DataFrame, scorecard: Scorecard, question_name: str
) -> DataFrame:
    """Find rows whose points for a multi-select question would change under exact token matching.

    The published scorecard matches substrings, so "12" matches code 2, and gives a null answer
    full points. Exact matching compares whole tokens and gives a null answer no points.
    """
    question = scorecard.question(question_name)
    token_question = replace(question, kind=QuestionKind.FIRST_TOKEN)
    score_cols = [question.points_column, "total_sc_final", "total_sc_categ"]
    mismatches = df.where(question_points(question) != question_points(token_question))
    published_scores = compute_scores(mismatches, scorecard).select(
        "row_id", *scorecard.columns, struct(*score_cols).alias("published")
    )
    return compute_scores(
        published_scores, scorecard.with_question(token_question)
    ).select(
        "row_id",
        question.rules[0].column,
        col("published")[question.points_column].alias("substring_points"),
        col(question.points_column).alias("token_points"),
        "published.total_sc_final",
        col("total_sc_final").alias("token_sc_final"),
        "published.total_sc_categ",
        col("total_sc_categ").alias("token_sc_categ"),
    )


def checklist_losses(
    df: DataFrame, keys: Sequence[str], scorecard: Scorecard
) -> DataFrame:
    """Sum the points lost per cohort and checklist when a missing item nulls the checklist score."""
    row_specs = (
        {
            "question": question.name,
            "weight": question.weight * category.weight,
            "is_wiped": question_points(question).isNull(),
            "is_started": any_of(isnotnull(rule.column) for rule in question.rules),
            "earned": score_checklist(
                (null_as_zero(rule.column), rule.points) for rule in question.rules
            ),
        }
        for category, question in scorecard.entries
        if question.kind is QuestionKind.CHECKLIST
    )
    has_null_score = col("is_wiped")
    points_lost = F.sum(when(has_null_score, col("earned")).otherwise(0.0)) * F.max(
        "weight"
    )
    return (
        unpivot_to_rows(df, keys, row_specs)
        .groupBy(*keys, "question")
        .agg(
            count("*").alias("respondents"),
            count_if(has_null_score).alias("wiped"),
            count_if(has_null_score & col("is_started")).alias("partly_answered"),
            points_lost.alias("points_lost"),
        )
    )


def improvement_priorities(
    df: DataFrame, keep_cols: Sequence[str], scorecard: Scorecard, top_n: int = 3
) -> DataFrame:
    """Return each row's ``top_n`` questions by potential score gain, breaking ties by name."""
    candidates = []
    for category, question in scorecard.entries:
        shortfall = FULL_POINTS - null_as_zero(question.points_column)
        gain = round_half_even(shortfall * question.weight * category.weight, 6)
        labels = lit(question.name).alias("question"), lit(category.name).alias(
            "category"
        )
        candidates.append(struct((-gain).alias("negated_gain"), *labels))
    top_candidates = F.slice(sort_array(array(*candidates)), 1, top_n)
    ranked = compute_scores(df, scorecard).select(
        *keep_cols, posexplode_outer(top_candidates).alias("index", "option")
    )
    return ranked.where(col("option.negated_gain") < 0).select(
        *keep_cols,
        (col("index") + 1).alias("priority"),
        "option.question",
        "option.category",
        (-col("option.negated_gain")).alias("gain"),
    )


def weight_sensitivity(
    df: DataFrame,
    keys: Sequence[str],
    scorecard: Scorecard,
    stressed_weight: float = 0.4,
    other_weight: float = 0.15,
) -> DataFrame:
    """Measure score and colour band changes per cohort when each category is upweighted in turn."""
    points_cols = {f"{c.name}_points": category_points(c) for c in scorecard.categories}
    category_names = [category.name for category in scorecard.categories]
    scenarios = unpivot_to_rows(
        compute_scores(df, scorecard).withColumns(points_cols),
        [
            *keys,
            *points_cols,
            *(gate.answer for gate in scorecard.gates),
            "total_sc_final",
        ],
        ({"stressed_category": name} for name in category_names),
    )

    def reweight_category(name: str) -> Column:
        weight = when(col("stressed_category") == name, stressed_weight).otherwise(
            other_weight
        )
        return round_half_even(col(f"{name}_points") * weight, 1)

    rescored = scenarios.withColumn(
        "total", total_score(map(reweight_category, category_names))
    ).withColumn("final", final_score(col("total"), scorecard))
    base_band, scenario_band = (
        band(col(name), BAND_CUTS, [1, 2, 3]) for name in ("total_sc_final", "final")
    )
    return rescored.groupBy(*keys, "stressed_category").agg(
        count("*").alias("respondents"),
        mean_score("total_sc_final").alias("base_mean"),
        mean_score("final").alias("scenario_mean"),
        count_if(scenario_band > base_band).alias("moved_up"),
        count_if(scenario_band < base_band).alias("moved_down"),
    )


def reliability(df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Compute Cronbach's alpha and each question's item-rest correlation per category."""
    weighted_points = {
        q.name: null_as_zero(q.weighted_column) for q in scorecard.questions
    }
    row_specs = []
    for category in scorecard.categories:
        category_total = category_points(category)
        for question in category.questions:
            other_points = [
                weighted_points[q.name] for q in category.questions if q is not question
            ]
            rest_score = sum_columns([lit(0.0), *other_points])
            labels = {"question": question.name, "category": category.name}
            row_specs.append(
                {
                    **labels,
                    "item": weighted_points[question.name],
                    "rest": rest_score,
                    "whole": category_total,
                }
            )

    moments = (
        unpivot_to_rows(compute_scores(df, scorecard), [], row_specs)
        .groupBy("question", "category")
        .agg(
            count("*").alias("respondents"),
            avg("item").alias("item_mean"),
            covar_samp("item", "rest").alias("covariance"),
            *(
                _variance(name).alias(f"{name}_variance")
                for name in ("item", "rest", "whole")
            ),
        )
    )
    category_window = Window.partitionBy("category")
    question_count = count("*").over(category_window)
    variance_ratio = try_divide(
        F.sum("item_variance").over(category_window), "whole_variance"
    )
    stddev_product = sqrt(col("item_variance") * col("rest_variance"))
    return moments.select(
        "question",
        "category",
        "respondents",
        "item_mean",
        "item_variance",
        try_divide("covariance", stddev_product).alias("rest_correlation"),
        (try_divide(question_count, question_count - 1) * (1 - variance_ratio)).alias(
            "category_reliability"
        ),
    )


def _variance(column: str) -> Column:
    """Return the sample variance, or exactly 0 for a constant column.

    Merging partial aggregates would otherwise leave floating-point error in the constant case.
    """
    is_constant = (count(column) > 1) & (F.min(column) == F.max(column))
    return when(is_constant, 0.0).otherwise(var_samp(column))
