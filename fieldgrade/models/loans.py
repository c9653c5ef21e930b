"""Logistic regression predicting which businesses obtain loans, trained on baseline interviews."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, least, lit, when

from fieldgrade.cluster import checkpoint
from fieldgrade.functions.numbers import sum_columns, null_as_zero, round_half_even
from fieldgrade.operators.scoring import compute_scores
from fieldgrade.scorecard import Scorecard

# Answers excluded from the predictors to prevent target leakage.
_OUTCOME_ANSWERS = {"ofp_borrowed", "ofp_borrowed_issues", "ofp_borrowed_lender"}
_PREDICTORS = ("practice_score", "finance_score")
_FULL_SCALE = 100.0


def with_predictors(submissions: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add the ``borrowed`` label, ``is_training``, and two scores free of target leakage.

    ``practice_score`` sums the categories with no loan questions, and ``finance_score`` sums
    the non-leaking questions in the other categories.
    """
    practice_terms = [lit(0.0)]
    finance_terms = [lit(0.0)]
    for category in scorecard.categories:
        eligible_questions = [
            q for q in category.questions if _OUTCOME_ANSWERS.isdisjoint(q.columns)
        ]
        if len(eligible_questions) == len(category.questions):
            practice_terms.append(col(category.column))
        else:
            finance_terms += [
                null_as_zero(question.weighted_column) * category.weight
                for question in eligible_questions
            ]
    borrowed = when(col("ofp_borrowed").isin(0, 1), col("ofp_borrowed"))
    return compute_scores(submissions, scorecard).withColumns(
        {
            "borrowed": borrowed,
            "is_training": borrowed.isNotNull()
            & col("phase_pl").eqNullSafe("Baseline"),
            "practice_score": _clip_to_scale(sum_columns(practice_terms)),
            "finance_score": _clip_to_scale(sum_columns(finance_terms)),
        }
    )


def fit_loan_model(df: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the training rows from :func:`with_predictors`.

    The predictors have one decimal place, so rows aggregate losslessly into weighted examples,
    and the cost of each solver iteration does not grow with the data. A weak prior on each class
    keeps the model well-defined when the training set is empty or has only one class.
    """
    weighted_examples = (
        df.where("is_training").groupBy(*_PREDICTORS, "borrowed").count()
    )
    prior = df.sparkSession.range(2, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in _PREDICTORS),
        col("id").alias("borrowed"),
        lit(0.1).alias("count"),
    )
    training_df = _with_features(checkpoint(weighted_examples.unionByName(prior)))
    return LogisticRegression(
        labelCol="borrowed", weightCol="count", regParam=1e-3
    ).fit(training_df)


def predict_loan_probabilities(
    df: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Return each row's predicted ``probability`` of having borrowed, with its observed label."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    predictions = model.transform(_with_features(df))
    return predictions.select("row_id", "borrowed", "is_training", probability)


def train_and_score(current_df: DataFrame, model_path: str) -> DataFrame:
    """Fit a model, save it to ``model_path`` (must not exist), and score with the saved model."""
    df = checkpoint(
        current_df.select("row_id", "borrowed", "is_training", *_PREDICTORS)
    )
    fit_loan_model(df).save(model_path)
    return predict_loan_probabilities(df, LogisticRegressionModel.load(model_path))


def _clip_to_scale(score: Column) -> Column:
    """Round to one decimal place and clip to the scale, so mistyped counts cannot skew the fit."""
    return greatest(least(round_half_even(score, 1), lit(_FULL_SCALE)), lit(0.0))


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*_PREDICTORS)))
