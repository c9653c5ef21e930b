"""Imputation of the latest year's sales for businesses that did not report them.

Log sales are modelled as a per-currency intercept plus a linear effect of size and practices. The
coefficients are fitted on data mean-centred within each currency, so the size of the regression is
independent of the number of currencies. Each intercept is the median residual, which is robust to
outliers such as amounts entered a thousand times too large.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    size,
    try_divide,
    when,
)

from fieldgrade.cluster import checkpoint
from fieldgrade.forms import SALES, Form
from fieldgrade.functions.numbers import sum_columns, null_as_zero
from fieldgrade.operators.joins import join_lookup

_CURRENCY = ["countrycurrency_pl"]
# Column prefixes of yes/no and checklist answers; each group's fraction of yeses is a predictor.
_PRACTICES = {
    "management": ("pts_records_", "app_", "pp_", "rm_"),
    "commerce": ("ee_", "ofp_income_"),
}
_PREDICTORS = ("log_heads", "heads_unknown", "practices_unknown", *_PRACTICES)
# Keeps a prediction positive and finite as a double.
_LOG_LIMIT = 700.0


def with_predictors(submissions: DataFrame, form: Form) -> DataFrame:
    """Add ``reported_sales``, ``is_training`` and the predictors, which are all non-monetary."""
    reported_sales = when(col(SALES.nearest) > 0, col(SALES.nearest))
    log_headcount = log(form.heads)
    yes_rates = {
        name: _share_of_yes(form, prefixes) for name, prefixes in _PRACTICES.items()
    }
    return submissions.withColumns(
        {
            "reported_sales": reported_sales,
            "is_training": reported_sales.isNotNull()
            & col("phase_pl").eqNullSafe("Baseline"),
            "log_heads": null_as_zero(log_headcount),
            "heads_unknown": log_headcount.isNull().cast("double"),
            "practices_unknown": coalesce(*yes_rates.values()).isNull().cast("double"),
            **{name: null_as_zero(rate) for name, rate in yes_rates.items()},
        }
    )


def impute_sales(current_df: DataFrame) -> DataFrame:
    """Fit on the training rows from :func:`with_predictors` and predict sales for every row.

    Currencies not seen in training fall back to the global intercept.
    """
    passthrough_columns = ("row_id", "reported_sales", "is_training")
    df = checkpoint(current_df.select(*passthrough_columns, *_CURRENCY, *_PREDICTORS))
    training_df = df.where("is_training").withColumn("log_sales", log("reported_sales"))

    linear_effect = _fit_linear_effect(training_df)
    intercept = percentile_approx(col("log_sales") - linear_effect, 0.5).alias("level")
    global_intercept = training_df.agg(null_as_zero(intercept)).first()[0]
    joined_df = join_lookup(
        df, training_df.groupBy(*_CURRENCY).agg(intercept), _CURRENCY
    )

    log_sales = coalesce("level", lit(global_intercept)) + linear_effect
    predicted = exp(greatest(least(log_sales, lit(_LOG_LIMIT)), lit(-_LOG_LIMIT)))
    imputed = coalesce("reported_sales", predicted)
    return joined_df.select(
        *passthrough_columns,
        predicted.alias("predicted_sales"),
        imputed.alias("filled_sales"),
    )


def _share_of_yes(form: Form, prefixes: tuple[str, ...]) -> Column:
    columns = [
        n for n in form.answers if n.startswith(prefixes) and not n.endswith("_none")
    ]
    answers = array_compact(array(*columns))
    return 1 - try_divide(size(array_remove(answers, 1)), size(answers))


def _fit_linear_effect(training_df: DataFrame) -> Column:
    columns = ("log_sales", *_PREDICTORS)
    currency_means = training_df.groupBy(*_CURRENCY).agg(
        *(avg(n).alias(f"mean_{n}") for n in columns)
    )
    demeaned_df = join_lookup(training_df, currency_means, _CURRENCY).select(
        *((col(name) - col(f"mean_{name}")).alias(name) for name in columns)
    )
    if demeaned_df.isEmpty():
        return lit(0.0)
    regression = LinearRegression(
        labelCol="log_sales", solver="normal", regParam=1e-4, standardization=False
    )
    features = array_to_vector(array(*_PREDICTORS))
    coefficients = regression.fit(
        demeaned_df.withColumn("features", features)
    ).coefficients
    return sum_columns(
        col(name) * float(coef) for name, coef in zip(_PREDICTORS, coefficients)
    )
