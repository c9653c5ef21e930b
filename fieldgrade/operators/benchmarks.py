"""Cohort statistics of scores and indicators.

Scores and indicators have one decimal, so they are aggregated as integer tenths and divided once
at the end. This makes every statistic exact and independent of partitioning and row order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    percentile,
    rint,
    sqrt,
    try_divide,
    when,
)

from fieldgrade.forms import FORMS, Benchmark, Form
from fieldgrade.functions.branching import by_form
from fieldgrade.functions.numbers import (
    divide_half_even,
    to_exact_decimal,
    mean_of_tenths,
    null_as_zero,
    to_fixed_point,
)
from fieldgrade.operators.quantiles import summarize_whole_numbers
from fieldgrade.operators.reshape import pivot_to_columns, unpivot_to_rows
from fieldgrade.scorecard import CATEGORIES, COLOURS, category_column

TOP_QUARTILE = 0.75


@dataclass(frozen=True)
class Measure:
    """A benchmarked score and the column prefixes of its cohort-level statistics.

    A measure names two columns because the total's top quartile is computed after the scorecard
    gates are applied, and its other statistics before.
    """

    name: str
    column: str
    prefix: str
    final_column: str
    final_prefix: str

    @property
    def names(self) -> dict[str, str]:
        """Mapping from each :func:`score_benchmarks` statistic to its cohort-level column name."""
        stats = ("avg", "min", "max", "median", "variance")
        names = {f"score_{stat}": f"{self.prefix}_{stat}" for stat in stats}
        return {**names, "score_topq": f"{self.final_prefix}_topq"}


def category_measure(category: str) -> Measure:
    """Return the measure for one category's score."""
    column = category_column(category)
    prefix = f"{category}_categ"
    return Measure(category, column, prefix, column, prefix)


CATEGORY_MEASURES = tuple(map(category_measure, CATEGORIES))
TOTAL = Measure("total", "total_sc", "total_sc", "total_sc_final", "total_sc_final")
FINAL = Measure(
    "final", "total_sc_final", "total_sc_final", "total_sc_final", "total_sc_final"
)


def score_frequencies(
    scored: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Count the ``rows`` per group, measure and score (``tenths`` and ``final_tenths``).

    Counts are partially aggregated before the shuffle, and a 100-point scale has about a thousand
    distinct values, so downstream steps read a small frequency table regardless of group size.
    """
    unpivoted = unpivot_to_rows(
        scored,
        keys,
        (
            {"measure": m.name, "score": col(m.column), "final": col(m.final_column)}
            for m in measures
        ),
    )
    tenths = to_fixed_point(col("score"), 1).alias("tenths")
    final_tenths = to_fixed_point(col("final"), 1).alias("final_tenths")
    return unpivoted.groupBy(*keys, "measure", tenths, final_tenths).agg(
        F.count("*").alias("rows")
    )


def score_benchmarks(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the published benchmarks per group and measure from :func:`score_frequencies`.

    Mean, minimum, maximum, median and sample variance (0 for one row) are whole numbers, and
    the top quartile has one decimal. Rounding is half-even.
    """
    count = col("respondents")
    return _moments(frequencies, keys).select(
        *keys,
        "measure",
        "respondents",
        divide_half_even(col("total"), to_exact_decimal(count) * 10).alias("score_avg"),
        _round_to_whole(col("least")).alias("score_min"),
        _round_to_whole(col("greatest")).alias("score_max"),
        _round_to_whole(col("quartiles")[1]).alias("score_median"),
        null_as_zero(divide_half_even(*_variance_fraction())).alias("score_variance"),
        _round_to_one_decimal(col("final_quartile")).alias("score_topq"),
    )


def cohort_benchmarks(
    frequencies: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Pivot :func:`score_benchmarks` to one row per group, with columns like ``total_sc_avg``."""
    pivot_spec = {"respondents": (measures[0].name, "respondents")}
    for measure in measures:
        pivot_spec.update(
            {name: (measure.name, stat) for stat, name in measure.names.items()}
        )
    return pivot_to_columns(
        score_benchmarks(frequencies, keys), keys, "measure", pivot_spec
    )


def total_benchmarks(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`cohort_benchmarks` for the total score only."""
    stats = score_benchmarks(score_frequencies(scored, keys, [TOTAL]), keys)
    return stats.drop("measure").withColumnsRenamed(TOTAL.names)


def describe_scores(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute unrounded count, mean, sample stddev, min, max and quartiles per group and measure."""
    numerator, denominator = _variance_fraction()
    return _moments(frequencies, keys).select(
        *keys,
        "measure",
        "respondents",
        mean_of_tenths(col("total"), col("respondents")).alias("score_mean"),
        sqrt(try_divide(numerator.cast("double"), denominator.cast("double"))).alias(
            "score_std"
        ),
        (col("least") / 10).alias("score_min"),
        *(
            (col("quartiles")[i] / 10).alias(n)
            for i, n in enumerate(("p25", "p50", "p75"))
        ),
        (col("greatest") / 10).alias("score_max"),
    )


def sum_of_tenths(column: str = "total_sc_final") -> Column:
    """Sum a score in integer tenths, so the result can be re-aggregated without float error."""
    return F.sum(to_fixed_point(col(column), 1).cast("bigint"))


def mean_score(column: str = "total_sc_final") -> Column:
    """Aggregate a one-decimal score to its unrounded mean, independent of row order."""
    return mean_of_tenths(sum_of_tenths(column), F.count(column))


def count_rows_where(condition: Column) -> Column:
    """Sum the ``rows`` counts of a frequency table where ``condition`` holds."""
    return F.sum(when(condition, col("rows")).otherwise(0))


def colour_counts() -> list[Column]:
    """Return aggregates that count the ``red``, ``yellow`` and ``green`` rows."""
    return [count_if(col("total_sc_categ") == c).alias(c.lower()) for c in COLOURS]


def indicator_summaries(
    df: DataFrame, keys: Sequence[str], indicators: Sequence[str]
) -> DataFrame:
    """Compute ``rows``, ``valued``, ``total`` and ``quartile`` per group and ``indicator``.

    ``total`` and ``quartile`` are in tenths. Monetary indicators have unbounded cardinality, so
    the quartile is computed without loading the group into a single task.
    """
    unpivoted = unpivot_to_rows(
        df, keys, ({"indicator": name, "value": col(name)} for name in indicators)
    )
    return summarize_whole_numbers(
        unpivoted,
        [*keys, "indicator"],
        to_fixed_point(col("value"), 1),
        {"quartile": TOP_QUARTILE},
    )


def benchmark_columns_by_form(
    get_benchmark: Callable[[Form], Benchmark],
) -> list[Column]:
    """Return the mean and top quartile from :func:`indicator_summaries`, in each form's format."""
    total, non_null_count, quartile = map(col, ("total", "valued", "quartile"))
    mean = by_form(lambda form: _mean(get_benchmark(form), total, non_null_count))
    top_quartile = by_form(lambda form: _top_quartile(get_benchmark(form), quartile))
    name = get_benchmark(FORMS[0]).indicator
    return [mean.alias(f"{name}_avg"), top_quartile.alias(f"{name}_topq")]


def indicator_benchmarks(
    df: DataFrame, keys: Sequence[str], benchmarks: Sequence[Benchmark]
) -> DataFrame:
    """Compute ``<indicator>_avg`` and ``<indicator>_topq`` for each benchmark, one row per group."""
    names = [benchmark.indicator for benchmark in benchmarks]
    pivot_spec = {
        f"{n}_{stat}": (n, stat)
        for n in names
        for stat in ("total", "valued", "quartile")
    }
    summaries = pivot_to_columns(
        indicator_summaries(df, keys, names), keys, "indicator", pivot_spec
    )
    stat_columns = []
    for name, benchmark in zip(names, benchmarks):
        mean = _mean(benchmark, col(f"{name}_total"), col(f"{name}_valued"))
        quartile = _top_quartile(benchmark, col(f"{name}_quartile"))
        stat_columns += [mean.alias(f"{name}_avg"), quartile.alias(f"{name}_topq")]
    return summaries.select(*keys, *stat_columns)


def _mean(benchmark: Benchmark, total: Column, non_null_count: Column) -> Column:
    """Return an indicator's cohort mean, using the precision and default of ``benchmark``."""
    if benchmark.mean_digits is None:
        mean = mean_of_tenths(total, non_null_count)
    elif benchmark.mean_digits == 1:
        mean = divide_half_even(total, to_exact_decimal(non_null_count)) / 10
    else:
        mean = divide_half_even(total, to_exact_decimal(non_null_count) * 10)
    return coalesce(mean, lit(benchmark.default))


def _top_quartile(benchmark: Benchmark, quartile: Column) -> Column:
    """Return an indicator's top quartile, using the precision and default of ``benchmark``."""
    rounded = (
        _round_to_one_decimal(quartile)
        if benchmark.topq_digits == 1
        else _round_to_whole(quartile)
    )
    return coalesce(rounded, lit(benchmark.default))


def _moments(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    tenths = to_exact_decimal(col("tenths"))
    frequency = col("rows")
    return frequencies.groupBy(*keys, "measure").agg(
        F.sum(frequency).alias("respondents"),
        F.sum(tenths * frequency).alias("total"),
        F.sum(tenths * tenths * frequency).alias("squares"),
        F.min("tenths").alias("least"),
        F.max("tenths").alias("greatest"),
        percentile("tenths", [0.25, 0.5, 0.75], frequency).alias("quartiles"),
        percentile("final_tenths", TOP_QUARTILE, frequency).alias("final_quartile"),
    )


def _variance_fraction() -> tuple[Column, Column]:
    """Return the numerator and denominator of the sample variance, scaled from tenths to points."""
    count = to_exact_decimal(col("respondents"))
    total = col("total")
    return count * col("squares") - total * total, count * (count - 1) * 100


def _round_to_whole(tenths: Column) -> Column:
    return rint(tenths / 10) + 0.0


def _round_to_one_decimal(tenths: Column) -> Column:
    return rint(tenths) / 10 + 0.0
