"""Approximate aggregates using fixed-size sketches, trading precision for a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    try_divide,
    xxhash64,
    year,
)

from fieldgrade.forms import COHORT_KEYS, MONEY_SERIES
from fieldgrade.functions.branching import map_value
from fieldgrade.functions.numbers import zero_as_null
from fieldgrade.operators.reshape import unpivot_to_rows


def money_quartiles(consenting: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each cohort's quartiles of sales, profit and loss per head.

    The maximum relative rank error is about ``1 / accuracy``.
    """
    amounts = {
        series.measure: zero_as_null(col(series.nearest)) for series in MONEY_SERIES
    }
    row_specs = (
        {"measure": name, "value": try_divide(amounts[name], "heads")}
        for name in amounts
    )
    percentiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    cohort_stats = (
        unpivot_to_rows(consenting, COHORT_KEYS, row_specs)
        .where(col("value").isNotNull())
        .groupBy(*COHORT_KEYS, "measure")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", list(percentiles.values()), accuracy).alias(
                "quartiles"
            ),
        )
    )
    quartiles = (
        col("quartiles")[index].alias(name) for index, name in enumerate(percentiles)
    )
    return cohort_stats.select(*COHORT_KEYS, "measure", "value_count", *quartiles)


def respondent_reach(consenting: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate each form's distinct respondent count per client, per year and overall.

    HyperLogLog sketches are built once per client and year, then merged for coarser grains. The
    default sketch size has a standard error of 0.8%.
    """
    dimensions = ["form", "client_pl", "received_year"]
    # Hash the keys first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("respondent_key"), lg_config_k)
    client_year_sketches = (
        consenting.where(col("respondent_key").isNotNull())
        .withColumn("received_year", year("received_at"))
        .groupBy(*dimensions)
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
    )
    grouping_sets = [
        dimensions,
        ["form", "client_pl"],
        ["form", "received_year"],
        ["form"],
    ]
    grain = map_value(
        grouping_id(), {0b00: "client_year", 0b01: "client", 0b10: "year"}, "all"
    )
    merged = client_year_sketches.groupingSets(grouping_sets, *dimensions).agg(
        grain.alias("grain"),
        F.sum("rows").alias("scored_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("respondents_estimate"),
    )
    return merged.select("grain", *dimensions, "scored_rows", "respondents_estimate")
