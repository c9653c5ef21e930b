"""Score comparisons between respondents and their cohort, and between respondent groups.

Unless noted otherwise, inputs are the scored, consenting rows of both forms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    least,
    percentile,
    sqrt,
)

from fieldgrade.cluster import checkpoint
from fieldgrade.forms import COHORT_KEYS
from fieldgrade.functions.branching import case_when, map_value
from fieldgrade.functions.labels import flag
from fieldgrade.functions.numbers import (
    sum_columns,
    mean_of_tenths,
    null_as_zero,
    to_fixed_point,
)
from fieldgrade.operators import benchmarks
from fieldgrade.operators.benchmarks import CATEGORY_MEASURES, FINAL, TOTAL
from fieldgrade.operators.cleaning import drop_refusals, normalize_text_columns
from fieldgrade.operators.joins import join_lookup, join_on, with_group_aggregates
from fieldgrade.operators.reshape import pivot_to_columns
from fieldgrade.operators.running import order_by_identifier, with_row_numbers
from fieldgrade.operators.versions import (
    get_latest_versions,
    top_n_per_group,
    get_latest_records,
)
from fieldgrade.scorecard import CATEGORY_COLUMNS, COLOURS, TOTAL_COLUMNS


def build_report_cards(respondents: DataFrame) -> DataFrame:
    """Return each row with its cohort benchmarks, rank and lowest-scoring category.

    Ranks are computed from score frequencies and joined back to avoid sorting whole cohorts.
    """
    measures = [*CATEGORY_MEASURES, TOTAL]
    frequencies = checkpoint(
        benchmarks.score_frequencies(respondents, COHORT_KEYS, measures)
    )
    final_score_counts = (
        frequencies.where(col("measure") == TOTAL.name)
        .groupBy(*COHORT_KEYS, "final_tenths")
        .agg(F.sum("rows").alias("tied"))
    )
    cumulative_count = F.sum("tied").over(
        Window.partitionBy(*COHORT_KEYS).orderBy("final_tenths")
    )
    df = respondents.withColumn(
        "final_tenths", to_fixed_point(col("total_sc_final"), 1)
    )
    df = join_lookup(
        df,
        final_score_counts.withColumn("up_to", cumulative_count),
        [*COHORT_KEYS, "final_tenths"],
    )
    df = join_lookup(
        df,
        benchmarks.cohort_benchmarks(frequencies, COHORT_KEYS, measures),
        COHORT_KEYS,
    )

    top_quartile_flags = (
        flag(col(m.column) >= col(f"{m.prefix}_topq")) for m in CATEGORY_MEASURES
    )
    min_score = least(*CATEGORY_COLUMNS)
    weakest_category = case_when(
        (col(m.column) == min_score, m.name) for m in CATEGORY_MEASURES
    )
    return df.select(
        "form",
        "row_id",
        "project",
        "phase_pl",
        "total_sc_final",
        "total_sc_avg",
        "total_sc_median",
        "total_sc_final_topq",
        (col("respondents") - col("up_to") + 1).alias("cohort_rank"),
        ((col("up_to") - col("tied")) / col("respondents")).alias("share_below"),
        sum_columns(top_quartile_flags).alias("categories_at_topq"),
        weakest_category.alias("weakest_category"),
    )


def size_terciles(respondents: DataFrame) -> DataFrame:
    """Summarize scores by cohort and head count tercile. Null head counts go in band 0."""
    df = checkpoint(
        respondents.select(*COHORT_KEYS, "row_id", "heads", "total_sc_final")
    )
    order_by = [col("heads"), *order_by_identifier("row_id")]
    ranked = with_row_numbers(
        df.withColumn("sized", isnotnull("heads")), [*COHORT_KEYS, "sized"], order_by
    )
    scaled_index = 3 * (col("row_no") - 1)
    last_index = col("group_rows") - 1
    tercile = case_when(
        [
            (~col("sized"), 0),
            (scaled_index <= last_index, 1),
            (scaled_index <= 2 * last_index, 2),
        ],
        3,
    )
    frequencies = ranked.groupBy(
        *COHORT_KEYS,
        tercile.alias("size_band"),
        to_fixed_point(col("total_sc_final"), 1).alias("tenths"),
    ).agg(
        F.count("*").alias("rows"),
        F.min("heads").alias("least"),
        F.max("heads").alias("most"),
    )
    count = col("rows")
    return frequencies.groupBy(*COHORT_KEYS, "size_band").agg(
        F.sum(count).alias("respondents"),
        F.min("least").alias("min_heads"),
        F.max("most").alias("max_heads"),
        mean_of_tenths(F.sum(col("tenths") * count), F.sum(count)).alias("score_mean"),
        (percentile("tenths", 0.75, count) / 10).alias("score_p75"),
    )


def top_performers(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each cohort's top respondents by latest interview. ``scored`` includes refusals."""
    latest = get_latest_records(
        _filter_identified_respondents(scored), [*COHORT_KEYS, "respondent_key"]
    )
    order_by = [desc("total_sc_final"), desc("total_sc"), asc("row_id")]
    top_ranked = normalize_text_columns(
        top_n_per_group(latest, COHORT_KEYS, order_by, top_n), "primary_resp_name_final"
    )
    return top_ranked.select(
        *COHORT_KEYS,
        "place",
        "respondent_key",
        "row_id",
        "primary_resp_name_final",
        *TOTAL_COLUMNS,
    )


def band_rollup(respondents: DataFrame) -> DataFrame:
    """Roll up colour counts and mean score by form, client, project and phase, with subtotals."""
    dimensions = ["form", "client_pl", "project", "phase_pl"]
    count_cols = ["respondents", *(colour.lower() for colour in COLOURS), "capped"]
    phase_totals = respondents.groupBy(*dimensions).agg(
        F.count("*").alias("respondents"),
        *benchmarks.colour_counts(),
        count_if(col("total_sc_final") < col("total_sc")).alias("capped"),
        benchmarks.sum_of_tenths().alias("tenths"),
    )
    grain = map_value(
        grouping_id(), {0b000: "phase", 0b001: "project", 0b011: "client"}, "form"
    )
    totals = phase_totals.groupingSets(
        [dimensions[:depth] for depth in (1, 2, 3, 4)], *dimensions
    ).agg(
        grain.alias("grain"),
        *(F.sum(name).alias(name) for name in count_cols),
        mean_of_tenths(F.sum("tenths"), F.sum("respondents")).alias("score_mean"),
    )
    return totals.select("grain", *dimensions, *count_cols, "score_mean")


def regional_benchmarks(respondents: DataFrame) -> DataFrame:
    """Summarize scores per district across projects, and add the country mean."""
    country_keys = ["form", "phase_pl", "country_pl"]
    district_keys = [*country_keys, "admin1_final", "admin2_final"]
    # Pre-aggregate so place names are normalized once per spelling and score instead of per row.
    raw_counts = respondents.groupBy(
        *district_keys,
        "project",
        "total_sc_categ",
        to_fixed_point(col("total_sc_final"), 1).alias("tenths"),
    ).agg(F.count("*").alias("rows"))
    frequencies = checkpoint(
        normalize_text_columns(raw_counts, "admin1_final", "admin2_final")
    )

    count = col("rows")
    score_stats = frequencies.groupBy(*district_keys).agg(
        F.sum(count).alias("respondents"),
        F.sum(col("tenths") * count).alias("total"),
        percentile("tenths", [0.5, 0.75], count).alias("quantiles"),
        F.sum(count * flag(col("total_sc_categ") == "Green")).alias("green"),
    )
    project_counts = frequencies.groupBy(*district_keys).agg(
        count_distinct("project").alias("projects")
    )
    country_mean = mean_of_tenths(F.sum("total"), F.sum("respondents")).alias(
        "country_mean"
    )
    return with_group_aggregates(
        join_on(score_stats, project_counts, district_keys), country_keys, country_mean
    ).select(
        *district_keys,
        "respondents",
        "projects",
        mean_of_tenths(col("total"), col("respondents")).alias("score_mean"),
        (col("quantiles")[0] / 10).alias("score_median"),
        (col("quantiles")[1] / 10).alias("score_p75"),
        (col("green") / col("respondents")).alias("green_share"),
        "country_mean",
    )


def gender_gap(respondents: DataFrame, keys: Sequence[str] = COHORT_KEYS) -> DataFrame:
    """Compute women's minus men's mean score per cohort and measure, with Welch's standard error."""
    sex_labels = {"women": "Female", "men": "Male"}
    df = normalize_text_columns(respondents, "resp_sex_pl").where(
        col("resp_sex_pl").isin(*sex_labels.values())
    )
    group_keys = [*keys, "resp_sex_pl"]
    frequencies = benchmarks.score_frequencies(
        df, group_keys, [*CATEGORY_MEASURES, FINAL]
    )
    pivot_spec = {
        f"{group}{suffix}": (sex, source_col)
        for suffix, source_col in (
            ("", "respondents"),
            ("_mean", "score_mean"),
            ("_std", "score_std"),
        )
        for group, sex in sex_labels.items()
    }
    score_stats = benchmarks.describe_scores(frequencies, group_keys)
    std_error = sqrt(
        sum_columns(F.pow(f"{group}_std", 2) / col(group) for group in sex_labels)
    )
    return pivot_to_columns(
        score_stats, [*keys, "measure"], "resp_sex_pl", pivot_spec
    ).select(
        *keys,
        "measure",
        *(null_as_zero(group).alias(group) for group in sex_labels),
        "women_mean",
        "men_mean",
        (col("women_mean") - col("men_mean")).alias("gap"),
        std_error.alias("gap_std_error"),
    )


def _filter_identified_respondents(scored: DataFrame) -> DataFrame:
    return drop_refusals(get_latest_versions(scored)).where(
        col("respondent_key").isNotNull()
    )
