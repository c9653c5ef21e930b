"""Quality checks that help field supervisors detect careless or fabricated interviews.

Inputs are all rows of both forms. Each check applies its own version and consent filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    struct,
    when,
)

from fieldgrade.cluster import checkpoint
from fieldgrade.forms import COHORT_KEYS, Form
from fieldgrade.functions.clock import parse_epoch_seconds, epoch_to_timestamp
from fieldgrade.functions.labels import flag
from fieldgrade.functions.numbers import sum_columns, mean_of_tenths, null_as_zero
from fieldgrade.operators.benchmarks import sum_of_tenths
from fieldgrade.operators.cleaning import (
    drop_refusals,
    is_refusal,
    normalize_text_columns,
)
from fieldgrade.operators.intervals import find_overlaps
from fieldgrade.operators.joins import join_lookup, join_on, with_group_aggregates
from fieldgrade.operators.proximity import with_neighbours
from fieldgrade.operators.quantiles import summarize_whole_numbers
from fieldgrade.operators.versions import VERSION_ORDER, get_latest_versions
from fieldgrade.scorecard import COLOURS, QuestionKind, Scorecard

_INTERVIEW_COLUMNS = ("form", "row_id", "project", "phase_pl", "enumerator")


def summarize_enumerators(scored: DataFrame) -> DataFrame:
    """Summarize workload, refusals, median duration and mean scores per cohort and enumerator.

    Enumerator names are normalized before grouping.
    """
    keys = [*COHORT_KEYS, "enumerator"]
    consenting_cols = (
        when(~is_refusal(), col(name)).alias(name)
        for name in ("duration", "total_sc_final")
    )
    latest = normalize_text_columns(get_latest_versions(scored), "enumerator")
    df = checkpoint(latest.select(*keys, "consent", *consenting_cols))

    workload = df.groupBy(*keys).agg(
        count("*").alias("interviews"),
        count_if(is_refusal()).alias("refusals"),
        count_if(isnull("consent")).alias("consent_missing"),
        count("total_sc_final").alias("scored"),
        null_as_zero(sum_of_tenths()).alias("tenths"),
    )
    cohort_totals = (
        F.sum(name).alias(f"cohort_{name}") for name in ("tenths", "scored")
    )
    peer_totals = (col(f"cohort_{name}") - col(name) for name in ("tenths", "scored"))
    duration_stats = summarize_whole_numbers(
        df, keys, col("duration"), {"median_duration": 0.5}
    )
    return join_on(
        with_group_aggregates(workload, COHORT_KEYS, *cohort_totals),
        duration_stats,
        keys,
    ).select(
        *keys,
        "interviews",
        "refusals",
        "consent_missing",
        (col("refusals") / col("interviews")).alias("refusal_rate"),
        "median_duration",
        mean_of_tenths(col("tenths"), col("scored")).alias("score_mean"),
        mean_of_tenths(*peer_totals).alias("others_score_mean"),
    )


def duration_outliers(interviews: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find consenting rows with durations over ``iqr_multiplier`` IQRs outside cohort quartiles."""
    duration, q1, q3 = map(col, ("duration", "q1", "q3"))
    with_duration = drop_refusals(interviews).where(duration.isNotNull())
    quartiles = summarize_whole_numbers(
        with_duration, COHORT_KEYS, duration, {"q1": 0.25, "q3": 0.75}
    )
    margin = iqr_multiplier * (q3 - q1)
    outlier_type = when(duration < q1 - margin, "short").when(
        duration > q3 + margin, "long"
    )
    joined = join_lookup(
        with_duration, quartiles.select(*COHORT_KEYS, q1, q3), COHORT_KEYS
    )
    return joined.where(outlier_type.isNotNull()).select(
        *_INTERVIEW_COLUMNS, duration, q1, q3, outlier_type.alias("side")
    )


def overlapping_interviews(interviews: DataFrame) -> DataFrame:
    """Find interviews whose latest versions overlap in time for the same project and enumerator."""
    time_cols = {
        "start": parse_epoch_seconds(col("starttime")),
        "end": parse_epoch_seconds(col("endtime")),
    }
    latest = _filter_named_enumerators(
        get_latest_versions(interviews.withColumns(time_cols))
    )
    valid_intervals = latest.where(col("start") < col("end"))
    return find_overlaps(valid_intervals, ["form", "project", "enumerator"]).select(
        "form",
        "row_id",
        "project",
        "enumerator",
        epoch_to_timestamp(col("start")).alias("started_at"),
        epoch_to_timestamp(col("end")).alias("ended_at"),
        "overlap_count",
        col("longest").alias("longest_overlap_seconds"),
    )


def find_duplicate_respondents(scored: DataFrame) -> DataFrame:
    """Find respondents with multiple consenting rows in a cohort. Benchmarks count every row."""
    identified = drop_refusals(scored).where(col("respondent_key").isNotNull())
    colour_count = sum_columns(
        F.max(flag(col("total_sc_categ") == colour)) for colour in COLOURS
    )
    respondent_stats = identified.groupBy(*COHORT_KEYS, "respondent_key").agg(
        count("*").alias("scored_rows"),
        count_distinct("submission_key").alias("interviews"),
        F.min("total_sc_final").alias("score_min"),
        F.max("total_sc_final").alias("score_max"),
        colour_count.cast("bigint").alias("colours"),
        F.max(struct(*VERSION_ORDER))["row_id"].alias("newest_row_id"),
    )
    return respondent_stats.where(col("scored_rows") > 1)


def colocated_interviews(
    interviews: DataFrame, radius_metres: float = 30.0
) -> DataFrame:
    """Find interviews within ``radius_metres`` of another respondent's in the same cohort.

    Uses the latest versions and drops refusals. Coordinates (0, 0) are excluded because devices
    report them when they have no GPS fix.
    """
    latitude = col("location_latitude")
    longitude = col("location_longitude")
    has_valid_coords = latitude.between(-90, 90) & longitude.between(-180, 180)
    has_gps_fix = (latitude != 0) | (longitude != 0)
    points = (
        drop_refusals(get_latest_versions(interviews))
        .where(has_valid_coords & has_gps_fix & col("respondent_key").isNotNull())
        .select(
            *_INTERVIEW_COLUMNS,
            "respondent_key",
            latitude.alias("latitude"),
            longitude.alias("longitude"),
        )
    )
    colocated = with_neighbours(points, COHORT_KEYS, radius_metres)
    return colocated.select(
        *_INTERVIEW_COLUMNS, "neighbours", "same_enumerator", "nearest_metres"
    )


def find_duplicate_answer_sets(
    submissions: DataFrame, form: Form, scorecard: Scorecard
) -> DataFrame:
    """Find identical coded answer sets an enumerator submitted for different respondents of a form.

    Groups by the full answer array rather than a hash to avoid collisions.
    """
    answer_cols = scorecard.answer_columns(QuestionKind.CHOICE, QuestionKind.CHECKLIST)
    answer_sets = drop_refusals(
        get_latest_versions(submissions.withColumn("sheet", array(*answer_cols)))
    )
    answer_set_stats = (
        _filter_named_enumerators(answer_sets.where(array_max("sheet").isNotNull()))
        .groupBy(*form.cohort, "enumerator", "sheet")
        .agg(
            F.min("row_id").alias("first_row_id"),
            count("*").alias("interviews"),
            count_distinct(form.respondent_key).alias("respondents"),
            avg("duration").alias("mean_duration"),
        )
    )
    return answer_set_stats.where(col("respondents") > 1).select(
        "first_row_id",
        *form.cohort,
        "enumerator",
        "interviews",
        "respondents",
        "mean_duration",
    )


def _filter_named_enumerators(df: DataFrame) -> DataFrame:
    return normalize_text_columns(
        df.where(col("enumerator").rlike(r"\P{IsWhite_Space}")), "enumerator"
    )
