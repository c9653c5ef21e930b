"""Streaming metrics that supervisors use to monitor ongoing fieldwork."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.streaming import DataStreamWriter

from fieldgrade.forms import COHORT_KEYS, Form
from fieldgrade.functions.clock import (
    parse_epoch_seconds,
    epoch_to_date,
    epoch_to_timestamp,
)
from fieldgrade.operators.benchmarks import count_rows_where
from fieldgrade.operators.cleaning import is_refusal
from fieldgrade.operators.review import duration_totals, mean_durations
from fieldgrade.operators.skew import repartition_small_keys
from fieldgrade.sources.outputs import OutputZones, PartitionScope, column_names
from fieldgrade.streaming.changelog import (
    follow_interviews,
    refresh_groups,
    refresh_tallies,
)

LATE_AFTER_SECONDS = 72 * 3600


class LiveDurations:
    """Tracks each enumerator's interview count, refusals and mean duration, with the cohort mean.

    Rows are not deduplicated, matching the batch review table. The state holds one row of sums
    per cohort and enumerator.
    """

    schema = (
        "form string, project string, phase_pl string, enumerator string, interviews bigint, "
        "refusals bigint, duration_enum_avg string, duration_survey_avg string"
    )

    def __init__(self, root: str) -> None:
        self.table = OutputZones(root, COHORT_KEYS).latest("live_durations")
        self.state_folder = f"{root}/state/live_durations"

    def job(self, interviews: DataFrame) -> DataStreamWriter:
        """Build the streaming job for rows from both forms, identified by a ``form`` column."""

        def publish(totals: DataFrame, affected_partitions: PartitionScope) -> None:
            durations = mean_durations(totals, COHORT_KEYS).where(
                col("enumerator").isNotNull()
            )
            metrics = repartition_small_keys(
                durations.select(*column_names(self.schema)), COHORT_KEYS
            )
            self.table.replace(metrics, affected_partitions, clustered=True)

        changes = duration_totals(interviews, COHORT_KEYS).withColumn("live", lit(True))
        group_cols = ("project", "phase_pl", "form")
        return refresh_groups(
            changes,
            group_cols,
            ("enumerator",),
            self.state_folder,
            publish,
            COHORT_KEYS,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark, self.schema)


class LiveProgress:
    """Counts interviews per cohort and field date, deduplicated to their earliest version.

    A late upload updates the counts for its field date, no matter how late it arrives.
    """

    def __init__(self, form: Form, root: str) -> None:
        self.cohort = form.cohort
        self.table = OutputZones.of_form(root, form).latest("live_progress")
        self.state_folder = f"{root}/state/{form.job}_live_progress"
        self.schema = (
            f"{form.cohort_schema}, field_date date, interviews bigint, refusals bigint, "
            "enumerators bigint, late_uploads bigint"
        )

    def job(self, submissions: DataFrame) -> DataStreamWriter:
        """Build the streaming job for a single form's submissions."""

        def publish(counts: DataFrame, affected_partitions: PartitionScope) -> None:
            daily_counts = counts.groupBy(*self.cohort, "field_date").agg(
                F.sum("rows").alias("interviews"),
                count_rows_where(col("refused")).alias("refusals"),
                count_distinct("enumerator").alias("enumerators"),
                count_rows_where(col("late")).alias("late_uploads"),
            )
            self.table.replace(
                repartition_small_keys(daily_counts, self.cohort),
                affected_partitions,
                clustered=True,
            )

        start_seconds = parse_epoch_seconds(col("starttime"))
        derived_cols = {
            "field_date": epoch_to_date(start_seconds),
            "refused": is_refusal(),
            "late": col("received_at")
            > epoch_to_timestamp(start_seconds + LATE_AFTER_SECONDS),
        }
        dimension_cols = ("enumerator", *derived_cols)
        key_cols = ("submission_key",)
        changes = follow_interviews(
            submissions.withColumns(derived_cols), self.cohort, dimension_cols, F.min
        )
        return refresh_tallies(
            changes, self.cohort, key_cols, dimension_cols, self.state_folder, publish
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark, self.schema)
