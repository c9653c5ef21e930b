"""Scores and benchmarks updated incrementally as submissions, revisions and edits arrive.

The state holds the latest version of each interview. It uses a streaming max aggregation, which
Spark partially aggregates before the shuffle and which tolerates out-of-order and duplicate rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from fieldgrade.forms import Form
from fieldgrade.functions.clock import now, run_date
from fieldgrade.functions.numbers import to_fixed_point
from fieldgrade.operators import edits as editing
from fieldgrade.operators.benchmarks import (
    TOTAL,
    count_rows_where,
    score_benchmarks,
    total_benchmarks,
)
from fieldgrade.operators.cleaning import is_refusal
from fieldgrade.operators.joins import join_lookup, join_on
from fieldgrade.operators.reshape import union_all
from fieldgrade.operators.scoring import compute_scores
from fieldgrade.operators.skew import repartition_with_salt, repartition_small_keys
from fieldgrade.operators.versions import VERSION_ORDER
from fieldgrade.scorecard import COLOURS, TOTAL_COLUMNS, Scorecard
from fieldgrade.sources.outputs import (
    OutputZones,
    PartitionScope,
    PartitionedTable,
    column_names,
)
from fieldgrade.sources.submissions import conform
from fieldgrade.streaming.changelog import (
    bucket_of,
    follow_interviews,
    refresh_groups,
    refresh_tallies,
)

_KEY_COLUMNS = ("submission_key",)
_TOTALS_SCHEMA = "total_sc double, total_sc_final double, total_sc_categ string"
_BENCHMARKS_SCHEMA = (
    "total_sc_avg double, total_sc_min double, total_sc_max double, total_sc_median double, "
    "total_sc_variance double, total_sc_final_topq double"
)


class LiveScores:
    """Publishes current interview scores with cohort benchmarks to the latest and dated outputs.

    Each batch republishes every cohort that its interviews belong to or previously belonged to.
    """

    def __init__(self, form: Form, scorecard: Scorecard, root: str) -> None:
        self.form, self.scorecard = form, scorecard
        self.outputs = OutputZones.of_form(root, form)
        self.state_folder = f"{root}/state/{form.job}_live_scores"
        category_schema = ", ".join(
            f"{category.column} double" for category in scorecard.categories
        )
        self.schema = (
            f"submission_key string, row_id bigint, {form.cohort_schema}, "
            f"{form.respondent_key} string, {category_schema}, {_TOTALS_SCHEMA}, {_BENCHMARKS_SCHEMA}"
        )

    def job(
        self, submissions: DataFrame, clock: Callable[[], datetime] = now
    ) -> DataStreamWriter:
        """Build the streaming job for submissions; ``clock`` determines each batch's run date."""
        cohort_cols = self.form.cohort

        def publish(interviews: DataFrame, affected_partitions: PartitionScope) -> None:
            scores = join_lookup(
                repartition_with_salt(interviews, cohort_cols),
                total_benchmarks(interviews, cohort_cols),
                cohort_cols,
            )
            scores = scores.select(*column_names(self.schema))
            batch_date = run_date(clock())
            self.outputs.prepare(
                "live_scores", scores, batch_date, affected_partitions, clustered=True
            ).publish()

        changes = _cohort_changes(submissions, self.form, self.scorecard)
        return refresh_groups(
            changes, cohort_cols, _KEY_COLUMNS, self.state_folder, publish
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.outputs.latest("live_scores").read(
            spark, f"{self.schema}, run_date date"
        )


class LiveBenchmarks:
    """Maintains colour counts and benchmarks over each cohort's current interviews."""

    def __init__(self, form: Form, scorecard: Scorecard, root: str) -> None:
        self.form, self.scorecard = form, scorecard
        self.table = OutputZones.of_form(root, form).latest("live_benchmarks")
        self.state_folder = f"{root}/state/{form.job}_live_benchmarks"
        counts_schema = "respondents bigint, red bigint, yellow bigint, green bigint"
        self.schema = f"{form.cohort_schema}, {counts_schema}, {_BENCHMARKS_SCHEMA}"

    def job(self, submissions: DataFrame) -> DataStreamWriter:
        """Build the streaming job for submissions."""
        cohort_cols = self.form.cohort

        def publish(
            score_counts: DataFrame, affected_partitions: PartitionScope
        ) -> None:
            colour_counts = (
                count_rows_where(col("total_sc_categ") == c).alias(c.lower())
                for c in COLOURS
            )
            fixed_point_cols = {
                "measure": lit(TOTAL.name),
                "tenths": to_fixed_point(col(TOTAL.column), 1),
                "final_tenths": to_fixed_point(col(TOTAL.final_column), 1),
            }
            metrics = score_benchmarks(
                score_counts.withColumns(fixed_point_cols), cohort_cols
            )
            metrics = join_on(
                score_counts.groupBy(*cohort_cols).agg(*colour_counts),
                metrics,
                cohort_cols,
            )
            metrics = metrics.withColumnsRenamed(TOTAL.names).select(
                *column_names(self.schema)
            )
            self.table.replace(
                repartition_small_keys(metrics, cohort_cols),
                affected_partitions,
                clustered=True,
            )

        changes = _cohort_changes(submissions, self.form, self.scorecard)
        return refresh_tallies(
            changes,
            cohort_cols,
            _KEY_COLUMNS,
            TOTAL_COLUMNS,
            self.state_folder,
            publish,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark, self.schema)


class LiveEditedScores:
    """Maintains each interview's score with all edits received so far applied.

    An edit is buffered in state until its interview arrives, and also applies to later versions.
    The table is partitioned by the cohort after edits, and each batch rewrites only the cohorts
    that its interviews belong to or previously belonged to.
    """

    def __init__(self, form: Form, scorecard: Scorecard, root: str) -> None:
        self.form, self.scorecard = form, scorecard
        self.table = PartitionedTable(
            f"{root}/realtime/{form.job}_edited_scores", keys=form.cohort
        )
        self.state_folder = f"{root}/state/{form.job}_edited_scores"
        self._fields = {
            **dict.fromkeys(form.cohort, "string"),
            **editing.EDITABLE_FIELDS,
        }
        fields_schema = ", ".join(
            f"{name} {sql_type}" for name, sql_type in self._fields.items()
        )
        self.schema = (
            f"submission_key string, row_id bigint, {fields_schema}, {_TOTALS_SCHEMA}"
        )

    def job(self, submissions: DataFrame, edits: DataFrame) -> DataStreamWriter:
        """Build the streaming job for submissions and edits, ignoring edits to other forms."""
        required_cols = dict.fromkeys(
            [*VERSION_ORDER, *self._fields, *self.scorecard.columns]
        )
        versions = conform(submissions, self.form).select(
            *_KEY_COLUMNS, struct(*required_cols).alias("version")
        )
        valid_edits = edits.where(
            (col("form") == self.form.name) & editing.edit_rejection_reason().isNull()
        )
        interviews = (
            union_all([versions, valid_edits])
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.max("version").alias("version"),
                self._moves(),
                *editing.correction_aggregates(),
            )
        )
        changes = self._scores(interviews)
        cohort_cols = self.form.cohort
        return refresh_groups(
            changes, cohort_cols, _KEY_COLUMNS, self.state_folder, self.table.replace
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark, self.schema)

    def _moves(self) -> Column:
        """Aggregate the buckets of all versions and edits if the cohort may have changed."""
        version = col("version")
        field_name = col("field_name")
        cohort_cols = self.form.cohort
        version_cohort = when(
            version.isNotNull(), struct(*(version[name] for name in cohort_cols))
        )
        bucket = when(version.isNotNull(), bucket_of(version[cohort_cols[0]])).when(
            field_name == cohort_cols[0], bucket_of("new_value")
        )
        cohort_may_have_changed = (
            F.min(version_cohort) != F.max(version_cohort)
        ) | bool_or(field_name.isin(*cohort_cols))
        return when(cohort_may_have_changed, collect_set(bucket)).alias("moved_among")

    def _scores(self, interviews: DataFrame) -> DataFrame:
        submitted = interviews.where(col("version").isNotNull()).select(
            "*", "version.*"
        )
        is_live = (~col("deleted") & ~is_refusal()).alias("live")
        scored = compute_scores(editing.apply_field_edits(submitted), self.scorecard)
        return scored.select(*column_names(self.schema), "moved_among", is_live)


def _cohort_changes(
    submissions: DataFrame, form: Form, scorecard: Scorecard
) -> DataFrame:
    """Return scores for each changed interview's latest version; refusals are never ``live``."""
    score_cols = [
        *(category.column for category in scorecard.categories),
        *TOTAL_COLUMNS,
    ]
    value_cols = ["consent", form.respondent_key, *score_cols]
    scored = compute_scores(conform(submissions, form), scorecard)
    changes = follow_interviews(scored, form.cohort, value_cols, F.max)
    return changes.withColumn("live", col("live") & ~is_refusal())
