"""Jobs that apply corrections and deletions and republish the affected results."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fieldgrade.cluster import checkpoint, run_concurrently
from fieldgrade.forms import COHORT_KEYS, FORMS, Form
from fieldgrade.operators import edits as editing
from fieldgrade.operators.benchmarks import total_benchmarks
from fieldgrade.operators.joins import Lookup
from fieldgrade.operators.reshape import union_forms, union_all
from fieldgrade.operators.skew import repartition_small_keys
from fieldgrade.operators.versions import get_latest_versions
from fieldgrade.plans.assessment import final_scores
from fieldgrade.plans.portfolio import Portfolio
from fieldgrade.sources.outputs import (
    OutputZones,
    Publication,
    PartitionScope,
    PartitionedTable,
)


def merge_edits(
    portfolio: Portfolio, edits_df: DataFrame, root: str
) -> dict[Form, DataFrame]:
    """Write each form's corrected interviews under ``<root>/corrected``, and read them back.

    Edits that cannot be applied are written to ``<root>/quarantine/edits`` with a rejection reason.
    """
    net_edits = editing.aggregate_edits(edits_df)

    def write_corrected(form: Form) -> DataFrame:
        table = PartitionedTable(f"{root}/corrected/{form.name}_submissions", ("form",))
        return table.stored(
            editing.get_latest_corrected_versions(
                _submissions(portfolio, form), net_edits
            )
        )

    def write_rejected() -> None:
        rejected_df = editing.find_rejected_edits(edits_df, portfolio.interviews())
        PartitionedTable(f"{root}/quarantine/edits", ("form",)).replace(rejected_df)

    write_tasks = [partial(write_corrected, form) for form in FORMS]
    *corrected_dfs, _ = run_concurrently(
        portfolio.spark, [*write_tasks, write_rejected]
    )
    return dict(zip(FORMS, corrected_dfs))


@dataclass(frozen=True)
class ScoreBoard:
    """Publish scores and cohort benchmarks for the current interviews in a portfolio."""

    portfolio: Portfolio
    root: str

    def publish_all(self, run_date: date) -> Publication:
        """Publish all cohorts without applying edits, and return the benchmarks publication."""
        latest_by_form = {
            form: get_latest_versions(_submissions(self.portfolio, form))
            for form in FORMS
        }
        return self._publish(latest_by_form, run_date, scope=None)

    def republish_edited(
        self,
        edits_df: DataFrame,
        run_date: date,
        earlier_edits: DataFrame | None = None,
    ) -> DataFrame:
        """Incrementally rescore the cohorts affected by the edits, and return their keys.

        A cohort is affected if an edited interview belongs to it or has moved out of it.
        ``earlier_edits`` are the edits already reflected in the published results. Only edited
        interviews and those in affected cohorts are shuffled and scored; the files of all other
        cohorts are left unchanged.
        """
        interviews_df = self.portfolio.interviews()
        new_edits = net_edits = editing.aggregate_edits(edits_df)
        previous_df = submitted_df = checkpoint(
            get_latest_versions(new_edits.onto(interviews_df, "left_semi"))
        )
        if earlier_edits is not None:
            previous_df = editing.corrected(
                submitted_df, editing.aggregate_edits(earlier_edits)
            )
            net_edits = editing.aggregate_edits(edits_df.unionByName(earlier_edits))
        cohort_dfs = (
            df.select(*COHORT_KEYS)
            for df in (previous_df, editing.corrected(submitted_df, net_edits))
        )
        affected_cohorts = Lookup(union_all(cohort_dfs).distinct(), COHORT_KEYS)

        candidate_dfs = (
            affected_cohorts.onto(interviews_df, "left_semi"),
            net_edits.figures,
        )
        keys_df = union_all(
            df.select(*editing.INTERVIEW_KEYS) for df in candidate_dfs
        ).distinct()
        candidate_interviews = Lookup(keys_df, editing.INTERVIEW_KEYS)

        def get_affected_interviews(form: Form) -> DataFrame:
            versions_df = candidate_interviews.onto(
                _submissions(self.portfolio, form), "left_semi"
            )
            return affected_cohorts.onto(
                editing.corrected(get_latest_versions(versions_df), net_edits),
                "left_semi",
            )

        self._publish(
            {form: get_affected_interviews(form) for form in FORMS},
            run_date,
            PartitionScope(affected_cohorts.figures, COHORT_KEYS),
        )
        return affected_cohorts.figures

    def _publish(
        self,
        latest_by_form: dict[Form, DataFrame],
        run_date: date,
        scope: PartitionScope | None,
    ) -> Publication:
        def score_form(form: Form) -> DataFrame:
            scores_df = final_scores(
                latest_by_form[form], form, self.portfolio.scorecard(form)
            )
            return scores_df.withColumnRenamed(form.respondent_key, "respondent_key")

        scores_df = checkpoint(union_forms(score_form))
        prepare = partial(
            OutputZones(self.root, COHORT_KEYS).prepare, run_date=run_date, scope=scope
        )
        benchmarks_df = repartition_small_keys(
            total_benchmarks(scores_df, COHORT_KEYS), COHORT_KEYS
        )
        publish_tasks = [
            lambda: prepare(
                "cohort_benchmarks", benchmarks_df, clustered=True
            ).publish(),
            lambda: prepare("current_scores", scores_df).publish(),
        ]
        return run_concurrently(self.portfolio.spark, publish_tasks)[0]


def _submissions(portfolio: Portfolio, form: Form) -> DataFrame:
    return portfolio.submissions(form).withColumn("form", lit(form.name))
