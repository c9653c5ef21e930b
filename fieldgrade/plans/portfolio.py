"""Access to the input tables and to the cross-form views that most analyses use."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from fieldgrade.cluster import run_concurrently
from fieldgrade.codebook import Codebook
from fieldgrade.forms import FORMS, Form
from fieldgrade.operators.cleaning import drop_refusals
from fieldgrade.operators.reshape import union_forms
from fieldgrade.operators.scoring import compute_scores
from fieldgrade.scorecard import CATEGORY_COLUMNS, TOTAL_COLUMNS, Scorecard
from fieldgrade.sources.codebooks import load_codebook
from fieldgrade.sources.rules import load_scorecards

_IDENTITY_COLUMNS = (
    "row_id",
    "received_at",
    "submission_key",
    "project",
    "phase_pl",
    "consent",
)


class Portfolio:
    """Input tables for all projects, loaded lazily from ``<folder>/<name>.parquet``.

    The table names are ``farmer_submissions``, ``retailer_submissions``, ``farmer_codebook``,
    ``retailer_codebook``, ``scorecard_rules``, ``export_files``, ``submission_edits`` and
    ``refresh_ticks``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(
                f"{self.folder}/{name}.parquet"
            )
        return self._tables[name]

    def submissions(self, form: Form) -> DataFrame:
        """Return every submitted version of the form's interviews."""
        return self.table(f"{form.name}_submissions")

    def consenting(self, form: Form) -> DataFrame:
        """Return :meth:`submissions` without refusals."""
        return drop_refusals(self.submissions(form))

    @cached_property
    def scorecards(self) -> dict[str, Scorecard]:
        return load_scorecards(self.table("scorecard_rules"))

    def scorecard(self, form: Form) -> Scorecard:
        return self.scorecards[form.name]

    def label_sheet(self, form: Form) -> DataFrame:
        return self.table(f"{form.name}_codebook")

    def codebook(self, form: Form) -> Codebook:
        return load_codebook(self.label_sheet(form), form)

    def interviews(self, *columns: str) -> DataFrame:
        """Union both forms' rows, including refusals, selecting the identifiers and ``columns``.

        Columns with form-specific names are aliased to ``respondent_key`` and ``heads``.
        """
        return union_forms(
            lambda form: _select_common_columns(self.submissions(form), form, columns)
        )

    def scored(self, *columns: str) -> DataFrame:
        """Return :meth:`interviews` with category scores, totals and colour band.

        Refusals are retained because a later refusal must supersede an earlier consent.
        Scoring runs before any shuffle, so only a few scores are shuffled instead of all answers.
        """
        output_columns = (*columns, *CATEGORY_COLUMNS, *TOTAL_COLUMNS)
        return union_forms(
            lambda form: _select_common_columns(
                compute_scores(self.submissions(form), self.scorecard(form)),
                form,
                output_columns,
            )
        )

    def respondents(self, *columns: str) -> DataFrame:
        """Return :meth:`scored` without refusals, as used for published benchmarks."""
        return drop_refusals(self.scored(*columns))

    def for_both_forms(self, job: Callable[[Form], DataFrame]) -> DataFrame:
        """Run ``job`` for each form concurrently and union the results."""
        results = run_concurrently(self.spark, (partial(job, form) for form in FORMS))
        return union_forms(dict(zip(FORMS, results)).get)


def _select_common_columns(
    df: DataFrame, form: Form, columns: tuple[str, ...]
) -> DataFrame:
    aliased_columns = (
        f"{form.respondent_key} AS respondent_key",
        f"{form.heads} AS heads",
    )
    return df.selectExpr(*_IDENTITY_COLUMNS, *aliased_columns, *columns)
