"""Longitudinal analysis across a project's phases, from baseline to endline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from fieldgrade.functions.branching import case_when
from fieldgrade.functions.labels import flag
from fieldgrade.functions.numbers import (
    sum_columns,
    mean_of_tenths,
    null_as_zero,
    round_half_even,
)
from fieldgrade.functions.text import normalize_title
from fieldgrade.operators.benchmarks import mean_score, sum_of_tenths
from fieldgrade.operators.cleaning import drop_refusals
from fieldgrade.operators.reshape import unpivot_to_rows
from fieldgrade.operators.versions import VERSION_ORDER, get_latest_versions
from fieldgrade.scorecard import QuestionKind, Scorecard

PROJECT = ("form", "project")
PHASES = {"baseline": "Baseline", "midline": "Midline", "endline": "Endline"}
ENDPOINT_PHASES = ("baseline", "endline")

# Raking cells are indexed by ``3 * is_female + size_class``; each margin lists its cells by class.
_CELLS = range(6)
_SEX_MARGIN = ((0, 1, 2), (3, 4, 5))
_SIZE_MARGIN = ((0, 3), (1, 4), (2, 5))


def phase_progress(scored: DataFrame) -> DataFrame:
    """Return each respondent's score from their latest interview in each phase.

    ``scored`` includes refusals, since a revision can withdraw an interview.
    """
    eligible = drop_refusals(get_latest_versions(scored)).where(
        col("respondent_key").isNotNull() & col("phase_pl").isin(*PHASES.values())
    )
    version = struct(*VERSION_ORDER, "total_sc_final", "total_sc_categ")
    latest_by_phase = eligible.groupBy(*PROJECT, "respondent_key").agg(
        *(F.max(when(_is_phase(phase), version)).alias(phase) for phase in PHASES)
    )
    has_baseline, has_endline = map(isnotnull, ENDPOINT_PHASES)
    status = case_when(
        [
            (has_baseline & has_endline, "both"),
            (has_baseline, "baseline_only"),
            (has_endline, "endline_only"),
        ],
        "midline_only",
    )
    score_change = col("endline.total_sc_final") - col("baseline.total_sc_final")
    return latest_by_phase.select(
        *PROJECT,
        "respondent_key",
        *(col(f"{phase}.total_sc_final").alias(f"{phase}_score") for phase in PHASES),
        round_half_even(score_change, 1).alias("score_change"),
        *(
            col(f"{phase}.total_sc_categ").alias(f"{phase}_categ")
            for phase in ENDPOINT_PHASES
        ),
        status.alias("panel_status"),
    )


def band_transitions(progress: DataFrame) -> DataFrame:
    """Count colour band transitions in :func:`phase_progress` output. Missing phases are "Absent"."""
    from_band, to_band = (
        coalesce(f"{phase}_categ", lit("Absent")) for phase in ENDPOINT_PHASES
    )
    transitions = (
        progress.where(col("panel_status") != "midline_only")
        .groupBy(*PROJECT, from_band.alias("from_categ"), to_band.alias("to_categ"))
        .agg(
            count("*").alias("respondents"),
            mean_score("score_change").alias("mean_change"),
        )
    )
    from_band_total = F.sum("respondents").over(
        Window.partitionBy(*PROJECT, "from_categ")
    )
    share = (col("respondents") / from_band_total).alias("share_of_from")
    return transitions.select(
        *PROJECT, "from_categ", "to_categ", "respondents", share, "mean_change"
    )


def practice_adoption(consenting: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Compute one form's baseline and endline adoption rates per project and checklist item.

    Aggregates before unpivoting so that only a few rows need reshaping.
    """
    items = {
        rule.column: (question.name, rule.fill_zero)
        for question in scorecard.questions
        if question.kind is QuestionKind.CHECKLIST
        for rule in question.rules
    }
    counts = (
        consenting.where(
            col("phase_pl").isin(*(PHASES[phase] for phase in ENDPOINT_PHASES))
        )
        .groupBy("project", "phase_pl")
        .agg(
            count("*").alias("rows"),
            *(expr(f"count({item}) AS {item}_answers") for item in items),
            *(expr(f"count_if({item} = 1) AS {item}_users") for item in items),
        )
    )
    row_specs = (
        {
            "input_column": item,
            "question": question,
            "answers": col("rows" if fill_zero else f"{item}_answers"),
            "users": col(f"{item}_users"),
        }
        for item, (question, fill_zero) in items.items()
    )
    rates = (
        unpivot_to_rows(counts, ["project", "phase_pl"], row_specs)
        .groupBy("project", "input_column", "question")
        .agg(
            *(
                _phase_sum(phase, "answers").alias(f"{phase}_answers")
                for phase in ENDPOINT_PHASES
            ),
            *(
                try_divide(
                    _phase_sum(phase, "users"), _phase_sum(phase, "answers")
                ).alias(f"{phase}_rate")
                for phase in ENDPOINT_PHASES
            ),
        )
    )
    return rates.withColumn("rate_change", col("endline_rate") - col("baseline_rate"))


def raked_endline(
    respondents: DataFrame, size_threshold: int = 100, iterations: int = 20
) -> DataFrame:
    """Compute each project's endline mean, raked to its baseline sex and business size margins.

    Rows with the same sex and size class share a weight, so each project is aggregated once into
    a single row of six cells, and iterative proportional fitting runs on that row.
    """
    size_class = (
        when(col("heads") < size_threshold, 0).when(isnotnull("heads"), 1).otherwise(2)
    )
    group_totals = respondents.groupBy(
        *PROJECT, "phase_pl", "resp_sex_pl", size_class.alias("size")
    ).agg(count("*").alias("rows"), sum_of_tenths().alias("tenths"))
    cell_index = 3 * flag(normalize_title(col("resp_sex_pl")) == "Female") + col("size")

    def sum_by_cell(phase: str, column: str) -> Column:
        cell_values = (when(col("cell") == i, col(column)) for i in _CELLS)
        return array(*(_phase_sum(phase, value) for value in cell_values))

    project_totals = (
        group_totals.withColumn("cell", cell_index)
        .groupBy(*PROJECT)
        .agg(
            *(
                _phase_sum(phase, "rows").alias(f"{phase}_rows")
                for phase in ENDPOINT_PHASES
            ),
            *(
                _phase_sum(phase, "tenths").alias(f"{phase}_tenths")
                for phase in ENDPOINT_PHASES
            ),
            sum_by_cell("baseline", "rows").alias("targets"),
            sum_by_cell("endline", "rows").alias("counts"),
            sum_by_cell("endline", "tenths").alias("scores"),
        )
        .where((col("baseline_rows") > 0) & (col("endline_rows") > 0))
    )
    fitted_weights = aggregate(
        sequence(lit(1), lit(2 * iterations)),
        array_repeat(lit(1.0), len(_CELLS)),
        lambda weights, step: when(
            step % 2 == 1, _fit_margin(weights, _SEX_MARGIN)
        ).otherwise(_fit_margin(weights, _SIZE_MARGIN)),
    )

    def weighted_sum(column: str, power: int = 1) -> Column:
        return sum_columns(
            F.pow(col("weights")[i], power) * col(column)[i] for i in _CELLS
        )

    return project_totals.withColumn("weights", fitted_weights).select(
        *PROJECT,
        *(f"{phase}_rows" for phase in ENDPOINT_PHASES),
        *(
            mean_of_tenths(col(f"{phase}_tenths"), col(f"{phase}_rows")).alias(
                f"{phase}_mean"
            )
            for phase in ENDPOINT_PHASES
        ),
        mean_of_tenths(weighted_sum("scores"), weighted_sum("counts")).alias(
            "raked_endline_mean"
        ),
        try_divide(F.pow(weighted_sum("counts"), 2), weighted_sum("counts", 2)).alias(
            "effective_rows"
        ),
    )


def _fit_margin(weights: Column, margin: Sequence[Sequence[int]]) -> Column:
    """Scale each class in the margin to its baseline count. Zero-weight classes stay at 0."""
    scaled_weights = {}
    for cells in margin:
        target_count = sum_columns(col("targets")[i] for i in cells)
        weighted_count = sum_columns(weights[i] * col("counts")[i] for i in cells)
        factor = null_as_zero(try_divide(target_count, weighted_count))
        scaled_weights.update({i: weights[i] * factor for i in cells})
    return array(*(scaled_weights[i] for i in _CELLS))


def _is_phase(phase: str) -> Column:
    return col("phase_pl") == PHASES[phase]


def _phase_sum(phase: str, value: Column | str) -> Column:
    return F.sum(when(_is_phase(phase), null_as_zero(value)).otherwise(0))
