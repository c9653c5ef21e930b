"""Load manually maintained codebook sheets, whose layout differs by form."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from fieldgrade.codebook import LOOKUP, YES_NO, YES_NO_UNKNOWN, Codebook
from fieldgrade.forms import Form
from fieldgrade.operators.reshape import require_columns
from fieldgrade.sources.settings import collect_settings

log = logging.getLogger(__name__)


def parse_codebook_entries(sheet_df: DataFrame, form: Form) -> DataFrame:
    """Parse a codebook sheet into one row per ``variable_name`` and ``code``.

    ``kind`` classifies the variable by the choice lists of all its rows. A code whose
    ``source_rows`` have conflicting labels is marked ``rejected`` and gets a null ``label``.
    """
    layout = form.codebook_layout
    sheet_df = sheet_df.toDF(*(name.lower() for name in sheet_df.columns))
    required_columns = [
        layout.variable_column,
        layout.choice_list_column,
        "value",
        "label",
    ]
    require_columns(sheet_df, required_columns, f"the {form.name} codebook")

    variable = col(layout.variable_column)
    choice_list = col(layout.choice_list_column)
    codes_df = (
        sheet_df.where(variable.isNotNull())
        .groupBy(
            variable.alias("variable_name"), col("value").cast("double").alias("code")
        )
        .agg(
            bool_or(choice_list == layout.yes_no_unknown_list).alias("with_unknown"),
            bool_or(choice_list == layout.yes_no_list).alias("yes_no"),
            F.min("label").alias("label"),
            count("*").alias("source_rows"),
            (~F.min("label").eqNullSafe(F.max("label"))).alias("rejected"),
        )
    )
    variable_window = Window.partitionBy("variable_name")
    kind = (
        when(bool_or("with_unknown").over(variable_window), YES_NO_UNKNOWN)
        .when(bool_or("yes_no").over(variable_window), YES_NO)
        .otherwise(LOOKUP)
    )
    label = when(~col("rejected"), col("label"))
    return codes_df.select(
        "variable_name",
        "code",
        kind.alias("kind"),
        label.alias("label"),
        "source_rows",
        "rejected",
    )


def load_codebook(sheet_df: DataFrame, form: Form) -> Codebook:
    """Build a form's codebook from its sheet, logging a warning for rejected codes."""
    entries = collect_settings(
        parse_codebook_entries(sheet_df, form), f"the {form.name} codebook"
    )
    entries.sort(
        key=lambda entry: (entry.variable_name, entry.code is None, entry.code or 0)
    )
    labels: dict[str, dict[float | None, str]] = {
        entry.variable_name: {} for entry in entries
    }
    for entry in entries:
        if entry.label is not None:
            labels[entry.variable_name][entry.code] = entry.label
    conflicts = tuple(
        (entry.variable_name, entry.code) for entry in entries if entry.rejected
    )
    if conflicts:
        log.warning(
            "%s codes with conflicting labels stay unlabelled: %s", form.name, conflicts
        )
    return Codebook(
        {entry.variable_name: entry.kind for entry in entries}, labels, conflicts
    )
