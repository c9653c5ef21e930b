"""Applying the corrections and deletions that supervisors make after an interview is uploaded.

Edits are first aggregated to one row per interview. The aggregation only takes maxima, so it is
order-independent and idempotent under duplicate delivery, in both batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when

from fieldgrade.functions.branching import map_value
from fieldgrade.functions.numbers import null_as_zero, parse_as
from fieldgrade.operators.joins import Lookup, join_lookup, split_by_candidate_keys
from fieldgrade.operators.versions import get_latest_versions, find_duplicate_keys

INTERVIEW_KEYS = ("form", "submission_key")

EDITABLE_FIELDS = {
    "project": "string",
    "phase_pl": "string",
    "enumerator": "string",
    "consent": "int",
    "pts_bk": "int",
    "ee_reg": "int",
    "ofp_valuenearestyear": "double",
}

EDIT_SCHEMA = (
    "edit_id bigint, form string, submission_key string, edited_at timestamp_ntz, "
    "edit_kind string, field_name string, new_value string"
)


def edit_rejection_reason() -> Column:
    """Return the reason an edit fails validation, or null if it is valid."""
    kind = col("edit_kind")
    field = col("field_name")
    value = col("new_value")
    is_parsable = map_value(
        field,
        {
            n: parse_as(value, sql_type).isNotNull()
            for n, sql_type in EDITABLE_FIELDS.items()
        },
    )
    return (
        when(kind == "delete", None)
        .when(~kind.eqNullSafe("set"), "unknown_kind")
        .when(is_parsable.isNull(), "unknown_field")
        .when(value.isNotNull() & ~is_parsable, "bad_value")
    )


def correction_aggregates() -> list[Column]:
    """Return aggregates of an interview's valid edits: ``deleted`` and each field's latest edit."""
    kind = col("edit_kind")
    edit = struct("edited_at", "edit_id", "new_value")
    return [
        bool_or(kind.eqNullSafe("delete")).alias("deleted"),
        *(
            F.max(when((kind == "set") & (col("field_name") == name), edit)).alias(
                _last_edit_column(name)
            )
            for name in EDITABLE_FIELDS
        ),
    ]


def aggregate_edits(edits: DataFrame) -> Lookup:
    """Aggregate valid edits to their net effect per interview, with a ``valid_edits`` count."""
    valid_edits = edits.where(edit_rejection_reason().isNull()).dropDuplicates(
        ["edit_id"]
    )
    edit_count = count_if(col("edit_kind") == "set").alias("valid_edits")
    return Lookup(
        valid_edits.groupBy(*INTERVIEW_KEYS).agg(*correction_aggregates(), edit_count),
        INTERVIEW_KEYS,
    )


def apply_field_edits(df: DataFrame) -> DataFrame:
    """Update the editable fields present in ``df`` from its :func:`correction_aggregates` columns."""
    updates = {
        name: when(col(_last_edit_column(name)).isNull(), col(name)).otherwise(
            parse_as(col(_last_edit_column(name))["new_value"], sql_type)
        )
        for name, sql_type in EDITABLE_FIELDS.items()
        if name in df.columns
    }
    return df.withColumns(updates).drop(*map(_last_edit_column, EDITABLE_FIELDS))


def corrected(interviews: DataFrame, net_edits: Lookup) -> DataFrame:
    """Apply the result of :func:`aggregate_edits` to current interviews, adding ``valid_edits``.

    A deletion takes precedence over any later edit.
    """
    active = (
        net_edits.onto(interviews)
        .where(~col("deleted").eqNullSafe(True))
        .drop("deleted")
    )
    return apply_field_edits(active).withColumn(
        "valid_edits", null_as_zero("valid_edits")
    )


def get_latest_corrected_versions(
    submissions: DataFrame, net_edits: Lookup
) -> DataFrame:
    """Return the latest version of each interview, with edits applied by :func:`corrected`.

    Most interviews have one version and no edits, and pass through without a shuffle.
    """
    keys = find_duplicate_keys(submissions, INTERVIEW_KEYS).unionByName(
        net_edits.figures.select(*INTERVIEW_KEYS)
    )
    candidates, passthrough = split_by_candidate_keys(submissions, keys, INTERVIEW_KEYS)
    unedited = passthrough.withColumn("valid_edits", lit(0))
    return corrected(get_latest_versions(candidates), net_edits).unionByName(unedited)


def find_rejected_edits(edits: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return the edits that are invalid or match no interview, with the rejection reason."""
    edit_keys, submission_keys = (
        df.select(*INTERVIEW_KEYS).distinct() for df in (edits, submissions)
    )
    unmatched_keys = edit_keys.subtract(submission_keys).withColumn(
        "reason", lit("unknown_submission")
    )
    joined = join_lookup(
        edits.dropDuplicates(["edit_id"]), unmatched_keys, INTERVIEW_KEYS
    )
    reason = coalesce("reason", edit_rejection_reason())
    return joined.withColumn("reason", reason).where(col("reason").isNotNull())


def _last_edit_column(field: str) -> str:
    return f"last_edit_of_{field}"
