"""Column-level diffs between consecutive versions of an interview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    expr,
    first,
    inline,
    lit,
    shiftright,
    struct,
    to_date,
    transform,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType

from fieldgrade.cluster import checkpoint
from fieldgrade.functions.text import quoted
from fieldgrade.operators.cleaning import is_refusal
from fieldgrade.operators.joins import join_lookup
from fieldgrade.operators.reshape import unpivot_to_rows
from fieldgrade.operators.running import MAX, with_running_aggregates
from fieldgrade.operators.scoring import compute_scores
from fieldgrade.operators.versions import VERSION_ORDER
from fieldgrade.scorecard import Scorecard

_KEY = ["submission_key"]


def changed_answers(submissions: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return one row per interview version and column that differs from the previous version.

    Numeric values go in ``old_number`` and ``new_number``, and all others in ``old_text`` and
    ``new_text``. Each row includes both versions' final scores, null for a refusal. Versions are
    paired using only keys and timestamps, so full rows are shuffled only for revised interviews.
    """
    columns_by_type = {"bigint": [], "double": [], "string": []}
    for field in submissions.drop(*VERSION_ORDER).schema:
        dtype = "double" if isinstance(field.dataType, FractionalType) else "string"
        columns_by_type[
            "bigint" if isinstance(field.dataType, IntegralType) else dtype
        ].append(field.name)

    paired = join_lookup(submissions, _revision_pairs(submissions), ["row_id"], "inner")
    version = struct(
        "row_id",
        when(~is_refusal(), col("total_sc_final")).alias("score"),
        *(
            _values_array(columns, dtype).alias(dtype)
            for dtype, columns in columns_by_type.items()
        ),
    )
    old, new = (
        first(when(col("_is_new") == is_new, version), True) for is_new in (False, True)
    )
    revisions = compute_scores(paired, scorecard).groupBy("_revision", *_KEY)
    changes = concat(
        *(_diff_columns(columns, dtype) for dtype, columns in columns_by_type.items())
    )
    diffs = revisions.agg(old.alias("old"), new.alias("new")).select(
        "*", inline(changes)
    )
    return diffs.select(
        "new.row_id",
        "column_name",
        *_KEY,
        col("old.row_id").alias("previous_row_id"),
        "old_number",
        "new_number",
        "old_text",
        "new_text",
        col("old.score").alias("score_before"),
        col("new.score").alias("score_after"),
    )


def _revision_pairs(submissions: DataFrame) -> DataFrame:
    """Return one row each for a revision's old and new ``row_id``, keyed by the new one.

    The lookup of the previous version is bucketed by day and ID range, so no window partition
    spans an interview's entire history.
    """
    revised_keys = (
        submissions.groupBy(*_KEY).count().where(col("count") > 1).select(*_KEY)
    )
    versions = submissions.select(
        *_KEY, *VERSION_ORDER, struct(*VERSION_ORDER).alias("version")
    )
    versions = checkpoint(join_lookup(versions, revised_keys, _KEY, "left_semi"))
    bucket = struct("received_at", shiftright("row_id", 16))
    order_by = [to_date("received_at"), bucket, col("row_id")]
    previous_id = col("version_before.row_id")
    with_previous = with_running_aggregates(
        versions, _KEY, order_by, {"version": MAX}
    ).where(previous_id.isNotNull())
    row_ids = {False: previous_id, True: col("row_id")}
    row_specs = (
        {"row_id": row_id, "_revision": row_ids[True], "_is_new": is_new}
        for is_new, row_id in row_ids.items()
    )
    return unpivot_to_rows(with_previous, [], row_specs)


def _values_array(columns: list[str], dtype: str) -> Column:
    casts_sql = ", ".join(f"CAST({quoted(name)} AS {dtype})" for name in columns)
    return expr(f"CAST(array({casts_sql}) AS array<{dtype}>)")


def _diff_columns(columns: list[str], dtype: str) -> Column:
    old = col("old")[dtype]
    new = col("new")[dtype]

    def build_diff(name: Column, index: Column) -> Column:
        values = (old[index], new[index])
        nulls = (lit(None), lit(None))
        numeric_values, text_values = (
            (nulls, values) if dtype == "string" else (values, nulls)
        )
        diff = struct(
            name.alias("column_name"),
            *(
                v.cast("double").alias(n)
                for n, v in zip(("old_number", "new_number"), numeric_values)
            ),
            *(
                v.cast("string").alias(n)
                for n, v in zip(("old_text", "new_text"), text_values)
            ),
        )
        return when(~values[0].eqNullSafe(values[1]), diff)

    return array_compact(transform(lit(columns).cast("array<string>"), build_diff))
