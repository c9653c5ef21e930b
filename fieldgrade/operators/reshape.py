"""Helpers to validate and derive columns, and to union, pivot and unpivot DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import zip_longest
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, named_struct, when

from fieldgrade.forms import FORMS, Form
from fieldgrade.functions.text import quoted

# Ordered steps that add or replace columns by name. Each step sees the previous step's output.
Derivation = Sequence[Mapping[str, Column]]


class MissingColumnsError(ValueError):
    """Raised when a DataFrame lacks required columns, all of which are listed in ``missing``."""

    def __init__(self, required_by: str, missing: Sequence[str]) -> None:
        super().__init__(f"{required_by} needs missing columns: {', '.join(missing)}")
        self.missing = tuple(missing)


def require_columns(df: DataFrame, columns: Iterable[str], required_by: str) -> None:
    """Fail fast if required columns are missing, reporting all of them at once."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(required_by, missing)


def apply_derivations(df: DataFrame, *derivations: Derivation) -> DataFrame:
    """Apply independent derivations together, using one projection per step.

    Each projection copies the whole row, which costs more than evaluating the expressions when
    there are hundreds of columns. New columns are appended in derivation order.
    """
    column_order = dict.fromkeys([*df.columns, *derived_column_names(*derivations)])
    for steps in zip_longest(*derivations, fillvalue={}):
        df = df.withColumns(
            {name: column for step in steps for name, column in step.items()}
        )
    return df.selectExpr(*map(quoted, column_order)) if len(derivations) > 1 else df


def derived_column_names(*derivations: Derivation) -> list[str]:
    """Return the output column names of the derivations, in order."""
    return [name for derivation in derivations for step in derivation for name in step]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_forms(build_df: Callable[[Form], DataFrame]) -> DataFrame:
    """Union the DataFrames of both forms, adding ``form`` as the first column."""
    return union_all(
        build_df(form).select(lit(form.name).alias("form"), "*") for form in FORMS
    )


def unpivot_to_rows(
    df: DataFrame, id_columns: Sequence[str], row_specs: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Unpivot each input row into multiple rows, without a shuffle.

    Each entry in ``row_specs`` defines one output row by mapping column names to expressions or
    literals. All entries must use the same column names.
    """
    row_specs = list(row_specs)
    field_names = [lit(name) for name in row_specs[0]]
    structs = [
        named_struct(
            *(
                arg
                for name, key in zip(field_names, row_specs[0])
                for arg in (name, lit(spec[key]))
            )
        )
        for spec in row_specs
    ]
    return df.select(*id_columns, inline(array(*structs)))


def pivot_to_columns(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    column_specs: Mapping[str, tuple[Any, str]],
) -> DataFrame:
    """Pivot to one row per key. Expects at most one input row per key and pivot value.

    ``column_specs`` maps each output column to its ``(pivot value, source column)`` pair.
    """
    conditions = {
        value: col(pivot_column) == value
        for value in {value for value, _ in column_specs.values()}
    }
    return df.groupBy(*keys).agg(
        *(
            F.max(when(conditions[value], col(source))).alias(name)
            for name, (value, source) in column_specs.items()
        )
    )
