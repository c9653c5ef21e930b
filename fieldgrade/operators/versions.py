"""Deduplication and top-N selection per group, e.g. the latest version of each interview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number

# Sort keys for the versions of an interview. Higher values are more recent.
VERSION_ORDER = ("received_at", "row_id")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark plans this as a window group limit on both sides of the shuffle, so each input task
    sends at most ``n`` rows per group, regardless of group size. This applies for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1000 by default.
    """
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_column) <= n)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the latest record for each key, i.e. the one with the highest ``order_by`` values."""
    return top_n_per_group(
        df, keys, [desc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .where("_rows > 1")
        .drop("_rows")
    )


def get_latest_versions(submissions_df: DataFrame) -> DataFrame:
    """Return the latest version of each interview, per form if there is a ``form`` column."""
    form_keys = ["form"] if "form" in submissions_df.columns else []
    return get_latest_records(submissions_df, [*form_keys, "submission_key"])
