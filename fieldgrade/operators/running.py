"""Running aggregates and row numbers that scale to groups of any size.

An ordered window processes a whole group in a single task. To avoid that, the sort order is
split into range buckets. A window runs within each bucket, and the same logic is applied
recursively to the bucket aggregates to get each bucket's offset. Buckets depend only on the sort
values, so no sampling is needed and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    shiftright,
    signum,
    sqrt,
    struct,
)

from fieldgrade.functions.numbers import null_as_zero


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate and a function to merge two partial results, which may cover no rows."""

    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: null_as_zero(left) + null_as_zero(right)
)
MAX = MergeableAggregate(F.max, greatest)


def order_by_identifier(column: str) -> list[Column]:
    """Return bucketed sort keys for distinct 64-bit IDs.

    Each window covers at most 2**16 rows or 2**24 bucket aggregates.
    """
    return [shiftright(column, 40), shiftright(column, 16), col(column)]


def order_by_magnitude(column: str) -> list[Column]:
    """Return bucketed sort keys for distinct integers, e.g. seconds or tenths of a currency unit.

    Bucket boundaries are perfect squares, so values up to ``m`` give about ``sqrt(m)`` buckets of
    at most ``2 * sqrt(m)`` rows: a few million for amounts in the trillions.
    """
    return [
        floor(signum(column) * sqrt(F.abs(col(column).cast("double")))),
        col(column),
    ]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_overall`` for each column in ``aggregates``.

    ``<name>_before`` aggregates the preceding rows of the group, and ``<name>_overall`` the whole
    group. ``order_by`` lists two or more sort keys, from coarsest to finest, that together are
    unique within a group. All but the last define buckets, so a window only spans the distinct
    values of one sort key within its parent bucket.
    """
    if len(order_by) < 2:
        raise ValueError("the order needs at least one block above its finest key")
    levels = {f"_level{index}": key for index, key in enumerate(order_by)}
    return _aggregate_levels(
        df.withColumns(levels), list(keys), list(levels), aggregates
    ).drop(*levels)


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_column: str = "row_no",
) -> DataFrame:
    """Add a 1-based row number within each group, and the group size as ``group_rows``."""
    counts_df = with_running_aggregates(
        df.withColumn("_one", lit(1)), keys, order_by, {"_one": SUM}
    )
    new_columns = {
        output_column: col("_one_before") + 1,
        "group_rows": col("_one_overall"),
    }
    return counts_df.withColumns(new_columns).drop(
        "_one", "_one_before", "_one_overall"
    )


def _aggregate_levels(
    df: DataFrame,
    keys: list[str],
    levels: list[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    *bucket_columns, sort_column = levels
    # Use the same struct as window partition key and join key so that they share one shuffle.
    bucket_key = struct(lit(0), *keys, *bucket_columns)
    bucket_window = Window.partitionBy("_block")
    preceding_window = bucket_window.orderBy(sort_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_df = df.withColumn("_block", bucket_key).withColumns(
        {
            f"{name}_before": agg.aggregate(name).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )
    if not bucket_columns:
        overall_columns = {
            f"{name}_overall": agg.aggregate(name).over(bucket_window)
            for name, agg in aggregates.items()
        }
        return running_df.withColumns(overall_columns).drop("_block")

    buckets_df = df.groupBy(*keys, *bucket_columns).agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggregates.items())
    )
    offsets_df = _aggregate_levels(buckets_df, keys, bucket_columns, aggregates).select(
        bucket_key.alias("_block"),
        *(col(f"{name}_before").alias(f"{name}_carried") for name in aggregates),
        *(f"{name}_overall" for name in aggregates),
    )
    merged_columns = {
        f"{name}_before": agg.merge(col(f"{name}_carried"), col(f"{name}_before"))
        for name, agg in aggregates.items()
    }
    joined_df = running_df.join(offsets_df, "_block").withColumns(merged_columns)
    return joined_df.drop("_block", *(f"{name}_carried" for name in aggregates))
