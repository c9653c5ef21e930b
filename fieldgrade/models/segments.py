"""Business segmentation with k-means over the five category scores.

Lloyd's algorithm is initialized from equal-sized buckets ranked by total score and never
increases its cost, so the segments are reproducible and at least as compact as those buckets.
It is implemented here because MLlib's k-means does not accept initial centroids. Each iteration
is one aggregation that returns a row per form and segment.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    floor,
    from_json,
    lit,
    sqrt,
)

from fieldgrade.cluster import checkpoint
from fieldgrade.functions.numbers import sum_columns
from fieldgrade.operators.benchmarks import mean_score
from fieldgrade.operators.running import order_by_identifier, with_row_numbers
from fieldgrade.scorecard import CATEGORY_COLUMNS


def fit_segments(
    scored: DataFrame, segments: int = 4, tolerance: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """Fit k-means per form and return the row assignments and the segment profiles.

    Assignments hold each row's ``segment`` and ``centre_distance``. Profiles hold each segment's
    size and mean scores. Segments are numbered from 1 by ascending mean total.

    Iteration stops once at most a ``tolerance`` fraction of each form's rows are closer to
    another centroid than to their own. Every iteration lowers the cost, so it always converges.
    """
    if tolerance < 0:
        raise ValueError("tolerance must not be negative")
    points = checkpoint(scored.select("form", "row_id", *CATEGORY_COLUMNS, "total_sc"))
    ranked = with_row_numbers(
        points, ["form"], [col("total_sc"), *order_by_identifier("row_id")]
    )
    initial_segment = floor((col("row_no") - 1) * segments / col("group_rows"))
    seeds = _aggregate_profiles(ranked.withColumn("segment", initial_segment)).collect()

    # Rows are assigned to their nearest seed, and ``centroids`` are the resulting cluster means.
    nearest_seed = _nearest_centroid("seeds", segments)
    nearest_centroid = _nearest_centroid("centres", segments)
    reassigned_count = count_if(col("segment") != nearest_seed).alias("arrivals")

    def with_centroids(seeds: Sequence[Row], centroids: Sequence[Row]) -> DataFrame:
        literals = {
            "seeds": _centroids_literal(seeds, segments),
            "centres": _centroids_literal(centroids, segments),
        }
        return points.withColumns(literals)

    def update_centroids(seeds: Sequence[Row], centroids: Sequence[Row]) -> list[Row]:
        reassigned = with_centroids(seeds, centroids).withColumn(
            "segment", nearest_centroid
        )
        return _aggregate_profiles(reassigned, reassigned_count).collect()

    centroids = update_centroids(seeds, seeds)
    while True:
        next_centroids = update_centroids(seeds, centroids)
        if all(
            _reassigned_fraction(profiles) <= tolerance
            for profiles in _group_by_form(next_centroids).values()
        ):
            break
        seeds, centroids = centroids, next_centroids

    centroid = col("centre")
    with_centroid = with_centroids(seeds, centroids).withColumn(
        "centre", col("centres")[nearest_seed]
    )
    assignments = with_centroid.withColumns(
        {
            "segment": centroid["number"],
            "centre_distance": sqrt(_squared_distance(centroid)),
        }
    )
    output_columns = ("form", "row_id", "total_sc", "segment", "centre_distance")
    return assignments.select(*output_columns), _aggregate_profiles(assignments)


def _aggregate_profiles(assignments: DataFrame, *extra_aggs: Column) -> DataFrame:
    means = (mean_score(name).alias(name) for name in (*CATEGORY_COLUMNS, "total_sc"))
    return assignments.groupBy("form", "segment").agg(
        count("*").alias("respondents"), *means, *extra_aggs
    )


def _group_by_form(profiles: Sequence[Row]) -> dict[str, list[Row]]:
    ordered = sorted(profiles, key=lambda p: (p.form, p.total_sc, p.segment))
    return {form: list(group) for form, group in groupby(ordered, key=lambda p: p.form)}


def _reassigned_fraction(profiles: Sequence[Row]) -> float:
    return sum(p.arrivals for p in profiles) / sum(p.respondents for p in profiles)


def _centroids_literal(profiles: Sequence[Row], segments: int) -> Column:
    """Return the centroids of the row's form, indexed by segment, with null for empty segments.

    A single JSON literal keeps the values out of the generated code, so all iterations share
    a compiled plan.
    """
    centroids_by_form = {}
    for form, form_profiles in _group_by_form(profiles).items():
        by_segment = {
            p.segment: {**p.asDict(), "number": n}
            for n, p in enumerate(form_profiles, start=1)
        }
        centroids_by_form[form] = [
            by_segment.get(segment) for segment in range(segments)
        ]
    fields = ", ".join(f"{name}: double" for name in CATEGORY_COLUMNS)
    schema = f"map<string, array<struct<number: int, {fields}>>>"
    return from_json(lit(json.dumps(centroids_by_form)), schema)[col("form")]


def _squared_distance(centroid: Column) -> Column:
    diffs = (col(name) - centroid[name] for name in CATEGORY_COLUMNS)
    return sum_columns(diff * diff for diff in diffs)


def _nearest_centroid(centroids_column: str, segments: int) -> Column:
    distances = array(
        *(_squared_distance(col(centroids_column)[n]) for n in range(segments))
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
