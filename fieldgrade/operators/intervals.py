"""Time interval overlap detection using a sweep line instead of pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, struct, when

from fieldgrade.cluster import checkpoint
from fieldgrade.operators.joins import join_lookup
from fieldgrade.operators.reshape import unpivot_to_rows
from fieldgrade.operators.running import (
    MAX,
    SUM,
    order_by_magnitude,
    with_running_aggregates,
)


def find_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return intervals that overlap another in their group, with ``overlap_count`` and ``longest``.

    ``intervals`` has a ``row_id`` that is unique in its group and integer ``start`` and ``end``,
    with ``start < end``. Intervals are half-open, so adjacent ones do not overlap.

    An interval overlaps all that start before its end, minus those that ended by its start, so
    two running counts give the overlap count. Its longest overlap with an earlier interval is
    with its ``leader``, the earlier interval that ends last. Unless the leader fully contains it,
    its longest overlap with a later interval is with one whose leader it is. One pair per
    interval is therefore enough, even if all of them overlap.
    """
    events = unpivot_to_rows(
        checkpoint(intervals.select(*keys, "row_id", "start", "end")),
        [*keys, "row_id", "start", "end"],
        [{"time": col("start"), "opens": True}, {"time": col("end"), "opens": False}],
    )
    is_start = col("opens")
    # Rank by end time, breaking ties in favour of the earlier start.
    sort_key = struct("end", (-col("start")).alias("lead"), "row_id")
    events_by_time = events.groupBy(*keys, "time").agg(
        count_if(is_start).alias("opened"),
        count_if(~is_start).alias("closed"),
        F.max(when(is_start, sort_key)).alias("reach"),
    )
    aggregates = {"opened": SUM, "closed": SUM, "reach": MAX}
    timeline = with_running_aggregates(
        events_by_time, keys, order_by_magnitude("time"), aggregates
    ).select(
        *keys,
        "time",
        "opened_before",
        (col("closed_before") + col("closed")).alias("closed_so_far"),
        "reach_before",
        greatest("reach_before", "reach").alias("reach_so_far"),
    )

    is_running_max = col("reach_so_far.row_id") == col("row_id")
    leader = when(is_running_max, col("reach_before")).otherwise(col("reach_so_far"))
    joined = join_lookup(events, timeline, [*keys, "time"]).withColumn(
        "leader", when(is_start, leader)
    )

    overlaps_leader = col("leader.end") > col("start")
    overlap_length = when(overlaps_leader, least("leader.end", "end") - col("start"))
    interval_row = {
        "row_id": col("row_id"),
        "start": col("start"),
        "end": col("end"),
        "others": when(is_start, -col("closed_so_far")).otherwise(
            col("opened_before") - 1
        ),
        "shared": overlap_length,
    }
    leader_row = {
        "row_id": when(overlaps_leader, col("leader.row_id")),
        "start": -col("leader.lead"),
        "end": col("leader.end"),
        "others": 0,
        "shared": overlap_length,
    }
    return (
        unpivot_to_rows(joined, keys, [interval_row, leader_row])
        .where(col("row_id").isNotNull())
        .groupBy(*keys, "row_id", "start", "end")
        .agg(F.sum("others").alias("overlap_count"), F.max("shared").alias("longest"))
        .where(col("overlap_count") > 0)
    )
