"""Exact neighbour counts within a radius, without materializing all pairs in dense areas.

Rows are first deduplicated into spots, one per position, respondent and enumerator. Each spot
then probes the grid cells that overlap its search radius. The search strategy depends on the
number of spots in the cell:

* A leaf has up to a few dozen spots and is searched by pairwise comparison.
* A block fits in a single task, which evaluates whole tiles of nearby probes at once.
* An oversized cell is tested by its bounding box. It is pruned if the box is outside the radius,
  and counted in bulk if the box is fully inside. Otherwise the probe descends into its child
  cells. A probe also descends into any cell that could contain its nearest neighbour.

As a result, each row is shuffled only a few times, even when a million submissions come from
the same position or village.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fieldgrade.cluster import checkpoint
from fieldgrade.functions.geometry import (
    AXES,
    to_cartesian,
    chord_length,
    distances_to_box,
    haversine_metres,
)
from fieldgrade.operators.block_search import MARGIN_METRES, search_block
from fieldgrade.operators.joins import Lookup, join_lookup
from fieldgrade.operators.reshape import unpivot_to_rows, union_all

_POINT_COLUMNS = ("latitude", "longitude", "respondent_key", "enumerator")
_CELL_KEYS = ("group", "cell")
_INITIAL_CELL_SIZE_IN_RADII = 4
_REFINEMENT_FACTOR = 4
_SALTS_PER_FULL_BLOCK = 3
_TILES_PER_SALT = 8
# Limit of coordinate precision. A cell within this extent is treated as a single position.
_RESOLUTION_METRES = 1e-8


def with_neighbours(
    points_df: DataFrame,
    keys: Sequence[str],
    radius: float,
    spots_per_leaf: int = 64,
    spots_per_block: int = 200_000,
) -> DataFrame:
    """Return the rows that have another respondent of the same group within ``radius`` metres.

    ``points_df`` must have ``latitude``, ``longitude``, a non-null ``respondent_key`` and
    ``enumerator``. The result adds ``neighbours``, ``same_enumerator`` and ``nearest_metres``.
    ``spots_per_leaf`` and ``spots_per_block`` only affect speed and memory use.
    """
    points_df = checkpoint(points_df.withColumn("group", struct(*keys)))
    spots_df = points_df.groupBy("group", *_POINT_COLUMNS).agg(
        F.count("*").alias("rows")
    )
    spots_df = spots_df.withColumns(to_cartesian("latitude", "longitude"))
    spots_df = checkpoint(
        spots_df.select("group", struct(*_POINT_COLUMNS, *AXES, "rows").alias("spot"))
    )
    totals_df = (
        union_all(_search_grid(spots_df, radius, spots_per_leaf, spots_per_block))
        .groupBy("group", *(col("probe")[name].alias(name) for name in _POINT_COLUMNS))
        .agg(
            F.sum("neighbours").alias("neighbours"),
            F.sum("same_enumerator").alias("same_enumerator"),
            F.min("metres").alias("nearest_metres"),
        )
        .where(col("neighbours") > 0)
    )
    return join_lookup(points_df, totals_df, ["group", *_POINT_COLUMNS], "inner").drop(
        "group"
    )


def _search_grid(
    spots_df: DataFrame, radius: float, spots_per_leaf: int, spots_per_block: int
) -> Iterator[DataFrame]:
    """Search the grid level by level, yielding partial counts and candidate distances per probe.

    A probe is marked ``counted`` once an enclosing cell has been counted in bulk. It then
    continues into that cell only to find its nearest neighbour.
    """
    cell_size = radius * _INITIAL_CELL_SIZE_IN_RADII
    probes_df = _initial_probes(spots_df, radius, cell_size)
    is_block = col("spots") <= spots_per_block
    probes_per_salt = spots_per_block / _SALTS_PER_FULL_BLOCK
    for depth in count():
        spots_df = spots_df.withColumn("cell", _grid_cell(cell_size))
        cell_size /= _REFINEMENT_FACTOR
        dense_cells = _find_dense_cells(spots_df, spots_per_leaf, cell_size)
        blocks = dense_cells.where(is_block)
        oversized_cells = dense_cells.where(~is_block)
        if depth > 0 or not oversized_cells.is_empty:
            probes_df = checkpoint(
                _prune_probes(probes_df, _bounding_boxes(spots_df), radius)
            )
        yield _search_leaves(probes_df, dense_cells.onto(spots_df, "left_anti"), radius)
        if not blocks.is_empty:
            yield _search_blocks(
                blocks.onto(probes_df, "left_semi"), spots_df, radius, probes_per_salt
            )
        if oversized_cells.is_empty:
            return

        spots_df = checkpoint(oversized_cells.onto(spots_df, "left_semi"))
        active_probes_df = oversized_cells.onto(probes_df, "inner")
        yield _count_contained_cells(active_probes_df, spots_df)
        yield active_probes_df.where("is_position AND within").select(
            "group", "probe", "metres"
        )
        probes_df = _refine_probes(active_probes_df)
        if probes_df.isEmpty():
            return


def _grid_cell(cell_size: float, spot_column: str = "spot") -> Column:
    return struct(
        *(floor(col(spot_column)[axis] / cell_size).alias(axis) for axis in AXES)
    )


def _initial_probes(spots_df: DataFrame, radius: float, cell_size: float) -> DataFrame:
    """Create one probe per spot for each cell that its radius overlaps (at most eight)."""
    padded_radius = radius + MARGIN_METRES
    for axis in AXES:
        bounds = (
            floor((col("spot")[axis] + offset) / cell_size)
            for offset in (-padded_radius, padded_radius)
        )
        spots_df = spots_df.withColumn(axis, explode(sequence(*bounds)))
    return spots_df.select(
        "group",
        struct(*AXES).alias("cell"),
        col("spot").alias("probe"),
        lit(False).alias("counted"),
        lit(padded_radius).alias("nearest_seen"),
    )


def _find_dense_cells(
    spots_df: DataFrame, spots_per_leaf: int, child_size: float
) -> Lookup:
    """Return the non-leaf cells, each with a list of its non-empty child cells (at most 64)."""
    children_df = spots_df.groupBy(
        *_CELL_KEYS, _grid_cell(child_size).alias("finer_cell")
    ).count()
    cells_df = children_df.groupBy(*_CELL_KEYS).agg(
        F.sum("count").alias("spots"), collect_list("finer_cell").alias("finer_cells")
    )
    return Lookup(cells_df.where(col("spots") > spots_per_leaf), _CELL_KEYS)


def _bounding_boxes(spots_df: DataFrame) -> DataFrame:
    """Return each cell's bounding box and one spot each for its min and max respondent key."""
    spot = col("spot")
    respondent_position = struct(
        "spot.respondent_key", "spot.latitude", "spot.longitude"
    )
    cells_df = spots_df.groupBy(*_CELL_KEYS).agg(
        struct(*(F.min(spot[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(spot[axis]).alias(axis) for axis in AXES)).alias("high"),
        F.min(respondent_position).alias("first"),
        F.max(respondent_position).alias("last"),
    )
    extent = greatest(*(col("high")[axis] - col("low")[axis] for axis in AXES))
    return cells_df.withColumn("is_position", extent <= _RESOLUTION_METRES)


def _prune_probes(
    probes_df: DataFrame, boxes_df: DataFrame, radius: float
) -> DataFrame:
    """Drop probes whose cell cannot affect the result, and flag cells fully ``within`` the radius.

    ``metres`` is the distance to one spot of another respondent in the cell. Its minimum so far
    is an upper bound on the nearest-neighbour distance, which excludes more distant cells from
    the nearest-neighbour search.
    """
    probe = col("probe")
    chord_radius = chord_length(radius)
    min_distance, max_distance = distances_to_box(probe, col("low"), col("high"))
    candidates = col("first"), col("last")
    other_spot = coalesce(
        *(when(c["respondent_key"] != probe["respondent_key"], c) for c in candidates)
    )
    is_contained = when(col("is_position"), col("metres") <= radius).otherwise(
        max_distance <= chord_radius - MARGIN_METRES
    )
    distances_df = (
        join_lookup(probes_df, boxes_df, _CELL_KEYS, "inner")
        .withColumns({"least": min_distance, "other": other_spot})
        .where(
            (col("least") <= chord_radius + MARGIN_METRES)
            & isnotnull("other")
            & _needs_search()
        )
        .withColumn("metres", haversine_metres(probe, col("other")))
        .withColumn("within", is_contained)
        .drop("low", "high", "first", "last", "other")
    )
    nearest_distance = least(
        "nearest_seen", F.min("metres").over(Window.partitionBy("group", "probe"))
    )
    return distances_df.withColumn("nearest_seen", nearest_distance).where(
        _needs_search()
    )


def _needs_search() -> Column:
    return ~col("counted") | (col("least") <= col("nearest_seen") + _RESOLUTION_METRES)


def _refine_probes(probes_df: DataFrame) -> DataFrame:
    flagged_df = probes_df.withColumn("counted", col("counted") | col("within"))
    return flagged_df.where(~col("is_position") & _needs_search()).select(
        "group",
        explode("finer_cells").alias("cell"),
        "probe",
        "counted",
        "nearest_seen",
    )


def _search_leaves(
    probes_df: DataFrame, leaf_spots_df: DataFrame, radius: float
) -> DataFrame:
    """Compare each probe with every spot in its leaf cell. The leaf size bounds the fan-out."""
    probe, spot = col("probe"), col("spot")
    pairs_df = join_lookup(
        probes_df.select(*_CELL_KEYS, "probe", "counted"),
        leaf_spots_df,
        _CELL_KEYS,
        "inner",
    )
    row_count = when(col("counted"), 0).otherwise(spot["rows"])
    same_enumerator = when(
        probe["enumerator"] == spot["enumerator"], row_count
    ).otherwise(0)
    distances_df = pairs_df.where(
        probe["respondent_key"] != spot["respondent_key"]
    ).select(
        "group",
        "probe",
        row_count.alias("neighbours"),
        same_enumerator.alias("same_enumerator"),
        haversine_metres(probe, spot).alias("metres"),
    )
    return distances_df.where(col("metres") <= radius)


def _search_blocks(
    probes_df: DataFrame, spots_df: DataFrame, radius: float, probes_per_salt: float
) -> DataFrame:
    """Search each block, salting its probes because blocks near dense areas receive many.

    Nearby probes share most of their computation, so probes in the same tile get the same salt
    unless the tile would take up a large share of a salt bucket.
    """
    tile = xxhash64(_grid_cell(radius / 2, "probe")).alias("patch")
    tile_sizes_df = probes_df.groupBy(*_CELL_KEYS, tile).agg(
        (F.count("*") / probes_per_salt).alias("size")
    )
    split_counts = ceil(F.sum("size")).alias("n"), ceil(
        F.max("size") * _TILES_PER_SALT
    ).alias("cuts")
    salt_lookup = Lookup(
        tile_sizes_df.groupBy(*_CELL_KEYS).agg(*split_counts), _CELL_KEYS
    )
    subtile_hash = xxhash64(tile, pmod(xxhash64("probe"), "cuts"))
    salted_probes_df = salt_lookup.onto(probes_df, "inner").select(
        *_CELL_KEYS, pmod(subtile_hash, "n"), "probe", lit(True), "counted"
    )
    replicated_spots_df = salt_lookup.onto(spots_df, "inner").select(
        *_CELL_KEYS,
        explode(sequence(lit(0), col("n") - 1)),
        "spot",
        lit(False),
        lit(False),
    )
    combined_df = salted_probes_df.union(replicated_spots_df).toDF(
        *_CELL_KEYS, "part", "spot", "is_probe", "counted"
    )
    result_exprs = "0L AS neighbours", "0L AS same_enumerator", "0D AS metres"
    schema = combined_df.selectExpr("group", "spot AS probe", *result_exprs).schema
    chord_radius = chord_length(radius)
    return combined_df.groupBy(*_CELL_KEYS, "part").applyInArrow(
        lambda block: search_block(block, radius, chord_radius), schema
    )


def _count_contained_cells(probes_df: DataFrame, spots_df: DataFrame) -> DataFrame:
    """Count the rows of cells fully inside the radius, excluding the probe's own respondent."""
    grouping_keys = ["by_respondent", "by_enumerator", "respondent_key", "enumerator"]
    counts_df = (
        _explode_grouping_sets(spots_df, "spot")
        .groupBy(*_CELL_KEYS, *grouping_keys)
        .agg(F.sum("spot.rows").alias("rows"))
    )
    uncounted_df = _explode_grouping_sets(
        probes_df.where("within AND NOT counted"), "probe"
    )
    signed_count = when(col("by_respondent"), -col("rows")).otherwise(col("rows"))
    return join_lookup(
        uncounted_df, counts_df, [*_CELL_KEYS, *grouping_keys], "inner"
    ).select(
        "group",
        "probe",
        when(col("by_enumerator"), 0).otherwise(signed_count).alias("neighbours"),
        when(col("enumerator").isNotNull(), signed_count)
        .otherwise(0)
        .alias("same_enumerator"),
    )


def _explode_grouping_sets(df: DataFrame, spot_column: str) -> DataFrame:
    """Expand each spot into four grouping sets: overall, by respondent, by enumerator and both."""
    grouping_sets = (
        {
            "by_respondent": by_respondent,
            "by_enumerator": by_enumerator,
            "respondent_key": (
                col(spot_column)["respondent_key"] if by_respondent else None
            ),
            "enumerator": col(spot_column)["enumerator"] if by_enumerator else None,
        }
        for by_respondent in (False, True)
        for by_enumerator in (False, True)
    )
    return unpivot_to_rows(df, [*_CELL_KEYS, spot_column], grouping_sets)
