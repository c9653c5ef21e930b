"""Distance calculations on a spherical Earth model.

Grids and bounding boxes use Earth-centred Cartesian coordinates in metres, which avoids
special cases at the poles and the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, greatest, least, lit, radians, sin, sqrt

from fieldgrade.functions.numbers import sum_columns

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def to_cartesian(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert latitude and longitude in degrees to Cartesian coordinates in metres."""
    lat = radians(latitude)
    lon = radians(longitude)
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return {
        axis: component * EARTH_RADIUS_METRES
        for axis, component in zip(AXES, unit_vector)
    }


def chord_length(arc_metres: float) -> float:
    """Convert a great-circle distance to its chord length in metres."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))


def haversine_metres(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs with ``latitude`` and ``longitude``."""
    hav_lat, hav_lon = (
        F.pow(sin(radians(end[name] - start[name]) / 2), 2)
        for name in ("latitude", "longitude")
    )
    cos_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    return (
        2
        * EARTH_RADIUS_METRES
        * asin(sqrt(least(hav_lat + cos_product * hav_lon, lit(1.0))))
    )


def distances_to_box(
    point: Column, box_min: Column, box_max: Column
) -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distance from a point to a bounding box.

    All arguments are structs with ``x``, ``y`` and ``z`` fields.
    """
    below_min = [box_min[axis] - point[axis] for axis in AXES]
    above_max = [point[axis] - box_max[axis] for axis in AXES]
    near_deltas = [
        greatest(below, above, lit(0.0)) for below, above in zip(below_min, above_max)
    ]
    far_deltas = [least(below, above) for below, above in zip(below_min, above_max)]
    return tuple(
        sqrt(sum_columns(d * d for d in deltas)) for deltas in (near_deltas, far_deltas)
    )
