"""Radius search within one dense grid cell, for a bounded number of points and probes.

The probes (query points) are split in half recursively. Each half counts in bulk the points
within range of all its probes, prunes those out of range, and recurses on only the boundary
points in between.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from fieldgrade.functions.geometry import AXES, EARTH_RADIUS_METRES

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Float error tolerance for distance bounds. Borderline cases fall back to the exact distance.
MARGIN_METRES = 1e-6

_PROBES_PER_MATRIX = 48


def search_block(table: pa.Table, radius: float, reach: float) -> pa.Table:
    """Return neighbour counts and the nearest distance in ``metres`` for probes with a neighbour.

    ``table`` has ``group``, ``spot``, ``is_probe`` and ``counted``; a probe already counted needs
    only the distance. ``reach`` is the chord length of the great-circle distance ``radius``.
    """
    block = _Block(table["spot"], radius, reach)
    is_probe = table["is_probe"].to_numpy()
    points = np.flatnonzero(~is_probe)
    block.search(np.flatnonzero(is_probe), points, block.two_per_position(points))
    neighbours, same_enumerator = (
        block.counts.astype(np.int64) * ~table["counted"].to_numpy()
    )
    results = {
        "group": table["group"],
        "probe": table["spot"],
        "neighbours": neighbours,
        "same_enumerator": same_enumerator * (block.enumerator > 0),
        "metres": block.nearest,
    }
    return pa.table(results).filter(block.nearest <= radius)


class _Block:
    """Points and probes as arrays. Methods take row indices and update counts and distances."""

    def __init__(self, points: pa.ChunkedArray, radius: float, reach: float) -> None:
        def get_field(name: str) -> np.ndarray:
            return pc.struct_field(points, name).to_numpy()

        def encode_field(name: str) -> np.ndarray:
            encoded = pc.struct_field(points, name).combine_chunks().dictionary_encode()
            return encoded.indices.fill_null(-1).to_numpy() + 1

        self.radius, self.reach = radius, reach
        self.axes = np.array([get_field(axis) for axis in AXES])
        self.degrees = np.array([get_field("latitude"), get_field("longitude")])
        self.rows = get_field("rows").astype(float)
        self.respondent = encode_field("respondent_key")
        self.enumerator = encode_field("enumerator")
        composite_key = self.respondent.astype(np.int64) << 32 | self.enumerator
        self.both = np.unique(composite_key, return_inverse=True)[1]
        self.counts = np.zeros((2, len(points)))
        self.nearest = np.full(len(points), np.inf)
        self._tally = np.zeros(len(points) + 1)

    def two_per_position(self, points: np.ndarray) -> np.ndarray:
        """Keep the first and last respondent at each position, as a probe excludes only its own."""
        points = points[np.lexsort((self.respondent[points], *self.degrees[:, points]))]
        position_changed = np.diff(self.degrees[:, points]).any(axis=0)
        return points[
            np.append(True, position_changed) | np.append(position_changed, True)
        ]

    def search(
        self, probes: np.ndarray, boundary: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Count each probe's neighbours in ``boundary`` and find its nearest in ``candidates``."""
        coords = self.axes.take(probes, axis=1)
        low = coords.min(axis=1, keepdims=True)
        high = coords.max(axis=1, keepdims=True)
        centre = (low + high) / 2
        bounding_radius = self._distances(probes, centre).max() + MARGIN_METRES
        candidates = self._could_be_nearest(candidates, centre, bounding_radius)
        if len(candidates) == 0:
            return
        distances = self._distances(boundary, centre)
        inside = distances <= self.reach - bounding_radius
        if inside.any():
            self._count_all(probes, boundary[inside])
        boundary = boundary[~inside & (distances <= self.reach + bounding_radius)]
        if len(probes) <= _PROBES_PER_MATRIX:
            self._count_each(probes, boundary, centre)
            self._find_nearest(probes, candidates)
            return
        probes, middle = (
            probes[coords[np.argmax(high - low)].argsort()],
            len(probes) // 2,
        )
        self.search(probes[:middle], boundary, candidates)
        self.search(probes[middle:], boundary, candidates)

    def _distances(self, indices: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(_squared_norms(self.axes.take(indices, axis=1) - centre))

    def _could_be_nearest(
        self, points: np.ndarray, centre: np.ndarray, bounding_radius: float
    ) -> np.ndarray:
        """Prune the points that cannot be any probe's nearest neighbour.

        The point closest to the centre gives an upper bound for all probes except those of its
        own respondent, which are bounded by the closest point of a different respondent.
        """
        distances = self._distances(points, centre)
        is_other = (
            self.respondent[points] != self.respondent[points[distances.argmin()]]
        )
        best = np.where(
            is_other, distances.min(where=is_other, initial=np.inf), distances.min()
        )
        return points[
            distances - bounding_radius
            <= np.minimum(best + bounding_radius, self.reach)
        ]

    def _count_all(self, probes: np.ndarray, points: np.ndarray) -> None:
        weights = self.rows[points]

        def count_matching(codes: np.ndarray) -> np.ndarray:
            np.add.at(self._tally, point_codes := codes[points], weights)
            match_counts, self._tally[point_codes] = self._tally[codes[probes]], 0
            return match_counts

        self.counts[0, probes] += weights.sum() - count_matching(self.respondent)
        self.counts[1, probes] += count_matching(self.enumerator) - count_matching(
            self.both
        )

    def _count_each(
        self, probes: np.ndarray, points: np.ndarray, centre: np.ndarray
    ) -> None:
        probe_coords, point_coords = (
            self.axes.take(indices, axis=1) - centre for indices in (probes, points)
        )
        # Squared distances without the probe's squared norm, which is subtracted from the threshold.
        partial_sq_distances = -2 * probe_coords.T @ point_coords
        partial_sq_distances += _squared_norms(point_coords)
        probe_sq_norms = _squared_norms(probe_coords)[:, None]
        matches = (
            partial_sq_distances <= (self.reach + MARGIN_METRES) ** 2 - probe_sq_norms
        )
        borderline = matches & (
            partial_sq_distances > (self.reach - MARGIN_METRES) ** 2 - probe_sq_norms
        )
        if borderline.any():
            probe_idx, point_idx = borderline.nonzero()
            matches[probe_idx, point_idx] = (
                self._surface_metres(probes[probe_idx], points[point_idx])
                <= self.radius
            )
        weights = self.rows[points]
        matches &= self.respondent[probes, None] != self.respondent[points]
        self.counts[0, probes] += np.einsum("ij,j->i", matches, weights)
        matches &= self.enumerator[probes, None] == self.enumerator[points]
        self.counts[1, probes] += np.einsum("ij,j->i", matches, weights)

    def _find_nearest(self, probes: np.ndarray, points: np.ndarray) -> None:
        sq_distances = sum(
            (axis[probes, None] - axis[points]) ** 2 for axis in self.axes
        )
        sq_distances[self.respondent[probes, None] == self.respondent[points]] = np.inf
        min_distances = np.sqrt(
            sq_distances.min(axis=1, keepdims=True, initial=self.reach**2)
        )
        probe_idx, point_idx = (
            sq_distances <= (min_distances + MARGIN_METRES) ** 2
        ).nonzero()
        np.minimum.at(
            self.nearest,
            probes[probe_idx],
            self._surface_metres(probes[probe_idx], points[point_idx]),
        )

    def _surface_metres(self, probes: np.ndarray, points: np.ndarray) -> np.ndarray:
        origin = self.degrees[:, probes]
        target = self.degrees[:, points]
        hav_lat, hav_lon = np.sin(np.radians(target - origin) / 2) ** 2
        cos_product = np.cos(np.radians(origin[0])) * np.cos(np.radians(target[0]))
        return (
            2
            * EARTH_RADIUS_METRES
            * np.arcsin(np.sqrt(np.minimum(hav_lat + cos_product * hav_lon, 1)))
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", vectors, vectors)
