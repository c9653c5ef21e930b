"""Exact corpus-wide n-gram counts, joined back to the documents that contain the n-grams.

A corpus has about as many distinct n-grams as words, so the counts are too large to broadcast, and
one row per n-gram would be many times the size of the text. Instead, documents are partitioned into
shards of a few megabytes and processed in three steps:

1. Each shard pre-aggregates its counts and sends one packed request row per key range.
2. Each key range sums the counts from all shards and replies with the totals in request order, so
   the keys do not need to be shuffled back.
3. Each shard is cogrouped with its replies.

Shards are assigned by row hash and key ranges by n-gram hash, so task retries are deterministic.

No task exchanges rows with more than ``MAX_FAN_OUT`` others. With more shards than that, counts
are tree-aggregated through *relays*: each sums a wide key range for a subset of the shards and
forwards the partial sums as if it were a shard itself. This keeps rows packed at any scale and
bounds the entries a task receives per n-gram, even for hot keys. One layer of relays supports about
300 TB of text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from fieldgrade.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    sort_hashes,
)
from fieldgrade.llm.documents import ROW_KEY
from fieldgrade.llm.scratch import ScratchDir

SHARD_BYTES = 5 * 2**20
MAX_FAN_OUT = 8192

_REQUESTS_SCHEMA = "shard bigint, range bigint, keys binary, small binary, large binary"
_REPLIES_SCHEMA = (
    "shard bigint, range bigint, sent bigint, owned bigint, small binary, large binary"
)
_OVERFLOW_MARKER = 255

KeyCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _ShuffleStage:
    """One shuffle stage. Each receiver handles one of the key ``ranges`` for one of the shard
    ``groups``, and reads from ``fan_out`` senders. The final stage has a single group.
    """

    fan_out: int
    ranges: int
    groups: int

    @classmethod
    def route(cls, n_shards: int) -> list[_ShuffleStage]:
        n_stages = max(math.ceil(math.log(n_shards, MAX_FAN_OUT)), 1)
        fan_out = round(n_shards ** (1 / n_stages))
        fan_out += fan_out**n_stages < n_shards
        return [
            cls(fan_out, fan_out**n, fan_out ** (n_stages - n))
            for n in range(1, n_stages + 1)
        ]

    def receivers(self, sender: int, keys: np.ndarray) -> np.ndarray:
        key_range = ((keys >> 32) * np.uint64(self.ranges) >> 32).astype(np.int64)
        return key_range * self.groups + sender // self.fan_out % self.groups


class Shards:
    """The rows of ``texts``, hash-partitioned into shards of about ``shard_bytes`` of text."""

    def __init__(
        self, texts: DataFrame, scratch: ScratchDir, shard_bytes: int = SHARD_BYTES
    ) -> None:
        total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
        n_shards = math.ceil(total_bytes / shard_bytes)
        self._route = _ShuffleStage.route(n_shards)
        self._scratch = scratch
        shard_id = pmod(xxhash64(*ROW_KEY), lit(n_shards))
        self._groups = texts.withColumn("shard", shard_id).groupBy("shard")

    def tally(
        self, count: Callable[..., KeyCounts], previous_replies: DataFrame | None = None
    ) -> DataFrame:
        """Sum the output of ``count`` across all shards and return the replies for each shard.

        ``count`` receives a shard's rows and, if provided, its ``previous_replies`` from an earlier
        call. It must return distinct 64-bit keys in ascending order and one row of counts per key.
        Of the shards whose first count for a key is positive, exactly one *owns* the key, so
        the ``owned`` column sums to the number of distinct keys counted, and ``sent`` to the total
        of their first counts.
        """
        first_stage, *remaining_stages = self._route

        def build_shard_requests(table: pa.Table, *replies: pa.Table) -> pa.Table:
            return _build_requests(
                table["shard"][0], first_stage, *count(table, *replies)
            )

        if previous_replies is None:
            requests = self._groups.applyInArrow(
                lambda table: build_shard_requests(table), _REQUESTS_SCHEMA
            )
        else:
            requests = self.apply(
                lambda table, replies: build_shard_requests(table, replies),
                previous_replies,
                _REQUESTS_SCHEMA,
            )
        return self._answer(requests, remaining_stages)

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        replies: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Cogroup each shard's rows with its replies and apply ``func``."""
        return self._groups.cogroup(replies.groupBy("shard")).applyInArrow(func, schema)

    def _answer(self, requests: DataFrame, stages: list[_ShuffleStage]) -> DataFrame:
        """Aggregate ``requests`` through the remaining shuffle stages and return the replies."""
        if not stages:
            return requests.groupBy("range").applyInArrow(
                lambda table: _build_replies(table), _REPLIES_SCHEMA
            )
        stage, *remaining_stages = stages
        relays = self._scratch.table(requests).groupBy("range")
        relayed_requests = relays.applyInArrow(
            lambda table: _relay_requests(table, stage), _REQUESTS_SCHEMA
        )
        # Materialize the replies so that key ownership is stable across task retries.
        relay_replies = self._scratch.table(
            self._answer(relayed_requests, remaining_stages)
        ).groupBy("shard")
        return relays.cogroup(relay_replies).applyInArrow(
            lambda table, replies: _build_replies(table, replies), _REPLIES_SCHEMA
        )


def decode_totals(replies: pa.Table, n_keys: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row of totals and the ownership flag for each key that a shard sent."""
    decoded = _unpack_counts(replies.sort_by("range")).reshape(
        n_keys, -1 if n_keys else 2
    )
    return decoded[:, :-1], decoded[:, -1] > 0


def _build_requests(
    sender: pa.Scalar, stage: _ShuffleStage, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    receivers = stage.receivers(sender.as_py(), keys)
    starts = np.flatnonzero(run_start_mask(receivers))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "shard": pa.repeat(sender, len(starts)),
            "range": receivers[starts],
            "keys": to_binary_array(keys, offsets),
            **_pack_counts(counts, offsets),
        }
    )


class _MergedRequests:
    """Request entries sorted by key, with the sort ``order`` and the ``sums`` per distinct key."""

    def __init__(self, requests: pa.Table) -> None:
        data, byte_offsets = flatten_bytes(requests["keys"])
        self.order, self.keys = sort_hashes(data.view(np.uint64))
        self.bounds, self.is_first = byte_offsets // 8, run_start_mask(self.keys)
        counts = _unpack_counts(requests).reshape(len(self.keys), -1)
        self.sent = np.add.reduceat(counts[:, 0], self.bounds[:-1])
        self.counts = counts[self.order]
        self.sums = np.add.reduceat(self.counts, np.flatnonzero(self.is_first))


def _relay_requests(requests: pa.Table, stage: _ShuffleStage) -> pa.Table:
    merged = _MergedRequests(requests)
    return _build_requests(
        requests["range"][0], stage, merged.keys[merged.is_first], merged.sums
    )


def _build_replies(
    requests: pa.Table, relay_replies: pa.Table | None = None
) -> pa.Table:
    """Build one reply per request.

    A relay forwards the totals in ``relay_replies`` and assigns each key it owns to one sender.
    """
    merged = _MergedRequests(requests)
    order = merged.order
    offsets = merged.bounds
    sums = merged.sums
    key_indices = np.cumsum(merged.is_first) - 1
    owner_candidates = np.flatnonzero(merged.counts[:, 0])
    if relay_replies is not None:
        sums, is_owned = decode_totals(relay_replies, len(sums))
        owner_candidates = owner_candidates[is_owned[key_indices[owner_candidates]]]
    payload = np.zeros((len(order), sums.shape[1] + 1), np.int64)
    payload[order, :-1] = sums[key_indices]
    payload[
        order[owner_candidates[run_start_mask(key_indices[owner_candidates])]], -1
    ] = 1
    return pa.table(
        {
            "shard": requests["shard"],
            "range": requests["range"],
            "sent": merged.sent,
            "owned": np.add.reduceat(payload[:, -1], offsets[:-1]),
            **_pack_counts(payload, offsets),
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack counts into one byte each, which is enough for nearly all of them.

    Larger counts are replaced by an overflow marker and stored separately as int64.
    """
    flat_counts = counts.ravel()
    offsets = offsets * counts.shape[1]
    overflow_indices = np.flatnonzero(flat_counts >= _OVERFLOW_MARKER)
    return {
        "small": to_binary_array(
            np.minimum(flat_counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": to_binary_array(
            flat_counts[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, offsets),
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = flatten_bytes(table["small"])[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = flatten_bytes(table["large"])[0].view(np.int64)
    return counts
