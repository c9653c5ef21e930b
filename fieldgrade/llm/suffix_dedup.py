"""Exact substring deduplication, using one suffix array per shard.

A suffix array only finds duplicates within its own shard, so text is partitioned by content. The
*anchor* (minimizer) of a window is the minimum hash of its shorter substrings; equal windows have
equal anchors. Consecutive windows with the same anchor form a *segment*, and segments are sharded
by anchor. Within a shard, a window is a duplicate if its suffix has a longest common prefix (LCP)
of at least the window length with an adjacent suffix. Hashes are only used for partitioning;
matches are determined by comparing bytes.

Anchors that occur only once are skipped. Identical segments are indexed once, with an occurrence
count. A skewed anchor whose distinct segments exceed the shard size, such as one inside a very
common line, is repartitioned using full-window hashes as anchors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from fieldgrade.cluster import checkpoint
from fieldgrade.llm.arrays import (
    GOLDEN_RATIO,
    flatten_bytes,
    sliding_uint64,
    parent_row_indices,
    mix64,
    slice_batches,
)
from fieldgrade.llm.documents import ROW_KEY, Documents
from fieldgrade.llm.expressions import (
    covered_length,
    complement_spans,
    let,
    merge_spans,
    empty_spans,
    span,
)
from fieldgrade.llm.scratch import ScratchDir
from fieldgrade.llm.suffix_arrays import permuted_lcp, suffix_array

SHARD_BYTES = 2**21

_MIN_WINDOW = 8
_HASHING_BYTES = 2**16
_TERMINATOR, _SEPARATOR, _FIRST_BYTE = 0, 1, 2

_SEGMENTS_SCHEMA = (
    "_id bigint, _print bigint, copies bigint, anchor bigint, start int, length int"
)
_REPEATS_SCHEMA = "anchor bigint, digest bigint, start int, end int"
_SEGMENT_KEY = ["anchor", "digest"]


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a repeated substring of ``window`` UTF-8 bytes.

    All occurrences are removed, so no tie-breaking is needed. Occurrences may overlap or be in the
    same document, but never cross document boundaries. Adds ``n_bytes``, ``n_removed``, ``spans``
    (the maximal removed ranges, as byte offsets) and ``kept_bytes``. ``text`` is replaced by the
    kept bytes, with U+FFFD for any partially removed character.

    Null and empty texts have zero bytes, and texts shorter than the window are kept. Duplicate rows
    count as repeats of each other. See :mod:`fieldgrade.llm.documents` for the handling of null
    ids, long texts, column name conflicts and empty tables. ``shard_bytes`` controls task size and
    does not affect the result.
    """
    if window < _MIN_WINDOW:
        raise ValueError(f"window must be at least {_MIN_WINDOW} bytes")
    documents = Documents(docs)
    text_bytes = col("text").cast("binary")
    texts = documents.texts.select(
        *ROW_KEY, text_bytes, lit(1).cast("bigint").alias("copies")
    )
    with ScratchDir(docs.sparkSession) as scratch:
        repeats = _find_repeated_ranges(
            texts, window, max(window // 3, _MIN_WINDOW), shard_bytes, scratch
        )
        repeated_spans = collect_set(span(col("start"), col("end")))
        removals = checkpoint(
            repeats.groupBy(*ROW_KEY).agg(merge_spans(repeated_spans).alias("spans"))
        )

    spans = coalesce("spans", empty_spans())

    def remove_spans(data: Column) -> Column:
        kept_slices = transform(
            complement_spans(spans, F.length(data)), lambda gap: _slice_span(data, gap)
        )
        return array_join(kept_slices.cast("array<string>"), "")

    return documents.result(
        documents.rows.join(removals, ROW_KEY, "left").withColumn(
            "rest", let(text_bytes, remove_spans)
        ),
        n_bytes=F.length(text_bytes).cast("bigint"),
        n_removed=covered_length(spans),
        spans=spans,
        kept_bytes=col("rest").cast("binary"),
        text=make_valid_utf8("rest"),
    )


def _slice_span(data: Column, byte_span: Column) -> Column:
    return substring(
        data, byte_span["start"] + 1, byte_span["end"] - byte_span["start"]
    )


def _find_repeated_ranges(
    texts: DataFrame,
    window: int,
    anchor_bytes: int,
    shard_bytes: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return byte ranges, per ``ROW_KEY``, covering the repeated windows of weighted texts."""
    segments = scratch.table(_candidate_segments(texts, window, anchor_bytes, scratch))
    distinct_segments = scratch.table(
        segments.groupBy(*_SEGMENT_KEY, "text").agg(F.sum("copies").alias("copies"))
    )
    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum(F.length("text")).alias("load")
    )
    anchor_sizes = scratch.table(anchor_sizes)
    total_size, max_size = anchor_sizes.agg(F.sum("load"), F.max("load")).first()
    n_shards = math.ceil((total_size or 1) / shard_bytes)

    if anchor_bytes == window or (max_size or 0) <= shard_bytes:
        matches = _search_segments(distinct_segments, window, n_shards)
    else:
        skewed_anchors = scratch.table(
            anchor_sizes.where(col("load") > shard_bytes).select("anchor")
        )
        skewed_texts = distinct_segments.join(
            skewed_anchors, "anchor"
        ).withColumnsRenamed(dict(zip(_SEGMENT_KEY, ROW_KEY)))
        skewed_matches = _find_repeated_ranges(
            skewed_texts, window, window, shard_bytes, scratch
        )
        matches = _search_segments(
            distinct_segments.join(skewed_anchors, "anchor", "left_anti"),
            window,
            n_shards,
        )
        matches = matches.unionByName(
            skewed_matches.withColumnsRenamed(dict(zip(ROW_KEY, _SEGMENT_KEY)))
        )

    row_matches = segments.select(*ROW_KEY, *_SEGMENT_KEY, "offset").join(
        scratch.table(matches), _SEGMENT_KEY
    )
    return row_matches.select(
        *ROW_KEY, *((col("offset") + col(c)).alias(c) for c in ("start", "end"))
    )


def _candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Return the ``offset``, bytes and ``digest`` of each segment whose anchor is not unique."""
    segments = scratch.table(
        texts.mapInArrow(
            lambda batches: _split_into_segments(batches, window, anchor_bytes),
            _SEGMENTS_SCHEMA,
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(F.sum("copies").alias("uses"))
    repeated_anchors = scratch.table(
        anchor_counts.where(col("uses") > 1).select("anchor")
    )
    segment_span = struct(
        "start", (col("start") + col("length")).alias("end"), "anchor"
    )
    candidate_spans = (
        segments.join(repeated_anchors, "anchor")
        .groupBy(*ROW_KEY)
        .agg(collect_set(segment_span).alias("cuts"))
    )

    def extract_segments(data: Column) -> Column:
        return transform(
            sort_array("cuts"),
            lambda segment: struct(
                segment["anchor"].alias("anchor"),
                segment["start"].alias("offset"),
                _slice_span(data, segment).alias("text"),
            ),
        )

    candidates = texts.join(scratch.table(candidate_spans), ROW_KEY).select(
        *ROW_KEY, "copies", inline(let(col("text"), extract_segments))
    )
    return candidates.withColumn("digest", xxhash64("text"))


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments.

    A segment ends wherever a minimum hash enters or leaves the sliding window. Each window in a
    segment therefore has its minimum hash at a different offset, so no two of them are equal.
    """
    max_anchor_offset = window - anchor_bytes
    for batch in slice_batches(batches, _HASHING_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        if len(data) < window:
            continue
        hashes = _substring_hashes(data, anchor_bytes)
        anchors = _extend_by_doubling(hashes, 1, max_anchor_offset + 1, np.minimum)
        row_indices = parent_row_indices(offsets)[: len(anchors)]
        in_bounds = np.arange(window, len(data) + 1) <= offsets[1:][row_indices]

        is_continuation = np.zeros(len(anchors) + 1, bool)
        min_at_start = hashes[: len(anchors)] == anchors
        min_at_end = hashes[max_anchor_offset:] == anchors
        is_continuation[1:-1] = (
            in_bounds[:-1] & in_bounds[1:] & ~min_at_start[:-1] & ~min_at_end[1:]
        )
        first_windows = np.flatnonzero(in_bounds & ~is_continuation[:-1])
        last_windows = np.flatnonzero(in_bounds & ~is_continuation[1:])
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(row_indices[first_windows])
                    for name in (*ROW_KEY, "copies")
                },
                "anchor": anchors[first_windows].view(np.int64),
                "start": (first_windows - offsets[row_indices[first_windows]]).astype(
                    np.int32
                ),
                "length": (last_windows - first_windows + window).astype(np.int32),
            }
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    block_hashes = mix64(sliding_uint64(data)[: len(data) - 7])
    return mix64(
        _extend_by_doubling(
            block_hashes, 8, length, lambda a, b: (a ^ (a >> 29)) * GOLDEN_RATIO + b
        )
    )


def _extend_by_doubling(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _search_segments(segments: DataFrame, window: int, n_shards: int) -> DataFrame:
    sharded = segments.withColumn("shard", pmod(xxhash64("anchor"), lit(n_shards)))
    return sharded.groupBy("shard").applyInArrow(
        lambda table: _search_shard(table, window), _REPEATS_SCHEMA
    )


def _search_shard(segments: pa.Table, window: int) -> pa.Table:
    """Return the byte ranges in each segment that are covered by runs of repeated windows."""
    data, offsets = flatten_bytes(segments["text"])
    # UTF-8 has no byte above 0xF4, so bytes can be shifted up to reserve the two sentinel values.
    text = np.insert(data + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    offsets = offsets + np.arange(len(offsets))
    segment_indices = parent_row_indices(offsets)

    # A segment with a unique anchor can only match its own copies, so it is not indexed.
    _, anchor_indices, anchor_counts = np.unique(
        segments["anchor"], return_inverse=True, return_counts=True
    )
    indexed_positions = np.flatnonzero(
        (anchor_counts[anchor_indices] > 1)[segment_indices]
    )
    indexed_text = np.append(text[indexed_positions], np.uint8(_TERMINATOR))
    predecessors, lcp = permuted_lcp(indexed_text, suffix_array(indexed_text))
    matches = np.flatnonzero(lcp >= window)

    is_repeated = (segments["copies"].to_numpy() > 1)[segment_indices]
    is_repeated[indexed_positions[matches]] = is_repeated[
        indexed_positions[predecessors[matches]]
    ] = True
    is_repeated &= np.arange(len(text)) + window < offsets[1:][segment_indices]
    run_boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
    first_windows = run_boundaries[::2]
    last_windows = run_boundaries[1::2] - 1
    segment_indices = segment_indices[first_windows]
    return pa.table(
        {
            **{name: segments[name].take(segment_indices) for name in _SEGMENT_KEY},
            "start": (first_windows - offsets[segment_indices]).astype(np.int32),
            "end": (last_windows + window - offsets[segment_indices]).astype(np.int32),
        }
    )
