"""Suffix array and longest common prefix (LCP) construction for one shard of text.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(DCC 2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array"
(CPM 2009). A text is an array of non-negative integers terminated by a unique 0 sentinel.
"""

from __future__ import annotations

import numpy as np

from fieldgrade.llm.arrays import lengths_to_offsets, sliding_uint64, ranges

_PENDING = -1
_MIN_LOOKAHEAD = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using induced sorting (SA-IS).

    A suffix is S-type if it is smaller than the next one and L-type if larger. Inducing from the
    leftmost S-type (LMS) suffixes sorts the LMS substrings. Their ranks form a text of at most
    half the length, whose suffix array gives the order from which all other suffixes are induced.
    """
    if len(text) == 1:
        return np.zeros(1, np.int32)
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    substring_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[order[is_lms[order]]]
    ranks = _substring_ranks(text, lms_positions, substring_order)
    lms_order = (
        substring_order if ranks.max() == len(ranks) - 1 else suffix_array(ranks)
    )
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def permuted_lcp(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their LCP length, by byte position.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous
    position. Only the remaining (irreducible) values are computed directly, eight bytes at a time.
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    prev_bytes = np.roll(text, 1)
    blocks = sliding_uint64(text)
    ends = np.arange(len(text))
    active = np.flatnonzero(prev_bytes != prev_bytes[predecessors])
    length = 0
    while len(active):
        difference = blocks[active + length] ^ blocks[predecessors[active] + length]
        ends[active] += np.bitwise_count(~difference & (difference - np.uint64(1))) // 8
        active = active[difference == 0]
        length = length + 8
    return predecessors, np.maximum.accumulate(ends) - np.arange(len(text))


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at their bucket tails, then induce the L-type and S-type suffixes."""
    type_counts = np.bincount(
        2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bucket_offsets = lengths_to_offsets(type_counts[::2] + type_counts[1::2])
    is_s_slot = np.repeat(np.arange(len(type_counts)) % 2 == 1, type_counts)

    # Suffix 0 has no preceding suffix to induce, so it is a safe placeholder for unused slots.
    order = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    lms_offsets = bucket_offsets[1:] - np.cumsum(
        np.bincount(text[lms_positions], minlength=len(bucket_offsets) - 1)
    )
    order[lms_offsets[text[lms_positions]] + np.arange(len(lms_positions))] = (
        lms_positions
    )
    _induction_pass(order, np.roll(text * ~is_s_type, 1), bucket_offsets[:-1].copy())
    order[1:][is_s_slot[1:]] = _PENDING
    _induction_pass(
        order[::-1], np.roll(text * is_s_type, 1), len(text) - bucket_offsets[1:]
    )
    return order


def _induction_pass(
    order: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """For each suffix ``i`` in ``order``, insert suffix ``i - 1`` into bucket ``prev_symbols[i]``.

    All slots before the next pending one are final, so they are processed as one batch.
    """
    pos, lookahead = 0, _MIN_LOOKAHEAD
    while pos < len(order):
        window = order[pos : pos + lookahead]
        suffixes = window[: (window == _PENDING).argmax() or len(window)]
        pos = pos + len(suffixes)
        lookahead = 2 * len(suffixes) + _MIN_LOOKAHEAD

        symbols = prev_symbols.take(suffixes)
        inducing = symbols.nonzero()[0]
        inducing = inducing[symbols[inducing].argsort(kind="stable")]
        symbols = symbols[inducing].astype(np.intp)
        slots = (
            bucket_heads[symbols]
            + np.arange(len(symbols))
            - symbols.searchsorted(symbols)
        )
        order[slots] = suffixes[inducing] - 1
        bucket_heads[symbols] = slots + 1


def _substring_ranks(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the LMS substrings, given their sorted ``order``."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    if len(same_length):
        left_indices = ranges(starts[same_length], lengths[same_length])
        right_indices = left_indices + np.repeat(
            starts[same_length + 1] - starts[same_length], lengths[same_length]
        )
        offsets = lengths_to_offsets(lengths[same_length])[:-1]
        differs[same_length] = np.logical_or.reduceat(
            text[left_indices] != text[right_indices], offsets
        )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = lengths_to_offsets(differs)
    return ranks
