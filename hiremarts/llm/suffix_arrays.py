"""NumPy suffix array and longest common prefix (LCP) array construction for a single shard."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hiremarts.llm.arrays import changes, uint64_windows

_LANE_POSITIONS = 64


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. ``symbols`` must be non-negative.

    Uses prefix doubling, following Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes that share their
    first ``depth`` symbols form a group, ranked by its position in the array. Each pass sorts only the groups that
    still have ties, by the rank of the suffix ``depth`` positions ahead, which doubles the depth.
    """
    size = len(symbols)
    order = np.arange(size)
    slots = np.arange(size)
    suffixes = np.arange(size)
    if not size:
        return order
    index_bits = size.bit_length()
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    depth = max(1, (63 - index_bits) // symbol_bits)
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    ranks = np.zeros(size + 1, np.int32)
    while len(slots):
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        order[slots] = suffixes
        is_group_start = changes(keys)
        new_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        ranks[suffixes] = new_ranks
        tied_idx = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots = slots[tied_idx]
        suffixes = suffixes[tied_idx]
        keys = new_ranks[tied_idx] << index_bits | ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return order


def _sort_by_key(
    keys: np.ndarray, suffixes: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs that fit in one int64 are bit-packed, which sorts several times faster."""
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    packed = keys << index_bits | suffixes
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor, capped at ``limit`` bytes.

    Follows Kasai et al. (2001): in text order, the LCP drops by at most one byte from one suffix to the next, so
    comparison resumes from there. The text is split into vectorized lanes that advance one position per step.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[order] = np.concatenate([[size], order[:-1]])[:size]
    padded = np.concatenate([data, np.zeros(limit, np.uint8)])
    u64_windows = uint64_windows(padded)
    full_windows = sliding_window_view(padded, limit)

    lcp = np.empty(size, np.int32)
    match_len = np.zeros(-(-size // _LANE_POSITIONS), np.int64)
    for step in range(min(_LANE_POSITIONS, size)):
        pos = np.arange(step, size, _LANE_POSITIONS)
        pred_pos = predecessors[step::_LANE_POSITIONS]
        match_len = np.maximum(match_len[: len(pos)] - 1, 0)
        diff_bits = u64_windows[pos + match_len] ^ u64_windows[pred_pos + match_len]
        match_len += np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
        active_lanes = np.flatnonzero((diff_bits == 0) & (match_len < limit))
        mismatches = (
            full_windows[pos[active_lanes]] != full_windows[pred_pos[active_lanes]]
        )
        match_len[active_lanes] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), limit
        )
        match_len = np.minimum(
            match_len, np.minimum(size - np.maximum(pos, pred_pos), limit)
        )
        lcp[step::_LANE_POSITIONS] = match_len
    return lcp[order]
