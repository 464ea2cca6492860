"""Suffix array for one shard of text, with sort depth limited to the repeat length being searched for."""

import numpy as np

from deskpulse.llm.arrays import changes, sliding_byte_view, concat_ranges, find_runs

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_BYTES = 2**_BITS - 1

_FIRST_SYMBOLS = 4
_LANE_SIZE_BYTES = 64


def build_suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes and then by position.

    Uses prefix doubling from Larsson and Sadakane, "Faster Suffix Sorting" (2007). A suffix's rank is
    the end index of its group, so splitting one group leaves all other ranks valid, and each pass only
    processes groups that still contain ties.
    """
    n = len(text)
    if n > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    sorted_depth = min(depth, _FIRST_SYMBOLS)
    symbols = np.concatenate(
        [np.frombuffer(text, np.uint8) + np.int64(1), np.zeros(sorted_depth, np.int64)]
    )
    keys = np.zeros(n, np.int64)
    for offset in range(sorted_depth):
        keys = keys << 9 | symbols[offset : offset + n]

    order = np.arange(n, dtype=np.int32)
    rank = np.zeros(n + depth, np.int32)
    unsorted = np.ones(n, bool)

    def split_groups(indices: np.ndarray, keys: np.ndarray) -> None:
        packed = np.sort(keys << _BITS | order[indices])
        order[indices] = packed & MAX_BYTES
        group_starts, sizes = find_runs(changes(packed >> _BITS))
        rank[packed & MAX_BYTES] = np.repeat(indices[group_starts] + sizes, sizes)
        unsorted[indices[group_starts[sizes == 1]]] = False

    split_groups(np.arange(n), keys)
    while sorted_depth < depth and unsorted.any():
        step = min(sorted_depth, depth - sorted_depth)
        indices = np.flatnonzero(unsorted)
        suffixes = order[indices]
        current_rank = rank[suffixes]
        next_rank = rank[suffixes + step]
        is_group_start = changes(current_rank)
        group_starts, sizes = find_runs(is_group_start)
        # Duplicates stay tied across passes, so skip groups where sorting again would change nothing.
        needs_split = np.logical_or.reduceat(
            changes(next_rank) & ~is_group_start, group_starts
        )
        to_sort = concat_ranges(group_starts[needs_split], sizes[needs_split])
        split_groups(
            indices[to_sort],
            current_rank[to_sort].astype(np.int64) << _BITS | next_rank[to_sort],
        )
        sorted_depth += step
    return order.astype(np.int64)


def build_lcp_array(text: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor.

    Lengths are capped at ``depth`` bytes. Uses Kasai et al. (2001): the LCP drops by at most one at the
    next text position, so comparison resumes there. The scan is vectorized across lanes of the text.
    """
    n = len(text)
    padded = text + bytes(depth + 8)
    words = sliding_byte_view(padded, "<u8")
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(padded, np.uint8), depth
    )
    rank = np.full(n + 2, -1)
    rank[order] = np.arange(n)
    predecessor = np.concatenate([[n], order])[rank[:n]]
    # Suffixes tied at full depth can swap order one byte later, in which case the LCP cannot be reused.
    can_reuse_lcp = rank[predecessor + 1] < rank[1 : n + 1]

    lcp = np.zeros(n, np.int64)
    match_len = np.zeros(-(-n // _LANE_SIZE_BYTES), np.int64)
    for step in range(min(n, _LANE_SIZE_BYTES)):
        pos = np.arange(step, n, _LANE_SIZE_BYTES)
        pred_pos = predecessor[pos]
        match_len = match_len[: len(pos)]
        diff_bits = words[pos + match_len] ^ words[pred_pos + match_len]
        match_len += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        long_matches = np.flatnonzero((diff_bits == 0) & (match_len < depth))
        mismatches = windows[pos[long_matches]] != windows[pred_pos[long_matches]]
        match_len[long_matches] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), depth
        )
        lcp[pos] = match_len = np.minimum(
            match_len, np.minimum(depth, n - np.maximum(pos, pred_pos))
        )
        match_len = np.maximum(match_len - 1, 0) * can_reuse_lcp[pos]
    return lcp[order]


class SuffixIndex:
    """Membership and frequency index over the ``width``-byte substrings at the given ``starts`` of a text."""

    def __init__(self, text: bytes, starts: np.ndarray, width: int):
        self._strings = sliding_byte_view(text + bytes(width - 1), f"S{width}")
        self._order = build_suffix_array(text, width)
        substring_ids = np.empty(len(text), np.int64)
        substring_ids[self._order] = np.cumsum(
            build_lcp_array(text, self._order, width) < width
        )
        self._counts = np.bincount(substring_ids[starts], minlength=len(text) + 1)[
            substring_ids
        ]

    def is_repeated(self, starts: np.ndarray) -> np.ndarray:
        """Return whether the substring at each of ``starts`` also occurs at another indexed offset."""
        return self._counts[starts] > 1

    def contains(self, substrings: np.ndarray) -> np.ndarray:
        """Return whether each substring from another shard occurs at an indexed offset, using binary search."""
        indices = np.searchsorted(self._strings, substrings, sorter=self._order)
        positions = self._order[np.minimum(indices, len(self._order) - 1)]
        return (self._strings[positions] == substrings) & (self._counts[positions] > 0)
