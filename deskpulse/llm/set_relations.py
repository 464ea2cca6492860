"""Exact Jaccard similarity join between two blocks of sets, using set relations to skip work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Tokens are globally ordered by ascending frequency, and similar sets must share a *prefix* token.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from deskpulse.llm.arrays import changes, lengths_to_offsets, concat_ranges


class OrderedSet(NamedTuple):
    """A set of ``size`` tokens that stores only the tokens shared with other documents.

    ``shared`` is in global token order; the omitted tokens sort before it. ``in_charge[0, i]`` indicates
    whether this join is responsible for emitting matches whose first common token is ``shared[i]``.
    ``in_charge[1, i]`` is the same flag for matches in a larger size class.
    """

    size: int
    shared: np.ndarray
    in_charge: np.ndarray


def shared_prefix_length(size: int, n_shared: int, threshold: Fraction) -> int:
    """Return the number of shared tokens in a set's prefix. Zero means it cannot match any other set."""
    return max(0, n_shared - math.ceil(threshold * size) + 1)


def size_class(size: int, threshold: Fraction) -> int:
    """Return a coarse size bucket that differs by at most one between similar sets."""
    return size.bit_length() // max(1, (math.ceil(1 / threshold) - 1).bit_length())


def find_similar_sets(
    probes: Sequence[OrderedSet], indexed: Sequence[OrderedSet], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the probe index and the indices of similar ``indexed`` sets for each probe with matches.

    Only matches this join is responsible for are emitted. If ``probes`` and ``indexed`` are the same
    object (a self-join), each pair is emitted once.
    """
    vocabulary, tokens = np.unique(
        np.concatenate([s.shared for s in indexed]), return_inverse=True
    )
    index = _PrefixIndex(indexed, tokens, len(vocabulary), threshold)
    overlaps = _IncrementalOverlapCounter(indexed, tokens, len(vocabulary))
    for probe_idx, probe in enumerate(probes):
        token_ids = np.minimum(
            np.searchsorted(vocabulary, probe.shared), len(vocabulary) - 1
        )
        in_vocab = np.flatnonzero(vocabulary[token_ids] == probe.shared)
        in_prefix = in_vocab[in_vocab < probe.in_charge.shape[1]]
        candidates = index.candidates(probe, in_prefix, token_ids[in_prefix])
        if probes is indexed:
            candidates = candidates[candidates < probe_idx]
        if len(candidates):
            min_overlap = _min_required_overlap(
                probe.size, index.sizes[candidates], threshold
            )
            matches = candidates[
                overlaps.of(token_ids[in_vocab], candidates) >= min_overlap
            ]
            if len(matches):
                yield probe_idx, matches


def _min_required_overlap(
    size: int, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return -(
        -threshold.numerator
        * (size + other_sizes)
        // (threshold.numerator + threshold.denominator)
    )


class _PrefixIndex:
    """Inverted index of prefix tokens, implementing index-level skipping.

    Each posting list has one block per set size, sorted by token position. A later first common token
    allows less overlap, so a block scan stops at the first entry that fails the position filter.
    """

    def __init__(
        self,
        sets: Sequence[OrderedSet],
        tokens: np.ndarray,
        n_tokens: int,
        threshold: Fraction,
    ):
        self._threshold = threshold
        self.sizes = np.array([s.size for s in sets])
        self._classes = np.array([size_class(s.size, threshold) for s in sets])
        n_shared = np.array([len(s.shared) for s in sets])
        n_prefix = np.array([s.in_charge.shape[1] for s in sets])

        set_ids = np.repeat(np.arange(len(sets)), n_prefix)
        tokens = tokens[concat_ranges(lengths_to_offsets(n_shared)[:-1], n_prefix)]
        positions = concat_ranges(self.sizes - n_shared, n_prefix)
        order = np.lexsort((positions, self.sizes[set_ids], tokens))
        tokens = tokens[order]
        self._members = set_ids[order]

        is_block_start = changes(tokens, self.sizes[self._members])
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_sizes = self.sizes[self._members[self._block_starts]]
        self._first_block = np.searchsorted(
            tokens[self._block_starts], np.arange(n_tokens + 1)
        )
        self._entries = (np.cumsum(is_block_start) - 1) << 32 | positions[order]

    def candidates(
        self, probe: OrderedSet, positions: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return the sets to verify, given the probe's ``tokens`` and their ``positions`` in its shared prefix."""
        n_blocks = self._first_block[tokens + 1] - self._first_block[tokens]
        blocks = concat_ranges(self._first_block[tokens], n_blocks)
        positions = np.repeat(positions, n_blocks)
        min_overlap = _min_required_overlap(
            probe.size, self._block_sizes[blocks], self._threshold
        )
        max_position = self._block_sizes[blocks] - min_overlap
        can_match = (max_position >= 0) & (len(probe.shared) - positions >= min_overlap)
        blocks = blocks[can_match]
        positions = positions[can_match]

        starts = self._block_starts[blocks]
        n_read = (
            np.searchsorted(
                self._entries, blocks << 32 | max_position[can_match], "right"
            )
            - starts
        )
        first_position = np.full(len(self.sizes), len(probe.shared))
        np.minimum.at(
            first_position,
            self._members[concat_ranges(starts, n_read)],
            np.repeat(positions, n_read),
        )
        candidate_ids = np.flatnonzero(first_position < len(probe.shared))
        is_larger = self._classes[candidate_ids] > size_class(
            probe.size, self._threshold
        )
        return candidate_ids[
            probe.in_charge[is_larger.astype(int), first_position[candidate_ids]]
        ]


class _IncrementalOverlapCounter:
    """Reuses overlap counts between similar consecutive probes (answer-level skipping).

    Cached counts are updated by reading only the posting lists of added and removed tokens. Candidates
    without a cached count are counted token by token and then cached.
    """

    def __init__(self, sets: Sequence[OrderedSet], tokens: np.ndarray, n_tokens: int):
        self._tokens = tokens
        self._set_lengths = np.array([len(s.shared) for s in sets])
        self._set_starts = lengths_to_offsets(self._set_lengths)
        self._lists = np.repeat(np.arange(len(sets)), self._set_lengths)[
            np.argsort(tokens, kind="stable")
        ]
        self._list_lengths = np.bincount(tokens)
        self._list_starts = lengths_to_offsets(self._list_lengths)

        self._probe = tokens[:0]
        self._in_probe = np.zeros(n_tokens, bool)
        self._overlaps = np.zeros(len(sets), np.int64)
        self._is_known = np.zeros(len(sets), bool)

    def of(self, probe: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the number of tokens each candidate shares with ``probe``."""
        added = probe[~self._in_probe[probe]]
        self._in_probe[self._probe] = False
        self._in_probe[probe] = True
        removed, self._probe = self._probe[~self._in_probe[self._probe]], probe
        if 2 * (len(added) + len(removed)) <= len(probe):
            self._overlaps += self._holdings(added) - self._holdings(removed)
        else:
            self._is_known[:] = False

        uncached = candidates[~self._is_known[candidates]]
        if len(uncached):
            self._overlaps[uncached] = self._count(uncached)
            self._is_known[uncached] = True
        return self._overlaps[candidates]

    def _holdings(self, tokens: np.ndarray) -> np.ndarray:
        set_ids = self._lists[
            concat_ranges(self._list_starts[tokens], self._list_lengths[tokens])
        ]
        return np.bincount(set_ids, minlength=len(self._overlaps))

    def _count(self, set_ids: np.ndarray) -> np.ndarray:
        lengths = self._set_lengths[set_ids]
        in_probe = self._in_probe[
            self._tokens[concat_ranges(self._set_starts[set_ids], lengths)]
        ]
        return np.add.reduceat(
            in_probe, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
