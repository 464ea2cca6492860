"""Byte-level substring deduplication with per-shard suffix arrays.

Comparing all pairs of shards would be quadratic in corpus size, so text is first shuffled to co-locate
equal substrings:

1. A substring's *anchor* is its minimizer: the minimum hash over its windows of about half its length.
   Anchors are counted globally, and a substring whose anchor occurs once is unique.
2. Other substrings go to a *match group* (the ``meeting`` column), keyed by the minimum id of the *pages*
   containing their anchor. A page is a 16 KB chunk of a document. Substrings of a duplicated passage share
   that key, so they are shuffled together as one text segment.
3. An anchor on hundreds of pages is a hot key that would skew its group. Its substrings are counted by full
   hash instead, and very common ones are salted across as many groups as leaves each 64 pages or more, on average.
4. Each partition (the ``venue`` column) takes a few groups, splits their segments into shards, finds repeats
   within each by suffix array, and looks up the remaining substrings in the other shards their group spans.

Hashes are only used for routing. A byte is removed only after the suffix arrays have compared the actual text.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deskpulse.llm import tally
from deskpulse.llm.arrays import (
    changes,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    sliding_byte_view,
    pair_hash,
    concat_ranges,
    rolling_hash,
    rolling_min,
    find_runs,
)
from deskpulse.llm.shards import Documents, DocumentShards
from deskpulse.llm.suffix_array import SuffixIndex

_PAGE_BYTES = 16 * 1024
# A page adds at most two to a key's count: one for the first occurrence and one for a repeat within the page.
_COUNT_PER_MATCH_GROUP = 128
_HOT_KEY_THRESHOLD = 2 * _COUNT_PER_MATCH_GROUP
_CACHED_BYTES = 32 * 1024

_SEGMENT_SCHEMA = (
    "venue int, meeting long, shard int, doc_id long, start long, text binary"
)
_SPAN_SCHEMA = "shard int, doc_id long, start long, end long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    width: int = 200,
    shard_bytes: int = 4 << 20,
    array_bytes: int = 256 << 10,
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but
    never cross a document boundary. Repeats are detected on the original input.

    Null text is treated as empty, and rows with a null id are dropped. Rows are deduplicated by id, keeping
    the lexicographically greatest text. Other columns are ignored, texts are never truncated, and empty
    input returns no rows.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        width: Minimum repeat length to remove, in UTF-8 bytes; at least 8.
        shard_bytes: Bytes of text a task fingerprints at a time.
        array_bytes: Bytes of text per suffix array; at most about 2 MB.

    Returns:
        One row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``[start, end)``,
        and the remaining bytes in ``kept``. A span boundary can split a multi-byte character.
    """
    if width < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    shards = DocumentShards(docs, shard_bytes)
    router = _SegmentRouter(
        width, shards.count, shards.tally(short_keys=True), shards.tally()
    )
    anchor_totals = router.anchor_tally.answer(
        shards.visit(router.count_anchors, tally.SCHEMA)
    )
    string_totals = router.string_tally.answer(
        shards.visit(router.count_crowded_strings, tally.SCHEMA, anchor_totals)
    )
    responses = anchor_totals.selectExpr("*", "true AS on_anchors").union(
        string_totals.selectExpr("*", "false")
    )
    segments = shards.visit(router.send_segments, _SEGMENT_SCHEMA, responses)

    def find_repeats(partition: pa.Table) -> pa.Table:
        return _find_repeated_spans(partition.sort_by("meeting"), width, array_bytes)

    return shards.visit(
        _remove_spans,
        _RESULT_SCHEMA,
        segments.groupBy("venue").applyInArrow(find_repeats, _SPAN_SCHEMA),
    )


class _Stretches(NamedTuple):
    """Runs of consecutive substring start offsets, with one key per run."""

    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray

    def take(self, rows: np.ndarray) -> "_Stretches":
        return _Stretches(*(column[rows] for column in self))


class _ShardText:
    """A shard's concatenated documents, with access to their ``width``-byte substrings."""

    def __init__(self, docs: Documents, width: int):
        self.data = b"".join(docs.texts)
        self.bounds = lengths_to_offsets([len(text) for text in docs.texts])
        self._ids, self._width = docs.ids, width

    def documents_at(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, starts, "right") - 1

    def pages_at(self, starts: np.ndarray) -> np.ndarray:
        doc_indices = self.documents_at(starts)
        return pair_hash(
            self._ids[doc_indices], (starts - self.bounds[doc_indices]) // _PAGE_BYTES
        ).view(np.int64)

    def anchored(self) -> _Stretches:
        """Group all substrings into runs that share the same anchor occurrence."""
        anchor_width = max(8, self._width // 16 * 8)
        n_substrings = max(0, len(self.data) - self._width + 1)
        is_run_start = np.zeros(n_substrings + 1, bool)
        is_run_start[np.minimum(self.bounds, n_substrings)] = True
        anchors = [np.empty(0, np.uint64)]
        prev_anchor = None
        for start in range(0, n_substrings, _CACHED_BYTES):
            end = min(start + _CACHED_BYTES, n_substrings)
            hashes = _hash_substrings(
                self.data[start : end + self._width - 1], anchor_width
            )
            minimizers = rolling_min(hashes, self._width - anchor_width + 1)
            is_run_start[start] |= minimizers[0] != prev_anchor
            is_run_start[start + 1 : end] |= minimizers[1:] != minimizers[:-1]
            # In periodic text, consecutive anchors have the same hash but must count as separate occurrences.
            is_run_start[start + 1 : end + 1] |= hashes[: len(minimizers)] == minimizers
            anchors.append(minimizers[is_run_start[start:end]])
            prev_anchor = minimizers[-1]

        starts, lengths = find_runs(is_run_start[:n_substrings])
        remaining_in_doc = (
            self.bounds[self.documents_at(starts) + 1] - self._width + 1 - starts
        )
        anchor_runs = _Stretches(
            starts, np.minimum(lengths, remaining_in_doc), np.concatenate(anchors)
        )
        return anchor_runs.take(remaining_in_doc > 0)

    def singly(self, runs: _Stretches) -> _Stretches:
        """Explode runs into individual substrings, each keyed by a hash of all its bytes."""
        spans = runs.lengths + self._width - 1
        text = b"".join(self.slices(runs.starts, spans))
        hashes = _hash_substrings(text, self._width)[
            concat_ranges(lengths_to_offsets(spans)[:-1], runs.lengths)
        ]
        return _Stretches(
            concat_ranges(runs.starts, runs.lengths),
            np.ones(len(hashes), np.int64),
            hashes,
        )

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        return [
            self.data[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]


def _hash_substrings(text: bytes, width: int) -> np.ndarray:
    """Hash the ``width``-byte substring at every offset, using 8-byte words."""
    words = mix64(sliding_byte_view(text, "<u8"))
    hashes = rolling_hash(words, width // 8, step=8)
    if width % 8 == 0:
        return hashes
    last_words = words[width - 8 :]
    return pair_hash(hashes[: len(last_words)], last_words)


def _merge_adjacent_runs(runs: _Stretches, *columns: np.ndarray) -> _Stretches:
    """Merge contiguous runs with equal values in ``columns``, keeping the first run's key."""
    group_starts, _ = find_runs(
        changes(runs.starts - lengths_to_offsets(runs.lengths)[:-1], *columns)
    )
    return runs.take(group_starts)._replace(
        lengths=np.add.reduceat(runs.lengths, group_starts)
    )


@dataclass(frozen=True)
class _SegmentRouter:
    """Per-shard passes that count anchors and hot substrings, then route segments to match groups."""

    width: int
    n_venues: int
    anchor_tally: tally.DistributedCounter
    string_tally: tally.DistributedCounter

    def count_anchors(self, shard: int, docs: Documents) -> pa.Table:
        text = _ShardText(docs, self.width)
        return self.anchor_tally.ask(
            shard, *_limit_runs_per_page(text, text.anchored())
        )

    def count_crowded_strings(
        self, shard: int, docs: Documents, responses: pa.Table
    ) -> pa.Table:
        text = _ShardText(docs, self.width)
        _, hot_substrings = self._route_by_anchor(text, responses)
        return self.string_tally.ask(shard, *_limit_runs_per_page(text, hot_substrings))

    def send_segments(
        self, shard: int, docs: Documents, responses: pa.Table
    ) -> pa.Table:
        text = _ShardText(docs, self.width)
        by_anchor, hot_substrings = self._route_by_anchor(
            text, responses.filter(responses["on_anchors"])
        )
        by_string = self._route_by_string(
            text, hot_substrings, responses.filter(pc.invert(responses["on_anchors"]))
        )
        routed = _Stretches(*map(np.concatenate, zip(by_anchor, by_string)))
        routed = routed.take(np.argsort(routed.starts, kind="stable"))
        starts, lengths, group_ids = _merge_adjacent_runs(
            routed, routed.keys, text.pages_at(routed.starts)
        )
        doc_indices = text.documents_at(starts)
        return pa.table(
            {
                "venue": (group_ids % self.n_venues).astype(np.int32),
                "meeting": group_ids,
                "shard": np.full(len(starts), shard, np.int32),
                "doc_id": docs.ids[doc_indices],
                "start": starts - text.bounds[doc_indices],
                "text": pa.array(
                    text.slices(starts, lengths + self.width - 1), pa.binary()
                ),
            }
        )

    def _route_by_anchor(
        self, text: _ShardText, responses: pa.Table
    ) -> tuple[_Stretches, _Stretches]:
        """Return the runs routed to a match group by anchor, and the individual substrings of hot anchors."""
        anchor_runs = text.anchored()
        repeated, totals = self.anchor_tally.read(responses, anchor_runs.keys)
        routed = anchor_runs.take(repeated)._replace(keys=totals.holders)
        is_hot = totals.counts > _HOT_KEY_THRESHOLD
        return routed.take(~is_hot), text.singly(
            _merge_adjacent_runs(routed.take(is_hot))
        )

    def _route_by_string(
        self, text: _ShardText, substrings: _Stretches, responses: pa.Table
    ) -> _Stretches:
        """Route repeated substrings to salted match groups. An occurrence is isolated with probability < 1e-27."""
        repeated, totals = self.string_tally.read(responses, substrings.keys)
        substrings = substrings.take(repeated)
        # Round down to a power of two so adjacent substrings with slightly different counts stay together.
        n_groups = 1 << np.log2(
            np.maximum(totals.counts // _COUNT_PER_MATCH_GROUP, 1)
        ).astype(np.int64)
        return substrings._replace(
            keys=totals.holders + text.pages_at(substrings.starts) % n_groups
        )


def _limit_runs_per_page(
    text: _ShardText, runs: _Stretches
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and page ids of ``runs``, keeping at most two runs per key and page."""
    order = np.argsort(runs.keys, kind="stable")
    keys = runs.keys[order]
    pages = text.pages_at(runs.starts)[order]
    is_first = changes(keys, pages)
    keep_mask = is_first | np.roll(is_first, 1)
    return keys[keep_mask], pages[keep_mask]


def _find_repeated_spans(segments: pa.Table, width: int, array_bytes: int) -> pa.Table:
    """Return the repeated byte ranges in ``segments``, which must be sorted by match group."""
    data, offsets = from_binary_array(segments["text"], np.uint8)
    is_repeated = _mark_repeats(
        data.tobytes(), offsets, segments["meeting"].to_numpy(), width, array_bytes
    )
    edges = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    rows = np.searchsorted(offsets, edges[::2], "right") - 1
    shift = segments["start"].to_numpy()[rows] - offsets[rows]
    source_columns = {name: segments[name].take(rows) for name in ("shard", "doc_id")}
    return pa.table(
        {
            **source_columns,
            "start": edges[::2] + shift,
            "end": edges[1::2] + width - 1 + shift,
        }
    )


def _mark_repeats(
    text: bytes,
    offsets: np.ndarray,
    group_ids: np.ndarray,
    width: int,
    array_bytes: int,
) -> np.ndarray:
    """Flag the start offsets of substrings that fit within a segment and occur more than once."""
    is_start = np.ones(len(text), bool)
    is_start[(offsets[1:, None] - np.arange(1, width)).ravel()] = False
    substrings = sliding_byte_view(text, f"S{width}")
    is_repeated = np.zeros(len(text), bool)
    for first_segment, n_segments in zip(
        *find_runs(changes(offsets[:-1] // array_bytes))
    ):
        begin = offsets[first_segment]
        end = offsets[first_segment + n_segments]
        starts = np.flatnonzero(is_start[begin:end])
        index = SuffixIndex(text[begin:end], starts, width)
        is_repeated[begin + starts] |= index.is_repeated(starts)

        # Only a shard's first and last match groups can extend into other shards.
        first_group_start = offsets[
            np.searchsorted(group_ids, group_ids[first_segment], "left")
        ]
        last_group_end = offsets[
            np.searchsorted(
                group_ids, group_ids[first_segment + n_segments - 1], "right"
            )
        ]
        for low, high in ((first_group_start, begin), (end, last_group_end)):
            for chunk_start in range(low, high, _CACHED_BYTES):
                chunk = slice(chunk_start, min(chunk_start + _CACHED_BYTES, high))
                unmatched = chunk_start + np.flatnonzero(
                    is_start[chunk] & ~is_repeated[chunk]
                )
                is_repeated[unmatched] = index.contains(substrings[unmatched])
    return is_repeated


def _remove_spans(shard: int, docs: Documents, spans: pa.Table) -> pa.Table:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    n_bytes = np.array([len(text) for text in docs.texts], np.int64)
    # Pad each document by one byte so spans are never merged across document boundaries.
    doc_offsets = lengths_to_offsets(n_bytes + 1)
    shift = doc_offsets[np.searchsorted(docs.ids, spans["doc_id"].to_numpy())]
    starts, ends = (
        np.sort(spans[name].to_numpy() + shift) for name in ("start", "end")
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts, ends = starts[is_new_span], ends[np.roll(is_new_span, -1)]
    bounds = np.searchsorted(starts, doc_offsets)
    shift = np.repeat(doc_offsets[:-1], np.diff(bounds))
    starts, ends = starts - shift, ends - shift

    texts = list(docs.texts)
    for index in np.flatnonzero(np.diff(bounds)):
        doc_spans = slice(bounds[index], bounds[index + 1])
        texts[index] = b"".join(
            texts[index][a:b]
            for a, b in zip([0, *ends[doc_spans]], [*starts[doc_spans], None])
        )
    pairs = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    merged = pa.ListArray.from_arrays(bounds.astype(np.int32), pairs)
    return pa.table(
        {
            "doc_id": docs.ids,
            "n_bytes": n_bytes,
            "spans": merged,
            "kept": pa.array(texts, pa.binary()),
        }
    )
