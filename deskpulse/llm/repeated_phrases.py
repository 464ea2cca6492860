"""Cross-document substring deduplication using Aho-Corasick automata.

1. Generate candidates. A window's *minimizer* (anchor) is the minimum hash of its half-length n-grams. Equal
   windows have equal minimizers and neighbours usually share one, so a cheap count prunes nearly all unique text.
2. Confirm duplicates. The remaining windows are counted by their full hash, which also identifies each
   window's *owner*: the document with the smallest id that contains it.
3. Fetch passages. Each shard retrieves the text of its duplicate passages from their owners.
4. Match. Each shard compiles those passages into automata and scans all of its documents.

Text is removed only on an automaton match against an earlier document's text, never on a hash match alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskpulse.llm import tally
from deskpulse.llm.arrays import (
    changes,
    interval_mask,
    lookup_hashes,
    lengths_to_offsets,
    rolling_hash,
    rolling_min,
    find_runs,
)
from deskpulse.llm.shards import Documents, DocumentShards
from deskpulse.llm.words import WHITE_SPACE, TokenizedTexts

# An automaton uses about 80 bytes of memory per phrase byte and frees its trie branches recursively.
_AUTOMATON_BYTES = 1_500_000
_MAX_WINDOWS_PER_PHRASE = 1024
_MAX_WORD_BYTES = 64


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original
    input, and passages that repeat only within a single document are kept.

    Null text is treated as empty. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the maximum text. Other columns are ignored, and empty input returns no rows.
    Texts are never truncated; a very long text only increases the size of its shard.

    Returns:
        One row per document with ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text``.
        Words are removed along with their trailing whitespace; all other text is unchanged.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    shards = DocumentShards(docs, shard_bytes)
    stages = _PhraseDedupStages(window, shards.tally(short_keys=True), shards.tally())
    minimizer_counts = stages.anchor_tally.answer(
        shards.visit(stages.nominate, tally.SCHEMA)
    )
    window_counts = stages.window_tally.answer(
        shards.visit(stages.confirm, tally.SCHEMA, minimizer_counts)
    )
    passages = _fetch_passages(shards, window_counts, window)
    deduplicated = shards.visit(
        stages.locate,
        "doc_id long, n_words long, n_removed long, text binary",
        passages,
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "CAST(text AS string) AS text"
    )


def _fetch_passages(
    shards: DocumentShards, window_counts: DataFrame, window: int
) -> DataFrame:
    """Return ``shard``, ``owner`` and ``text`` for duplicate passages whose owner is in another shard.

    Each shard sends one request per owner and each owner's text is emitted once, so even a passage that
    occurs in every document costs only one row per shard, in a join that Spark can split.
    """
    requests = window_counts.groupBy("shard").applyInArrow(
        _build_passage_requests,
        "shard int, owner long, starts array<int>, n_windows array<int>",
    )
    requests = requests.where(f"shard <> {shards.shard_of('owner')}")
    requested_owners = requests.selectExpr(
        f"{shards.shard_of('owner')} AS shard", "owner"
    ).distinct()
    owner_texts = shards.visit(
        _get_requested_texts, "owner long, text binary", requested_owners
    )
    slice_expr = f"zip_with(starts, n_windows, (start, n) -> array_join(slice(words, start + 1, n + {window - 1}), ' '))"
    passages = requests.join(owner_texts, "owner").selectExpr(
        "shard",
        "owner",
        f"explode(transform(array(split(CAST(text AS string), ' ')), words -> {slice_expr})[0]) AS text",
    )
    return passages.selectExpr("shard", "owner", "CAST(text AS binary) AS text")


def _build_passage_requests(window_counts: pa.Table) -> pa.Table:
    """Merge a shard's duplicate windows into runs of consecutive positions in each owner document."""
    totals = tally.DistributedCounter.totals(window_counts)
    _, owners, positions = totals.take(np.lexsort((totals.places, totals.holders)))
    run_starts, n_windows = find_runs(
        changes(owners, positions - np.arange(len(positions)))
    )
    request_starts, n_runs = find_runs(changes(owners[run_starts]))
    offsets = lengths_to_offsets(n_runs).astype(np.int32)
    return pa.table(
        {
            "shard": pa.repeat(window_counts["shard"][0], len(request_starts)),
            "owner": owners[run_starts[request_starts]],
            "starts": pa.ListArray.from_arrays(offsets, positions[run_starts]),
            "n_windows": pa.ListArray.from_arrays(offsets, n_windows.astype(np.int32)),
        }
    )


def _get_requested_texts(
    shard: int, docs: Documents, requested_owners: pa.Table
) -> pa.Table:
    owners = requested_owners["owner"].to_numpy()
    texts = [
        b" ".join(docs.texts[index].split())
        for index in np.searchsorted(docs.ids, owners)
    ]
    return pa.table({"owner": owners, "text": pa.array(texts, pa.binary())})


@dataclass(frozen=True)
class _PhraseDedupStages:
    """Per-shard processing for each stage of the deduplication pipeline."""

    window: int
    anchor_tally: tally.DistributedCounter
    window_tally: tally.DistributedCounter

    def nominate(self, shard: int, docs: Documents) -> pa.Table:
        _, minimizers, _ = self._anchored_windows(
            TokenizedTexts(docs.texts, WHITE_SPACE)
        )
        return self.anchor_tally.ask(shard, minimizers)

    def confirm(
        self, shard: int, docs: Documents, minimizer_counts: pa.Table
    ) -> pa.Table:
        words = TokenizedTexts(docs.texts, WHITE_SPACE)
        starts, minimizers, n_windows = self._anchored_windows(words)
        is_repeated = np.zeros(len(minimizers), bool)
        is_repeated[self.anchor_tally.read(minimizer_counts, minimizers)[0]] = True
        starts = starts[np.repeat(is_repeated, n_windows)]
        doc_indices = words.text_of[starts]
        fingerprints = rolling_hash(words.hashes, self.window)[starts]
        return self.window_tally.ask(
            shard,
            fingerprints,
            docs.ids[doc_indices],
            starts - words.bounds[doc_indices],
        )

    def locate(self, shard: int, docs: Documents, passages: pa.Table) -> pa.Table:
        n_docs = len(docs.ids)
        words = TokenizedTexts(
            [*docs.texts, *passages["text"].to_pylist()], WHITE_SPACE
        )
        word_doc_ids = np.concatenate([docs.ids, passages["owner"].to_numpy()])[
            words.text_of
        ]
        phrase_starts, phrase_lengths = self._phrases(words, word_doc_ids, n_docs)

        is_removed = np.zeros(len(words), bool)
        for ends, phrase_ids in _find_phrase_matches(
            words, n_docs, phrase_starts, phrase_lengths
        ):
            is_duplicate = (
                word_doc_ids[ends - 1] > word_doc_ids[phrase_starts[phrase_ids]]
            )
            is_removed |= interval_mask(
                (ends - phrase_lengths[phrase_ids])[is_duplicate],
                ends[is_duplicate],
                len(words),
            )

        n_removed = np.diff(lengths_to_offsets(is_removed)[words.bounds[: n_docs + 1]])
        texts = list(docs.texts)
        for index in np.flatnonzero(n_removed):
            doc_slice = slice(words.bounds[index], words.bounds[index + 1])
            texts[index] = _remove_words(
                texts[index],
                words.starts[doc_slice] - words.text_starts[index],
                is_removed[doc_slice],
            )
        counts = {
            "doc_id": docs.ids,
            "n_words": words.counts[:n_docs],
            "n_removed": n_removed,
        }
        return pa.table({**counts, "text": pa.array(texts, pa.binary())})

    def _anchored_windows(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all window starts, plus the minimizer and length of each run of windows sharing a minimizer."""
        ngram_size = (self.window + 1) // 2
        starts = words.window_starts(self.window)
        minimizers = rolling_min(
            rolling_hash(words.hashes, ngram_size), self.window - ngram_size + 1
        )[starts]
        run_starts, n_windows = find_runs(changes(minimizers, words.text_of[starts]))
        return starts, minimizers[run_starts], n_windows

    def _phrases(
        self, words: TokenizedTexts, word_doc_ids: np.ndarray, n_docs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and length of each search phrase, taken from its owner's text.

        Passages are split wherever an overlap with another document starts or ends. Each window then belongs
        to one phrase, which keeps the match count linear in text size even with thousands of near duplicates.
        """
        starts = words.window_starts(self.window)
        fingerprints = rolling_hash(words.hashes, self.window)[starts]
        unique_fingerprints, counts = np.unique(fingerprints, return_counts=True)
        group_ids = lookup_hashes(unique_fingerprints[counts > 1], fingerprints)
        starts = starts[group_ids >= 0]
        group_ids = group_ids[group_ids >= 0]
        sort_order = np.lexsort((word_doc_ids[starts], group_ids))
        source_starts = starts[sort_order[changes(group_ids[sort_order])]][group_ids]

        is_duplicate = (word_doc_ids[source_starts] < word_doc_ids[starts]) & (
            starts < words.bounds[n_docs]
        )
        starts = starts[is_duplicate]
        source_starts = source_starts[is_duplicate]
        indices = np.arange(len(starts))
        overlap_starts, n_windows = find_runs(
            changes(starts - indices, source_starts - indices, words.text_of[starts])
        )
        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[::_MAX_WINDOWS_PER_PHRASE] = is_boundary[words.bounds] = True
        is_boundary[source_starts[overlap_starts]] = is_boundary[
            source_starts[overlap_starts] + n_windows
        ] = True

        unique_source_starts = np.flatnonzero(np.bincount(source_starts))
        run_starts, n_windows = find_runs(is_boundary[unique_source_starts])
        return unique_source_starts[run_starts], n_windows + self.window - 1


def _find_phrase_matches(
    words: TokenizedTexts,
    n_docs: int,
    phrase_starts: np.ndarray,
    phrase_lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield exclusive end word indices and phrase ids for each automaton's matches in the first ``n_docs`` texts."""
    text, space_offsets = _build_automaton_input(words)
    char_starts = space_offsets[phrase_starts]
    char_ends = space_offsets[phrase_starts + phrase_lengths] + 1
    doc_bounds = space_offsets[words.bounds[: n_docs + 1]].tolist()
    for batch_start, batch_size in zip(
        *find_runs(
            changes(
                lengths_to_offsets(char_ends - char_starts)[:-1] // _AUTOMATON_BYTES
            )
        )
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_id in range(batch_start, batch_start + batch_size):
            automaton.add_word(
                text[char_starts[phrase_id] : char_ends[phrase_id]], phrase_id
            )
        automaton.make_automaton()
        matches = (
            (doc_start + match_end, phrase_id)
            for doc_start, doc_end in zip(doc_bounds, doc_bounds[1:])
            for match_end, phrase_id in automaton.iter(text[doc_start : doc_end + 1])
        )
        match_array = np.fromiter(matches, (np.int64, 2))
        yield np.searchsorted(space_offsets, match_array[:, 0]), match_array[:, 1]


def _build_automaton_input(words: TokenizedTexts) -> tuple[str, np.ndarray]:
    """Return the whitespace-normalized text for the automata to scan and the offsets of its spaces.

    Oversized words are replaced with a tab followed by their SHA-256 digest, because freeing a trie
    branch with millions of nodes would overflow the stack.
    """
    normalized, space_offsets = words.single_spaced()
    oversized = np.flatnonzero(words.ends - words.starts > _MAX_WORD_BYTES)
    if len(oversized):
        split_points = [
            0,
            *np.column_stack(
                [space_offsets[oversized] + 1, space_offsets[oversized + 1]]
            )
            .ravel()
            .tolist(),
            None,
        ]
        parts = [
            normalized[start:end] for start, end in zip(split_points, split_points[1:])
        ]
        parts[1::2] = [
            b"\t" + sha256(word).hexdigest().encode() for word in parts[1::2]
        ]
        normalized = b"".join(parts)
        space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    return normalized.decode("latin-1"), space_offsets


def _remove_words(
    text: bytes, word_starts: np.ndarray, is_removed: np.ndarray
) -> bytes:
    segment_lengths = np.diff(word_starts, prepend=0, append=len(text))
    return np.frombuffer(text, np.uint8)[
        np.repeat(np.concatenate([[True], ~is_removed]), segment_lengths)
    ].tobytes()
