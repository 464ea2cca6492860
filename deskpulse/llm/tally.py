"""Count fingerprints across the corpus using per-shard requests and responses.

A shard sends each distinct fingerprint once to its hash bucket, and receives totals only for those that
repeat. Even for a hot key, the bucket gets at most one entry per shard. Entries are packed into arrays,
one row per shard and bucket, so each costs a few bytes of shuffle instead of a full row.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskpulse.llm.arrays import (
    changes,
    lookup_hashes,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    find_runs,
    to_binary_array,
)

SCHEMA = (
    "shard int, bucket int, keys binary, counts binary, holders binary, places binary"
)

_MAX_COUNT = np.iinfo(np.int32).max


class Totals(NamedTuple):
    """Per-fingerprint aggregates: occurrence count, minimum owner id, and first position in that owner.

    ``holders`` (owner ids) and ``places`` (positions) are empty if the request omitted them.
    """

    counts: np.ndarray
    holders: np.ndarray
    places: np.ndarray

    def take(self, indices: np.ndarray) -> "Totals":
        return Totals(*(column[indices] if len(column) else column for column in self))


_TOTALS_DTYPES = Totals(np.int32, np.int64, np.int32)
_EMPTY_ARRAY = np.empty(0, np.int64)


@dataclass(frozen=True)
class DistributedCounter:
    """Counts fingerprints in one request/response round over ``n_buckets`` buckets.

    With ``short_keys``, only the bucket and 32 hash bits are sent. About one fingerprint in a thousand then
    collides with another and shares its totals, consistently across shards, which is fine for filtering and ordering.
    """

    n_buckets: int
    short_keys: bool = False

    def ask(
        self,
        shard: int,
        fingerprints: np.ndarray,
        owner_ids=_EMPTY_ARRAY,
        positions=_EMPTY_ARRAY,
    ) -> pa.Table:
        """Pre-aggregate a shard's fingerprints, given as one entry per occurrence, into request rows."""
        keys = self._keys(fingerprints)
        if len(owner_ids):
            keys, totals, _ = _aggregate_by_key(
                keys, Totals(np.ones(len(keys), np.int32), owner_ids, positions)
            )
        else:
            keys, counts = np.unique(keys, return_counts=True)
            totals = Totals(counts, _EMPTY_ARRAY, _EMPTY_ARRAY)
        buckets = keys >> 32 if self.short_keys else self._buckets(keys)
        starts, lengths = find_runs(changes(buckets))
        return self._rows(
            np.full(len(starts), shard),
            buckets[starts],
            lengths_to_offsets(lengths),
            keys,
            totals,
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return, for each shard, the global totals of its fingerprints that occur at least twice in the corpus."""

        def aggregate_bucket(table: pa.Table) -> pa.Table:
            keys, offsets = from_binary_array(table["keys"], self._key_type)
            _, totals, inverse = _aggregate_by_key(keys, self.totals(table))
            repeated = np.flatnonzero(totals.counts[inverse] > 1)
            rows = np.searchsorted(offsets, repeated, "right") - 1
            starts, lengths = find_runs(changes(rows))
            shards, buckets = (
                table[name].to_numpy()[rows[starts]] for name in ("shard", "bucket")
            )
            return self._rows(
                shards,
                buckets,
                lengths_to_offsets(lengths),
                keys[repeated],
                totals.take(inverse[repeated]),
            )

        return requests.groupBy("bucket").applyInArrow(aggregate_bucket, SCHEMA)

    def read(
        self, responses: pa.Table, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, Totals]:
        """Return the indices of the repeated ``fingerprints`` in ascending order, and their totals."""
        responses = responses.sort_by("bucket")
        keys, offsets = from_binary_array(responses["keys"], self._key_type)
        if self.short_keys:
            keys = (
                np.repeat(
                    responses["bucket"].to_numpy().astype(np.uint64) << 32,
                    np.diff(offsets),
                )
                | keys
            )
        key_indices = lookup_hashes(keys, self._keys(fingerprints))
        repeated = np.flatnonzero(key_indices >= 0)
        return repeated, self.totals(responses).take(key_indices[repeated])

    @staticmethod
    def totals(rows: pa.Table) -> Totals:
        """Deserialize all totals from request or response rows."""
        return Totals(
            *(
                from_binary_array(rows[name], dtype)[0]
                for name, dtype in _TOTALS_DTYPES._asdict().items()
            )
        )

    @property
    def _key_type(self):
        return np.uint32 if self.short_keys else np.uint64

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.n_buckets >> 32

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Hash fingerprints to keys that sort in bucket order."""
        hashes = mix64(fingerprints)
        return (
            self._buckets(hashes) << 32 | hashes & 0xFFFFFFFF
            if self.short_keys
            else hashes
        )

    def _rows(
        self, shards, buckets, offsets: np.ndarray, keys: np.ndarray, totals: Totals
    ) -> pa.Table:
        columns = {"shard": shards.astype(np.int32), "bucket": buckets.astype(np.int32)}
        columns["keys"] = to_binary_array(keys.astype(self._key_type), offsets)
        for name, values, dtype in zip(Totals._fields, totals, _TOTALS_DTYPES):
            columns[name] = to_binary_array(
                values.astype(dtype), offsets if len(values) else np.zeros_like(offsets)
            )
        return pa.table(columns)


def _aggregate_by_key(
    keys: np.ndarray, entries: Totals
) -> tuple[np.ndarray, Totals, np.ndarray]:
    """Return the sorted distinct keys, their totals, and the inverse index mapping each entry to its total."""
    order = np.argsort(keys, kind="stable")
    keys, (counts, owner_ids, positions) = keys[order], entries.take(order)
    starts, lengths = find_runs(changes(keys))
    counts = np.minimum(np.add.reduceat(counts, starts, dtype=np.int64), _MAX_COUNT)
    min_ids = np.minimum.reduceat(owner_ids, starts) if len(owner_ids) else owner_ids
    if len(positions):
        positions = np.minimum.reduceat(
            np.where(owner_ids == np.repeat(min_ids, lengths), positions, _MAX_COUNT),
            starts,
        )
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    return keys[starts], Totals(counts, min_ids, positions), inverse
