"""Bounded-memory model vocabulary for any number of features.

Implemented as a partitioned Bloom filter: a feature's 64-bit hash sets one slot in each of three tables, and
its slot in the first table also determines its column in the model. There are no false negatives. As the tables
fill up, hash collisions make features share columns. At 100,000 features the false positive rate is about 0.1%.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from deskpulse.functions.sql import exprs
from deskpulse.llm.arrays import lookup_hashes

_N_TABLES = 3


@dataclass(frozen=True)
class Vocabulary:
    """A Bloom filter stored as its sorted occupied ``slots``, indexed across tables of ``2 ** bits`` slots each."""

    slots: np.ndarray
    bits: int

    @classmethod
    def gather(
        cls, features: DataFrame, bits: int = 20
    ) -> tuple["Vocabulary", np.ndarray]:
        """Build a vocabulary from ``feature`` hashes and return it with the maximum ``evidence`` per column.

        Collects one row per occupied slot, so at most ``3 * 2 ** bits`` rows regardless of the feature count.
        """
        if not 0 < bits <= 64 // _N_TABLES:
            raise ValueError(
                f"a 64-bit hash cannot address {_N_TABLES} tables of {bits} bits"
            )
        slot_exprs = ", ".join(
            f"{table << bits} + pmod(shiftright(feature, {table * bits}), {1 << bits})"
            for table in range(_N_TABLES)
        )
        feature_slots = features.selectExpr(
            f"explode(array({slot_exprs})) AS slot", "evidence"
        )
        occupied_slots = (
            feature_slots.groupBy("slot")
            .agg(*exprs("max(evidence) AS evidence"))
            .toArrow()
            .sort_by("slot")
        )
        vocabulary = cls(occupied_slots["slot"].to_numpy().view(np.uint64), bits)
        return vocabulary, occupied_slots["evidence"].to_numpy()[: vocabulary.n_columns]

    @property
    def n_columns(self) -> int:
        return int(np.searchsorted(self.slots, np.uint64(1 << self.bits)))

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        """Return the column index of each feature hash, or -1 if it is out of vocabulary."""
        mask = (1 << self.bits) - 1
        columns = lookup_hashes(self.slots[: self.n_columns], hashes & mask)
        for table in range(1, _N_TABLES):
            candidates = np.flatnonzero(columns >= 0)
            slots = (table << self.bits) + (
                hashes[candidates] >> table * self.bits & mask
            )
            columns[candidates[lookup_hashes(self.slots, slots) < 0]] = -1
        return columns
