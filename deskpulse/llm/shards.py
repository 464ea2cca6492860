"""Hash-partition a table into shards that fit in task memory, for multi-pass processing.

A row's shard depends only on its id, so large sources and duplicate groups cannot cause skew, and a
retried task sees the same rows. All passes within one query reuse the output of a single shuffle.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskpulse.llm.cluster import ship_library
from deskpulse.llm.tally import DistributedCounter

_ROW_OVERHEAD_BYTES = 64
# Small tables get more shards than memory requires, to balance load across shuffle partitions.
_SHARDS_PER_PARTITION = 3
_MIN_SHARD_BYTES = 128 * 1024
_SHARDS_PER_BUCKET = 2
# A shard sends one row per bucket. Each covers at least this much shard data, unless memory requires more buckets.
_MIN_BYTES_PER_MESSAGE = 4096


class Shards:
    """A table hash-partitioned on ``id_column`` into shards of about ``shard_bytes``."""

    def __init__(
        self, rows: DataFrame, id_column: str, payload_column: str, shard_bytes: int
    ):
        spark = rows.sparkSession
        ship_library(spark)
        n_bytes = (
            rows.selectExpr(
                f"sum(octet_length({payload_column}) + {_ROW_OVERHEAD_BYTES}L)"
            ).first()[0]
            or 0
        )
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_for_balance = min(
            _SHARDS_PER_PARTITION * n_partitions, n_bytes // _MIN_SHARD_BYTES
        )
        self.count = max(1, math.ceil(n_bytes / shard_bytes), n_for_balance)
        self._total_bytes = n_bytes
        self._shard_bytes = shard_bytes
        self._rows = rows.selectExpr("*", f"{self.shard_of(id_column)} AS shard")

    def shard_of(self, id_expr: str) -> str:
        """Return a SQL expression that maps an id to its shard."""
        return f"CAST(pmod(xxhash64({id_expr}), {self.count}) AS int)"

    def tally(self, short_keys: bool = False) -> DistributedCounter:
        """Create a distributed counter for these shards, with buckets sized to fit in task memory."""
        n_for_memory = math.ceil(
            self._total_bytes / (_SHARDS_PER_BUCKET * self._shard_bytes)
        )
        n_for_balance = min(
            self.count // _SHARDS_PER_BUCKET,
            self._total_bytes // self.count // _MIN_BYTES_PER_MESSAGE,
        )
        return DistributedCounter(max(1, n_for_memory, n_for_balance), short_keys)

    @staticmethod
    def _unpack(rows: pa.Table):
        return rows

    def visit(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func(shard, contents)`` to every shard and return the combined rows.

        If given, ``side_input`` is cogrouped on ``shard`` and its matching rows are passed as a third argument.
        """
        unpack = self._unpack

        def apply_grouped(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            return func(key[0].as_py(), unpack(rows))

        def apply_cogrouped(
            key: tuple[pa.Scalar, ...], rows: pa.Table, side_rows: pa.Table
        ) -> pa.Table:
            return func(key[0].as_py(), unpack(rows), side_rows)

        # Re-alias the columns to avoid an ambiguous self-join when the side input is derived from these rows.
        grouped = self._rows.toDF(*self._rows.columns).groupBy("shard")
        if side_input is None:
            return grouped.applyInArrow(apply_grouped, schema)
        return grouped.cogroup(side_input.groupBy("shard")).applyInArrow(
            apply_cogrouped, schema
        )


class Documents(NamedTuple):
    """One shard's UTF-8 encoded documents, sorted by id."""

    ids: np.ndarray
    texts: list[bytes]


class DocumentShards(Shards):
    """Shards of ``doc_id`` and ``text`` rows, unpacked as ``Documents``.

    Null text is treated as empty, and rows with a null id are dropped. Rows are deduplicated by id,
    keeping the lexicographically greatest text.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int):
        rows = docs.selectExpr(
            "CAST(doc_id AS bigint) AS doc_id",
            "CAST(coalesce(text, '') AS binary) AS text",
        )
        super().__init__(
            rows.where("doc_id IS NOT NULL"), "doc_id", "text", shard_bytes
        )

    @staticmethod
    def _unpack(rows: pa.Table) -> Documents:
        text_by_id = dict(
            sorted(zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()))
        )
        return Documents(
            np.fromiter(text_by_id, np.int64, len(text_by_id)),
            list(text_by_id.values()),
        )
