"""Pack documents into training sequences using Harmonic bin packing (Lee and Lee, 1985).

A chunk of length ``n`` has size class ``capacity // n``, and a sequence of class ``k`` holds exactly ``k``
chunks of that class. Documents are chunked and classified independently, so each partition is packed in a
single pass without a shuffle.

Packing whole documents this way could leave up to half of a sequence empty. To reduce padding, prefixes
that exactly fit the next size class are split off until the remainder is within the padding tolerance.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from deskpulse.functions.sql import exprs
from deskpulse.llm.tokens import (
    ENCODABLE_TEXT,
    ID_TYPE,
    encode_batches,
    broadcast_tokenizer,
)


class DocumentChunk(NamedTuple):
    """A slice of ``length`` token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


_PACKED_CHUNK_SCHEMA = pa.schema(
    (name, pa.binary() if name == "ids" else pa.int64())
    for name in (*DocumentChunk._fields, "sequence_id", "offset")
)


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_id: int = 1,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Null text is treated as empty and produces only the EOS token. Rows with a null id are dropped; all
    other rows are packed, including duplicates. Long texts span multiple sequences, other columns are
    ignored, and empty input returns no rows. The result depends on partitioning but not on row order
    within a partition, so task retries are deterministic.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_path: Path to a ``tokenizers`` file; see ``tokens.broadcast_tokenizer`` for the default.
        capacity: Context length in tokens.
        eos_id: Token id that marks the end of a document.
        max_padding: Padding fraction of a sequence above which a chunk is split. If set to 1, only
            documents longer than a sequence are split.

    Returns:
        One row per chunk with the ``DocumentChunk`` fields (``ids`` as little-endian 32-bit integers), its
        ``sequence_id`` and its ``offset`` in that sequence. Chunks within a sequence are contiguous.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicPacker(capacity, max_padding)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for batch, token_ids, offsets in encode_batches(batches, tokenizer.value):
            sequences = []
            for doc_id, start, end in zip(
                batch["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                sequences += packer.add(
                    doc_id, token_ids[start:end].tobytes() + eos_bytes
                )
            yield _to_packed_batch(sequences, sequence_ids)
        yield _to_packed_batch(packer.finish(), sequence_ids)

    valid_docs = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", ENCODABLE_TEXT
    ).where("doc_id IS NOT NULL")
    return valid_docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(_PACKED_CHUNK_SCHEMA)
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks from ``pack`` into rows of ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    Each sequence is padded to ``capacity``, unless its length is a power of two and it can be batched as is.
    """
    grouped = chunks.groupBy("sequence_id").agg(
        *exprs(
            "sum(length) AS n_tokens",
            "sort_array(collect_list(struct(offset, ids))) AS pieces",
        )
    )
    concatenated_ids = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more))"
    n_bytes = (
        f"{ID_TYPE.itemsize} * IF(bit_count(n_tokens) = 1, n_tokens, {capacity:d})"
    )
    pad_hex = np.array([pad_id], ID_TYPE).tobytes().hex()
    padded_ids = f"rpad({concatenated_ids}, int({n_bytes}), X'{pad_hex}')"
    return grouped.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS piece_offsets",
        f"{padded_ids} AS ids",
    )


class HarmonicPacker:
    """Bin packer that keeps one open sequence per size class ``k`` and emits it once it holds ``k`` chunks."""

    def __init__(self, capacity: int, max_padding: float):
        self._capacity = capacity
        self._tolerated = max_padding * capacity
        self._open: dict[int, list[DocumentChunk]] = defaultdict(list)

    def add(self, doc_id: int, token_ids: bytes) -> Iterator[list[DocumentChunk]]:
        """Add a document and yield any sequences it completes."""
        n_tokens = len(token_ids) // ID_TYPE.itemsize
        start = 0
        while start < n_tokens:
            length = self._next_length(n_tokens - start)
            chunk_bytes = token_ids[
                start * ID_TYPE.itemsize : (start + length) * ID_TYPE.itemsize
            ]
            size_class = self._capacity // length
            self._open[size_class].append(
                DocumentChunk(doc_id, start, length, n_tokens, chunk_bytes)
            )
            if len(self._open[size_class]) == size_class:
                yield self._open.pop(size_class)
            start += length

    def finish(self) -> list[list[DocumentChunk]]:
        """Flush the open sequences, repacking their chunks with first-fit decreasing to reduce padding."""
        chunks = sorted(
            (chunk for sequence in self._open.values() for chunk in sequence),
            key=lambda chunk: -chunk.length,
        )
        packed: dict[int, list[DocumentChunk]] = defaultdict(list)
        remaining_capacity = np.full(len(chunks), self._capacity)
        for chunk in chunks:
            first_fit = int(np.argmax(remaining_capacity >= chunk.length))
            packed[first_fit].append(chunk)
            remaining_capacity[first_fit] -= chunk.length
        self._open.clear()
        return list(packed.values())

    def _next_length(self, remaining: int) -> int:
        size_class, padding = divmod(self._capacity, remaining)
        if size_class and padding <= self._tolerated:
            return remaining
        return self._capacity // (size_class + 1)


def _to_packed_batch(
    sequences: Iterable[list[DocumentChunk]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for chunks, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for chunk in chunks:
            rows.append((*chunk, sequence_id, offset))
            offset += chunk.length
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_PACKED_CHUNK_SCHEMA))
    )
